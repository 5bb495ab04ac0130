"""Train and score temporary forests for experiments that need many models."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from newsvane.functions.columns import quoted
from newsvane.models.forest import (
    MAX_BROADCAST_NODES,
    PackedForest,
    forest_from_tree_batches,
    repartition_for_scoring,
)
from newsvane.models.groves import Variant, train_tree_batches
from newsvane.models.trees import TreeTrainer, TreePredictor, unpack
from newsvane.operators.features import align_features
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import union_by_name
from newsvane.operators.splits import ClassCounts
from newsvane.storage.scratch import materialize
from newsvane.storage.tables import empty_table

_SCORE_SCHEMA = (
    "date date, symbol string, label int, p_up double, fit int, variant string"
)


def fit_and_score(
    rows: DataFrame,
    variants: Mapping[str, Variant],
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Train every variant on each fit's training set, as in ``train_forest``; score its test set.

    ``rows`` must be materialised, labeled feature rows with an ``is_train`` flag and a zero-based,
    low-cardinality ``fit`` index, such as a fold or quarter. All forests are trained in one job. A
    fit's forests are scored in a single pass if together they are small enough to broadcast, and
    one at a time otherwise, with identical results. The output has ``date``, ``symbol``, ``label``,
    ``p_up``, ``fit`` and ``variant``. A fit with no training rows produces no output.
    """
    train_df = rows.filter("is_train")
    results = [empty_table(rows.sparkSession, _SCORE_SCHEMA)]
    counts_df = train_df.groupBy("fit").agg(
        expr("count_if(label = 0)"), expr("count_if(label = 1)")
    )
    counts = {
        fit: ClassCounts(n_down, n_up) for fit, n_down, n_up in counts_df.collect()
    }
    fit_counts = [
        counts.get(fit, ClassCounts(0, 0)) for fit in range(max(counts, default=0) + 1)
    ]
    test_counts = dict(rows.filter("NOT is_train").groupBy("fit").count().collect())
    tree_batches = materialize(train_tree_batches(train_df, fit_counts, variants))
    for fit, n_nodes in sorted(tree_batches.groupBy("fit").sum("n_nodes").collect()):
        score_fn = (
            _score_in_single_pass
            if n_nodes <= max_broadcast_nodes
            else _score_each_forest
        )
        test_df = rows.filter(f"fit = {fit} AND NOT is_train")
        fit_batches = tree_batches.filter(f"fit = {fit}")
        test_df = repartition_for_scoring(test_df, test_counts.get(fit, 0))
        results.append(
            score_fn(test_df, fit_batches, variants).withColumn("fit", lit(fit))
        )
    return union_by_name(*results)


def _score_in_single_pass(
    rows: DataFrame, groves: DataFrame, variants: Mapping[str, Variant]
) -> DataFrame:
    forests = {name: PackedForest([]) for name in variants}
    passthrough_cols = [*PANEL_KEY, "label"]
    for row in (
        groves.select("variant", "grove", "trees")
        .toArrow()
        .sort_by("grove")
        .to_pylist()
    ):
        forests[row["variant"]].groves.append(row["trees"])
    broadcast_forests = rows.sparkSession.sparkContext.broadcast(forests)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, forest in broadcast_forests.value.items():
                p_up = forest.p_up(batch)
                columns = [
                    *batch.select(passthrough_cols).columns,
                    p_up,
                    pa.repeat(name, len(batch)),
                ]
                yield pa.record_batch(columns, [*passthrough_cols, "p_up", "variant"])

    features = dict.fromkeys(
        name for variant in variants.values() for name in variant.features
    )
    input_df = align_features(rows, list(features), passthrough_cols)
    schema = input_df.selectExpr(
        *passthrough_cols, "double(NULL) AS p_up", "string(NULL) AS variant"
    ).schema
    return input_df.mapInArrow(score_batches, schema)


def _score_each_forest(
    rows: DataFrame, groves: DataFrame, variants: Mapping[str, Variant]
) -> DataFrame:
    results = []
    for name, variant in variants.items():
        forest = forest_from_tree_batches(
            groves.filter(col("variant") == name), variant.features
        )
        results.append(forest.score(rows, ["label"]).withColumn("variant", lit(name)))
    return union_by_name(*results)


def fit_and_score_per_symbol(rows: DataFrame, variant: Variant) -> DataFrame:
    """Train one forest per symbol on its ``is_train`` rows and score its remaining rows.

    A symbol has at most one row per trading day, so its whole forest fits in one small task.
    """

    def score_symbol(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        train, test = _split_train_test(group)
        n_down, n_up = np.bincount(train["label"].to_numpy(), minlength=2).tolist()
        up_weight = ClassCounts(n_down, n_up).up_weight
        n_trees = variant.settings.n_trees
        trainer = TreeTrainer(
            train, variant.features, up_weight, variant.settings.n_bins
        )
        seeds = [zlib.crc32(key[0].as_py().encode())]
        predictor = TreePredictor(trainer.grow(n_trees, variant.settings, seeds))
        return (
            test.select([*PANEL_KEY, "label"])
            .append_column("n_train", pa.array(np.full(test.num_rows, train.num_rows)))
            .append_column("p_up", pa.array(predictor.votes(test) / n_trees))
        )

    input_df = rows.select(
        *PANEL_KEY, "label", "is_train", *map(quoted, variant.features)
    )
    schema = "date date, symbol string, label int, n_train bigint, p_up double"
    return input_df.groupBy("symbol").applyInArrow(score_symbol, schema)


def _split_train_test(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_train = rows["is_train"].to_numpy()
    return rows.filter(is_train), rows.filter(~is_train)
