"""Distributed random forest training, with one batch of trees per Spark task.

A forest is split into tree batches, identified by the ``grove`` column. Spark draws a separate
seeded sample of the training rows for each batch, and one task trains the batch's trees on
bootstrap samples of it. The sample is the ``max_rows_per_tree`` rows with the lowest hash, or all
rows for smaller datasets. The same algorithm therefore runs at any scale, and that setting bounds
both shuffle and model size. This is bagging on subsamples, as in Breiman, "Pasting Small Votes for
Classification in Large Databases and On-Line" (1999).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from newsvane.functions.columns import collection_literal, quoted
from newsvane.models.trees import TreeTrainer, serialize_trees
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import cross_join_values
from newsvane.operators.splits import ClassCounts
from newsvane.settings import ForestSettings

TREE_BATCH_SCHEMA = (
    "grove bigint, n_trees bigint, n_nodes bigint, features array<string>, trees binary"
)

_RANDOM_DRAW_RANGE = 1 << 53


@dataclass(frozen=True)
class Variant:
    """A forest training configuration: numeric features and hyperparameters."""

    features: tuple[str, ...]
    settings: ForestSettings = ForestSettings()


def build_tree_batch_row(batch_id: int, trees: pa.ListArray) -> dict[str, Sequence]:
    """Serialize trees into one ``TREE_BATCH_SCHEMA`` row, returned as a dict of columns."""
    node_features = trees.flatten().field("feature")
    return {
        "grove": [batch_id],
        "n_trees": [len(trees)],
        "n_nodes": [len(node_features)],
        "features": pa.array(
            [node_features.unique().drop_null().to_pylist()], pa.list_(pa.string())
        ),
        "trees": [serialize_trees(trees)],
    }


def _sampling_rate(n_rows: int, sample_size: int) -> float:
    """Return a rate that yields at least ``sample_size`` rows, with failure probability 1e-9."""
    return (sample_size + 7 * math.sqrt(sample_size) + 21) / max(n_rows, 1)


def train_tree_batches(
    train_df: DataFrame,
    class_counts: Sequence[ClassCounts],
    variants: Mapping[str, Variant],
) -> DataFrame:
    """Train every variant on each ``fit`` group, returning a row per fit, variant and tree batch.

    ``class_counts`` is indexed by fit number and is used to balance class weights. All variants
    share the same samples, which are determined by the first variant's seed and batch count.
    """
    base_settings = next(iter(variants.values())).settings
    max_rows = max(variant.settings.max_rows_per_tree for variant in variants.values())

    def train_batch(key: tuple[pa.Scalar, ...], sampled_rows: pa.Table) -> pa.Table:
        fit_id, batch_id = divmod(key[0].as_py(), n_batches)
        sample = sampled_rows.sort_by("_draw")
        results = []

        @cache
        def get_trainer(
            features: tuple[str, ...], n_rows: int, n_bins: int
        ) -> TreeTrainer:
            return TreeTrainer(
                sample[:n_rows], features, class_counts[fit_id].up_weight, n_bins
            )

        for name, variant in variants.items():
            settings = variant.settings
            if n_trees := len(range(batch_id, settings.n_trees, n_batches)):
                trainer = get_trainer(
                    variant.features, settings.max_rows_per_tree, settings.n_bins
                )
                row = build_tree_batch_row(
                    batch_id, trainer.grow(n_trees, settings, [batch_id])
                )
                results.append(pa.table({"fit": [fit_id], "variant": [name], **row}))
        return pa.concat_tables(results)

    n_batches = min(
        base_settings.n_groves,
        max(variant.settings.n_trees for variant in variants.values()),
    )
    features = dict.fromkeys(
        name for variant in variants.values() for name in variant.features
    )
    df = train_df.selectExpr("fit", *PANEL_KEY, "label", *map(quoted, features))
    rates = collection_literal(
        [_sampling_rate(counts.n_rows, max_rows) for counts in class_counts],
        "array<double>",
    )
    return (
        cross_join_values(df, _grove=range(n_batches))
        .selectExpr(
            "*",
            f"pmod(xxhash64({base_settings.seed}, _grove, date, symbol), {_RANDOM_DRAW_RANGE}) AS _draw",
        )
        .filter(col("_draw") < get(rates, "fit") * _RANDOM_DRAW_RANGE)
        .withColumn("_task", expr(f"int(fit * {n_batches} + _grove)"))
        .repartitionById(len(class_counts) * n_batches, "_task")
        .groupBy("_task")
        .applyInArrow(train_batch, f"fit bigint, variant string, {TREE_BATCH_SCHEMA}")
    )
