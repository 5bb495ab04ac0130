"""Tests for random forest training, persistence and scoring on Spark."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsvane.errors import MissingInputError
from newsvane.models.explain import permutation_importance
from newsvane.models.forest import (
    PartitionedForest,
    forest_from_table,
    load_forest,
    train_forest,
)
from newsvane.models.groves import Variant
from newsvane.models.training import train_and_evaluate
from newsvane.models.trials import fit_and_score
from newsvane.operators.features import scoring_matrix
from newsvane.operators.splits import build_training_set
from newsvane.plans import signals
from newsvane.plans.shared import Inputs
from newsvane.settings import ForestSettings, SignalThresholds
from tests.support import (
    assert_same_rows,
    day,
    predict_forest,
    roc_area,
    sql_result,
    table,
    collect_tuples,
)

SETTINGS = ForestSettings(n_trees=50)
SCHEMA = "date date, symbol string, vader_compound double, ret_1d double, label int"


def make_training_df(spark, label_expr=None):
    """Build a training set with noisy labels driven by ``ret_1d``; sentiment is noise or null."""
    rng = np.random.default_rng(7)
    rows = []
    for n in range(3000):
        ret_1d = rng.normal()
        sentiment = rng.normal() if n % 5 else None
        rows.append(
            (
                day(n // 20),
                f"S{n % 20}",
                sentiment,
                ret_1d,
                int(ret_1d + rng.normal(0, 0.5) > 0.4),
            )
        )
    df = table(spark, SCHEMA, rows)
    return build_training_set(
        df.withColumn("label", expr(label_expr)) if label_expr else df
    )


@pytest.fixture(scope="module", params=[700, 2400], ids=["sampled", "all rows"])
def settings(request):
    """Set a per-tree row limit that either subsamples or covers all 2,400 training rows."""
    return replace(SETTINGS, max_rows_per_tree=request.param)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_df(spark)


@pytest.fixture(scope="module")
def outcome(training, settings, tmp_path_factory):
    return train_and_evaluate(
        training, str(tmp_path_factory.mktemp("trained")), settings
    )


def test_learns_synthetic_signal(outcome):
    scored = outcome.predictions.toPandas()
    assert len(scored) == 600 and scored.p_up.between(0, 1).all()
    assert roc_area(scored.label, scored.p_up) > 0.9
    assert outcome.metrics.agg(F.sum(expr("support_0 + support_1"))).first()[0] == 600


def test_model_has_all_trees_and_scores_without_shuffle(training, outcome):
    assert (outcome.model.n_trees, outcome.model.features) == (
        50,
        ("vader_compound", "ret_1d"),
    )
    assert {(f"sym_S{n}",) for n in range(20)} < set(
        collect_tuples(outcome.model.tested)
    )
    plan = (
        outcome.model.score(training.test)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan


def test_row_limit_bounds_model_size_and_applies_only_when_exceeded(training, tmp_path):
    def train_trees(max_rows):
        train_forest(
            training,
            f"{tmp_path}/{max_rows}",
            replace(SETTINGS, max_rows_per_tree=max_rows),
        )
        return pq.read_table(f"{tmp_path}/{max_rows}/trees").sort_by("grove")

    assert (
        sum(train_trees(90)["n_nodes"].to_pylist())
        < SETTINGS.n_trees * 2 * 90 / SETTINGS.min_leaf
    )
    assert (
        train_trees(2399)["trees"]
        != train_trees(2400)["trees"]
        == train_trees(1_000_000)["trees"]
    )


def test_reloaded_model_matches_fitted_model_probabilities(training, settings, outcome):
    df = training.rows.selectExpr(
        "*", "0 AS fit", "split = 'train' AS is_train"
    ).repartition(3)
    scored = fit_and_score(df, {"only": Variant(training.features, settings)})
    assert sorted(collect_tuples(scored.drop("fit", "variant"))) == sorted(
        collect_tuples(outcome.predictions.drop("prediction"))
    )


def test_predictions_are_independent_of_test_labels_and_column_order(
    spark, settings, outcome, tmp_path
):
    flipped = make_training_df(spark, f"if(date >= '{day(120)}', 1 - label, label)")
    scored = train_forest(flipped, str(tmp_path), settings).score(
        flipped.test.select(*reversed(flipped.test.columns))
    )
    assert_same_rows(scored, outcome.predictions.select("date", "symbol", "p_up"))


def test_scores_rows_with_unseen_symbols_and_missing_features(spark, outcome):
    rows = [(day(0), "UP", 3.0), (day(0), "DOWN", -3.0)]
    df = table(spark, "date date, symbol string, ret_1d double", rows)
    p_up = {symbol: p for _, symbol, p in collect_tuples(outcome.model.score(df))}
    assert p_up["UP"] > 0.8 and p_up["DOWN"] < 0.2


def test_permutation_importance_ranks_predictive_feature_first(training, outcome):
    ranking = (
        permutation_importance(outcome.model, training).orderBy("place").toPandas()
    )
    assert ranking.feature[0] == "ret_1d" and set(ranking.feature[1:]) == {
        "vader_compound",
        "sym_*",
    }
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.brier_increase[0] > 0.1 > 10 * ranking.brier_increase[1:].max()


@pytest.mark.parametrize("only", [0, 1])
def test_single_class_training_predicts_that_class_with_probability_one(
    spark, tmp_path, only
):
    df = table(spark, SCHEMA, [(day(n), "A", 0.1, float(n), only) for n in range(10)])
    outcome = train_and_evaluate(
        build_training_set(df), str(tmp_path), ForestSettings(n_trees=3)
    )
    assert (
        collect_tuples(outcome.predictions.select("p_up", "prediction"))
        == [(only, only)] * 2
    )
    assert (
        outcome.metrics.isEmpty() and not (tmp_path / "metrics_per_symbol.csv").exists()
    )


def test_missing_or_empty_model_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError):
        load_forest(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        forest_from_table(Inputs(spark, awkward_dir).read("forest_trees").limit(0))


def test_scores_are_unchanged_when_forest_exceeds_broadcast_limit(spark, awkward_dir):
    model = forest_from_table(
        Inputs(spark, awkward_dir).read("forest_trees"), max_broadcast_nodes=5
    )
    assert isinstance(model, PartitionedForest)
    features_df = spark.createDataFrame(
        sql_result(awkward_dir, "build_labeled_features")
    )
    expected = sql_result(awkward_dir, "backfill_signal_history").select(
        ["date", "symbol", "p_up"]
    )
    assert_same_rows(model.score(features_df), expected)


def test_missing_feature_impact_matches_brute_force(spark, awkward_dir):
    trees = pq.read_table(f"{awkward_dir}/forest_trees.parquet")["nodes"].to_pylist()
    rows = sql_result(awkward_dir, "build_labeled_features").to_pylist()
    p_up = pd.Series([predict_forest(trees, row) for row in rows])
    sell, buy = p_up.quantile([0.3, 0.7]) + 1e-6
    expected = []
    for feature in sql_result(awkward_dir, "training_set").column_names[2:10]:
        p_ablated = pd.Series(
            [predict_forest(trees, {**row, feature: 0}) for row in rows]
        )
        flipped = ((p_up >= buy) != (p_ablated >= buy)) | (
            (p_up <= sell) != (p_ablated <= sell)
        )
        abs_diff = (p_ablated - p_up).abs()
        expected.append(
            (feature, len(rows), abs_diff.mean(), abs_diff.max(), int(flipped.sum()))
        )
    impact = signals.missing_feature_impact(
        spark, awkward_dir, thresholds=SignalThresholds(buy, sell)
    )
    assert_same_rows(impact, expected)


def test_contributions_match_brute_force_shapley_values(spark, awkward_dir):
    trees = pq.read_table(f"{awkward_dir}/forest_trees.parquet")["nodes"].to_pylist()
    feature_rows = sql_result(awkward_dir, "build_labeled_features").to_pylist()
    rows_by_key = {(row["date"], row["symbol"]): row for row in feature_rows}
    features = frozenset(
        [*sql_result(awkward_dir, "training_set").column_names[2:10], "symbol"]
    )

    @cache
    def predict_subset(key, subset):
        return predict_forest(
            trees, rows_by_key[key] | dict.fromkeys(features - subset)
        )

    def compute_shapley(key, feature):
        return sum(
            (
                predict_subset(key, frozenset([*subset, feature]))
                - predict_subset(key, frozenset(subset))
            )
            / (9 * math.comb(8, size))
            for size in range(9)
            for subset in combinations(features - {feature}, size)
        )

    expected = [
        (
            *row[:4],
            predict_subset(row[:2], frozenset()),
            feature,
            compute_shapley(row[:2], feature),
        )
        for row in collect_tuples(sql_result(awkward_dir, "latest_signals"))
        for feature in features
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(signals.explain_latest_signals(spark, awkward_dir), expected)


def test_scoring_matrix_is_independent_of_block_size(spark):
    vectors = table(
        spark, "date date, symbol string, vader_compound double", [(day(0), "A", 0.5)]
    )
    values = {"vader_compound": 0.5, "sym_A": 1.0, "sym_B": 0.0, "ret_1d": 0.0}
    features = table(spark, "feature string", [(name,) for name in values])
    expected = [
        (day(0), "A", name, value, name == "ret_1d") for name, value in values.items()
    ]
    for block_size in (1, 4):
        assert_same_rows(scoring_matrix(vectors, features, block_size), expected)
