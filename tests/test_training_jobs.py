"""Tests for the training jobs on holdout data. The main model uses its default settings."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import expr, lit

from newsvane.errors import NotConvergedError, NotEnoughDataError
from newsvane.models import baselines, experiments
from newsvane.models.registry import ModelRegistry
from newsvane.operators.splits import ClassCounts
from newsvane.plans import training as jobs
from newsvane.plans.shared import Inputs
from newsvane.settings import ForestSettings
from tests.support import (
    assert_same_rows,
    day,
    roc_area,
    sql_result,
    table,
    collect_tuples,
)

JOIN_KEYS = ["date", "symbol"]
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5)


@pytest.fixture(scope="module")
def truth(medium_dir):
    return sql_result(medium_dir, "training_set").to_pandas()


@pytest.fixture(scope="module")
def awkward_training(spark, awkward_dir):
    return Inputs(spark, awkward_dir).training_set()


def join_features(predictions, expected):
    """Join predictions to their features, asserting a one-to-one match with the expected rows."""
    joined = predictions.merge(
        expected, on=[*JOIN_KEYS, "label"], validate="one_to_one"
    )
    assert (
        len(joined) == len(predictions) == len(expected)
        and joined.p_up.between(0, 1).all()
    )
    return joined


def compute_ranking_lift(rows, feature):
    """Return the model's ROC AUC minus that of a single-feature baseline."""
    return roc_area(rows.label, rows.p_up) - roc_area(rows.label, rows[feature])


def last_fifth(rows):
    return rows.sort_values(JOIN_KEYS).iloc[int(0.8 * len(rows)) :]


def test_signal_model_outperforms_momentum_and_saves_metrics(
    spark, medium_dir, truth, tmp_path
):
    metrics = (
        jobs.train_signal_model(spark, medium_dir, tmp_path)
        .toPandas()
        .set_index("symbol")
    )
    holdout = join_features(
        pd.read_parquet(tmp_path / "holdout_predictions"), last_fifth(truth)
    )
    is_correct = holdout.prediction == holdout.label
    assert (
        compute_ranking_lift(holdout, "ret_1d") > 0
        and is_correct.mean() > ((holdout.ret_1d > 0) == holdout.label).mean()
    )
    symbol_metrics = (
        is_correct.groupby(holdout.symbol).agg(["mean", "size"]).query("size >= 5")
    )
    assert metrics.accuracy.to_dict() == pytest.approx(symbol_metrics["mean"].to_dict())
    metadata = json.loads((tmp_path / "signal_model/trees/_model.json").read_text())
    assert metadata["features"] == list(truth.columns[2:10])
    hyperparams = {"n_trees": 300, "max_depth": None, "min_leaf": 3, "seed": 42}
    training_limits = {"max_rows_per_tree": 20_000, "n_groves": 8, "n_bins": 32}
    assert metadata["settings"] == hyperparams | training_limits


@pytest.mark.parametrize(
    "job", [jobs.train_on_threshold_labels, jobs.train_on_supplied_labels]
)
def test_alternative_label_auc_is_comparable_to_momentum(spark, medium_dir, job):
    features = sql_result(medium_dir, "market_features").to_pandas().fillna(0)
    joined = job(spark, medium_dir).toPandas().merge(features, on=JOIN_KEYS)
    assert (
        joined.p_up.nunique() > 100 and compute_ranking_lift(joined, "ret_1d") > -0.04
    )


def test_promotes_better_model_unless_run_fails(
    spark, small_dir, tmp_path, monkeypatch
):
    holdout = last_fifth(sql_result(small_dir, "training_set").to_pandas())
    stored_preds = holdout.merge(
        sql_result(small_dir, "backfill_signal_history").to_pandas(), on=JOIN_KEYS
    )
    candidate_preds = jobs.holdout_predictions(
        spark, small_dir, forest=SMALL_FOREST_SETTINGS
    ).toPandas()
    stored_correct, candidate_correct = (
        (preds.p_up > 0.5) == preds.label
        for preds in (
            stored_preds,
            holdout[JOIN_KEYS].merge(candidate_preds, on=JOIN_KEYS),
        )
    )
    expected = [
        (
            name,
            len(holdout),
            int(correct.sum()),
            float(correct.mean()),
            int((correct & ~other_correct).sum()),
            bool(is_promoted),
        )
        for name, correct, other_correct, is_promoted in (
            (
                "stored",
                stored_correct,
                candidate_correct,
                stored_correct.sum() >= candidate_correct.sum(),
            ),
            (
                "candidate",
                candidate_correct,
                stored_correct,
                candidate_correct.sum() > stored_correct.sum(),
            ),
        )
    ]
    report_df = jobs.promote_signal_model(
        spark, small_dir, tmp_path, forest=SMALL_FOREST_SETTINGS
    )
    assert_same_rows(report_df, expected)
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    live_path = registry.live_path()
    assert f"/{next(row[0] for row in expected if row[-1])}-" in live_path
    assert (tmp_path / "signals_latest.csv").exists()

    monkeypatch.setattr(jobs, "latest_signals", None)
    with pytest.raises(TypeError):
        jobs.promote_signal_model(
            spark, small_dir, tmp_path, forest=SMALL_FOREST_SETTINGS
        )
    assert registry.live_path() == live_path


def test_threshold_training_drops_neutral_rows_before_split(spark, awkward_dir):
    labels = sql_result(awkward_dir, "threshold_labels").to_pandas().dropna()
    expected = last_fifth(
        labels.assign(label=(labels.target_label == "BUY").astype(int))
    )
    predictions_df = jobs.train_on_threshold_labels(
        spark, awkward_dir, forest=SMALL_FOREST_SETTINGS
    )
    join_features(predictions_df.toPandas(), expected)


def test_supplied_labels_replace_price_labels(spark, awkward_dir):
    labels = sql_result(awkward_dir, "supplied_labels").to_pandas().dropna()
    expected = last_fifth(
        labels.merge(sql_result(awkward_dir, "price_panel").to_pandas(), on=JOIN_KEYS)
    )
    predictions_df = jobs.train_on_supplied_labels(
        spark, awkward_dir, forest=SMALL_FOREST_SETTINGS
    )
    join_features(predictions_df.toPandas(), expected)


def test_samples_ten_distinct_candidates_deterministically():
    candidates = experiments.sample_candidates()
    assert len(set(candidates)) == 10 and candidates == experiments.sample_candidates()


def test_tuning_saves_best_candidate(spark, small_dir, tmp_path):
    report = jobs.tune_signal_model(spark, small_dir, tmp_path).collect()
    param_grid = set(product((100, 300, 500), (4, 6, 8, None), (2, 4, 6)))
    assert len({row[:3] for row in report} & param_grid) == len(report) == 10
    assert all(row.mean_accuracy == pytest.approx(np.mean(row[3:6])) for row in report)
    (best,) = (row for row in report if row.is_best)
    assert best.mean_accuracy == max(row.mean_accuracy for row in report) > 0.5
    saved_settings = json.loads(
        (tmp_path / "signal_model/trees/_model.json").read_text()
    )["settings"]
    assert (saved_settings["n_trees"], saved_settings["max_depth"]) == best[:2]


def test_rolling_retrain_uses_only_labels_known_before_each_quarter(
    spark, medium_dir, truth
):
    predictions = jobs.rolling_retrain_signals(spark, medium_dir).toPandas()
    joined = join_features(
        predictions, truth[truth.date >= date(max(truth.date).year, 1, 1)]
    )
    assert compute_ranking_lift(joined, "ret_1d") > -0.02
    calendar = sorted(set(sql_result(medium_dir, "price_panel")["date"].to_pylist()))
    label_available_dates = truth.date.map(
        dict(zip(calendar, calendar[1:], strict=False))
    )
    for (quarter_start, n_train), quarter_rows in joined.groupby(
        ["trained_before", "n_train"]
    ):
        assert n_train == (label_available_dates < quarter_start).sum()
        assert {
            signal_date.month - quarter_start.month for signal_date in quarter_rows.date
        } <= {0, 1, 2}


def test_quarter_without_training_data_produces_no_signals(
    spark, awkward_dir, awkward_training
):
    recent_training_set = replace(
        awkward_training, rows=awkward_training.rows.where("date >= '2024-07-01'")
    )
    predictions_df = experiments.retrain_quarterly(
        recent_training_set, Inputs(spark, awkward_dir).calendar, SMALL_FOREST_SETTINGS
    )
    assert collect_tuples(predictions_df.select("trained_before").distinct()) == [
        (date(2024, 10, 1),)
    ]


def test_symbols_with_enough_history_are_split_independently(spark, medium_dir, truth):
    eligible_groups = [
        group for _, group in truth.groupby("symbol") if int(0.8 * len(group)) >= 100
    ]
    predictions = jobs.per_symbol_models(spark, medium_dir).toPandas()
    holdout = join_features(predictions, pd.concat(map(last_fifth, eligible_groups)))
    assert (
        holdout.n_train == holdout.symbol.map(truth.symbol.value_counts() * 4 // 5)
    ).all()
    assert compute_ranking_lift(holdout, "ret_1d") > -0.04


def test_per_symbol_model_ignores_other_symbols(awkward_training):
    flipped_label = expr("if(symbol = 'ACME', label, 1 - label)")
    flipped_training_set = replace(
        awkward_training, rows=awkward_training.rows.withColumn("label", flipped_label)
    )
    before, after = (
        collect_tuples(
            experiments.fit_per_symbol(training_set, SMALL_FOREST_SETTINGS, 5).where(
                "symbol = 'ACME'"
            )
        )
        for training_set in (awkward_training, flipped_training_set)
    )
    assert sorted(before) == sorted(after) != []


def test_feature_group_auc_is_comparable_to_best_single_feature(
    spark, medium_dir, truth
):
    predictions = jobs.feature_group_ablation(spark, medium_dir).toPandas()
    for group, feature in {
        "news": "vader_compound",
        "market": "ret_1d",
        "all": "ret_1d",
    }.items():
        holdout = join_features(
            predictions[predictions.feature_group == group], last_fifth(truth)
        )
        assert compute_ranking_lift(holdout, feature) > -0.04


def test_predictive_features_have_highest_importance(spark, medium_dir):
    ranking = jobs.feature_importance(spark, medium_dir).orderBy("place").toPandas()
    assert (
        list(ranking.place) == list(range(1, 10))
        and ranking.importance.is_monotonic_decreasing
    )
    assert set(ranking.feature[:3]) == {"ret_1d", "vader_compound", "strait_tension"}


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_logistic_coefficients_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = sql_result(data_dir, "training_set").to_pandas().query("split == 'train'")
    features = train.iloc[:, 2:10]
    x = ((features - features.mean()) / features.std(ddof=0)).assign(intercept=1.0)
    weight = train.weight / train.weight.sum()
    ridge = np.diag([0.01] * 8 + [0])
    coefficients = np.zeros(9)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weight * (p - train.label)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * (weight * p * (1 - p))) @ x + ridge, gradient
        )
    expected = dict(zip(x.columns, coefficients, strict=True))
    assert dict(
        collect_tuples(jobs.logistic_baseline(spark, data_dir))
    ) == pytest.approx(expected, abs=5e-7)


def test_constant_feature_has_zero_coefficient_and_single_class_raises(
    awkward_training,
):
    constant_training_set = replace(
        awkward_training, rows=awkward_training.rows.withColumn("ma_5d", lit(0.1))
    )
    assert (
        dict(collect_tuples(baselines.logistic_coefficients(constant_training_set)))[
            "ma_5d"
        ]
        == 0
    )
    with pytest.raises(NotEnoughDataError):
        baselines.logistic_coefficients(
            replace(awkward_training, counts=ClassCounts(5, 0))
        )


def test_regime_clustering_converges_and_is_deterministic(spark, small_dir):
    feature_cols = list(baselines.REGIME_FEATURES)
    features = sql_result(small_dir, "build_labeled_features")
    regimes_df = jobs.market_regimes(spark, small_dir)
    complete_rows = features.to_pandas().dropna(subset=feature_cols)
    joined = regimes_df.toPandas().merge(
        complete_rows, on=JOIN_KEYS, validate="one_to_one"
    )
    assert len(joined) == len(complete_rows) and set(joined.regime) == {0, 1, 2, 3}
    points = (
        (joined[feature_cols] - joined[feature_cols].mean())
        / joined[feature_cols].std(ddof=0)
    ).clip(-3, 3)
    centroids = points.groupby(joined.regime).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == joined.regime).mean() >= 0.995
    assert_same_rows(
        baselines.cluster_regimes(spark.createDataFrame(features).repartition(3)),
        regimes_df,
    )


def test_four_distinct_points_produce_four_regimes_despite_skew(spark):
    values = [0.0] * 300 + [1e-3, 2e-3, 50.0]
    points = [(day(n), "A", x) for n, x in enumerate(values)]
    df = table(spark, "date date, symbol string, x double", points)
    cluster_sizes_df = baselines.cluster_regimes(df, ["x"]).groupBy("regime").count()
    assert sorted(size for _, size in collect_tuples(cluster_sizes_df)) == [
        1,
        1,
        1,
        300,
    ]


def test_regime_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(baselines, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(baselines, "_MAX_RESTARTS", 2)
    points = [(day(n), "A", n**0.5) for n in range(99)]
    df = table(spark, "date date, symbol string, x double", points)
    with pytest.raises(NotConvergedError):
        baselines.cluster_regimes(df, ["x"])


def test_regime_clustering_delegates_caching_to_kmeans(spark, monkeypatch):
    original_fit, storage_levels = KMeans.fit, []
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda kmeans, rows: storage_levels.append(rows.storageLevel)
        or original_fit(kmeans, rows),
    )
    points = [(day(n), "A", float(n % 2)) for n in range(20)]
    df = table(spark, "date date, symbol string, x double", points)
    cluster_sizes_df = baselines.cluster_regimes(df, ["x"]).groupBy("regime").count()
    assert [size for _, size in collect_tuples(cluster_sizes_df)] == [10, 10]
    assert storage_levels and not any(
        level.useMemory or level.useDisk for level in storage_levels
    )
