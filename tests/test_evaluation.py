"""Tests for evaluation metrics against known values and brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from newsvane.operators.backtest import equity_curve
from newsvane.operators.evaluation import (
    classification_report,
    ranking_metrics,
    symbol_metrics,
)
from newsvane.plans.evaluation import accuracy_confidence_interval
from tests.support import (
    assert_same_rows,
    day,
    roc_area,
    sql_result,
    table,
    collect_tuples,
)


def predictions(spark, **confusion_counts):
    """Build a predictions DataFrame from each symbol's (TN, FP, FN, TP) counts."""
    cells = [(0, 0), (0, 1), (1, 0), (1, 1)]
    rows = [
        (symbol, *cell)
        for symbol, counts in confusion_counts.items()
        for cell, count in zip(cells, counts, strict=True)
        for _ in range(count)
    ]
    return table(spark, "symbol string, label int, prediction int", rows)


def test_metrics_per_symbol_from_known_confusion_counts(spark):
    predictions_df = predictions(
        spark,
        EVEN=(40, 33, 36, 37),
        SKEWED=(38, 19, 51, 29),
        TOO_FEW=(1, 1, 1, 1),
        ONE_CLASS=(0, 0, 0, 5),
        ALL_WRONG=(0, 5, 0, 0),
    )
    assert_same_rows(
        symbol_metrics(predictions_df),
        [
            (
                "EVEN",
                73,
                40 / 76,
                40 / 73,
                80 / 149,
                73,
                37 / 70,
                37 / 73,
                74 / 143,
                77 / 146,
            ),
            (
                "SKEWED",
                57,
                38 / 89,
                38 / 57,
                76 / 146,
                80,
                29 / 48,
                0.3625,
                0.453125,
                67 / 137,
            ),
            ("ONE_CLASS", 0, None, None, None, 5, 1.0, 1.0, 1.0, 1.0),
            ("ALL_WRONG", 5, 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_absent_class_is_excluded_from_report_and_averages(spark):
    report = classification_report(predictions(spark, A=(0, 0, 0, 2)))
    assert collect_tuples(report) == [
        (scope, 1.0, 1.0, 1.0, 2, 1.0) for scope in ("1", "macro", "weighted")
    ]
    assert classification_report(predictions(spark)).isEmpty()


def test_roc_auc_is_exact_when_group_spans_many_range_partitions(
    spark, many_partitions
):
    rng = np.random.default_rng(3)
    scores = pd.DataFrame(
        {"model": rng.choice(["a", "a", "b"], 900), "p_up": rng.random(900).round(2)}
    )
    scores["label"] = (rng.random(900) < scores.p_up).astype(int)
    expected = [
        (model, roc_area(group.label, group.p_up))
        for model, group in scores.groupby("model")
    ]
    metrics_df = ranking_metrics(spark.createDataFrame(scores), ["model"])
    assert_same_rows(metrics_df.select("model", "roc_area"), expected)


def test_equity_curve_can_go_negative(spark):
    rows = [
        ("m", day(0), "BUY", 1.0),
        ("m", day(1), "HOLD", 5.0),
        ("m", day(2), "SELL", 1.5),
    ]
    curve = equity_curve(
        table(spark, "model string, date date, signal string, fwd_return double", rows)
    )
    assert collect_tuples(curve.orderBy("date").select("growth", "drawdown")) == [
        (2, 0),
        (2, 0),
        (-1, 1.5),
    ]


def test_accuracy_confidence_interval_matches_larger_bootstrap(spark, medium_dir):
    intervals = accuracy_confidence_interval(spark, medium_dir).collect()
    daily = sql_result(medium_dir, "daily_model_accuracy").to_pandas()
    assert {row.model for row in intervals} == set(daily.model)
    for row in intervals:
        correct, total = (
            daily[daily.model == row.model][["n_right", "n_rows"]].to_numpy().T
        )
        assert row[1:4] == (len(total), total.sum(), correct.sum() / total.sum())
        resamples = np.random.default_rng(0).integers(
            len(total), size=(50_000, len(total))
        )
        low, high = np.percentile(
            correct[resamples].sum(1) / total[resamples].sum(1), [2.5, 97.5]
        )
        assert row[4:] == pytest.approx((low, high), abs=(high - low) / 15)
