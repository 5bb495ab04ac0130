"""Tests for row numbering, chronological train/test splits and cross-validation folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from newsvane.errors import MissingColumnsError, NotEnoughDataError
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.ordering import with_position
from newsvane.operators.splits import build_training_set, expanding_folds
from tests.support import day, table, collect_tuples


def make_labeled_df(spark, labels):
    rows = [(day(n // 2), "AB"[n % 2], None, label) for n, label in enumerate(labels)]
    return table(
        spark, "date date, symbol string, vader_compound double, label int", rows[::-1]
    )


def test_positions_are_contiguous_across_range_partitions_with_skewed_key(
    spark, many_partitions
):
    skewed_df = (
        spark.range(3000).selectExpr("id", "greatest(id, 1500) AS hot").repartition(5)
    )
    numbered_df = with_position(skewed_df, ["hot", "id"])
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.agg(count("*"), count_if(expr("id = position"))).first() == (
        3000,
        3000,
    )


def test_training_set_splits_by_row_count_and_balances_class_weights(spark):
    training = build_training_set(make_labeled_df(spark, [1, 1, None, 1, 0, 0, 1]))
    assert (training.n_kept, training.n_dropped) == (6, 1)
    df = training.rows.orderBy("position").select(
        "vader_compound", "position", "split", "weight"
    )
    assert collect_tuples(df) == [
        *((0.0, position, "train", 2 / 3) for position in range(3)),
        (0.0, 3, "train", 2.0),
        (0.0, 4, "test", None),
        (0.0, 5, "test", None),
    ]


def test_expanding_folds_have_no_lookahead(spark):
    training = build_training_set(make_labeled_df(spark, [1] * 13))
    bounds_df = (
        expanding_folds(training)
        .groupBy("fold", "role")
        .agg(F.min("position"), F.max("position"))
    )
    assert sorted(collect_tuples(bounds_df)) == [
        (0, "train", 0, 3),
        (0, "validate", 4, 5),
        (1, "train", 0, 5),
        (1, "validate", 6, 7),
        (2, "train", 0, 7),
        (2, "validate", 8, 9),
    ]


def test_insufficient_training_data_or_missing_columns_raise(spark):
    with pytest.raises(NotEnoughDataError):
        build_training_set(make_labeled_df(spark, [None, None]))
    with pytest.raises(NotEnoughDataError):
        expanding_folds(build_training_set(make_labeled_df(spark, [1, 0, 1, 0])))
    with pytest.raises(MissingColumnsError, match="vader_compound"):
        build_training_set(make_labeled_df(spark, [1]).drop("vader_compound"))


def test_calendar_windows_count_trading_days():
    calendar = TradingCalendar(map(day, [0, 1, 4, 5, 9]))
    assert list(calendar.around([day(4)], before=1)) == [day(1), day(4)]
    assert list(calendar.around([day(0), day(9)], before=0, after=1)) == [
        day(0),
        day(1),
        day(9),
    ]
    assert list(calendar.around([day(2)])) == []
    assert list(calendar.last(20)) == list(calendar)
