"""Tests for market features, labels and the feature table against hand-computed values."""

from __future__ import annotations

import logging
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from newsvane.errors import MissingColumnsError, MissingInputError
from newsvane.operators import features, labels
from newsvane.operators.bar_history import bar_versions
from newsvane.operators.market import MARKET_FEATURES
from newsvane.plans.features import build_labeled_features, merge_market_features
from newsvane.plans.shared import Inputs
from newsvane.settings import LabelSettings
from newsvane.storage.tables import write_table
from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    sql_result,
    table,
    collect_tuples,
)

PANEL_SCHEMA = "date date, symbol string, adj_close double"


def make_price_series(spark, prices):
    return table(
        spark, PANEL_SCHEMA, [(day(n), "A", price) for n, price in enumerate(prices)]
    )


def column(df, name):
    return [value for (value,) in collect_tuples(df.orderBy("date").select(name))]


def test_features_and_labels_handle_missing_and_unchanged_prices(spark):
    expected = [
        (100.0, None, None, 100, 100, None, "BUY"),
        (102.0, 0.02, None, 101, 101, None, None),
        (None, None, None, 101, 101, None, None),
        (101.0, None, None, 101, 101, None, "SELL"),
        (101.0, 0, None, 101, 101, 0.014142, "BUY"),
        (104.0, 0.029703, 0.04, 102, 101.6, 0.015146, "SELL"),
        (103.9, -0.000962, 0.018627, 102.475, 101.983333, 0.015158, "BUY"),
        (110.0, 0.058710, None, 103.98, 103.128571, 0.024601, None),
    ]
    labeled_df = features.label_features(
        make_price_series(spark, [row[0] for row in expected])
    )
    actual = collect_tuples(
        labeled_df.orderBy("date").select("adj_close", *MARKET_FEATURES, "target_label")
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_label_merged_table_preserves_existing_label_and_extra_columns(spark):
    schema = "date string, symbol string, adj_close double, `a.b_tension` double, target_label int"
    rows = [
        ("2024-01-01", " a", 1.0, 0.2, 1),
        ("2024-01-01", "A ", 1.0, 0.4, 1),
        ("2024-01-02", "a", 2.0, None, 0),
        ("never", "A", 9.0, None, 0),
    ]
    labeled_df = features.label_merged_table(table(spark, schema, rows))
    assert dict(labeled_df.dtypes)["target_label"] == "int"
    assert_same_rows(
        labeled_df.select("date", "symbol", "`a.b_tension`", "target_label", "ret_1d"),
        [(day(0), "A", 0.3, 1, None), (day(1), "A", None, 0, 1.0)],
    )


@pytest.mark.parametrize("missing", ["date", "symbol", "adj_close"])
@pytest.mark.parametrize(
    "operator", [features.label_merged_table, labels.add_threshold_labels]
)
def test_missing_column_error_includes_column_name(spark, operator, missing):
    with pytest.raises(MissingColumnsError, match=missing):
        operator(make_price_series(spark, [1.0]).drop(missing))


def test_binary_label_uses_preferred_column_or_thresholds(spark, caplog):
    panel = make_price_series(spark, [100.0, 100.1, 125.0, 50.0])
    assert column(labels.add_binary_label(panel), "label") == [None, 1, 0, None]
    labeled_df = panel.selectExpr(
        "*", "'up' AS y", "if(adj_close > 100, 0D, NULL) AS signal"
    )
    with caplog.at_level(logging.INFO, "newsvane"):
        assert column(labels.add_binary_label(labeled_df), "label") == [
            None,
            0,
            0,
            None,
        ]
    assert "column signal" in caplog.text
    threshold_settings = LabelSettings(use_threshold=True, horizon=2, threshold=0.25)
    assert column(labels.add_binary_label(labeled_df, threshold_settings), "label") == [
        None,
        0,
        None,
        None,
    ]


@pytest.mark.parametrize("wrong", [{"horizon": 0}, {"threshold": -0.1}])
def test_rejects_invalid_label_settings(wrong):
    with pytest.raises(ValueError):
        LabelSettings(**wrong)


def test_feature_columns_are_selected_by_name(spark):
    names = ["volume", "ma_5d", "x_tension", "vader_compound", "ret_1d"]
    df = table(spark, ", ".join(f"{name} double" for name in names), [])
    assert features.feature_columns(df) == [
        "vader_compound",
        "x_tension",
        "ma_5d",
        "ret_1d",
    ]


def test_latest_vectors_use_global_max_date_and_fill_nulls_with_zero(spark):
    rows = [
        (day(2), "a", 0.4),
        (day(2), "A", None),
        (day(1), "A", 9.0),
        (day(1), "B", 9.0),
    ]
    features_df = table(spark, "date date, symbol string, vader_compound double", rows)
    assert collect_tuples(features.latest_vectors(features_df)) == [(day(2), "A", 0.2)]


def test_align_features_fills_missing_columns_with_zero(spark, caplog):
    aligned_df = features.align_features(
        make_price_series(spark, [2.0]), ["ret_1d", "adj_close"], ["symbol"]
    )
    assert collect_tuples(aligned_df) == [("A", 0.0, 2.0)]
    assert "ret_1d" in caplog.text


def test_tension_is_optional_and_prices_are_required(spark, awkward_dir, tmp_path):
    folder = copy_tables(awkward_dir, tmp_path / "data", without=["tension_scores"])
    tension = table(
        spark, "date date, sea_tension double, remark string", [(day(1), 0.5, "fog")]
    )
    write_table(tension.limit(0), f"{folder}/tension_scores.parquet")
    assert merge_market_features(spark, folder).columns[-1] == "finbert_sentiment"
    write_table(tension, f"{folder}/tension_scores.parquet")
    assert merge_market_features(spark, folder).columns[-2:] == [
        "sea_tension",
        "remark",
    ]
    with pytest.raises(MissingInputError, match="price_bars"):
        merge_market_features(spark, tmp_path)


def test_output_is_clustered_by_symbol_and_sorted_by_date(spark, awkward_dir, tmp_path):
    build_labeled_features(spark, awkward_dir, tmp_path)
    parts = [
        pq.read_table(file, columns=["symbol", "date"])
        for file in tmp_path.rglob("*.parquet")
    ]
    assert all(collect_tuples(part) == sorted(collect_tuples(part)) for part in parts)
    symbol_runs = [
        symbol for part in parts for symbol, _ in groupby(part["symbol"].to_pylist())
    ]
    assert len(symbol_runs) == len(set(symbol_runs)) > 1


def test_bar_versions_are_unchanged_when_skewed_keys_are_split(
    spark, awkward_dir, many_partitions
):
    bars = Inputs(spark, awkward_dir).bars
    expected = sql_result(awkward_dir, "price_version_history")
    assert_same_rows(bar_versions(bars, max_bars_per_task=1), expected)
    slowly_changing_exprs = (
        f"double(month(loaded_at) = 7) AS {name}" for name in bars.columns[2:-2]
    )
    single_key_df = bars.selectExpr(
        "DATE '2024-01-01' AS date",
        "'A' AS symbol",
        *slowly_changing_exprs,
        *bars.columns[-2:],
    )
    assert_same_rows(
        bar_versions(single_key_df, max_bars_per_task=1), bar_versions(single_key_df)
    )
