"""Test jobs on small inputs against manually calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsvane.cli import jobs
from newsvane.errors import MissingColumnsError, NotEnoughDataError
from newsvane.schemas import SCHEMAS
from newsvane.settings import ForestSettings, LabelSettings
from tests.support import assert_same_rows, day, collect_tuples

TENSION_SCHEMA = "date date, strait_tension double, border_tension double"


def at(day_offset, hour=22):
    return datetime.combine(day(day_offset), time(hour))


def bars(symbol, prices, start_day=0, loaded_at=None):
    return [
        {
            "date": day(n),
            "symbol": symbol,
            "adj_close": price,
            "loaded_at": loaded_at or at(n),
        }
        for n, price in enumerate(prices, start_day)
    ]


def make_score_rows(symbol, scores):
    return [
        {
            "model": "m",
            "date": day(n),
            "symbol": symbol,
            "score": score,
            "scored_at": at(n),
        }
        for n, score in enumerate(scores)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, assigning IDs in row order; all other tables are empty."""

    def run_job(job_name, tables, **settings):
        for name, schema in (SCHEMAS | {"tension_scores": TENSION_SCHEMA}).items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            rows = [
                {arrow_schema.names[0]: n} | row
                for n, row in enumerate(tables.get(name, []))
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema), tmp_path / f"{name}.parquet"
            )
        return jobs()[job_name](spark, str(tmp_path), **settings)

    return run_job


def test_point_in_time_features_apply_restatements_only_after_load(run):
    price_bars = bars("A", [10.0, 20.0, 30.0]) + bars("A", [40.0], 0, at(2, 1))
    result = run("point_in_time_features", {"price_bars": price_bars}).select(
        "date", "ret_1d", "ma_5d"
    )
    assert_same_rows(
        result, [(day(0), None, 10.0), (day(1), 1.0, 15.0), (day(2), 0.5, 30.0)]
    )


def test_symbol_first_loaded_after_last_trading_day_has_null_prices(run):
    price_bars = bars("A", [1.0, 2.0, 3.0]) + bars("NEW", [5.0], 2, at(3, 1))
    result = run("point_in_time_features", {"price_bars": price_bars}).where(
        "symbol = 'NEW'"
    )
    assert_same_rows(
        result.select("date", "adj_close"), [(day(n), None) for n in range(3)]
    )


def test_exponential_features_do_not_decay_over_a_gap(run):
    result = run(
        "exponential_market_features",
        {"price_bars": bars("A", [21.0, 42.0, 42.0, None])},
    )
    last_values = (4 + 23 * 19 / 21, math.sqrt(9 / 11))
    expected = [(21.0, None), (23.0, 1.0), last_values, last_values]
    assert_same_rows(
        result, [(day(n), "A", *values) for n, values in enumerate(expected)]
    )


def test_spike_returns_use_previous_close_as_baseline(run):
    levels = [0.1] * 5 + [0.3] + [0.1] * 4 + [0.5, 0.5, 0.6]
    tables = {
        "price_bars": bars("A", [100.0] * 10 + [110.0, 100.0, 80.0, 1.0, 150.0]),
        "tension_scores": [
            {"date": day(n), "strait_tension": x} for n, x in enumerate(levels)
        ],
    }
    expected = [
        ("A", 1, 2, -0.05, -0.2),
        ("A", 5, 1, 0.5, 0.5),
        ("A", 10, 0, None, None),
    ]
    assert_same_rows(run("tension_spike_returns", tables), expected)


def test_split_purges_rows_whose_label_window_overlaps_test_period(run):
    splits = ["train"] * 3 + ["purged"] * 5 + ["test"] * 2
    result = run("purged_date_split", {"price_bars": bars("A", [1.0] * 15)})
    assert_same_rows(
        result, [(day(n), "A", day(n + 5), split) for n, split in enumerate(splits)]
    )


def test_provider_overlap_matches_articles_by_title_and_url(run):
    articles = [
        ("NewsAPI", "a", 0),
        ("NewsAPI", "a", 5),
        ("NewsAPI", "b", 1),
        ("NewsAPI", "c", 1),
    ]
    articles += [
        ("GNews", "a", 2),
        ("GNews", "b", 1),
        ("GNews", "d", 0),
        ("GNews", "e", 0),
    ]
    archive = [
        {"source": source, "title": title, "date": day(n)}
        for source, title, n in articles
    ]
    expected = [("NewsAPI", "GNews", 3, 2, 1, 0.4), ("GNews", "NewsAPI", 4, 2, 0, 0.4)]
    assert_same_rows(run("provider_overlap", {"headline_archive": archive}), expected)


def test_null_score_does_not_split_signal_run(run):
    result = run(
        "signal_runs", {"score_log": make_score_rows("A", [0.9, None, 0.7, 0.5, 0.6])}
    )
    expected = [
        (day(0), day(2), "BUY", None, 2, 0.6),
        (day(3), day(3), "HOLD", "BUY", 1, 0.0),
        (day(4), day(4), "BUY", "HOLD", 1, 0.2),
    ]
    assert_same_rows(result.drop("model", "symbol"), expected)


def test_baseline_accuracy_on_two_test_rows(run):
    prices = [9.0, 8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 2.0, 3.0]
    result = run("baseline_accuracy", {"price_bars": bars("A", prices)})
    correct_counts = {
        "always_buy": 2,
        "train_majority": 0,
        "momentum": 1,
        "news_mood": 0,
    }
    assert_same_rows(
        result, [(rule, None, 2, n, n / 2) for rule, n in correct_counts.items()]
    )
    unlabeled = run("baseline_accuracy", {"price_bars": bars("A", [1.0])})
    assert collect_tuples(unlabeled) == [] and unlabeled.dtypes == result.dtypes


def test_feature_drift_is_scaled_by_training_stddev(run):
    result = run(
        "feature_drift", {"price_bars": bars("A", [1.0, 1.0, 1.0, 2.0, 6.0, 6.0], 28)}
    )
    expected = [
        (date(2024, 1, 1), 3, 0.0, 0.0, -0.5),
        (date(2024, 2, 1), 2, 1.5, 0.5**0.5, 2.5),
    ]
    assert_same_rows(result.where("feature = 'ret_1d'").drop("feature"), expected)


def test_correlations_pair_returns_with_lagged_covariates(run):
    tables = {
        "price_bars": bars("A", [1.0, 2.0, 6.0, 24.0]),
        "tension_scores": [
            {"date": day(n), "strait_tension": x}
            for n, x in enumerate([0.3, 0.2, 0.1, 0.3])
        ],
    }
    result = run("covariate_return_correlation", tables).where(
        "covariate = 'strait_tension'"
    )
    assert_same_rows(
        result.drop("symbol", "covariate"), [(0, 3, 0.5), (1, 3, -1.0), (5, 0, None)]
    )


def test_coverage_counts_only_rows_with_a_price(run):
    result = run(
        "feature_coverage_report", {"price_bars": bars("A", [1.0, 2.0, None, 3.0, 4.0])}
    )
    missing_shares = dict(
        collect_tuples(result.where("n_rows = 4").select("feature", "missing_share"))
    )
    feature_names = ("ret_1d", "ret_5d", "ma_5d", "vol_10d", "strait_tension")
    assert [missing_shares[name] for name in feature_names] == [
        0.5,
        1.0,
        0.0,
        0.75,
        1.0,
    ]


def test_reversing_a_position_costs_twice_as_much_as_opening_it(run):
    tables = {
        "price_bars": bars("A", [100.0, 110.0, 99.0, 50.0]),
        "score_log": make_score_rows("A", [0.9, 0.1, 0.5]),
    }
    result = run("signal_returns_after_costs", tables, cost_bp=100).drop("model")
    growth = 1.09 * 1.08
    expected = [
        (0.1, 1.0, 0.09, 1.09),
        (0.1, 2.0, 0.08, growth),
        (0.0, 1.0, -0.01, growth * 0.99),
    ]
    assert_same_rows(result, [(day(n), *values) for n, values in enumerate(expected)])


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        ("approx_feature_quantiles", 56),
        ("missing_feature_impact", 8),
        ("market_regimes", 0),
        ("covariate_return_correlation", 9),
        ("logistic_baseline", 9),
        ("feature_drift", 8),
        ("explain_latest_signals", 9),
    ],
)
def test_reports_include_tension_features_when_tension_scores_are_empty(
    run, job, n_rows
):
    single_leaf_forest = [{"nodes": [{"up_share": 1}]}]
    tables = {
        "price_bars": bars("A", [1.0, 2.0] * 6),
        "forest_trees": single_leaf_forest,
    }
    assert run(job, tables).count() == n_rows


def test_wide_csv_files_are_parsed_with_per_file_headers(run, tmp_path):
    folder = tmp_path / "wide"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "Close_007.KS,Date,Adj Close_B_x,Open_b_x\n1.5,2024-01-01,NaN,7"
    )
    (folder / "b.csv").write_text(
        "﻿date,\"('Adj Close', 'B_x')\"\r\n2024-01-02,2e3\r\nSum,9"
    )
    aliases = [{"ticker": "007.KS", "symbol": "A"}, {"ticker": "B_x", "symbol": "B"}]
    tables = {"ticker_aliases": aliases}
    columns = ("date", "symbol", "adj_close", "close", "open")
    expected = [
        (day(0), "A", None, 1.5, None),
        (day(0), "B", None, None, None),
        (day(1), "B", 2e3, None, None),
    ]
    assert_same_rows(
        run("load_wide_price_tables", tables, folder=folder).select(*columns), expected
    )
    panel = run("ingest_price_downloads", tables, folder=folder).select(*columns)
    assert_same_rows(panel, [*expected, (day(1), "A", None, None, None)])
    with pytest.raises(NotEnoughDataError):
        run("load_wide_price_tables", {}, folder=folder)


def test_label_table_without_ids_is_deduplicated_by_file_order(run, tmp_path):
    path = tmp_path / "own.csv"
    tables = {"price_bars": bars("A", [1.0, 2.0, 1.0, 2.0, 1.0])}
    lines = [
        "01, a ,SELL,0.5",
        "01,A,BUY,0.7",
        "02,A,hold,1",
        "02,A,up,1",
        "03,A,up,",
        "09,A,up,1",
    ]
    path.write_text(
        "date,symbol,signal,ret_own\n" + "".join(f"2024-01-{x}\n" for x in lines)
    )

    def run_label_table_join(**settings):
        joined_df = run("join_label_table", tables, label_table=str(path), **settings)
        return joined_df.select("date", "ret_own", "label")

    assert_same_rows(run_label_table_join(), [(day(0), 0.5, 0), (day(2), 0.0, 1)])
    threshold_labels_df = run_label_table_join(labels=LabelSettings(use_threshold=True))
    assert_same_rows(
        threshold_labels_df, [(day(0), 0.5, 1), (day(1), 1.0, 0), (day(2), 0.0, 1)]
    )
    settings = {
        "label_table": str(path),
        "out_dir": tmp_path,
        "forest": ForestSettings(n_trees=2),
    }
    assert collect_tuples(run("train_on_supplied_labels", tables, **settings)) == [
        (day(2), "A", 1, 0.0, 0)
    ]
    assert "ret_own" in (tmp_path / "signal_model/trees/_model.json").read_text()
    path.write_text("day,symbol,label\n")
    with pytest.raises(MissingColumnsError):
        run_label_table_join()
