"""Tests for ingestion job settings and side effects, including reports and quarantine."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest

from newsvane.errors import MissingInputError, NotEnoughDataError
from newsvane.operators.headlines import filter_topics
from newsvane.plans import news, prices
from newsvane.plans.shared import Inputs
from newsvane.settings import TopicRequest
from newsvane.sources import price_files
from newsvane.sources.downloads import (
    date_range,
    downloads_to_panel,
    map_tickers,
    unpivot_ticker_columns,
)
from newsvane.sources.feeds import parse_payloads, titled_articles
from newsvane.storage import filesystem
from newsvane.storage.tables import read_table, write_table
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    session_settings,
    table,
    collect_tuples,
)


def test_feeds_without_headlines_are_logged_and_leave_output_unchanged(
    spark, awkward_dir, tmp_path, caplog
):
    news.ingest_news_feeds(spark, awkward_dir, tmp_path / "out")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    corrupt_df = (
        Inputs(spark, awkward_dir).read("feed_payloads").where("body = '<html>'")
    )
    write_table(corrupt_df, f"{tmp_path}/feed_payloads.parquet")
    with caplog.at_level(logging.INFO, "newsvane"):
        assert news.ingest_news_feeds(spark, tmp_path, tmp_path / "out").isEmpty()
    assert (
        "GNews: 0 titled articles from 1 responses; 0 had no article list, 1 were"
        in caplog.text
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_corrupt_responses_are_quarantined_once(spark, awkward_dir, tmp_path):
    report = news.feed_status_report(spark, awkward_dir, tmp_path).toPandas()
    quarantined = read_table(spark, f"{tmp_path}/corrupt_payloads").toPandas()
    assert (
        len(quarantined)
        == quarantined.payload_id.nunique()
        == report.n_corrupt.sum()
        > 0
    )


def test_articles_can_use_publication_date_with_fetch_date_fallback(spark):
    bodies = [
        (
            "GNews",
            '{"articles": [{"title": "a", "publishedAt": "2024-01-02T23:00:00Z"}]}',
        ),
        (
            "Mediastack",
            '{"data": [{"title": "b", "published_at": "2024-01-03T01:00:00+00:00"}]}',
        ),
        ("NewsAPI", '{"articles": [{"title": "c", "publishedAt": {"when": "soon"}}]}'),
    ]
    payloads = table(spark, "source string, body string", bodies)
    parsed_df = parse_payloads(
        payloads.selectExpr("*", "TIMESTAMP_NTZ '2024-01-10' AS fetched_at")
    )
    articles = titled_articles(parsed_df, by_publication=True).select("title", "date")
    assert_same_rows(articles, [("a", day(1)), ("b", day(2)), ("c", day(9))])


def test_topic_filters_are_configurable(spark):
    rows = [
        ("GNews", "Chip ban", "de"),
        ("GNews", "Chip ban", "en"),
        ("NewsAPI", "Chip", "de"),
    ]
    headlines = table(spark, "source string, title string, lang string", rows)
    filtered_df = filter_topics(
        headlines, {"GNews": TopicRequest(("chip ban",), language="DE")}
    )
    assert collect_tuples(filtered_df) == [("GNews", "Chip ban", "de", "chip ban")]


def test_default_date_range_is_three_years_inclusive():
    assert date_range(date(2024, 12, 31)) == (date(2022, 1, 1), date(2024, 12, 31))


def test_price_date_range_is_configurable_and_raises_when_empty(spark, awkward_dir):
    panel = prices.ingest_price_downloads(spark, awkward_dir, start=day(1), end=day(3))
    assert {row[0] for row in collect_tuples(panel)} == {day(1), day(2), day(3)}
    with pytest.raises(NotEnoughDataError):
        prices.ingest_price_downloads(spark, awkward_dir, end=date(1999, 1, 1))


def test_unpivots_wide_columns_and_maps_tickers_to_symbols(spark):
    schema = "Date string, `Adj Close_007.KS` double, `Volume_007.KS` int, `Adj Close_AB` double"
    wide_df = table(
        spark,
        schema,
        [("2024-01-01", 1.5, 10, 2.5), ("2024-01-02 00:00", None, None, 3.0)],
    )
    aliases = table(
        spark, "ticker string, symbol string", [("007.KS", "BOND"), ("AB", "AB")]
    )
    long_df = map_tickers(unpivot_ticker_columns(wide_df, ["007.KS", "AB"]), aliases)
    assert_same_rows(
        long_df.select("date", "symbol", "adj_close", "close", "volume"),
        [
            (day(0), "BOND", 1.5, None, 10.0),
            (day(1), "BOND", None, None, None),
            (day(0), "AB", 2.5, None, None),
            (day(1), "AB", 3.0, None, None),
        ],
    )


def test_columns_without_ticker_suffix_apply_to_all_tickers(spark):
    wide_df = table(spark, "date date, Close double", [(day(0), 4.0)])
    long_df = unpivot_ticker_columns(wide_df, ["A", "B"]).select("ticker", "close")
    assert_same_rows(long_df, [("A", 4.0), ("B", 4.0)])


def test_rejected_files_and_lines_are_quarantined_with_a_reason(
    spark, awkward_dir, tmp_path
):
    prices.load_price_files(spark, awkward_dir, tmp_path)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/rejected_price_lines").drop("line"),
        [
            (0, 1, "required column missing"),
            (2, 1, "required column missing"),
            (3, 5, "empty symbol"),
            (3, 6, "invalid date"),
            (4, 2, "invalid date"),
            (4, 5, "wrong number of fields"),
            (4, 6, "wrong number of fields"),
            (4, 7, "invalid date"),
            (5, 3, "invalid date"),
        ],
    )


def test_loads_price_files_from_directory(spark, tmp_path):
    Path(tmp_path, "acme.csv").write_text(
        "Symbol,Date,Adj Close\nacme,2024-01-01,1.5\n"
    )
    prices_df = prices.load_price_files(spark, "unused", folder=str(tmp_path))
    assert collect_tuples(
        prices_df.select("line_no", "date", "symbol", "adj_close")
    ) == [(2, day(0), "ACME", 1.5)]
    with pytest.raises(MissingInputError):
        prices.load_price_files(spark, "unused", folder=f"{tmp_path}/absent")


def test_downloads_to_panel_accepts_wide_format(spark):
    wide_df = table(
        spark, "Date date, `Adj Close_7.KS` double, Open_X double", [(day(0), 1.0, 2.0)]
    )
    aliases = table(
        spark, "ticker string, symbol string", [("7.KS", "A"), ("X", "B"), ("Y", "C")]
    )
    panel = downloads_to_panel(wide_df, aliases).select(
        "date", "symbol", "adj_close", "open"
    )
    assert_same_rows(panel, [(day(0), "A", 1.0, None), (day(0), "B", None, 2.0)])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["symbol,adj_close,date", *(f"A,{n},{day(n)}" for n in range(2, 500))]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        prices_df = prices.load_price_files(spark, "unused", folder=str(tmp_path))
    assert_same_rows(
        prices_df.select("line_no", "adj_close"), [(n, float(n)) for n in range(2, 500)]
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_land_files_writes_one_file_per_row(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda spark, path: None)
    folder = tmp_path / "new files"
    contents = [(1, "Adj Close\r\né"), (-2, ""), (3, "x\n")]
    files = table(spark, "file_id bigint, content string", contents)
    price_files.land_files(files, f"file:{folder}")
    assert (
        sum(path.is_file() for path in folder.rglob("*" if mounted else "*.txt")) == 3
    )
    assert_same_rows(
        price_files.read_lines(spark, str(folder)).select("file_id", "line_no", "line"),
        [(1, 1, "Adj Close"), (1, 2, "é"), (-2, 1, ""), (3, 1, "x"), (3, 2, "")],
    )


def test_small_price_files_are_batched_into_few_tasks(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n in range(100 * n_cores):
        (tmp_path / f"{n}.csv").write_text(f"Symbol, Adj Close,date\nA,{n},2024-01-01")
    lines = price_files.read_lines(spark, str(tmp_path))
    assert len(lines.inputFiles()) <= n_cores + 1
    accepted_df, _ = price_files.split_accepted_rejected(
        price_files.validate_lines(lines)
    )
    assert_same_rows(
        accepted_df.select("adj_close"), [(float(n),) for n in range(100 * n_cores)]
    )
