"""Jobs with a reference SQL query match its result on both typical and edge-case data."""

from __future__ import annotations

import pytest

from newsvane.cli import jobs
from newsvane.plans import sql
from tests.support import assert_same_rows, sql_result

STATEMENTS = {
    **{name: name for name in sql.names() if name in jobs()},
    "refresh_market_features": "market_features",
    "stream_daily_sentiment": "daily_sentiment",
    "stream_ingest_feeds": "ingest_news_feeds",
    "stream_latest_signals": "latest_signals",
    "stream_market_features": "latest_market_features",
    "stream_model_accuracy": "daily_model_accuracy",
    "stream_price_upserts": "current_bars",
}
MAIN_JOBS = (
    "ingest_news_feeds",
    "ingest_price_downloads",
    "load_price_files",
    "score_headlines",
    "merge_market_features",
    "build_labeled_features",
    "training_set",
    "latest_signals",
    "metrics_per_symbol",
)


def check(spark, data_dir, job):
    result = jobs()[job](spark, data_dir).toArrow()
    expected = sql_result(data_dir, STATEMENTS[job])
    assert expected.num_rows > 0
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    check(spark, awkward_dir, job)


@pytest.mark.parametrize("job", MAIN_JOBS)
def test_matches_sql_on_typical_data(spark, small_dir, job):
    check(spark, small_dir, job)
