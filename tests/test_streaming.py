"""Streaming jobs match batch results despite out-of-order rows, duplicates and crashes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from newsvane.errors import MissingInputError
from newsvane.operators.lexicon import LexiconScorer
from newsvane.operators.tone import LinearToneModel
from newsvane.plans import streams
from newsvane.plans.shared import Inputs
from newsvane.storage.versioned import VersionedTable
from newsvane.streaming import markets, news
from newsvane.streaming.replay import split_by_arrival_time
from newsvane.streaming.runtime import STATE_SETTINGS, read_landing_stream
from tests.support import (
    assert_same_rows,
    copy_tables,
    with_read_counter,
    day,
    sql_result,
    table,
)


class OutOfOrderReplayer:
    """Replays tables into landing directories as two pseudo-random, overlapping batches."""

    def __init__(self, spark, data_dir, folder):
        self.inputs = Inputs(spark, data_dir)
        self.out = f"{folder}/out"
        self._folder = folder
        self._tables = []

    def stream(self, table_name):
        (self._folder / table_name).mkdir()
        self._tables.append(table_name)
        return read_landing_stream(
            self.inputs.spark, f"{self._folder}/{table_name}", table_name
        )

    def land(self, batch_index):
        for table_name in self._tables:
            df = self.inputs.read(table_name)
            batch_df = df.where(
                f"pmod(xxhash64({df.columns[0]}), 5) IN (0, {batch_index + 1}, {batch_index + 3})"
            )
            batch_df.write.parquet(f"{self._folder}/{table_name}/{batch_index}")

    def check(self, job, statement):
        for batch_index in range(2):
            self.land(batch_index)
            job.catch_up(self.inputs.spark)
        assert_same_rows(job.result(), sql_result(self.inputs.folder, statement))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return OutOfOrderReplayer(spark, awkward_dir, tmp_path)


def test_feed_ingestion_matches_batch(feed):
    job = news.ingest_feeds(feed.stream("feed_payloads"), feed.out, n_buckets=16)
    feed.check(job, "ingest_news_feeds")


def test_headline_scoring_matches_batch(spark, feed):
    scorers = feed.inputs.lexicon_scorer(), feed.inputs.tone_model()
    job = news.score_headlines(feed.stream("headline_archive"), feed.out, *scorers)
    feed.check(job, "stream_score_headlines")
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_company_bursts_match_batch(feed):
    scorer = feed.inputs.lexicon_scorer()
    aliases_df = feed.inputs.read("ticker_aliases")
    job = news.track_company_bursts(
        feed.stream("headline_archive"), feed.out, scorer, aliases_df
    )
    feed.check(job, "stream_company_news_bursts")


def deliver_headlines(spark, job, folder, *rows):
    """Write (headline_id, title, hour) rows to a new landing directory and process them."""
    timestamped = [
        (n, title, hour and datetime(2024, 1, 1, hour)) for n, title, hour in rows
    ]
    schema = "headline_id long, title string, published_at timestamp_ntz"
    table(spark, schema, timestamped).write.parquet(str(folder))
    job.catch_up(spark)


def test_bursts_count_aliases_once_then_read_them_once_per_batch(spark, feed, tmp_path):
    n_read = spark.sparkContext.accumulator(0)
    aliases_df = with_read_counter(table(spark, "symbol string", [("ACME",)]), n_read)
    stream = feed.stream("headline_archive")
    scorer = feed.inputs.lexicon_scorer()
    job = news.track_company_bursts(stream, feed.out, scorer, aliases_df)
    for n in (1, 2, 3):
        deliver_headlines(
            spark, job, tmp_path / f"headline_archive/{n}", (n, "Acme", n)
        )
    assert_same_rows(job.result().select("symbol", "n_headlines"), [("ACME", 3)])
    assert n_read.value == 1 + 3


@pytest.mark.parametrize("symbols", [["ACME", "ACME", None], [None], []], ids=str)
def test_bursts_handle_nulls_duplicates_empty_batches_and_crash(
    spark, feed, tmp_path, symbols
):
    table(spark, "symbol string", [(s,) for s in symbols]).write.parquet(
        f"{tmp_path}/aliases"
    )
    aliases_df = spark.read.parquet(f"{tmp_path}/aliases")
    landing_dir = tmp_path / "headline_archive"
    stream = feed.stream("headline_archive")
    scorer = feed.inputs.lexicon_scorer()
    job = news.track_company_bursts(stream, feed.out, scorer, aliases_df)
    rows = [
        (1, "Acme", 1),
        (2, None, 2),
        (3, "Acme", None),
        (4, "", 4),
        (None, "Acme acme", 5),
    ]
    original_replace = VersionedTable.replace

    def replace_then_crash(*args):
        original_replace(*args)
        raise OSError("lost power")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        with pytest.raises(StreamingQueryException, match="power"):
            deliver_headlines(spark, job, landing_dir / "first", *rows, *rows)
    deliver_headlines(spark, job, landing_dir / "empty")
    deliver_headlines(
        spark, job, landing_dir / "last", *rows, (2, "Acme", 2), (4, "Acme", 4)
    )
    burst = ("ACME", datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 5), 3, 0.0)
    assert_same_rows(job.result(), [burst] if "ACME" in symbols else [])


def test_no_headlines_are_dropped_when_files_arrive_months_late(spark, feed, tmp_path):
    scorer = feed.inputs.lexicon_scorer()
    archive_df = feed.inputs.headlines
    job = news.track_sliding_mood(feed.stream("headline_archive"), feed.out, scorer)
    for i, batch_df in enumerate(
        reversed(split_by_arrival_time(archive_df, "landed_at", 3))
    ):
        batch_df.write.parquet(f"{tmp_path}/headline_archive/{i}")
        job.catch_up(spark)
    assert_same_rows(
        job.result(), sql_result(feed.inputs.folder, "stream_sliding_sentiment")
    )


def test_streams_with_large_vocabularies_match_batch(spark, feed):
    def pad_vocabulary(table_name):
        vocab_df = feed.inputs.read(table_name)
        padding_df = spark.range(60_000).selectExpr("'unused' || id AS token")
        return vocab_df.unionByName(padding_df, allowMissingColumns=True)

    scorer = LexiconScorer(pad_vocabulary("sentiment_lexicon"))
    tone_model = LinearToneModel(pad_vocabulary("tone_weights"))
    stream = feed.stream("headline_archive")
    aliases_df = feed.inputs.read("ticker_aliases")
    feed.land(0)
    feed.land(1)
    for build_job, args, statement in (
        (news.score_headlines, (scorer, tone_model), "stream_score_headlines"),
        (news.track_daily_mood, (scorer, tone_model), "daily_sentiment"),
        (news.track_sliding_mood, (scorer,), "stream_sliding_sentiment"),
        (news.track_company_bursts, (scorer, aliases_df), "stream_company_news_bursts"),
    ):
        job = build_job(stream, f"{feed.out}/{statement}", *args)
        job.catch_up(spark)
        assert_same_rows(job.result(), sql_result(feed.inputs.folder, statement))


def test_backlog_is_split_into_micro_batches_and_late_bar_rewrites_one_partition(
    spark, tmp_path
):
    schema = "bar_id long, date date, symbol string, adj_close double, loaded_at timestamp_ntz"
    for name, bars in (("history", [(n, n) for n in range(5)]), ("late", [(9, 2)])):
        rows = [(bar_id, day(n), "A", 1.0, datetime(2025, 1, 1)) for bar_id, n in bars]
        table(spark, schema, rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing/{name}"
        )
    stream = read_landing_stream(
        spark, f"{tmp_path}/landing", "price_bars", max_batch_bytes=1
    )
    markets.track_current_bars(stream, f"{tmp_path}/bars").catch_up(spark)
    assert [path.name for path in tmp_path.glob("bars/version=2/period=*")] == [
        "period=2024-01-03"
    ]


def test_current_bars_match_batch(feed):
    feed.check(
        markets.track_current_bars(feed.stream("price_bars"), feed.out), "current_bars"
    )


def test_processing_time_job_can_be_stopped_and_resumed(spark, feed):
    job = markets.track_current_bars(feed.stream("price_bars"), feed.out, period="day")
    (query,) = job.start(spark, processingTime="200 milliseconds")
    try:
        for batch_index in range(2):
            feed.land(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up(spark)
    assert any(progress.numInputRows for progress in query.recentProgress)
    assert_same_rows(job.result(), sql_result(feed.inputs.folder, "current_bars"))


def test_market_features_match_batch(feed):
    job = markets.track_market_features(feed.stream("price_bars"), feed.out)
    feed.check(job, "latest_market_features")


def test_signals_match_batch(feed):
    bars_df = feed.stream("price_bars")
    headlines_df = feed.stream("headline_archive")
    inputs = feed.inputs
    job = markets.track_signals(
        bars_df,
        headlines_df,
        feed.out,
        inputs.forest(),
        inputs.lexicon_scorer(),
        inputs.tension,
    )
    feed.check(job, "latest_signals")


def test_model_accuracy_matches_batch(feed):
    job = markets.track_accuracy(
        feed.stream("score_log"), feed.stream("price_bars"), feed.out
    )
    feed.check(job, "daily_model_accuracy")


def test_crash_between_write_and_checkpoint_commit_does_not_double_count(spark, feed):
    scorers = feed.inputs.lexicon_scorer(), feed.inputs.tone_model()
    job = news.track_daily_mood(feed.stream("headline_archive"), feed.out, *scorers)
    original_replace = VersionedTable.replace

    def replace_then_crash(*args):
        original_replace(*args)
        raise OSError("lost power")

    feed.land(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        job.catch_up(spark)
    feed.land(1)
    job.catch_up(spark)
    assert_same_rows(job.result(), sql_result(feed.inputs.folder, "daily_sentiment"))


def test_each_headline_is_in_four_windows_or_quarantined_as_stale(
    spark, awkward_dir, tmp_path
):
    windows = streams.stream_sliding_sentiment(spark, awkward_dir, tmp_path).toPandas()
    stale = spark.read.parquet(f"{tmp_path}/live_sliding_mood/stale").toPandas()
    assert stale.headline_id.is_unique and len(stale) > 0
    assert windows.n_headlines.sum() / 4 + len(stale) == len(
        sql_result(awkward_dir, "unique_headlines")
    )
    assert (
        len(list(tmp_path.glob("live_sliding_mood/windows/_progress/commits/[0-9]")))
        == 3
    )


def test_replay_batches_cover_all_rows_in_arrival_order(spark, awkward_dir):
    bars_df = Inputs(spark, awkward_dir).read("price_bars")
    first, second, third = (
        batch_df.toPandas().loaded_at
        for batch_df in split_by_arrival_time(bars_df, "loaded_at", 3)
    )
    assert len(first) + len(second) + len(third) == bars_df.count()
    assert first.max() < second.min() and second.max() < third.min()


def test_signal_stream_fails_fast_without_model(spark, awkward_dir, tmp_path):
    data_dir = copy_tables(awkward_dir, tmp_path / "data", without=["forest_trees"])
    with pytest.raises(MissingInputError, match="forest_trees"):
        streams.stream_latest_signals(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
