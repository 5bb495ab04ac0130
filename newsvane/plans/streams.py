"""Jobs that replay the input tables through a streaming job and return its final table.

The tables arrive in several batches, and the stream is stopped and resumed between them. To
consume live landing directories instead, use ``newsvane.streaming`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsvane.plans.shared import Inputs
from newsvane.settings import SignalThresholds
from newsvane.storage.scratch import output_dir
from newsvane.streaming import markets, news
from newsvane.streaming.replay import TableReplayer

# Each replay batch spans years and touches nearly every partition, so use coarse partitioning.
_PERIOD, _BUCKETS = "month", 8


def _prepare_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> tuple[Inputs, TableReplayer, str]:
    inputs = Inputs(spark, data_dir)
    path = f"{output_dir(spark, out_dir)}/{name}"
    return inputs, TableReplayer(inputs, f"{path}_landing"), path


def stream_ingest_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``ingest_news_feeds`` as a stream, merging each batch of responses into its table."""
    _, replayer, path = _prepare_replay(spark, data_dir, out_dir, "live_headlines")
    return replayer.run(
        news.ingest_feeds(replayer.stream("feed_payloads"), path, _PERIOD, _BUCKETS)
    )


def stream_score_headlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``score_headlines`` as a stream, deduplicating headlines before appending them."""
    inputs, replayer, path = _prepare_replay(
        spark, data_dir, out_dir, "live_scored_headlines"
    )
    scorers = inputs.lexicon_scorer(), inputs.tone_model()
    return replayer.run(
        news.score_headlines(replayer.stream("headline_archive"), path, *scorers)
    )


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``daily_sentiment`` as a stream; late headlines update their event date's aggregate."""
    inputs, replayer, path = _prepare_replay(
        spark, data_dir, out_dir, "live_daily_mood"
    )
    scorers = inputs.lexicon_scorer(), inputs.tone_model()
    return replayer.run(
        news.track_daily_mood(replayer.stream("headline_archive"), path, *scorers)
    )


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream sentiment over 24-hour sliding windows starting at 00:00, 06:00, 12:00 and 18:00.

    Event time is the publication time. Headlines without one, or over a week old, go to ``stale``.
    """
    inputs, replayer, path = _prepare_replay(
        spark, data_dir, out_dir, "live_sliding_mood"
    )
    headlines = replayer.stream("headline_archive")
    return replayer.run(
        news.track_sliding_mood(headlines, path, inputs.lexicon_scorer())
    )


def stream_company_news_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream per-company session windows (6-hour gap) that contain at least three mentions."""
    inputs, replayer, path = _prepare_replay(
        spark, data_dir, out_dir, "live_company_mentions"
    )
    scorer = inputs.lexicon_scorer()
    aliases_df = inputs.read("ticker_aliases")
    headlines = replayer.stream("headline_archive")
    return replayer.run(
        news.track_company_bursts(headlines, path, scorer, aliases_df, period=_PERIOD)
    )


def stream_price_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert streamed bars, keeping the most recently loaded bar for each date and symbol."""
    _, replayer, path = _prepare_replay(spark, data_dir, out_dir, "live_bars")
    return replayer.run(
        markets.track_current_bars(replayer.stream("price_bars"), path, _PERIOD)
    )


def stream_market_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute ``market_features`` from streamed bars for each symbol's latest day with a price."""
    _, replayer, path = _prepare_replay(
        spark, data_dir, out_dir, "live_market_features"
    )
    return replayer.run(
        markets.track_market_features(replayer.stream("price_bars"), path, _PERIOD)
    )


def stream_latest_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Run ``latest_signals`` as a stream, rescoring whenever bars or headlines arrive."""
    inputs, replayer, path = _prepare_replay(spark, data_dir, out_dir, "live_signals")
    model = inputs.forest(model_dir)
    scorer = inputs.lexicon_scorer()
    bars = replayer.stream("price_bars")
    headlines = replayer.stream("headline_archive")
    job = markets.track_signals(
        bars, headlines, path, model, scorer, inputs.tension, thresholds
    )
    return replayer.run(job)


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update accuracy per model and date from streamed scores and bars as outcomes become known.

    A later score or a restated price replaces the existing outcome instead of adding one.
    """
    _, replayer, path = _prepare_replay(spark, data_dir, out_dir, "live_accuracy")
    scores = replayer.stream("score_log")
    bars = replayer.stream("price_bars")
    return replayer.run(markets.track_accuracy(scores, bars, path, _PERIOD))
