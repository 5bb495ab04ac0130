"""Streaming jobs on provider responses and headlines.

The streaming query itself only deduplicates. Scoring and aggregation run per micro-batch, exactly
as in the batch jobs, so lexicons of any size work. There is no watermark, so late headlines are
never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, expr

from newsvane.maintenance.upserts import ARTICLE_BUCKETS, HeadlineTable
from newsvane.operators import mood
from newsvane.operators.headlines import company_mentions, first_occurrences
from newsvane.operators.scoring import TitleScorer, score_titles, tone_classes
from newsvane.sources.feeds import parse_payloads, log_provider_stats, titled_articles
from newsvane.storage.versioned import VersionedTable
from newsvane.streaming.runtime import (
    AppendOnlyTable,
    StreamingJob,
    for_each_batch,
    for_each_batch_with_id,
)

# A headline is stale if it arrives more than this many hours after publication.
STALE_AFTER_HOURS = 168

_TOTALS_SCHEMA = "date date, n_headlines bigint, score_total bigint"


def _deduplicate_headlines(headlines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``headline_id`` without a watermark. State holds one ID per headline."""
    return headlines.select("headline_id", *columns).dropDuplicates(["headline_id"])


def _merge_batch_totals(
    table: VersionedTable,
    totals_df: DataFrame,
    batch_id: int,
    key_columns: Sequence[str],
    agg_overrides: Mapping[str, str] | None = None,
) -> None:
    """Merge a micro-batch's aggregates into the table, unless the batch is already committed.

    Non-key columns are summed unless ``agg_overrides`` maps them to ``min`` or ``max``.
    """
    agg_functions = {
        name: "sum" for name in totals_df.columns if name not in key_columns
    } | dict(agg_overrides or {})
    agg_exprs = [
        call_function(function, col(name)).alias(name)
        for name, function in agg_functions.items()
    ]
    if batch_id > table.last_batch():
        table.merge(
            totals_df,
            lambda a, b: a.unionByName(b).groupBy(*key_columns).agg(*agg_exprs),
            batch_id,
        )


def ingest_feeds(
    payloads: DataFrame,
    path: str,
    period: str = "day",
    n_buckets: int = ARTICLE_BUCKETS,
) -> StreamingJob:
    """Merge responses into the deduplicated headline table, logging failures per provider."""
    table = HeadlineTable(payloads.sparkSession, path, period, n_buckets)

    def process_batch(parsed_df: DataFrame) -> None:
        if log_provider_stats(parsed_df):
            table.merge(first_occurrences(titled_articles(parsed_df)))

    writer = for_each_batch(path, process_batch, parse_payloads(payloads).drop("body"))
    return StreamingJob([writer], table.read)


def score_headlines(
    headlines: DataFrame, path: str, *scorers: TitleScorer
) -> StreamingJob:
    """Append each headline once, with its lexicon score and tone."""
    deduplicated_df = _deduplicate_headlines(headlines, "source", "title", "date")
    schema = f"{deduplicated_df.schema.toDDL()}, vader_compound double, finbert_sentiment string"
    table = AppendOnlyTable(headlines.sparkSession, path, schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.append(score_titles(batch_df, *scorers), batch_id)

    return StreamingJob(
        [for_each_batch_with_id(path, process_batch, deduplicated_df)], table.read
    )


def track_daily_mood(
    headlines: DataFrame, path: str, *scorers: TitleScorer
) -> StreamingJob:
    """Maintain daily sentiment aggregates. Late data can update any past date."""
    classes = tone_classes(scorers)
    tone_counts_ddl = "".join(
        f", n_tone_{index} bigint" for index in range(len(classes))
    )
    table = VersionedTable(
        headlines.sparkSession, path, _TOTALS_SCHEMA + tone_counts_ddl, "year"
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        _merge_batch_totals(
            table,
            mood.daily_totals(score_titles(batch_df, *scorers), classes),
            batch_id,
            ["date"],
        )

    deduplicated_df = _deduplicate_headlines(
        headlines.filter("date IS NOT NULL"), "date", "title"
    )
    writer = for_each_batch_with_id(path, process_batch, deduplicated_df)
    return StreamingJob(
        [writer], lambda: mood.sentiment_from_totals(table.read(), classes)
    )


def track_sliding_mood(
    headlines: DataFrame, folder: str, scorer: TitleScorer
) -> StreamingJob:
    """Maintain sentiment over 24-hour sliding windows, routing stale headlines to ``stale``."""
    spark = headlines.sparkSession
    path = f"{folder}/windows"
    schema = f"window_start timestamp_ntz, {_TOTALS_SCHEMA}, n_negative bigint"
    windows_table = VersionedTable(spark, path, schema, "year")
    stale_table = AppendOnlyTable(spark, f"{folder}/stale", headlines.schema.toDDL())
    is_on_time = expr(f"landed_at <= published_at + INTERVAL {STALE_AFTER_HOURS} HOURS")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        stale_table.append(batch_df.filter(~is_on_time.eqNullSafe(True)), batch_id)
        totals_df = mood.sliding_totals(
            score_titles(batch_df.filter(is_on_time), scorer)
        )
        _merge_batch_totals(
            windows_table, totals_df, batch_id, ["window_start", "date"]
        )

    writer = for_each_batch_with_id(
        path, process_batch, headlines.dropDuplicates(["headline_id"])
    )
    return StreamingJob(
        [writer], lambda: mood.sentiment_from_totals(windows_table.read()).drop("date")
    )


def track_company_bursts(
    headlines: DataFrame,
    path: str,
    scorer: TitleScorer,
    aliases: DataFrame,
    gap_hours: int = 6,
    min_headlines: int = 3,
    period: str = "day",
) -> StreamingJob:
    """Track bursts of headlines that mention the same company.

    Session windows would require a watermark, which drops late headlines, and would merge all of a
    company's mentions in one task. Instead, the job stores fixed time buckets and sessionizes them
    on read, so a headline that arrives months late can still merge two bursts.
    """
    timestamps_ddl = ", ".join(
        f"{name} timestamp_ntz" for name in ("slot", "first_at", "last_at")
    )
    schema = f"symbol string, {timestamps_ddl}, {_TOTALS_SCHEMA}"
    slots_table = VersionedTable(headlines.sparkSession, path, schema, period)
    n_symbols = aliases.count()

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        mentions_df = company_mentions(batch_df, aliases, n_symbols=n_symbols)
        totals_df = mood.bucket_mentions(score_titles(mentions_df, scorer), gap_hours)
        agg_overrides = {"first_at": "min", "last_at": "max"}
        _merge_batch_totals(
            slots_table, totals_df, batch_id, ["symbol", "slot", "date"], agg_overrides
        )

    valid_df = headlines.filter("published_at IS NOT NULL AND title IS NOT NULL")
    writer = for_each_batch_with_id(
        path, process_batch, _deduplicate_headlines(valid_df, "title", "published_at")
    )
    return StreamingJob(
        [writer], lambda: mood.news_bursts(slots_table.read(), gap_hours, min_headlines)
    )
