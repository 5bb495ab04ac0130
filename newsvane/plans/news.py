"""Jobs that ingest, clean and profile headlines."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import estimates, headlines
from newsvane.operators.threads import cluster_stories
from newsvane.plans.shared import Inputs
from newsvane.settings import TopicRequest
from newsvane.sources import feeds
from newsvane.storage.scratch import cached, output_dir
from newsvane.storage.tables import write_table

log = logging.getLogger(__name__)

HEADLINES = "headlines"


def ingest_news_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    by_publication: bool = False,
) -> DataFrame:
    """Parse articles from provider responses, deduplicate by title and URL, and write them.

    Each article keeps its earliest fetch date and the first provider on that date. A malformed
    response drops only its own articles; counts are logged per provider. If there are no headlines,
    any existing table is left unchanged.

    Set ``by_publication`` to use the publication date instead, which is useful for backfills.
    """
    parsed = feeds.parse_payloads(Inputs(spark, data_dir).read("feed_payloads"))
    with cached(parsed.drop("body")) as responses:
        deduplicated = headlines.first_occurrences(
            feeds.titled_articles(responses, by_publication)
        )
        if feeds.log_provider_stats(responses) == 0:
            log.warning("no provider delivered a headline; nothing written")
            return deduplicated.limit(0)
        return write_table(deduplicated, f"{output_dir(spark, out_dir)}/{HEADLINES}")


def feed_status_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report article counts and response counts by status, per provider and day.

    Responses that are not complete JSON objects are written to ``corrupt_payloads`` with their IDs.
    """
    payloads = Inputs(spark, data_dir).read("feed_payloads")
    write_table(
        feeds.corrupt_payloads(payloads),
        f"{output_dir(spark, out_dir)}/corrupt_payloads",
    )
    return feeds.feed_status(feeds.parse_payloads(payloads), "source", "date")


def filter_topic_headlines(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, TopicRequest] = headlines.TOPIC_REQUESTS,
) -> DataFrame:
    """Filter headlines to those matching their provider's topic request.

    Providers also return off-topic articles. ``requests`` maps each provider to its keywords,
    language and country. The ``keywords`` output column lists the matched keywords.
    """
    on_topic = headlines.filter_topics(Inputs(spark, data_dir).headlines, requests)
    return headlines.deduplicate_by_id(
        on_topic, "source", "title", "url", "date", "keywords"
    )


def newest_headlines_per_source(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Return the ``k`` most recently published headlines per provider and fetch date.

    Null publication times sort last, and ties are broken by lowest ID.
    """
    return headlines.latest_per_source(Inputs(spark, data_dir).headlines, k)


def dedup_headline_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the archive deduplicated by title and URL.

    Keeps each article's first occurrence; ``n_copies`` and ``last_date`` summarize its duplicates.
    """
    compacted = headlines.compact_archive(Inputs(spark, data_dir).headlines)
    return write_table(compacted, f"{output_dir(spark, out_dir)}/compacted_headlines")


def headline_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the headlines as standard CSV and return the rows read back.

    CSV does not distinguish null from an empty string, so a missing title is returned as ``''``,
    ready for scoring, and a missing URL as null.
    """
    df = headlines.deduplicate_by_id(
        Inputs(spark, data_dir).headlines, "source", "title", "url", "date"
    )
    stored = write_table(
        df, f"{output_dir(spark, out_dir)}/headlines.csv", skip_empty=True
    )
    return stored.selectExpr(
        "headline_id",
        "source",
        "coalesce(title, '') AS title",
        "nullif(url, '') AS url",
        "date",
    )


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report content overlap between providers and which delivers first, to assess their value.

    Returns one row per ordered pair of providers.
    """
    return headlines.overlap_between_providers(Inputs(spark, data_dir).headlines)


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headlines into stories, linked transitively by matching titles or URLs.

    Returns one row per story with its headline, title, URL and provider counts and its first and
    last dates, which measure its reach and duration.
    """
    return cluster_stories(Inputs(spark, data_dir).headlines)


def approx_distinct_headlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct article counts by provider and month, with subtotals and a grand total.

    Distinct counts are not additive, so one sketch is written per provider and day, and these are
    merged for each output row. A null key marks a total. The standard error is below 1%.
    """
    sketches = estimates.daily_article_sketches(Inputs(spark, data_dir).headlines)
    stored = write_table(
        sketches, f"{output_dir(spark, out_dir)}/daily_article_sketches"
    )
    return estimates.distinct_article_counts(stored)


def approx_unscored_words(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.005
) -> DataFrame:
    """Find frequent out-of-vocabulary (OOV) words in English titles to suggest for the lexicon.

    A word needs roughly ``min_support`` of all OOV occurrences to qualify. Counts are approximate.
    """
    inputs = Inputs(spark, data_dir)
    english = headlines.deduplicate_by_id(
        inputs.headlines.filter("lower(lang) = 'en'"), "title"
    )
    return estimates.frequent_unknown_words(
        english, inputs.read("sentiment_lexicon"), min_support
    )
