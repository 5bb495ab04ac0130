"""Parse articles from the raw JSON responses of news providers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    to_date,
    when,
)

from newsvane.functions.cleaning import parse_day
from newsvane.operators.relational import require_columns

log = logging.getLogger(__name__)

# Each provider's JSON field names for the article array and the publication timestamp.
RESPONSE_FIELDS = {
    "NewsAPI": ("articles", "publishedAt"),
    "GNews": ("articles", "publishedAt"),
    "Mediastack": ("data", "published_at"),
}
ARTICLES_SCHEMA_TEMPLATE = (
    "array<struct<title: string, url: string, {published}: string>>"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json_object(body: Column) -> Column:
    """Check whether the body is exactly one complete JSON object.

    ``from_json`` returns partial results on error and ignores text after the first value, so the
    body is wrapped in an array with a trailing sentinel. The sentinel is the second element only
    if the whole body parsed.
    """
    with_sentinel = concat(lit("["), body, lit(', {"end_marker": true}]'))
    elements = from_json(
        with_sentinel, "array<struct<end_marker: boolean>>", _STRICT_JSON
    )
    return body.rlike(r"\A\s*\{") & get(elements, 1)["end_marker"]


def _parse_articles(body: Column, provider: str) -> Column:
    """Parse a body's articles with the provider's schema and normalize the field names."""
    array_key, time_key = RESPONSE_FIELDS[provider]
    response = from_json(
        body,
        f"{array_key} {ARTICLES_SCHEMA_TEMPLATE.format(published=time_key)}",
        _STRICT_JSON,
    )
    return response[array_key].cast(
        ARTICLES_SCHEMA_TEMPLATE.format(published="published")
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the fetch ``date``, parsed ``articles`` and parse ``status`` to each response.

    The status is ``corrupt`` if the body is not a JSON object, ``no_list`` if the provider's
    article array is missing (e.g. an error response), and ``ok`` otherwise. Only ``ok`` responses
    have articles, and a bad response never affects the others.
    """
    require_columns(payloads, "source", "fetched_at", "body")
    body, source = col("body"), col("source")
    article_cols = [
        when(source == name, _parse_articles(body, name)) for name in RESPONSE_FIELDS
    ]
    status_expr = "if(articles IS NOT NULL, 'ok', if(_valid, 'no_list', 'corrupt'))"
    return (
        payloads.withColumns(
            {"date": to_date("fetched_at"), "_valid": _is_json_object(body)}
        )
        .withColumn("articles", when(col("_valid"), coalesce(*article_cols)))
        .withColumn("status", expr(status_expr))
        .drop("_valid")
    )


def titled_articles(parsed: DataFrame, by_publication: bool = False) -> DataFrame:
    """Return one ``(source, title, url, date)`` row per titled article, keeping duplicates.

    ``date`` is the fetch date or, with ``by_publication``, the publication date when available.
    """
    date_col = (
        coalesce(parse_day("published"), "date").alias("date")
        if by_publication
        else "date"
    )
    return (
        parsed.select("source", inline_outer("articles"), "date")
        .filter("title <> ''")
        .select("source", "title", "url", date_col)
    )


def corrupt_payloads(payloads: DataFrame) -> DataFrame:
    """Return the distinct unparseable responses for manual review."""
    corrupt = ~_is_json_object(col("body")).eqNullSafe(True)
    return (
        payloads.filter(corrupt)
        .select("payload_id", "source", "fetched_at", "body")
        .distinct()
    )


def feed_status(parsed: DataFrame, *keys: str) -> DataFrame:
    """Count responses by status, and their articles, per ``keys``, deduplicating redeliveries."""
    responses = parsed.selectExpr(
        "payload_id",
        *keys,
        "status",
        "coalesce(array_size(articles), 0) AS n_articles",
        "coalesce(array_size(filter(articles, article -> article.title <> '')), 0) AS n_titled",
    ).distinct()
    return responses.groupBy(*keys).agg(
        expr("count(*) AS n_payloads"),
        expr("count_if(status = 'ok') AS n_ok"),
        expr("count_if(status = 'no_list') AS n_no_list"),
        expr("count_if(status = 'corrupt') AS n_corrupt"),
        expr("sum(n_articles) AS n_articles"),
        expr("sum(n_titled) AS n_titled"),
    )


def log_provider_stats(parsed: DataFrame) -> int:
    """Log article and failure counts per provider, and return the number of titled articles."""
    provider_stats = sorted(feed_status(parsed, "source").collect())
    for row in provider_stats:
        log.info(
            "%s: %d titled articles from %d responses; %d had no article list, %d were corrupt",
            row.source,
            row.n_titled,
            row.n_payloads,
            row.n_no_list,
            row.n_corrupt,
        )
    return sum(row.n_titled for row in provider_stats)
