"""Filter and deduplicate headlines."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat_ws,
    desc_nulls_last,
    explode,
    expr,
    lower,
    struct,
    when,
)

from newsvane.functions.text import match_keywords, extract_candidate_symbols
from newsvane.operators.relational import (
    cross_join_values,
    require_columns,
    top_per_group,
)
from newsvane.settings import TopicRequest

# Providers in priority order, used to break ties when attributing a shared article.
PROVIDERS = ("NewsAPI", "GNews", "Mediastack")
# Tracked topics and the request settings for each provider.
TOPICS = ("defense", "military", "Taiwan", "China")
TOPIC_REQUESTS = {
    "NewsAPI": TopicRequest(("defense", "military", "Taiwan")),
    "GNews": TopicRequest(TOPICS, country="us"),
    "Mediastack": TopicRequest(TOPICS),
}
# At about 12 characters per symbol, this limits the broadcast to a few tens of MB.
MAX_BROADCAST_SYMBOLS = 500_000

_NUM_SALTS = 32
_NULL_DATE_SENTINEL = 1 << 31


def deduplicate_by_id(archive: DataFrame, *columns: str) -> DataFrame:
    """Select ``headline_id`` and ``columns``, dropping redelivered rows (exact duplicates).

    Only the selected columns are read and shuffled, and the id distributes rows evenly. If there
    is no ``headline_id`` column, every row is treated as a distinct headline.
    """
    require_columns(archive, *columns)
    if "headline_id" not in archive.columns:
        return archive.selectExpr(*columns)
    return archive.selectExpr("headline_id", *columns).distinct()


def drop_untitled(headlines: DataFrame) -> DataFrame:
    """Drop rows whose title is null or empty. Whitespace-only titles are kept."""
    return headlines.filter("title <> ''")


def occurrence_rank(date: str = "date", source: str = "source") -> Column:
    """Build a sort key for an article's occurrences: by date (nulls last), then by provider.

    A single numeric key lets a hash aggregate find the minimum without sorting the titles.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN {priority}" for priority, name in enumerate(PROVIDERS)
    )
    return expr(f"""
        coalesce(bigint(unix_date({date})), {_NULL_DATE_SENTINEL}) * {len(PROVIDERS)}
        + CASE {source} {cases} ELSE raise_error('unknown news provider: ' || {source}) END
    """)


def _decode_occurrence_rank(rank: str) -> dict[str, Column]:
    priority = f"pmod({rank}, {len(PROVIDERS)})"
    epoch_day = (
        f"nullif(({rank} - {priority}) DIV {len(PROVIDERS)}, {_NULL_DATE_SENTINEL})"
    )
    return {
        "source": expr(f"array{PROVIDERS}[{priority}]"),
        "date": expr(f"date_from_unix_date(int({epoch_day}))"),
    }


def first_occurrences(headlines: DataFrame) -> DataFrame:
    """Return ``(source, title, url, date)`` for the first occurrence of each title and URL."""
    return (
        headlines.groupBy("title", "url")
        .agg(F.min(occurrence_rank()).alias("rank"))
        .withColumns(_decode_occurrence_rank("rank"))
        .selectExpr("source", "title", "url", "date")
    )


def compact_archive(archive: DataFrame) -> DataFrame:
    """Keep the first occurrence per title and URL, with its occurrence count and last-seen date."""
    occurrences = deduplicate_by_id(
        drop_untitled(archive), "source", "title", "url", "date"
    )
    first = F.min(struct(occurrence_rank().alias("rank"), "headline_id")).alias("first")
    return (
        occurrences.groupBy("title", "url")
        .agg(first, expr("count(*) AS n_copies"), expr("max(date) AS last_date"))
        .withColumns(_decode_occurrence_rank("first.rank"))
        .selectExpr(
            "first.headline_id",
            "source",
            "title",
            "url",
            "date",
            "n_copies",
            "last_date",
        )
    )


def filter_topics(
    headlines: DataFrame, requests: Mapping[str, TopicRequest] = TOPIC_REQUESTS
) -> DataFrame:
    """Keep the headlines that match their provider's request, adding the matched ``keywords``."""
    require_columns(headlines, "source", "title")
    matches = []
    for source, request in requests.items():
        condition = col("source") == source
        for column, code in (("lang", request.language), ("country", request.country)):
            if code is not None:
                condition &= lower(column) == code.lower()
        matches.append(when(condition, match_keywords("title", request.keywords)))
    # Filter by exploding zero or one value; a predicate would evaluate the keyword search twice.
    keywords = array_remove(array(concat_ws(",", *matches)), "")
    return headlines.withColumn("keywords", explode(keywords))


def latest_per_source(archive: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most recently published headlines per provider and fetch date."""
    dated = drop_untitled(archive).filter("date IS NOT NULL")
    headlines = deduplicate_by_id(
        dated, "source", "date", "published_at", "title", "url"
    )
    order_by = [desc_nulls_last("published_at"), "headline_id"]
    return top_per_group(headlines, ["source", "date"], order_by, k).selectExpr(
        "source", "date", "place", "headline_id", "title", "url"
    )


def overlap_between_providers(headlines: DataFrame) -> DataFrame:
    """Count shared articles per ordered provider pair, and how many ``source`` had first.

    Articles are pivoted to one row each, with a first-seen date per provider. A single aggregation
    then covers all pairs, which avoids a self-join on the headlines.
    """
    dated = drop_untitled(headlines).filter("date IS NOT NULL")
    first_dates = dated.groupBy("title", "url").agg(
        *(
            expr(f"min(if(source = '{name}', date, NULL)) AS {name}")
            for name in PROVIDERS
        )
    )
    pairs = ", ".join(
        f"""struct('{left}' AS source, '{right}' AS other_source,
                   count({left}) AS n_articles, count({right}) AS n_other,
                   count({left}, {right}) AS n_shared, count_if({left} < {right}) AS n_earlier)"""
        for left, right in permutations(PROVIDERS, 2)
    )
    return (
        first_dates.selectExpr(f"inline(array({pairs}))")
        .filter("n_articles > 0 AND n_other > 0")
        .withColumn("jaccard", expr("n_shared / (n_articles + n_other - n_shared)"))
        .drop("n_other")
    )


def company_mentions(
    headlines: DataFrame,
    aliases: DataFrame,
    max_broadcast: int = MAX_BROADCAST_SYMBOLS,
    n_symbols: int | None = None,
) -> DataFrame:
    """Return one row per headline and tracked ``symbol`` mentioned in its title.

    Up to ``max_broadcast`` symbols are broadcast. Above that the join is salted, because common
    words skew the join key and adaptive query execution does not handle skew in streaming queries.
    Pass ``n_symbols``, if known, to avoid an extra pass to count the symbols.
    """
    candidates = headlines.withColumn(
        "symbol", explode(extract_candidate_symbols("title"))
    )
    symbols = aliases.select("symbol")
    if (symbols.count() if n_symbols is None else n_symbols) <= max_broadcast:
        return candidates.join(broadcast(symbols), "symbol", "left_semi")
    salted = candidates.withColumn(
        "_salt", expr(f"pmod(hash(headline_id), {_NUM_SALTS})")
    )
    replicated_symbols = cross_join_values(symbols, _salt=range(_NUM_SALTS)).hint(
        "merge"
    )
    return salted.join(replicated_symbols, ["symbol", "_salt"], "left_semi").drop(
        "_salt"
    )
