"""Cluster headlines into stories across reprints (same title) and title changes (same URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from newsvane.operators.components import connected_components
from newsvane.operators.headlines import PROVIDERS, deduplicate_by_id
from newsvane.operators.relational import union_by_name
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize


def cluster_stories(archive: DataFrame) -> DataFrame:
    """Cluster headlines by shared title or URL and return each cluster's counts and date range.

    Titles with no letters are excluded. Each graph node is a distinct title, identified by its
    minimum headline ID. Titles sharing a URL link to that URL's minimum node rather than pairwise,
    so only retitled stories produce edges.
    """
    valid_headlines = archive.filter(col("title").rlike(r"\p{L}"))
    provider_bit = f"shiftleft(1, int(array_position(array{PROVIDERS}, source)))"
    articles = materialize(
        deduplicate_by_id(valid_headlines, "title", "url", "source", "date")
        .groupBy("title", "url")
        .agg(
            expr("min(headline_id) AS first_id"),
            expr("count(*) AS n_headlines"),
            expr(f"bit_or({provider_bit}) AS providers"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )
    titles = articles.groupBy("title").agg(expr("min(first_id) AS node"))
    articles = materialize(join_salted(articles, titles, "title").drop("title"))

    url_nodes = articles.filter("url IS NOT NULL").select("url", "node")
    urls = materialize(
        url_nodes.groupBy("url").agg(
            expr("min(node) AS parent"), expr("count(*) AS n_titles")
        )
    )
    edges = join_salted(url_nodes, urls.filter("n_titles > 1"), "url").filter(
        "parent < node"
    )
    components = connected_components(edges.select("node", "parent"))

    # Pre-aggregate by title before joining to components so placeholder titles don't cause skew.
    partial_stats = union_by_name(
        articles.selectExpr("*", "int(first_id = node) AS n_titles", "0 AS n_urls"),
        urls.selectExpr("parent AS node", "1 AS n_urls"),
    )
    nodes = _aggregate_story_stats(partial_stats.groupBy("node")).join(
        components, "node", "left"
    )
    return (
        _aggregate_story_stats(nodes.groupBy(expr("coalesce(root, node) AS thread_id")))
        .withColumn("providers", expr("bigint(bit_count(providers))"))
        .withColumnRenamed("providers", "n_sources")
    )


def _aggregate_story_stats(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("n_headlines", "n_titles", "n_urls")
        ),
        expr("bit_or(providers) AS providers"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    )
