"""Approximate headline statistics computed from sketches and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    xxhash64,
)

from newsvane.functions.text import tokens
from newsvane.operators.headlines import drop_untitled, deduplicate_by_id
from newsvane.operators.relational import join_daily, month_of, top_per_group
from newsvane.operators.scoring import score_titles
from newsvane.operators.tone import LinearToneModel

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def daily_article_sketches(headlines: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct articles for each source and date."""
    article_hash = xxhash64("title", isnull("url"), "url")
    return (
        drop_untitled(headlines)
        .filter("date IS NOT NULL")
        .groupBy("source", "date")
        .agg(hll_sketch_agg(article_hash, SKETCH_BITS).alias("sketch"))
    )


def distinct_article_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct articles per source and month from daily sketches.

    Subtotals and the grand total are included as rows with null keys.
    """
    monthly = sketches.groupBy("source", month_of()).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return monthly.cube("source", "month").agg(estimate.alias("n_articles"))


def frequent_unknown_words(
    headlines: DataFrame, lexicon: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find out-of-vocabulary tokens that make up about ``min_share`` or more of all such tokens.

    Uses a frequent-items sketch to avoid shuffling the vocabulary. The sketch is sized for an error
    below 10% of ``min_share``, and the threshold is lowered by that much to avoid false negatives.
    """
    threshold = 0.9 * min_share
    sketch = (
        f"approx_top_k(token, {math.ceil(2 / min_share)}, {math.ceil(50 / min_share)})"
    )
    return (
        headlines.select(explode(tokens("title")).alias("token"))
        .selectExpr("lower(token) AS token")
        .join(lexicon.select("token"), "token", "left_anti")
        .selectExpr(f"{sketch} AS frequent", "count(*) AS n_unknown")
        .selectExpr("inline(frequent) AS (token, n_occurrences)", "n_unknown")
        .filter(col("n_occurrences") >= col("n_unknown") * threshold)
        .drop("n_unknown")
    )


def sample_per_date(archive: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Uniformly sample up to ``size`` headlines per date, adding the date's ``n_headlines``.

    Selects the headlines with the lowest id hashes, so the sample is deterministic. Rows with a
    hash well above the expected cutoff are filtered out before titles are shuffled. The probability
    that this prefilter leaves a date with too few rows is below 1e-40.
    """
    dated = archive.filter("date IS NOT NULL")
    counts = (
        deduplicate_by_id(dated, "date")
        .groupBy("date")
        .agg(expr("count(*) AS n_headlines"))
    )
    uniform_hash = expr(f"xxhash64(headline_id, {int(seed)}) / pow(2, 64) + 0.5")
    candidates = (
        join_daily(dated, counts, "inner")
        .withColumn("draw", uniform_hash)
        .filter(f"draw * n_headlines < {2 * size + 200}")
    )
    deduplicated = deduplicate_by_id(candidates, "date", "title", "n_headlines", "draw")
    return top_per_group(deduplicated, ["date"], ["draw", "headline_id"], size).drop(
        "draw", "place"
    )


def tone_shares(sample: DataFrame, model: LinearToneModel) -> DataFrame:
    """Classify the output of ``sample_per_date`` and compute each class's share per date."""
    tone = col("finbert_sentiment")
    shares = [
        avg((tone == name).cast("double")).alias(f"share_{name}")
        for name in sorted(model.classes)
    ]
    classified = score_titles(sample, model)
    return classified.groupBy("date", "n_headlines").agg(
        expr("count(*) AS n_sampled"), *shares
    )
