"""News sentiment by day, topic, company or time window, aggregated from scored headlines.

All aggregates have fixed-size partial results, so even a skewed date with a third of the
headlines is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, mode, to_date

from newsvane.functions.sentiment import (
    SENTIMENT_CLASSES,
    mean_from_total,
    mean_score,
    most_frequent_sentiment,
    score_total,
    argmax_class,
)
from newsvane.functions.text import match_keywords
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.headlines import TOPICS
from newsvane.operators.relational import join_daily, cross_join_values, require_columns
from newsvane.operators.scoring import TitleScorer, score_titles


def _total_aggregates() -> list[Column]:
    return [expr("count(*) AS n_headlines"), score_total().alias("score_total")]


def _sentiment_aggregates() -> list[Column]:
    count = F.sum("n_headlines")
    mean = mean_from_total(F.sum("score_total"), count)
    return [count.alias("n_headlines"), mean.alias("vader_compound")]


def daily_mood(
    scored: DataFrame, *extra_aggs: Column, classes: Sequence[str] = SENTIMENT_CLASSES
) -> DataFrame:
    """Aggregate by date: headline count, mean score, most frequent sentiment class (if the input
    has ``finbert_sentiment``), and any ``extra_aggs``.
    """
    require_columns(scored, "date", "vader_compound")
    aggs = [expr("count(*) AS n_headlines"), mean_score().alias("vader_compound")]
    if "finbert_sentiment" in scored.columns:
        aggs.append(most_frequent_sentiment(classes=classes).alias("finbert_sentiment"))
    return scored.filter("date IS NOT NULL").groupBy("date").agg(*aggs, *extra_aggs)


def daily_totals(scored: DataFrame, classes: Sequence[str] = ()) -> DataFrame:
    """Compute daily headline counts, score sums and class counts, all additive across batches."""
    class_counts = [
        count_if(col("finbert_sentiment") == name).alias(f"n_tone_{index}")
        for index, name in enumerate(sorted(classes))
    ]
    return scored.groupBy("date").agg(*_total_aggregates(), *class_counts)


def sentiment_from_totals(totals: DataFrame, classes: Sequence[str] = ()) -> DataFrame:
    """Derive the mean score and most frequent class from ``daily_totals`` or ``sliding_totals``."""
    count_cols = [f"n_tone_{index}" for index in range(len(classes))]
    sentiment_cols = {"vader_compound": mean_from_total("score_total", "n_headlines")}
    if classes:
        sentiment_cols["finbert_sentiment"] = argmax_class(
            array(*count_cols), sorted(classes)
        )
    return totals.withColumns(sentiment_cols).drop("score_total", *count_cols)


def tone_changes(
    before: DataFrame, after: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Summarise daily sentiment changes between two scored tables of the same distinct articles."""
    previous = before.selectExpr(
        "title old_title", "url old_url", "finbert_sentiment AS old_tone"
    )
    sentiment = col("finbert_sentiment")
    return (
        after.join(previous, expr("title = old_title AND url <=> old_url"))
        .groupBy("date")
        .agg(
            expr("count(*) AS n_headlines"),
            mean_score().alias("vader_compound"),
            mode("old_tone", deterministic=True).alias("old_tone"),
            *(
                count_if(sentiment == name).alias(f"n_{name}")
                for name in sorted(classes)
            ),
            most_frequent_sentiment(classes=classes).alias("new_tone"),
            count_if(sentiment != col("old_tone")).alias("n_changed"),
        )
    )


def trading_day_sentiment(scored: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Aggregate sentiment by trading day, rolling news from non-trading days forward."""
    daily_sentiment = (
        scored.groupBy(col("date").alias("news_date"))
        .agg(*_total_aggregates())
        .withColumn("date", calendar.on_or_after("news_date"))
        .groupBy("date")
        .agg(
            *_sentiment_aggregates(),
            expr("sum(if(news_date < date, n_headlines, 0)) AS n_carried"),
        )
    )
    return (
        join_daily(calendar.table(scored.sparkSession), daily_sentiment)
        .selectExpr("date", "n_headlines", "n_carried", "vader_compound")
        .fillna(0, ["n_headlines", "n_carried"])
    )


def topic_sentiment(
    headlines: DataFrame, scorer: TitleScorer, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Aggregate sentiment by date and topic, with each topic's share of that date's headlines.

    Headlines without a topic are only counted, not scored.
    """
    tagged = headlines.withColumn("topics", match_keywords("title", topics))
    masked = tagged.withColumn("title", expr("if(size(topics) > 0, title, '')"))
    return (
        score_titles(masked, scorer)
        .groupBy("date", "topics")
        .agg(*_total_aggregates())
        .selectExpr("*", "sum(n_headlines) OVER (PARTITION BY date) AS n_of_date")
        .withColumn("topic", explode("topics"))
        .groupBy("date", "topic", "n_of_date")
        .agg(*_sentiment_aggregates())
        .selectExpr(
            "date",
            "topic",
            "n_headlines",
            "n_headlines / n_of_date AS share",
            "vader_compound",
        )
    )


def company_sentiment(mentions: DataFrame) -> DataFrame:
    """Compute the headline count, distinct source count and mean score per date and symbol."""
    return mentions.groupBy("date", "symbol").agg(
        expr("count(*) AS n_headlines"),
        expr("count(DISTINCT source) AS n_sources"),
        mean_score().alias("vader_compound"),
    )


def crosstab_scorers(scored: DataFrame) -> DataFrame:
    """Cross-tabulate lexicon polarity against model class per source, including empty cells."""
    lexicon_class = expr("""
        CASE WHEN vader_compound > 0 THEN 'positive'
             WHEN vader_compound < 0 THEN 'negative'
             ELSE 'neutral' END AS lexicon_class
    """)
    cell_entry = "struct(array(lexicon_class, finbert_sentiment), struct(n_headlines, score_total))"
    per_source = (
        scored.groupBy("source", lexicon_class, "finbert_sentiment")
        .agg(*_total_aggregates())
        .groupBy("source")
        .agg(
            expr(f"map_from_entries(collect_list({cell_entry})) AS cells"),
            expr("sum(n_headlines) AS n_of_source"),
        )
    )
    return (
        cross_join_values(
            per_source,
            lexicon_class=SENTIMENT_CLASSES,
            finbert_sentiment=SENTIMENT_CLASSES,
        )
        .withColumn("cell", expr("cells[array(lexicon_class, finbert_sentiment)]"))
        .withColumn("n_headlines", expr("coalesce(cell.n_headlines, 0)"))
        .select(
            "source",
            "lexicon_class",
            "finbert_sentiment",
            "n_headlines",
            expr("n_headlines / n_of_source AS share"),
            mean_from_total("cell.score_total", "n_headlines").alias("mean_compound"),
        )
    )


def sliding_totals(
    scored: DataFrame, window_hours: int = 24, slide_hours: int = 6
) -> DataFrame:
    """Compute totals over ``window_hours`` windows of publication time, every ``slide_hours``."""
    window = F.window("published_at", f"{window_hours} hours", f"{slide_hours} hours")
    return (
        scored.groupBy(window)
        .agg(*_total_aggregates(), expr("count_if(vader_compound < 0) AS n_negative"))
        .withColumns(
            {"window_start": col("window.start"), "date": to_date("window.start")}
        )
        .drop("window")
    )


def bucket_mentions(mentions: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate each symbol's mentions into tumbling windows of ``gap_hours`` by publication time.

    Mentions in one bucket are less than the gap apart, so they always belong to the same burst.
    Each symbol has only a few buckets per day, regardless of its news volume.
    """
    return (
        mentions.groupBy("symbol", F.window("published_at", f"{gap_hours} hours"))
        .agg(
            expr("min(published_at) AS first_at"),
            expr("max(published_at) AS last_at"),
            *_total_aggregates(),
        )
        .withColumns({"slot": col("window.start"), "date": to_date("window.start")})
        .drop("window")
    )


def news_bursts(buckets: DataFrame, gap_hours: int, min_headlines: int) -> DataFrame:
    """Sessionize ``bucket_mentions`` output into bursts separated by at least ``gap_hours``."""
    over_clause = "OVER (PARTITION BY symbol ORDER BY first_at)"
    is_same_burst = (
        f"first_at < lag(last_at) {over_clause} + INTERVAL {gap_hours} HOURS"
    )
    return (
        buckets.withColumn("starts", expr(f"if({is_same_burst}, 0, 1)"))
        .withColumn("burst", expr(f"sum(starts) {over_clause}"))
        .groupBy("symbol", "burst")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            *_sentiment_aggregates(),
        )
        .filter(col("n_headlines") >= min_headlines)
        .drop("burst")
    )
