"""Join news sentiment and tension data to the price panel and build model features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, to_date, when

from newsvane.functions.cleaning import finite, has_text, normalize_symbol, parse_day
from newsvane.functions.columns import collection_literal, quoted
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.labels import ensure_target_label
from newsvane.operators.market import add_market_features
from newsvane.operators.ordering import with_position
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import (
    repartition_by_symbol,
    join_daily,
    numeric_columns,
    require_columns,
)
from newsvane.session import shuffle_partitions

log = logging.getLogger(__name__)

# Features are selected by name, so new tension or market columns are picked up automatically.
SENTIMENT_FEATURE = "vader_compound"
TENSION_SUFFIX = "_tension"
MARKET_PREFIXES = ("ret_", "vol_", "ma_")
INDICATOR_PREFIX = "sym_"


def news_columns(columns: Sequence[str]) -> list[str]:
    """Return the sentiment feature name followed by the tension columns in ``columns``."""
    return [
        SENTIMENT_FEATURE,
        *(name for name in columns if name.endswith(TENSION_SUFFIX)),
    ]


def market_columns(columns: Sequence[str]) -> list[str]:
    """List the return, volatility and moving average columns in ``columns``."""
    return [name for name in columns if name.startswith(MARKET_PREFIXES)]


def feature_columns(df: DataFrame) -> list[str]:
    """List the numeric features: sentiment, then tension, then market, each in schema order."""
    require_columns(df, SENTIMENT_FEATURE)
    return list(dict.fromkeys(news_columns(df.columns) + market_columns(df.columns)))


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalize ``date`` and ``symbol`` in an external table, dropping rows missing either."""
    require_columns(df, *PANEL_KEY)
    parsed_date = (
        parse_day("date") if dict(df.dtypes)["date"] == "string" else to_date("date")
    )
    keys = {"date": parsed_date, "symbol": normalize_symbol("symbol")}
    return df.filter(has_text("symbol")).withColumns(keys).filter("date IS NOT NULL")


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return df.withColumns({name: finite(name) for name in _floating_columns(df)})


def aggregate_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, taking the mean of measures and the minimum of other columns.

    Measures are the floating-point columns and the numeric news features.
    """
    measures = {*_floating_columns(df), *news_columns(numeric_columns(df))}
    mean_template = "if(min({0}) = max({0}), min({0}), avg({0})) AS {0}"
    aggregations = [
        expr(
            (mean_template if name in measures else "min({0}) AS {0}").format(
                quoted(name)
            )
        )
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations) if aggregations else df.distinct()


def daily_tension(tension: DataFrame) -> DataFrame:
    """Average each tension measure per date, ignoring non-finite values."""
    require_columns(tension, "date")
    return aggregate_duplicates(
        nullify_non_finite(tension.filter("date IS NOT NULL")), ["date"]
    )


def join_sentiment(panel: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Join the output of ``daily_mood`` to the panel on date. Dates without news get nulls."""
    return join_daily(panel, sentiment.drop("n_headlines"))


def join_tension_readings(panel: DataFrame, tension: DataFrame | None) -> DataFrame:
    """Left join an optional tension table on date; a date with k readings fans out to k rows.

    The number of readings per date is unbounded, so Spark decides by size whether to broadcast.
    """
    if tension is None:
        return panel
    require_columns(tension, "date")
    return panel.join(nullify_non_finite(tension), "date", "left")


def join_daily_tension(panel: DataFrame, tension: DataFrame | None) -> DataFrame:
    """Join the daily means of an optional tension table, preserving the panel's row count."""
    return panel if tension is None else join_daily(panel, daily_tension(tension))


def label_features(merged: DataFrame) -> DataFrame:
    """Add the market features and ``target_label`` to a table with one row per date and symbol."""
    return ensure_target_label(add_market_features(merged))


def clean_panel(df: DataFrame) -> DataFrame:
    """Normalize keys, nullify non-finite values and aggregate to one row per date and symbol.

    Multiple tension readings per date create duplicate keys in a merged table, which would
    corrupt row-based windows.
    """
    return repartition_by_symbol(
        aggregate_duplicates(nullify_non_finite(normalize_keys(df)), PANEL_KEY)
    )


def label_merged_table(merged: DataFrame) -> DataFrame:
    """Clean a stored merged table and apply ``label_features``, preserving all its columns."""
    return label_features(clean_panel(merged))


def build_features_for_days(
    panel: DataFrame,
    days: TradingCalendar,
    sentiment: DataFrame,
    tension: DataFrame | None,
) -> DataFrame:
    """Build all features for a date range. ``panel`` must also cover the lookback period."""
    market_features = add_market_features(panel).filter(days.spans())
    return join_daily_tension(join_sentiment(market_features, sentiment), tension)


def latest_vectors(df: DataFrame) -> DataFrame:
    """Return each symbol's features on the latest date across the whole table."""
    cleaned = nullify_non_finite(normalize_keys(df))
    latest = cleaned.filter(col("date") == lit(cleaned.agg(F.max("date")).first()[0]))
    return average_vectors_per_symbol(latest, numeric_columns(cleaned))


def average_vectors_per_symbol(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Average the features per date and symbol, treating null as 0."""
    means = [
        expr(f"avg(coalesce({quoted(name)}, 0)) AS {quoted(name)}") for name in features
    ]
    return df.groupBy(*PANEL_KEY).agg(*means)


def align_features(
    df: DataFrame, expected: Sequence[str], passthrough: Sequence[str]
) -> DataFrame:
    """Select the ``passthrough`` columns followed by the ``expected`` features, in model order.

    Features are cast to double, and null, NaN or missing ones are filled with 0.
    """
    missing = [name for name in expected if name not in df.columns]
    if missing:
        log.warning(
            "the model's features %s are not in the table and count as 0", missing
        )
        df = df.withColumns(dict.fromkeys(missing, lit(None)))
    values = [
        f"coalesce(nanvl(double({column}), 0D), 0D) AS {column}"
        for column in map(quoted, expected)
    ]
    return df.selectExpr(
        *(quoted(name) for name in passthrough if name not in expected), *values
    )


def _explode_features(
    vectors: DataFrame, features: DataFrame, block_size: int
) -> DataFrame:
    """Repeat each row per ``feature``, using an array literal if small, else a block join."""
    names = [row.feature for row in features.take(block_size + 1)]
    if len(names) <= block_size:
        return vectors.withColumn(
            "feature", explode(collection_literal(names, "array<string>"))
        )
    n_blocks = features.count() // block_size + 1
    n_shards = shuffle_partitions(vectors.sparkSession)
    left = vectors.selectExpr("*", f"pmod(hash(symbol), {n_shards}) AS _shard")
    left = left.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS _block")
    right = features.selectExpr("*", f"pmod(hash(feature), {n_blocks}) AS _block")
    right = right.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS _shard")
    return left.join(right, ["_shard", "_block"])


def scoring_matrix(
    vectors: DataFrame, model_features: DataFrame, block_size: int = 10_000
) -> DataFrame:
    """Return the model input in long format, with one row per symbol and feature.

    Non-indicator features missing from ``vectors`` are set to 0 and flagged with ``is_filled``.
    """
    available_features = feature_columns(vectors)
    feature = col("feature")
    is_indicator = feature.startswith(INDICATOR_PREFIX)
    value = when(
        is_indicator, expr(f"double(feature = '{INDICATOR_PREFIX}' || symbol)")
    )
    for name in available_features:
        value = value.when(feature == name, col(quoted(name)))
    return _explode_features(vectors, model_features, block_size).select(
        *PANEL_KEY,
        feature,
        value.otherwise(0.0).alias("value"),
        (~is_indicator & ~feature.isin(available_features)).alias("is_filled"),
    )


def symbol_vocabulary(df: DataFrame) -> DataFrame:
    """Assign each symbol a one-hot index (``slot``) and ``feature_name``, in code point order."""
    indexed = with_position(df.select("symbol").distinct(), ["symbol"], "slot")
    return indexed.selectExpr(
        "symbol", "slot", f"'{INDICATOR_PREFIX}' || symbol AS feature_name"
    )


def add_unseen_symbols(vocabulary: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add the tracked symbols that are missing from the vocabulary, with a null ``slot``."""
    symbols = tracked.filter(has_text("symbol")).select(
        normalize_symbol("symbol").alias("symbol")
    )
    return vocabulary.join(symbols.distinct(), "symbol", "full")
