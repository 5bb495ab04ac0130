"""Version history and point-in-time features for daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, struct, to_date, when

from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.market import (
    AVERAGE_SPANS,
    LOOKBACK,
    MARKET_FEATURES,
    RETURN_SPANS,
    VOLATILITY_SPAN,
)
from newsvane.operators.ordering import RANGE_ID, partition_by_range
from newsvane.operators.prices import BAR_ORDER, PANEL_KEY
from newsvane.operators.relational import repartition_by_symbol, last_per_key
from newsvane.schemas import PRICE_FIELDS
from newsvane.storage.scratch import materialize

# Skew threshold: a (symbol, date) key with more bars than this is sorted across multiple tasks.
MAX_BARS_PER_TASK = 100_000

_VERSION_COLUMNS = (
    "date",
    "symbol",
    "version",
    "bar_id",
    "bar.*",
    "valid_from",
    "valid_to",
)


def bar_versions(
    cleaned_bars: DataFrame, max_bars_per_task: int = MAX_BARS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history per symbol and date: one row per change, with its validity range.

    Reloading unchanged values does not create a version, but reverting to earlier values does.
    """
    bars = cleaned_bars.select(
        *PANEL_KEY, *BAR_ORDER, struct(*PRICE_FIELDS).alias("bar")
    )
    # Both strategies give exact results, so a sample is enough to detect skew.
    fraction = min(1.0, 1000 / max_bars_per_task)
    key_counts = bars.sample(fraction, seed=0).groupBy(*PANEL_KEY).count()
    if key_counts.filter(col("count") > fraction * max_bars_per_task).isEmpty():
        versions = _versions_within_group(bars, "date, symbol")
    else:
        versions = _versions_across_ranges(bars)
    return versions.withColumnRenamed("loaded_at", "valid_from").selectExpr(
        *_VERSION_COLUMNS
    )


def _versions_within_group(bars: DataFrame, partition_by: str) -> DataFrame:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY loaded_at, bar_id)"
    return (
        bars.withColumn("changed", expr(f"bar IS DISTINCT FROM lag(bar) {window}"))
        .filter("changed")
        .selectExpr(
            "*",
            f"bigint(row_number() {window}) AS version",
            f"lead(loaded_at) {window} AS valid_to",
        )
    )


def _versions_across_ranges(bars: DataFrame) -> DataFrame:
    """Compute versions in balanced range partitions of the load order, then merge the results.

    A range's first version is dropped if it duplicates the last values of the previous range.
    """
    partitioned = partition_by_range(bars.distinct(), [*PANEL_KEY, *BAR_ORDER])
    local_versions = materialize(
        _versions_within_group(partitioned, f"date, symbol, {RANGE_ID}")
    )
    window = f"PARTITION BY date, symbol ORDER BY {RANGE_ID}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    boundaries = (
        local_versions.groupBy(*PANEL_KEY, RANGE_ID)
        .agg(
            expr("min_by(struct(bar, loaded_at, valid_to), version) AS head"),
            expr("max_by(bar, version) AS last_bar"),
            expr("count(*) AS n_versions"),
        )
        .selectExpr("*", f"int(head.bar <=> lag(last_bar) OVER ({window})) AS n_void")
        .selectExpr(
            *PANEL_KEY,
            RANGE_ID,
            "n_void",
            f"coalesce(sum(n_versions - n_void) OVER ({window} {frame}), 0) AS n_before",
            f"""min(if(n_void = 0, head.loaded_at, head.valid_to))
                OVER ({window} DESC {frame}) AS next_change""",
        )
    )
    global_cols = {
        "version": expr("n_before + version - n_void"),
        "valid_to": coalesce("valid_to", "next_change"),
    }
    return (
        local_versions.join(boundaries, [*PANEL_KEY, RANGE_ID])
        .filter("version > n_void")
        .withColumns(global_cols)
    )


def features_as_known(cleaned_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute point-in-time market features from the bars loaded by the end of each row's day.

    A price contributes to its own panel row and the next ``LOOKBACK`` rows. Each price version is
    exploded to those rows for which it was the latest known version, then aggregated per row.
    """
    window = "OVER (PARTITION BY symbol, day_no ORDER BY delay)"
    exploded_prices = (
        repartition_by_symbol(_prices_by_delay(cleaned_bars, calendar))
        .selectExpr("*", f"lead(delay, 1, {LOOKBACK + 1}) {window} - 1 AS last_age")
        .selectExpr(
            "symbol",
            "day_no",
            f"if(delay <= {LOOKBACK}, adj_close, NULL) AS price",
            f"explode(if(delay <= {LOOKBACK}, sequence(delay, last_age), array(0))) AS age",
        )
        .filter(f"day_no + age < {len(calendar)}")
    )
    lags = range(max(VOLATILITY_SPAN, *RETURN_SPANS) + 1)
    as_of_prices = exploded_prices.groupBy(
        "symbol", expr("day_no + age AS day_no")
    ).agg(
        *(expr(f"max(if(age = {lag}, price, NULL)) AS p{lag}") for lag in lags),
        *(
            expr(f"avg(if(age < {span}, price, NULL)) AS ma_{span}d")
            for span in AVERAGE_SPANS
        ),
    )
    returns = ", ".join(
        f"try_divide(p{lag}, p{lag + 1}) - 1" for lag in range(VOLATILITY_SPAN)
    )
    sum_of_squares = (
        "aggregate(returns, 0D, (total, r) -> total + (r - mean) * (r - mean))"
    )
    volatility = (
        f"if(size(returns) > 1, sqrt({sum_of_squares} / (size(returns) - 1)), NULL)"
    )
    features = (
        as_of_prices.withColumn("date", calendar.array()[col("day_no")])
        .selectExpr("*", f"array_compact(array({returns})) AS returns")
        .selectExpr(
            "*",
            "try_divide(aggregate(returns, 0D, (a, b) -> a + b), size(returns)) AS mean",
        )
        .selectExpr(
            "*",
            *(f"try_divide(p0, p{span}) - 1 AS ret_{span}d" for span in RETURN_SPANS),
            f"{volatility} AS vol_{VOLATILITY_SPAN}d",
        )
    )
    return calendar.align(
        features.selectExpr(*PANEL_KEY, "p0 AS adj_close", *MARKET_FEATURES)
    )


def _prices_by_delay(cleaned_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the latest price per symbol, day and ``delay`` (trading days ended before its load).

    Delays beyond ``LOOKBACK`` share one bucket, so a bar yields at most ``LOOKBACK`` + 2 rows
    however often it was polled. Prices in that bucket never contribute to features, but they keep
    their symbol in the panel.
    """
    affected_days = F.slice(calendar.array(), col("day_no") + 1, LOOKBACK + 1)
    load_date = to_date("loaded_at")
    days_late = size(F.filter(affected_days, lambda day: day < load_date))
    overflow_delay = when(load_date > lit(max(calendar, default=None)), LOOKBACK + 1)
    delay = (
        overflow_delay.when(load_date > col("date"), days_late)
        .otherwise(0)
        .alias("delay")
    )
    prices = calendar.number(cleaned_bars).select(
        "symbol", "day_no", delay, "adj_close", *BAR_ORDER
    )
    return last_per_key(prices, ["symbol", "day_no", "delay"], BAR_ORDER)
