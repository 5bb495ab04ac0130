"""Return, trend and volatility features per symbol.

The input is a panel with one row per symbol and trading day, so each window partition is bounded
by the calendar length. Spans are measured in panel rows, including days with a null price.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from newsvane.operators.relational import require_columns

RETURN_SPANS = (1, 5)
AVERAGE_SPANS = (5, 20)
VOLATILITY_SPAN = 10
MARKET_FEATURES = (
    *(f"ret_{span}d" for span in RETURN_SPANS),
    *(f"ma_{span}d" for span in AVERAGE_SPANS),
    f"vol_{VOLATILITY_SPAN}d",
)
# Maximum number of preceding rows that a row's features depend on.
LOOKBACK = max(*RETURN_SPANS, max(AVERAGE_SPANS) - 1, VOLATILITY_SPAN)

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY date"


def _rolling_aggregate(aggregate: str, span: int) -> Column:
    return expr(
        f"{aggregate} OVER ({SYMBOL_WINDOW} ROWS BETWEEN {span - 1} PRECEDING AND CURRENT ROW)"
    )


def past_return(span: int) -> Column:
    """Compute the trailing ``span``-row return; null if a price is missing or the divisor is 0."""
    return expr(
        f"try_divide(adj_close, lag(adj_close, {span}) OVER ({SYMBOL_WINDOW})) - 1"
    )


def forward_return(horizon: int = 1) -> Column:
    """Compute the ``horizon``-row forward return; null for a missing price or a zero divisor."""
    return expr(
        f"try_divide(lead(adj_close, {horizon}) OVER ({SYMBOL_WINDOW}), adj_close) - 1"
    )


def add_market_features(panel: DataFrame) -> DataFrame:
    """Add returns, moving averages and the sample standard deviation of daily returns.

    Averages and volatility ignore nulls. No feature looks ahead to a later row.
    """
    require_columns(panel, "date", "symbol", "adj_close")
    returns = {f"ret_{span}d": past_return(span) for span in RETURN_SPANS}
    averages = {
        f"ma_{span}d": _rolling_aggregate("avg(adj_close)", span)
        for span in AVERAGE_SPANS
    }
    volatility = _rolling_aggregate("stddev_samp(ret_1d)", VOLATILITY_SPAN)
    return panel.withColumns(returns | averages).withColumn(
        f"vol_{VOLATILITY_SPAN}d", volatility
    )


def market_feature_table(panel: DataFrame) -> DataFrame:
    """Return the key columns, adjusted close and market features of each panel row."""
    return add_market_features(panel).selectExpr(
        "date", "symbol", "adj_close", *MARKET_FEATURES
    )


def exponential_features(
    panel: DataFrame, trend_span: int = 20, volatility_span: int = 10
) -> DataFrame:
    """Compute exponentially weighted price and volatility over each symbol's full history.

    A null value carries the previous result forward without decay. The calculation is recursive,
    which a window function cannot express, so it runs in pandas for each symbol.
    """
    require_columns(panel, "date", "symbol", "adj_close")
    ema_col = f"ema_{trend_span}d"
    vol_col = f"ewm_vol_{volatility_span}d"

    def compute_ewm(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        prices = group["adj_close"].to_pandas()
        squared_returns = group["ret_1d"].to_pandas() ** 2
        ema = prices.ewm(span=trend_span, adjust=False, ignore_na=True).mean()
        variance = squared_returns.ewm(
            span=volatility_span, adjust=False, ignore_na=True
        ).mean()
        columns = [
            group["date"],
            group["symbol"],
            pa.array(ema),
            pa.array(variance**0.5),
        ]
        return pa.table(columns, names=["date", "symbol", ema_col, vol_col])

    return (
        panel.select("date", "symbol", "adj_close", past_return(1).alias("ret_1d"))
        .groupBy("symbol")
        .applyInArrow(
            compute_ewm, f"date date, symbol string, {ema_col} double, {vol_col} double"
        )
    )
