"""Trading signals derived from the predicted probability of a price increase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from newsvane.functions.columns import ColumnOrName, as_column


def trade_signal(
    p_up: ColumnOrName, buy_threshold: float | Column, sell_threshold: float | Column
) -> Column:
    """Return BUY if ``p_up >= buy_threshold``, else SELL if ``<= sell_threshold``, else HOLD."""
    p_up = as_column(p_up)
    return (
        when(p_up >= buy_threshold, "BUY")
        .when(p_up <= sell_threshold, "SELL")
        .otherwise("HOLD")
    )


def confidence(p_up: ColumnOrName) -> Column:
    """Return the distance of ``p_up`` from 0.5, scaled to [0, 1]."""
    return F.abs(as_column(p_up) - 0.5) * 2


def hard_prediction(p_up: ColumnOrName) -> Column:
    """Return 1 if ``p_up`` exceeds 0.5, else 0."""
    return (as_column(p_up) > 0.5).cast("int")


def position_return(signal: ColumnOrName, forward_return: ColumnOrName) -> Column:
    """Compute a signal's return: the forward return for BUY, negated for SELL, null for HOLD."""
    signal = as_column(signal)
    return_col = as_column(forward_return)
    return when(signal == "BUY", return_col).when(signal == "SELL", -return_col)
