"""Labels derived from forward returns and manual annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from newsvane.functions.cleaning import trim_whitespace
from newsvane.functions.columns import ColumnOrName, as_column

# Accepted label values for the bullish and bearish classes.
BULLISH_LABELS = ("buy", "long", "up", "positive", "bull", "increase", "1", "true")
BEARISH_LABELS = ("sell", "short", "down", "negative", "bear", "decrease", "0", "false")


def direction_label(forward_return: ColumnOrName) -> Column:
    """Label positive returns BUY and zero or negative returns SELL; null stays null."""
    return_col = as_column(forward_return)
    return when(return_col > 0, "BUY").when(return_col <= 0, "SELL")


def threshold_label(forward_return: ColumnOrName, threshold: float) -> Column:
    """Return BUY strictly above ``threshold``, SELL strictly below ``-threshold``, else null."""
    return_col = as_column(forward_return)
    return when(return_col > threshold, "BUY").when(return_col < -threshold, "SELL")


def binary_from_text(label: ColumnOrName) -> Column:
    """Map bullish labels to 1, bearish labels to 0, and all others (including HOLD) to null."""
    normalized = lower(trim_whitespace(as_column(label).cast("string")))
    return when(normalized.isin(*BULLISH_LABELS), 1).when(
        normalized.isin(*BEARISH_LABELS), 0
    )


def binary_from_number(label: ColumnOrName) -> Column:
    """Convert numeric 1 and 0, including doubles, to integer labels; other values become null."""
    label = as_column(label)
    return when(label == 1, 1).when(label == 0, 0)
