"""Normalization of inconsistently formatted symbols, dates and numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, upper, when

from newsvane.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``F.trim`` strips only ASCII spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def normalize_symbol(symbol: ColumnOrName) -> Column:
    """Trim and uppercase a symbol, keeping it a string to preserve leading zeros."""
    return upper(trim_whitespace(symbol))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date, ignoring any time suffix; return null for invalid input."""
    return regexp_extract(trim_whitespace(text), _ISO_DATE_PATTERN, 1).try_cast("date")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double; null for ``NA``, ``NaN``, thousands separators, etc."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null.

    Spark orders NaN above all numbers, so it would otherwise be mistaken for a large gain.
    """
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)
