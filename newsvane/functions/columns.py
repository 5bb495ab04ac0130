"""Helpers for column references and literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict.

    ``F.lit`` builds one expression per element, which is slow for a calendar or a word list.
    """
    return from_json(
        lit(json.dumps(value, default=str, separators=(",", ":"))), data_type
    )
