"""Generic DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, explode, lit, trunc
from pyspark.sql.types import NumericType

from newsvane.errors import MissingColumnsError
from newsvane.functions.columns import ColumnOrName, quoted
from newsvane.session import shuffle_partitions


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail fast with ``MissingColumnsError`` if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"missing required columns {missing}; found {df.columns}"
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts first by ``order``."""
    return _one_per_key(df, keys, [asc(quoted(name)) for name in order])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by ``order``."""
    return _one_per_key(df, keys, [desc(quoted(name)) for name in order])


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups are not fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def cross_join_values(df: DataFrame, **values_by_column: Sequence[object]) -> DataFrame:
    """Cross join ``df`` with small lists of literals, adding one column per keyword argument."""
    for name, values in values_by_column.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def join_daily(df: DataFrame, daily_df: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast join a table that was aggregated to one row per date.

    Such a table grows by at most 366 rows a year regardless of data volume, so it is safe to
    broadcast, and ``df`` keeps its partitioning.
    """
    return df.join(broadcast(daily_df), "date", how)


def repartition_by_symbol(df: DataFrame) -> DataFrame:
    """Repartition rows that are unique per date and symbol for per-symbol window functions.

    The partition count is explicit because adaptive query execution would coalesce partitions by
    byte size, and these narrow rows are far more expensive to process than their size suggests.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), "symbol")


def month_of(date_col: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(date_col, "month").alias("month")
