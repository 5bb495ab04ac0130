"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsvane.plans.sql import build_query
from newsvane.schemas import SCHEMAS


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@cache
def sql_result(folder: str, name: str) -> pa.Table:
    """Run the named library query in DuckDB against ``folder`` and cache the result."""
    return run_sql(folder, build_query(name))


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            path = Path(folder, f"{view}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(view)
        return pa.table(connection.sql(query))


def copy_tables(source_dir: str, target_dir: Path, without: Sequence[str] = ()) -> str:
    """Copy the input tables to a directory that a test can modify and return its path."""
    target_dir.mkdir()
    for name in SCHEMAS.keys() - set(without):
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing all (positive, negative) pairs, counting ties as half."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing the accumulator each time a row is read."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def find_leaf_index(nodes: Sequence[dict], row: Mapping[str, object]) -> int:
    """Traverse one tree node by node and return the index of the leaf that the row reaches."""
    index = 0
    while (feature := nodes[index]["feature"]) is not None:
        value = feature == f"sym_{row['symbol']}" or row.get(feature) or 0
        index = nodes[index][
            "left_node" if value <= nodes[index]["threshold"] else "right_node"
        ]
    return index


def predict_forest(trees: Sequence[Sequence[dict]], row: Mapping[str, object]) -> float:
    """Return the row's leaf value averaged over all trees."""
    return sum(nodes[find_leaf_index(nodes, row)]["up_share"] for nodes in trees) / len(
        trees
    )
