"""Read and write whole tables. Paths ending in ``.csv`` use CSV; all others use Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from newsvane.errors import MissingInputError
from newsvane.functions.columns import collection_literal
from newsvane.storage import filesystem

log = logging.getLogger(__name__)

# Spark's CSV defaults escape with a backslash, trim values and split records at every line break.
# These options use standard CSV instead, so any title round-trips unchanged.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_READ = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}
_CSV_WRITE = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multi-line CSV files are not splittable across tasks, so cap the rows per file.
_CSV_ROWS_PER_FILE = 1_000_000
# Columns read as strings even if every value looks numeric.
_TEXT_COLUMNS = frozenset({"symbol", "ticker", "title", "url"})


def _is_csv(path: str) -> bool:
    return str(path).rstrip("/").endswith(".csv")


def _csv_schema(spark: SparkSession, path: str, declared: StructType) -> StructType:
    """Apply declared types to the file's columns. Only undeclared ones trigger schema inference."""
    known_types = {field.name: field.dataType for field in declared}
    known_types.update(
        {name: StringType() for name in _TEXT_COLUMNS - known_types.keys()}
    )
    schema = spark.read.options(**_CSV_READ).csv(path).schema
    if not known_types.keys() >= set(schema.names):
        schema = spark.read.options(**_CSV_READ).csv(path, inferSchema=True).schema
    return StructType(
        [StructField(f.name, known_types.get(f.name, f.dataType)) for f in schema]
    )


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    return (
        reader.options(**_CSV_READ).csv(path) if _is_csv(path) else reader.parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read all columns of a table, raising ``MissingInputError`` if the path does not exist.

    ``schema`` declares column types for CSV, matched by name. Parquet uses its embedded schema.
    """
    path = str(path)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"table not found: {path}")
    if not _is_csv(path):
        return spark.read.parquet(path)
    declared = StructType.fromDDL(schema) if schema else StructType()
    return _read(spark, path, _csv_schema(spark, path, declared))


def with_file_order(df: DataFrame, col_name: str) -> DataFrame:
    """Add a sort key of file path and row position. Call directly on ``read_table`` output."""
    sort_keys = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn(col_name, F.struct(*sort_keys))


def read_optional(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame | None:
    """Read an optional table, returning None if it is missing or empty."""
    if not filesystem.exists(spark, path):
        return None
    df = read_table(spark, path, schema)
    return None if df.isEmpty() else df


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from a literal; ``createDataFrame`` would start Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    array_literal = collection_literal(records, f"array<{struct.simpleString()}>")
    return spark.range(0, 1, 1, 1).select(inline(array_literal))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, *, skip_empty: bool = False) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back.

    With ``skip_empty``, empty input is not written and any existing table is left unchanged. The
    check triggers an extra action, so use it when ``df`` is materialized, cached or cheap to probe.
    """
    spark, path = df.sparkSession, str(path)
    if skip_empty and df.isEmpty():
        log.warning("no rows for %s; nothing written", path)
        return empty_table(spark, df.schema)
    writer = df.write.mode("overwrite")
    if _is_csv(path):
        writer.options(**_CSV_WRITE, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)
    else:
        writer.parquet(path)
    return _read(spark, path, df.schema)
