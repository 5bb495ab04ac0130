"""Ingest manually uploaded CSV price files whose headers vary from file to file.

Spark's CSV reader applies one header to a whole directory and does not expose line numbers, so the
files are read as text and each line is joined to its own file's header.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    spark_partition_id,
    split,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsvane.errors import MissingInputError
from newsvane.functions.cleaning import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    normalize_symbol,
    parse_day,
    parse_decimal,
    trim_whitespace,
)
from newsvane.schemas import PANEL_SCHEMA, PRICE_FIELDS
from newsvane.session import shuffle_partitions
from newsvane.storage import filesystem
from newsvane.storage.scratch import materialize

ACCEPTED_SCHEMA = f"file_id bigint, line_no bigint, {PANEL_SCHEMA}"
REJECTED_SCHEMA = "file_id bigint, line_no bigint, reason string, line string"
REQUIRED_COLUMNS = ("date", "symbol", "adj_close")
# Strings treated as missing values.
NULL_MARKERS = ("", "NA", "NaN", "null", "None")

# Spark lists directories in parallel once there are more than 32 of them.
_MIN_SHARDS = 40
# By default Spark counts each file as at least 4 MB, producing one task and one output part file
# per 32 small files. Opening a file costs about as much as parsing this much text.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "32k"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def land_files(files: DataFrame, folder: str) -> None:
    """Write each ``content`` value to its own file under ``folder/shard=<n>/file_id=<id>``.

    Sharding keeps directories small and lets them be written and listed in parallel. On a mounted
    file system, tasks write the files directly, because Hadoop adds a checksum file to each one
    and, without its native library, spawns three processes to set their permissions.
    """
    spark = files.sparkSession
    sharded = (
        files.select("file_id", "content")
        .repartition(max(_MIN_SHARDS, shuffle_partitions(spark)), "file_id")
        .withColumn("shard", spark_partition_id())
    )
    if (local_path := filesystem.mounted_path(spark, folder)) is None:
        sharded.write.partitionBy("shard", "file_id").text(folder)
        return
    Path(local_path).mkdir(parents=True)
    contents = sharded.selectExpr(
        "shard", "file_id", "binary(coalesce(content, '')) AS content"
    )
    contents.sortWithinPartitions("file_id").foreachPartition(
        partial(_write_files, local_path)
    )


def _write_files(folder: str, rows: Iterator[Row]) -> None:
    """Write each file atomically, so a retried task never leaves a partial file."""
    for subdir, file_rows in groupby(
        rows, lambda row: f"shard={row.shard}/file_id={row.file_id}"
    ):
        target = Path(folder, subdir, "content.txt")
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path = Path(filesystem.temp_sibling_path(target.as_posix()))
        temp_path.write_bytes(b"".join(row.content + b"\n" for row in file_rows))
        temp_path.replace(target)


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize rows read from text files, packing many small files into each task.

    An explicit ``spark.sql.files.openCostInBytes`` setting on the session is left unchanged.
    """
    conf = lines.sparkSession.conf
    if conf.get(_OPEN_COST_SETTING, None) is not None:
        return materialize(lines)
    conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    try:
        return materialize(lines)
    finally:
        conf.unset(_OPEN_COST_SETTING)


def file_id() -> Column:
    """Return the input file's ID from its ``file_id=<id>`` directory, or a hash of its path."""
    path = col("_metadata.file_path")
    parsed_id = regexp_extract(path, r"/file_id=(-?[0-9]+)/[^/]+\z", 1).try_cast(
        "bigint"
    )
    return coalesce(parsed_id, xxhash64(path))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's files as ``(file_id, header, line_no, line)``, with 1-based line numbers.

    A large file is read as multiple input splits. Lines are numbered within each split, then
    offset by the line counts of the preceding splits.
    """
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"folder not found: {folder}")
    lines = materialize_lines(
        spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True).select(
            file_id().alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    file_window = "OVER (PARTITION BY file_id ORDER BY split)"
    splits = (
        lines.groupBy("file_id", "split")
        .agg(expr("count(*) AS n_lines"), expr("min(struct(place, line)) AS head"))
        .selectExpr(
            "file_id",
            "split",
            f"first(head.line) {file_window} AS first_line",
            f"sum(n_lines) {file_window} - n_lines - head.place + 1 AS shift",
        )
        .withColumn("header", _parse_header(col("first_line")))
    )
    with_offsets = lines.join(splits, ["file_id", "split"])
    return with_offsets.selectExpr(
        "file_id", "header", "place + shift AS line_no", "line"
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Like ``read_lines``, but for files stored in a ``content`` column."""
    lines = split(regexp_replace("content", "\\A\ufeff", ""), r"\r?\n")
    return (
        files.select("file_id", lines.alias("lines"))
        .withColumn("header", _parse_header(col("lines")[0]))
        .selectExpr("file_id", "header", "posexplode_outer(lines) AS (line_no, line)")
        .withColumn("line_no", expr("line_no + 1L"))
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse one line of standard CSV into an array of fields."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names, replacing spaces with underscores."""
    names = parse_csv_fields(line)
    return transform(
        names, lambda name: translate(lower(trim_whitespace(name)), " ", "_")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` and ``file_ok``, true if the header has all required columns."""
    file_ok = size(array_except(lit(list(REQUIRED_COLUMNS)), "header")) == 0
    return lines.withColumns(
        {"fields": parse_csv_fields(col("line")), "file_ok": file_ok}
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a price bar, adding a rejection ``reason`` if it is invalid.

    A file missing a required column is rejected entirely and reported once, as its header line.
    Empty lines are skipped. Only rejected rows retain the raw ``line``.
    """

    def get_field(name: str) -> Column:
        return expr(f"get(fields, cast(array_position(header, '{name}') AS int) - 1)")

    reason_expr = """
        CASE WHEN NOT file_ok THEN 'required column missing'
             WHEN size(fields) <> size(header) THEN 'wrong number of fields'
             WHEN symbol = '' THEN 'empty symbol'
             WHEN date IS NULL THEN 'invalid date' END
    """
    bar_cols = {
        "date": parse_day(get_field("date")),
        "symbol": normalize_symbol(get_field("symbol")),
        **{name: parse_decimal(get_field(name)) for name in PRICE_FIELDS},
    }
    return (
        _with_fields(lines)
        .filter("if(file_ok, line_no > 1 AND line <> '', line_no = 1)")
        .withColumns(bar_cols)
        .withColumn("reason", expr(reason_expr))
        .selectExpr(
            "file_id",
            "line_no",
            *bar_cols,
            "reason",
            "nvl2(reason, line, NULL) AS line",
        )
    )


def split_accepted_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate_lines`` into accepted price rows and quarantined rows."""
    accepted = lines.filter("reason IS NULL").to(StructType.fromDDL(ACCEPTED_SCHEMA))
    return accepted, lines.filter("reason IS NOT NULL").to(
        StructType.fromDDL(REJECTED_SCHEMA)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file.

    ``symbol`` is always a string, to preserve leading zeros in tickers such as 00417.
    """
    # Keep the header row, with null values, so that header-only files still report their columns.
    cells = (
        _with_fields(_explode_lines(files))
        .filter("line <> '' AND size(fields) = size(header)")
        .selectExpr("*", "posexplode_outer(header) AS (place, column_name)")
        .withColumns({"value": expr("if(line_no > 1, fields[place], NULL)")})
    )
    value = col("value")
    is_missing = value.isin(*NULL_MARKERS)
    counts = cells.groupBy("file_id", "place", "column_name", "file_ok").agg(
        count_if(~is_missing).alias("n_values"),
        count_if(is_missing).alias("n_missing"),
        count_if(value.rlike(INTEGER_PATTERN)).alias("n_integers"),
        count_if(value.rlike(DECIMAL_PATTERN)).alias("n_decimals"),
    )
    return counts.selectExpr(
        "file_id",
        "place + 1 AS place",
        "column_name",
        """CASE WHEN column_name = 'symbol' THEN 'string'
                WHEN n_values = 0 THEN NULL
                WHEN n_integers = n_values THEN 'bigint'
                WHEN n_decimals = n_values THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "n_values",
        "n_missing",
        "file_ok",
    )
