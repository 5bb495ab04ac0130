"""Read wide-format vendor CSV files with one row per date and one column per field and ticker.

Columns vary by file, so no single schema fits a directory. The files are read line by line, which
splits large files across tasks, and each line is joined to its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    get,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)

from newsvane.errors import MissingInputError
from newsvane.functions.cleaning import finite, parse_day
from newsvane.operators.skew import join_salted
from newsvane.schemas import PRICE_FIELDS
from newsvane.sources.downloads import FIELD_NAME_PATTERN
from newsvane.sources.price_files import parse_csv_fields, file_id, materialize_lines
from newsvane.storage import filesystem
from newsvane.storage.scratch import materialize

# Matches column names like "Adj Close_ACME" or a flattened pandas MultiIndex, "('Close', 'ACME')".
_COLUMN_PATTERN = rf"(?is)\A(?:\(')?({FIELD_NAME_PATTERN})(?:_(.*)|', '(.*)'\))\z"
_HEADER_PATTERN = '(?i)(?:\\A|,)\\s*"?date"?\\s*(?:,|\\z)'


def _parse_column_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's column positions for the date and for each ticker's six price fields."""

    def group(index: int) -> Column:
        return regexp_extract("name", _COLUMN_PATTERN, index)

    columns = headers.select(
        "download_id",
        expr(
            "array_position(transform(cells, c -> lower(trim(c))), 'date') - 1 AS date_place"
        ),
        posexplode("cells").alias("place", "name"),
    )
    parts = {
        "field": translate(lower(group(1)), " ", "_"),
        "ticker": concat(group(2), group(3)),
    }
    return (
        columns.withColumns(parts)
        .where("field <> ''")
        .groupBy("download_id", "ticker")
        .agg(
            expr("int(max(date_place)) AS date_place"),
            *(
                expr(f"max(if(field = '{name}', place, NULL)) AS {name}")
                for name in PRICE_FIELDS
            ),
        )
        .groupBy("download_id")
        .agg(
            F.max("date_place").alias("date_place"),
            collect_list(struct("ticker", *PRICE_FIELDS)).alias("layout"),
        )
    )


def read_wide_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and unpivot wide files into one row of six price fields per file, date and ticker.

    The header is the line containing a ``Date`` cell, and columns may appear in any order. Field
    names are case-insensitive and tickers are preserved as is. Missing, non-numeric and non-finite
    values become null, and lines without a valid date are skipped. Each row also includes
    ``download_id`` (the file's ``file_id``) and ``fetched_at`` (its modification time).
    """
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"folder not found: {folder}")
    text = regexp_replace("value", "\\A\ufeff", "")
    lines = materialize_lines(
        spark.read.text(str(folder), recursiveFileLookup=True).select(
            file_id().alias("download_id"),
            col("_metadata.file_modification_time").alias("fetched_at"),
            text.rlike(_HEADER_PATTERN).alias("is_header"),
            parse_csv_fields(text).alias("cells"),
        )
    )
    layouts = materialize(_parse_column_layouts(lines.where("is_header")))
    data_rows = join_salted(lines.where("NOT is_header"), layouts, "download_id")
    # Each failed cast throws a costly internal exception, so null out the many empty cells first.
    casts = [
        f"try_cast(nullif(get(cells, {name}), '') AS double) {name}"
        for name in PRICE_FIELDS
    ]
    return (
        data_rows.withColumn("date", parse_day(get("cells", "date_place")))
        .where("date IS NOT NULL")
        .selectExpr("*", "inline(layout)")
        .selectExpr("download_id", "fetched_at", "date", "ticker", *casts)
        .withColumns({name: finite(name) for name in PRICE_FIELDS})
    )
