"""Jobs that load, clean and audit daily prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsvane.errors import NotEnoughDataError
from newsvane.operators.bar_history import bar_versions
from newsvane.operators.prices import bar_quality
from newsvane.operators.skew import join_salted
from newsvane.plans.shared import Inputs
from newsvane.schemas import PRICE_FIELDS
from newsvane.sources import price_files
from newsvane.sources.downloads import downloads_to_panel
from newsvane.sources.wide_files import read_wide_files
from newsvane.storage.scratch import cached, output_dir, scratch_dir
from newsvane.storage.tables import write_table

PRICES = "prices"


def ingest_price_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write wide-format vendor downloads as a price panel, mapping tickers to internal symbols.

    Keeps only tracked tickers, and the latest download takes precedence. The date range defaults to
    the three years up to the latest downloaded date. Raises if no price rows are found. Pass a
    ``folder`` of CSV files, one column per field and ticker, to use instead of ``price_downloads``.
    """
    inputs = Inputs(spark, data_dir)
    downloads = (
        read_wide_files(spark, folder) if folder else inputs.read("price_downloads")
    )
    panel = downloads_to_panel(downloads, inputs.read("ticker_aliases"), start, end)
    return write_table(panel, f"{output_dir(spark, out_dir)}/{PRICES}")


def load_wide_price_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Unpivot CSV files with columns such as ``Adj Close_ACME`` and write them in long format.

    Produces one row per file, date and tracked ticker, even if all its values are null.
    Overlapping files are not deduplicated. Raises ``NotEnoughDataError`` if there are no rows.
    """
    aliases = Inputs(spark, data_dir).read("ticker_aliases").select("ticker", "symbol")
    prices = join_salted(read_wide_files(spark, folder), aliases, "ticker")
    if prices.isEmpty():
        raise NotEnoughDataError(
            f"no file in {folder} has a price row of a followed ticker"
        )
    prices = prices.select("download_id", "date", "ticker", "symbol", *PRICE_FIELDS)
    return write_table(prices, f"{output_dir(spark, out_dir)}/wide_file_prices")


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of current prices for every symbol on every date when any symbol traded.

    All market features derive from this panel. Dates without a bar have null values.
    """
    return Inputs(spark, data_dir).panel()


def load_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load a folder of CSV price files into one table, quarantining invalid files and lines.

    If ``folder`` is omitted, files in the ``price_files`` table are staged in a scratch directory.
    """
    out_dir = output_dir(spark, out_dir)
    if folder is None:
        folder = f"{scratch_dir(spark)}/price_files"
        price_files.land_files(Inputs(spark, data_dir).read("price_files"), folder)
    with cached(
        price_files.validate_lines(price_files.read_lines(spark, folder))
    ) as lines:
        accepted, rejected = price_files.split_accepted_rejected(lines)
        write_table(rejected, f"{out_dir}/rejected_price_lines")
        return write_table(accepted, f"{out_dir}/file_prices")


def infer_price_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and missing values of each price file column before loading.

    A type that changes between files, or a false ``file_ok``, indicates schema drift at the
    source.
    """
    return price_files.infer_column_types(Inputs(spark, data_dir).read("price_files"))


def price_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each daily bar, with ``valid_from`` and ``valid_to``.

    Filter on these columns to reproduce the exact prices as of an earlier run.
    """
    versions = bar_versions(Inputs(spark, data_dir).bars)
    return write_table(versions, f"{output_dir(spark, out_dir)}/price_versions")


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw bars that are undated, superseded, unpriced, invalid or late-arriving, per symbol.

    Implausible prices are not filtered out of the panel, so use this report to find them.
    """
    return bar_quality(Inputs(spark, data_dir).read("price_bars"))
