"""Reshape wide-format downloads from market data vendors into long-format price tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from newsvane.errors import MissingColumnsError, NotEnoughDataError
from newsvane.functions.cleaning import finite, parse_day
from newsvane.functions.columns import as_column
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.relational import last_per_key, require_columns
from newsvane.operators.skew import join_salted
from newsvane.schemas import PRICE_FIELDS

DEFAULT_HISTORY = timedelta(days=1095)
MAX_BROADCAST_ALIASES = 500_000
# Matches vendor spellings of the price field names.
FIELD_NAME_PATTERN = "|".join(field.replace("_", "[ _]") for field in PRICE_FIELDS)


def date_range(end: date, start: date | None = None) -> tuple[date, date]:
    """Return the inclusive date range to load. ``start`` defaults to three years before ``end``."""
    return start or end - DEFAULT_HISTORY, end


def explode_ticker_lists(downloads: DataFrame) -> DataFrame:
    """Explode ``tickers`` and its parallel price arrays into one row per ticker.

    Missing, null or short arrays yield nulls.
    """
    require_columns(downloads, "download_id", "date", "tickers", "fetched_at")
    position = col("_place")
    price_cols = {
        field: (
            finite(get(field, position))
            if field in downloads.columns
            else _null_double()
        )
        for field in PRICE_FIELDS
    }
    exploded = downloads.select("*", posexplode("tickers").alias("_place", "ticker"))
    return (
        exploded.withColumns(price_cols)
        .withColumnRenamed("_place", "place")
        .drop("tickers")
    )


def unpivot_ticker_columns(wide_df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Unpivot columns such as ``Adj Close_ACME`` into one row per date and ticker.

    Matching is case-insensitive and treats spaces as underscores. A field without a ticker suffix,
    as in a single-ticker download, applies to all tickers. Missing fields yield nulls.
    """

    def snake_case(name: str) -> str:
        return name.lower().replace(" ", "_")

    columns = {snake_case(name): name for name in wide_df.columns}

    def price_col(field: str, ticker: str) -> Column:
        name = columns.get(snake_case(f"{field}_{ticker}"), columns.get(field))
        return (
            finite(as_column(name).try_cast("double")) if name else _null_double()
        ).alias(field)

    require_columns(wide_df, columns.get("date", "date"))
    structs = [
        struct(
            lit(ticker).alias("ticker"), *(price_col(f, ticker) for f in PRICE_FIELDS)
        )
        for ticker in tickers
    ]
    return wide_df.select(
        parse_day(columns["date"]).alias("date"), inline(array(*structs))
    )


def _tickers_from_columns(df: DataFrame) -> list[str]:
    matches = (
        re.fullmatch(f"(?is)(?:{FIELD_NAME_PATTERN})_(.+)", name) for name in df.columns
    )
    if not (tickers := sorted({match[1] for match in matches if match})):
        raise MissingColumnsError(
            f"found no tickers and no column like Close_ACME: {df.columns}"
        )
    return tickers


def map_tickers(
    prices: DataFrame, aliases: DataFrame, max_broadcast: int = MAX_BROADCAST_ALIASES
) -> DataFrame:
    """Map vendor tickers to internal symbols, dropping tickers that have no alias.

    Uses a broadcast join for up to ``max_broadcast`` aliases. Above that, the join is salted to
    handle skew: a ticker on every watchlist may account for a large share of the rows.
    """
    symbols = aliases.select("ticker", "symbol")
    if symbols.count() <= max_broadcast:
        return prices.join(broadcast(symbols), "ticker").drop("ticker")
    return join_salted(prices, symbols, "ticker").drop("ticker")


def downloads_to_panel(
    downloads: DataFrame,
    aliases: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build a deduplicated price panel for the tracked symbols from overlapping downloads.

    ``downloads`` may have arrays parallel to ``tickers``, have one ``ticker`` per row, or be a
    single wide download with a row per date and a column per field and ticker. ``end`` defaults to
    the latest downloaded date. On conflict, the whole bar comes from the most recently fetched
    download. Raises ``NotEnoughDataError`` if no price rows are found.
    """
    if not {"ticker", "tickers"} & set(downloads.columns):
        long_df = unpivot_ticker_columns(downloads, _tickers_from_columns(downloads))
        downloads = long_df.withColumns(
            {"download_id": lit(0), "fetched_at": col("date")}
        )
    end = end or downloads.agg(F.max("date")).first()[0]
    if end is None:
        raise NotEnoughDataError("there are no price downloads")
    start, end = date_range(end, start)
    in_range = downloads.filter(col("date").between(start, end))
    if "ticker" in downloads.columns:
        prices = map_tickers(in_range.withColumn("place", col("ticker")), aliases)
    else:
        prices = map_tickers(explode_ticker_lists(in_range), aliases)
    calendar = TradingCalendar.of(prices)
    if not calendar:
        raise NotEnoughDataError(
            f"no followed ticker has a price row from {start} to {end}"
        )
    bars = last_per_key(
        prices, ["date", "symbol"], ["fetched_at", "download_id", "place"]
    )
    return calendar.align(bars.select("date", "symbol", *PRICE_FIELDS))


def _null_double() -> Column:
    return lit(None).cast("double")
