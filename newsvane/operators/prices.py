"""Build the price panel, with one row per symbol and trading day, from raw daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from newsvane.functions.cleaning import finite, has_text, normalize_symbol
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.relational import last_per_key, require_columns
from newsvane.schemas import PANEL_SCHEMA, PRICE_FIELDS

PANEL_KEY = ["date", "symbol"]
# Deduplication order: the last bar for each symbol and date is the current one.
BAR_ORDER = ["loaded_at", "bar_id"]
BAR_SCHEMA = f"{PANEL_SCHEMA}, loaded_at timestamp_ntz, bar_id bigint"


def clean_bars(bars: DataFrame) -> DataFrame:
    """Normalise symbols, null out NaN and infinity, and drop bars without a symbol or date.

    The result conforms to ``BAR_SCHEMA``. Only the key and ``adj_close`` are required, so a plain
    price table with one row per key is valid input; missing columns are filled with nulls.
    """
    require_columns(bars, *PANEL_KEY, "adj_close")
    casts = [
        f"try_cast({name if name in bars.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in map(str.split, BAR_SCHEMA.split(","))
    ]
    clean_cols = {
        "symbol": normalize_symbol("symbol"),
        **{c: finite(c) for c in PRICE_FIELDS},
    }
    return (
        bars.selectExpr(*casts)
        .filter(isnotnull("date") & has_text("symbol"))
        .withColumns(clean_cols)
    )


def current_bars(cleaned: DataFrame) -> DataFrame:
    """Return the last-loaded bar per symbol and date. Its nulls are not filled from older bars."""
    return last_per_key(cleaned, PANEL_KEY, BAR_ORDER)


def build_panel(cleaned: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Build a panel of current prices for every symbol and every date in the calendar.

    Days on which a symbol did not trade have null prices. They are neither dropped nor filled,
    because they count towards the row-based windows of the rolling features.
    """
    return calendar.align(current_bars(cleaned).drop(*BAR_ORDER))


def build_panel_for_days(
    cleaned: DataFrame, symbols: DataFrame, days: TradingCalendar
) -> DataFrame:
    """Build the panel for ``days`` and all ``symbols``, even those with no bar on these days."""
    bars = current_bars(cleaned.filter(days.spans())).drop(*BAR_ORDER)
    return days.grid(symbols.select("symbol").distinct()).join(bars, PANEL_KEY, "left")


def bar_quality(bars: DataFrame) -> DataFrame:
    """Count undated, superseded, unpriced, invalid and late-arriving bars per symbol.

    Bars without a symbol are counted in one row whose symbol is null.
    """
    require_columns(bars, *PANEL_KEY, "adj_close", "high", "low", *BAR_ORDER)
    price = finite("adj_close")
    quality_checks = {
        "n_no_price": price.isNull(),
        "n_not_positive": price <= 0,
        "n_inverted": finite("high") < finite("low"),
        "n_late": expr("date(loaded_at) > date"),
    }
    flagged = bars.select(
        "bar_id",
        "date",
        when(has_text("symbol"), normalize_symbol("symbol")).alias("symbol"),
        *(condition.alias(name) for name, condition in quality_checks.items()),
    ).distinct()
    return flagged.groupBy("symbol").agg(
        expr("count(*) AS n_bars"),
        expr("count_if(date IS NULL) AS n_no_date"),
        expr("count(date) - count(DISTINCT date) AS n_superseded"),
        *(expr(f"count_if({name}) AS {name}") for name in quality_checks),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
