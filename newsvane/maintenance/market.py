"""Incremental market feature updates for new, late-arriving and restated bars."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsvane.maintenance.bars import CurrentBars, StoredCalendar
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.market import (
    LOOKBACK,
    MARKET_FEATURES,
    add_market_features,
    market_feature_table,
)
from newsvane.operators.prices import PANEL_KEY, clean_bars
from newsvane.operators.relational import union_by_name
from newsvane.storage.scratch import cached
from newsvane.storage.versioned import VersionedTable

FEATURE_SCHEMA = "date date, symbol string, " + ", ".join(
    f"{name} double" for name in ("adj_close", *MARKET_FEATURES)
)


class _FeatureStore(ABC):
    """Base class for storing current bars, a calendar and a feature table in one directory."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "month") -> None:
        self._bars = CurrentBars(spark, f"{folder}/current_bars", period)
        self._calendar = StoredCalendar(spark, f"{folder}/calendar")
        self._features = VersionedTable(
            spark, f"{folder}/features", FEATURE_SCHEMA, period
        )

    def read(self) -> DataFrame:
        """Read the stored features."""
        return self._features.read()

    def apply(self, bars: DataFrame) -> None:
        """Ingest a batch of raw bars and refresh the affected features.

        The calendar is saved last, so a retry after a failure can still detect the new dates.
        """
        cleaned_bars = clean_bars(bars)
        days = self._bars.merge(cleaned_bars)
        if days:
            stored_days = self._calendar.load()
            self._refresh(cleaned_bars.select(*PANEL_KEY), days, stored_days)
            self._calendar.save(stored_days | days)

    @abstractmethod
    def _refresh(
        self, keys: DataFrame, days: TradingCalendar, stored_days: TradingCalendar
    ) -> None:
        """Update features for ``keys`` on ``days``; ``stored_days`` is the pre-batch calendar."""

    def _compute(
        self, cells: DataFrame, calendar: TradingCalendar, days: TradingCalendar
    ) -> DataFrame:
        """Compute features for the ``(symbol, day_no)`` cells on ``days`` flagged as ``wanted``.

        The other cells only supply the ``LOOKBACK`` rows preceding each flagged cell.
        """
        prices = self._bars.read_near(days).select(*PANEL_KEY, "adj_close")
        dated_cells = cells.withColumn("date", calendar.array()[col("day_no")])
        features = add_market_features(dated_cells.join(prices, PANEL_KEY, "left"))
        return features.filter("wanted").selectExpr(
            *PANEL_KEY, "adj_close", *MARKET_FEATURES
        )


class MarketFeatureHistory(_FeatureStore):
    """Market features for every symbol and date."""

    def _refresh(
        self, keys: DataFrame, days: TradingCalendar, stored_days: TradingCalendar
    ) -> None:
        calendar = stored_days | days
        latest_day = stored_days.last(1)

        def compute_full_history(bars: DataFrame) -> DataFrame:
            return market_feature_table(
                calendar.align(bars.select(*PANEL_KEY, "adj_close"))
            )

        if not stored_days:
            self._features.overwrite(compute_full_history(self._bars.read()))
            return
        symbols = self._features.read(self._features.periods(latest_day)).filter(
            latest_day.spans()
        )
        new_day_rows = (days - stored_days).grid(symbols)
        changed_keys = keys.join(symbols, "symbol", "left_semi").unionByName(
            new_day_rows
        )
        input_days = calendar.around(days, before=LOOKBACK, after=LOOKBACK)
        updates = self._compute(
            _find_affected_cells(changed_keys, calendar), calendar, input_days
        )
        new_symbols = (
            keys.join(symbols, "symbol", "left_anti").select("symbol").distinct()
        )
        if not new_symbols.isEmpty():
            new_symbol_bars = self._bars.read_near(days).join(
                new_symbols, "symbol", "left_semi"
            )
            updates = updates.unionByName(compute_full_history(new_symbol_bars))
        self._features.upsert(updates, PANEL_KEY)


def _find_affected_cells(
    changed_keys: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the cells whose features depend on ``changed_keys``, plus their lookback cells.

    Each change expands to the rows it affects up to the next change, plus any lookback rows not
    covered by the previous change. The ranges do not overlap, so each cell appears exactly once.
    """
    window = "OVER (PARTITION BY symbol ORDER BY change)"
    first_uncovered = f"lag(change + {LOOKBACK + 1}, 1, 0) {window}"
    next_change = f"lead(change, 1, {len(calendar)}) {window}"
    return (
        calendar.number(changed_keys)
        .selectExpr("symbol", "day_no AS change")
        .distinct()
        .selectExpr(
            "*",
            f"least(change, greatest(change - {LOOKBACK}, {first_uncovered})) AS first",
            f"least(change + {LOOKBACK}, {next_change} - 1) AS last",
        )
        .selectExpr("symbol", "change", "explode(sequence(first, last)) AS day_no")
        .selectExpr("symbol", "day_no", "day_no >= change AS wanted")
    )


class LatestMarketFeatures(_FeatureStore):
    """Market features for each symbol as of its latest date with a non-null price."""

    def _refresh(
        self, keys: DataFrame, days: TradingCalendar, stored_days: TradingCalendar
    ) -> None:
        calendar, stored = stored_days | days, self.read()
        shifted_rows = calendar.around(days - stored_days, after=LOOKBACK).restrict(
            stored
        )
        stale = union_by_name(
            keys.select("symbol"), shifted_rows.select("symbol")
        ).distinct()
        candidates = self._newest_price_candidates(stored, days).join(
            stale, "symbol", "left_semi"
        )
        with cached(
            candidates.groupBy("symbol").agg(expr("max(date) AS date"))
        ) as latest_keys:
            cells = (
                calendar.number(latest_keys)
                .selectExpr(
                    "*", f"explode(sequence(0, least(day_no, {LOOKBACK}))) AS age"
                )
                .selectExpr("symbol", "day_no - age AS day_no", "age = 0 AS wanted")
            )
            input_days = calendar.around(
                TradingCalendar.of(latest_keys), before=LOOKBACK
            )
            updates = self._compute(cells, calendar, input_days)
            self._features.overwrite(
                stored.join(stale, "symbol", "left_anti").unionByName(updates)
            )

    def _newest_price_candidates(
        self, stored: DataFrame, days: TradingCalendar
    ) -> DataFrame:
        """Return candidate keys for each symbol's latest non-null price.

        The latest key is either the stored one or in the batch, unless a restatement set the stored
        price to null. Only then is the full history scanned, and only for the affected symbols.
        """
        affected_bars = self._bars.read_near(days)
        retracted = affected_bars.filter("adj_close IS NULL").join(
            stored, PANEL_KEY, "left_semi"
        )
        sources = [affected_bars, stored]
        if not retracted.isEmpty():
            history = self._bars.read().join(retracted, "symbol", "left_semi")
            sources = [
                affected_bars,
                stored.join(retracted, "symbol", "left_anti"),
                history,
            ]
        return union_by_name(
            *(df.filter("adj_close IS NOT NULL").select(*PANEL_KEY) for df in sources)
        )
