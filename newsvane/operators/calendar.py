"""Trading calendar shared by all symbols."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, get, lit, posexplode

from newsvane.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    quoted,
)
from newsvane.operators.relational import repartition_by_symbol, join_daily


class TradingCalendar:
    """Sorted dates on which any symbol traded. ``day_no`` is a date's zero-based index.

    Calendar size depends on the length of the history, not on data volume (a century has 36,525
    days). It is therefore stored as a list on the driver, which lets jobs turn "the last 20
    trading days" into a date filter that is pushed down to the scan.
    """

    def __init__(self, dates: Iterable[date] = ()) -> None:
        self.dates = sorted(set(dates))

    @classmethod
    def of(cls, df: DataFrame) -> TradingCalendar:
        """Build a calendar from the distinct non-null dates in ``df``."""
        return cls(
            day for (day,) in df.select("date").distinct().collect() if day is not None
        )

    def __len__(self) -> int:
        return len(self.dates)

    def __iter__(self) -> Iterator[date]:
        return iter(self.dates)

    def __or__(self, other: Iterable[date]) -> TradingCalendar:
        return TradingCalendar([*self, *other])

    def __sub__(self, other: Iterable[date]) -> TradingCalendar:
        return TradingCalendar(set(self).difference(other))

    def last(self, n_days: int) -> TradingCalendar:
        """Return a calendar of the latest ``n_days`` dates."""
        return TradingCalendar(self.dates[-n_days:])

    def around(
        self, days: Iterable[date], before: int = 0, after: int = 0
    ) -> TradingCalendar:
        """Return the dates from ``before`` trading days before each day to ``after`` after it."""
        window_dates = set()
        for day in days:
            start = bisect_left(self.dates, day)
            end = bisect_right(self.dates, day)
            window_dates.update(self.dates[max(start - before, 0) : end + after])
        return TradingCalendar(window_dates)

    def array(self) -> Column:
        """Return all dates as an array literal indexed by ``day_no``."""
        return collection_literal(self.dates, "array<date>")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``(day_no, date)`` row per date."""
        return spark.range(0, 1, 1, 1).select(
            posexplode(self.array()).alias("day_no", "date")
        )

    def on_or_after(self, day: ColumnOrName) -> Column:
        """Return a generator expression for the first trading day on or after ``day``, if any.

        This scans the calendar for each row, so aggregate to one row per date first. Spark never
        inlines a generator into a filter, so it cannot be pushed down below that aggregation.
        """
        day = as_column(day)
        return explode(F.slice(F.filter(self.array(), lambda d: d >= day), 1, 1))

    def before(self, day: ColumnOrName) -> Column:
        """Like ``on_or_after``, but for the last trading day before ``day``, if any."""
        day = as_column(day)
        return explode(F.slice(F.filter(self.array(), lambda d: d < day), -1, 1))

    def spans(self, day: ColumnOrName = "date") -> Column:
        """Check whether ``day`` is within the calendar's range. Supports predicate pushdown."""
        return (
            as_column(day).between(self.dates[0], self.dates[-1])
            if self
            else lit(False)
        )

    def holds(self, day: ColumnOrName = "date") -> Column:
        """Check whether ``day`` is in the calendar, using a boolean mask over its date range."""
        if not self:
            return lit(False)
        start = self.dates[0]
        ordinals = {day.toordinal() for day in self}
        mask = [
            ordinal in ordinals for ordinal in range(min(ordinals), max(ordinals) + 1)
        ]
        return get(
            collection_literal(mask, "array<boolean>"), datediff(day, lit(start))
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``day_no``, keeping only the rows whose date is in the calendar."""
        return join_daily(df.filter(self.spans()), self.table(df.sparkSession), "inner")

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose date is in the calendar."""
        return self.number(df).selectExpr(*map(quoted, df.columns))

    def grid(self, symbols: DataFrame) -> DataFrame:
        """Return the ``(date, symbol)`` cross product of the calendar and ``symbols``."""
        return symbols.select(explode(self.array()).alias("date"), "symbol")

    def align(self, bars: DataFrame) -> DataFrame:
        """Reindex each symbol to the full calendar, with nulls for missing bars.

        ``bars`` must have at most one row per date and symbol, so the calendar length bounds the
        rows per symbol. Each bar is exploded to cover the gap that follows it. This avoids a join
        against a date-symbol grid and needs one shuffle by symbol, which later windows reuse.
        """
        window = "OVER (PARTITION BY symbol ORDER BY day_no)"
        value_columns = [
            quoted(name) for name in bars.columns if name not in ("date", "symbol")
        ]
        return (
            repartition_by_symbol(self.number(bars))
            .selectExpr(
                "*",
                f"if(lag(day_no) {window} IS NULL, 0, day_no) AS _from",
                f"lead(day_no, 1, {len(self)}) {window} - 1 AS _to",
            )
            .selectExpr("*", "explode(sequence(_from, _to)) AS _slot")
            .withColumn("date", self.array()[col("_slot")])
            .selectExpr(
                "date",
                "symbol",
                *(f"if(_slot = day_no, {c}, NULL) AS {c}" for c in value_columns),
            )
        )
