"""Storage for the current bars and trading calendar used by incremental price jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.prices import BAR_SCHEMA, current_bars
from newsvane.storage import filesystem
from newsvane.storage.versioned import VersionedTable


class CurrentBars:
    """The most recently loaded bar per date and symbol, regardless of batch arrival order."""

    def __init__(self, spark: SparkSession, path: str, period: str = "month") -> None:
        self._table = VersionedTable(spark, path, BAR_SCHEMA, period)

    def merge(self, cleaned_bars: DataFrame) -> TradingCalendar:
        """Upsert a batch of ``clean_bars`` output and return the dates it covers."""
        days = TradingCalendar.of(cleaned_bars)
        if days:
            self._table.replace(
                current_bars(self.read_near(days).unionByName(cleaned_bars))
            )
        return days

    def read(self) -> DataFrame:
        """Read all current bars."""
        return self._table.read()

    def read_near(self, days: TradingCalendar) -> DataFrame:
        """Read the current bars from the partitions containing ``days``, pruning all others."""
        return self._table.read(self._table.periods(days))


@dataclass(frozen=True)
class StoredCalendar:
    """A trading calendar in a text file, versioned by length since dates are never removed."""

    spark: SparkSession
    path: str

    def load(self) -> TradingCalendar:
        """Load the latest (longest) calendar, or an empty one if none has been saved."""
        files = filesystem.glob(self.spark, f"{self.path}/*-days.txt")
        text = filesystem.read_text(self.spark, max(files)) if files else ""
        return TradingCalendar(map(date.fromisoformat, text.split()))

    def save(self, calendar: TradingCalendar) -> None:
        """Write the calendar atomically so that readers never see a partial file."""
        target = f"{self.path}/{len(calendar):07d}-days.txt"
        if not filesystem.exists(self.spark, target):
            filesystem.write_text_atomically(
                self.spark, target, "\n".join(map(date.isoformat, calendar))
            )
