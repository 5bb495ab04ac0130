"""Incremental signal and model accuracy updates from batches of prices, headlines and scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from newsvane.maintenance.bars import CurrentBars, StoredCalendar
from newsvane.models.forest import Forest
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.evaluation import accuracy_by
from newsvane.operators.features import build_features_for_days
from newsvane.operators.headlines import deduplicate_by_id
from newsvane.operators.market import LOOKBACK
from newsvane.operators.mood import daily_mood
from newsvane.operators.prices import (
    BAR_SCHEMA,
    clean_bars,
    current_bars,
    build_panel_for_days,
)
from newsvane.operators.relational import join_daily, union_by_name
from newsvane.operators.scoring import TitleScorer, score_titles
from newsvane.operators.signals import (
    SIGNAL_SCHEMA,
    latest_scores,
    join_outcomes,
    next_day_returns,
    signal_table,
    signals_from_scores,
)
from newsvane.schemas import SCHEMAS
from newsvane.settings import SignalThresholds
from newsvane.storage.versioned import VersionedTable


class SignalHistory:
    """Signals for all symbols and dates, with support for backfilling any date range."""

    def __init__(self, spark: SparkSession, path: str, period: str = "month") -> None:
        self._table = VersionedTable(spark, path, SIGNAL_SCHEMA, period)

    def read(self) -> DataFrame:
        """Read the stored signals."""
        return self._table.read()

    def reset(self, signals: DataFrame) -> None:
        """Overwrite the entire history."""
        self._table.overwrite(signals)

    def replace_range(
        self, signals: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Overwrite only the given inclusive date range with the matching rows of ``signals``."""
        days = map(
            date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
        )
        partitions = self._table.periods(self._table.in_stored_periods(days))
        in_range = col("date").between(start_date, end_date)
        unchanged = self._table.read(partitions).filter(~in_range)
        self._table.replace(unchanged.unionByName(signals.filter(in_range)), partitions)


class LiveSignals:
    """Signals for every symbol on the latest trading day.

    The latest day never moves backward, so bars before its lookback window and headlines before
    that day can be evicted. This bounds state to a few weeks of data however long the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Forest,
        scorer: TitleScorer,
        tension: DataFrame | None,
        thresholds: SignalThresholds = SignalThresholds(),
    ) -> None:
        headline_schema = "headline_id bigint, date date, vader_compound double"
        self._model, self._scorer = model, scorer
        self._tension = tension
        self._thresholds = thresholds
        self._bars = VersionedTable(spark, f"{folder}/recent_bars", BAR_SCHEMA, "year")
        self._news = VersionedTable(
            spark, f"{folder}/recent_headlines", headline_schema, "year"
        )
        self._calendar = StoredCalendar(spark, f"{folder}/calendar")
        self._signals = VersionedTable(
            spark, f"{folder}/signals", SIGNAL_SCHEMA, "year"
        )

    def read(self) -> DataFrame:
        """Read the current signals."""
        return self._signals.read()

    def apply(self, bars: DataFrame, headlines: DataFrame) -> None:
        """Ingest raw bars and headlines, either of which may be empty, and rescore all symbols."""
        cleaned_bars = clean_bars(bars)
        calendar = self._calendar.load() | TradingCalendar.of(cleaned_bars)
        self._keep_news(headlines, max(calendar, default=None))
        if not calendar:
            return
        recent_days = calendar.last(LOOKBACK + 1)
        combined_bars = self._bars.read().unionByName(cleaned_bars)
        self._bars.overwrite(current_bars(combined_bars.filter(recent_days.spans())))
        self._calendar.save(calendar)
        symbols = union_by_name(
            self.read().select("symbol"), cleaned_bars.select("symbol")
        )
        sentiment = daily_mood(self._news.read())
        panel = build_panel_for_days(self._bars.read(), symbols, recent_days)
        features = build_features_for_days(
            panel, calendar.last(1), sentiment, self._tension
        )
        self._signals.overwrite(
            signal_table(self._model.score(features), self._thresholds)
        )

    def _keep_news(self, headlines: DataFrame, latest_day: date | None) -> None:
        in_range = col("date") >= latest_day if latest_day else isnotnull("date")
        scored = score_titles(
            deduplicate_by_id(headlines.filter(in_range), "date", "title"), self._scorer
        )
        stored = self._news.read().filter(in_range)
        self._news.overwrite(
            stored.unionByName(scored.select(*stored.columns)).distinct()
        )


class LiveAccuracy:
    """Accuracy per model and date. Scores stay pending, with no timeout, until both prices exist."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "month") -> None:
        accuracy_schema = (
            "model string, date date, n_rows bigint, n_right bigint, accuracy double"
        )
        self._scores = VersionedTable(
            spark, f"{folder}/scores", SCHEMAS["score_log"], period
        )
        self._bars = CurrentBars(spark, f"{folder}/current_bars", period)
        self._calendar = StoredCalendar(spark, f"{folder}/calendar")
        self._accuracy = VersionedTable(
            spark, f"{folder}/accuracy", accuracy_schema, "year"
        )

    def read(self) -> DataFrame:
        """Read each model's accuracy for every date with known outcomes."""
        return self._accuracy.read()

    def apply(self, scores: DataFrame, bars: DataFrame) -> None:
        """Ingest logged scores and raw bars, and recompute accuracy for the affected dates.

        A bar affects the next-day return of both its own date and the previous trading day.
        """
        scored_days = TradingCalendar.of(scores)
        if scored_days:
            stored = self._scores.read(self._scores.periods(scored_days))
            self._scores.replace(latest_scores(stored.unionByName(scores)))
        traded_days = self._bars.merge(clean_bars(bars))
        calendar = self._calendar.load() | traded_days
        self._calendar.save(calendar)

        affected_days = scored_days | calendar.around(traded_days, before=1)
        days = TradingCalendar(self._scores.in_stored_periods(affected_days))
        if not days:
            return
        signals = signals_from_scores(self._scores.read(self._scores.periods(days)))
        returns = next_day_returns(
            self._bars.read_near(calendar.around(days, after=1)), calendar, days
        )
        updates = accuracy_by(join_outcomes(signals, returns), "model", "date")
        partitions = self._accuracy.periods(days)
        unchanged = join_daily(
            self._accuracy.read(partitions),
            days.table(updates.sparkSession),
            "left_anti",
        )
        self._accuracy.replace(unchanged.unionByName(updates), partitions)
