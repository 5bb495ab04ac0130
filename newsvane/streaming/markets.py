"""Streaming jobs on price bars, optionally combined with headlines or model scores.

A bar can be restated arbitrarily late, and a new trading day shifts the rows of every symbol.
Watermarked state handles neither case, so these jobs merge each micro-batch into stored tables.
The tables are partitioned by ``period`` (daily by default), so a late bar rewrites only one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsvane.maintenance.bars import CurrentBars
from newsvane.maintenance.market import LatestMarketFeatures
from newsvane.maintenance.signals import LiveAccuracy, LiveSignals
from newsvane.models.forest import Forest
from newsvane.operators.prices import PANEL_KEY, clean_bars
from newsvane.operators.scoring import TitleScorer
from newsvane.schemas import PRICE_FIELDS
from newsvane.settings import SignalThresholds
from newsvane.streaming.runtime import StreamingJob, for_each_batch


def track_current_bars(bars: DataFrame, path: str, period: str = "day") -> StreamingJob:
    """Upsert the latest bar per date and symbol, ignoring older versions that arrive late."""
    table = CurrentBars(bars.sparkSession, path, period)
    writer = for_each_batch(path, table.merge, clean_bars(bars))
    return StreamingJob(
        [writer], lambda: table.read().select(*PANEL_KEY, "bar_id", *PRICE_FIELDS)
    )


def track_market_features(
    bars: DataFrame, folder: str, period: str = "day"
) -> StreamingJob:
    """Maintain the latest returns, moving averages and volatility for each symbol."""
    store = LatestMarketFeatures(bars.sparkSession, folder, period)
    return StreamingJob([for_each_batch(folder, store.apply, bars)], store.read)


def track_signals(
    bars: DataFrame,
    headlines: DataFrame,
    folder: str,
    model: Forest,
    scorer: TitleScorer,
    tension_scores: DataFrame | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> StreamingJob:
    """Maintain each symbol's signal for the latest trading day."""
    store = LiveSignals(
        bars.sparkSession, folder, model, scorer, tension_scores, thresholds
    )
    titles_df = headlines.select("headline_id", "date", "title")
    return StreamingJob(
        [for_each_batch(folder, store.apply, bars, titles_df)], store.read
    )


def track_accuracy(
    scores: DataFrame, bars: DataFrame, folder: str, period: str = "day"
) -> StreamingJob:
    """Update each model's daily accuracy as scores and the corresponding realized prices arrive."""
    store = LiveAccuracy(bars.sparkSession, folder, period)
    return StreamingJob([for_each_batch(folder, store.apply, scores, bars)], store.read)
