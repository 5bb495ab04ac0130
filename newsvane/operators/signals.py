"""Derive trading signals from predicted probabilities and evaluate their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsvane.functions.signals import confidence, hard_prediction, trade_signal
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.market import forward_return
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import last_per_key, require_columns, top_per_group
from newsvane.settings import SignalThresholds

SCORE_KEY = ["model", "date", "symbol"]
# Deduplication order: the last logged score for each key is kept.
SCORE_ORDER = ["scored_at", "score_id"]
SIGNAL_SCHEMA = (
    "date date, symbol string, signal string, p_up double, confidence double"
)


def add_signals(
    scored: DataFrame, thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Add ``prediction``, ``signal`` and ``confidence`` to rows with a probability ``p_up``."""
    return scored.withColumns(
        {
            "prediction": hard_prediction("p_up"),
            "signal": trade_signal("p_up", thresholds.buy, thresholds.sell),
            "confidence": confidence("p_up"),
        }
    )


def signal_table(
    scored: DataFrame, thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Convert scored rows to the trader-facing ``SIGNAL_SCHEMA``."""
    return add_signals(scored, thresholds).selectExpr(
        *PANEL_KEY, "signal", "p_up", "confidence"
    )


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest logged score for each model, date and symbol."""
    require_columns(score_log, *SCORE_KEY, "score", *SCORE_ORDER)
    return last_per_key(score_log, SCORE_KEY, SCORE_ORDER)


def signals_from_scores(
    scores: DataFrame, thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Derive signals from ``latest_scores``. A score that is not in [0, 1] retracts its signal."""
    valid = scores.filter("score BETWEEN 0 AND 1").selectExpr(
        *SCORE_KEY, "score AS p_up"
    )
    return add_signals(valid, thresholds)


def next_day_returns(
    bars: DataFrame, calendar: TradingCalendar, days: TradingCalendar
) -> DataFrame:
    """Compute each symbol's ``fwd_return`` from ``days`` to the next trading day, dropping nulls.

    ``bars`` must be current bars. Only ``days`` and the trading day after each are read.
    """
    panel = calendar.around(days, after=1).align(bars.select(*PANEL_KEY, "adj_close"))
    returns = panel.select(*PANEL_KEY, forward_return().alias("fwd_return"))
    return days.restrict(returns.filter("fwd_return IS NOT NULL"))


def join_outcomes(signals: DataFrame, returns: DataFrame) -> DataFrame:
    """Inner join signals to their forward returns, adding the ``label`` and a ``hit`` flag."""
    return signals.join(returns, PANEL_KEY).selectExpr(
        *SCORE_KEY,
        "p_up",
        "prediction",
        "signal",
        "fwd_return",
        "int(fwd_return > 0) AS label",
        "CASE signal WHEN 'BUY' THEN fwd_return > 0 WHEN 'SELL' THEN fwd_return <= 0 END AS hit",
    )


def signal_streaks(signals: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical signals for each model and symbol."""
    over_clause = "OVER (PARTITION BY model, symbol ORDER BY date)"
    return (
        signals.selectExpr("*", f"lag(signal) {over_clause} AS previous")
        .selectExpr(
            "*", f"count_if(signal IS DISTINCT FROM previous) {over_clause} AS run"
        )
        .groupBy("model", "symbol", "run")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("min(signal) AS signal"),
            expr("min_by(previous, date) AS previous_signal"),
            expr("count(*) AS n_rows"),
            expr("avg(confidence) AS mean_confidence"),
        )
        .drop("run")
    )


def strongest_signals(signals: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` strongest BUY and ``k`` strongest SELL signals per model and date."""
    keys = ["model", "date", "signal"]
    strength = expr("if(signal = 'BUY', p_up, -p_up)").desc()
    ranked = top_per_group(
        signals.filter("signal <> 'HOLD'"), keys, [strength, "symbol"], k
    )
    return ranked.selectExpr(*keys, "place", "symbol", "p_up", "confidence")
