"""Jobs that generate BUY, SELL and HOLD signals from a saved forest or logged scores.

The forest is loaded from ``model_dir`` if given, otherwise from the ``forest_trees`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsvane.maintenance.signals import SignalHistory
from newsvane.models.explain import shapley_values, zero_fill_impact
from newsvane.models.forest import Forest
from newsvane.operators import features, signals
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.prices import build_panel_for_days
from newsvane.plans.shared import Inputs, ReportInputs
from newsvane.settings import SignalThresholds
from newsvane.storage.scratch import cached, output_dir
from newsvane.storage.tables import read_table, write_table

LATEST_SIGNALS = "signals_latest.csv"
SIGNAL_HISTORY = "signal_history"


def latest_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feature_table: str | None = None,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Write one signal per symbol for the latest trading day to CSV.

    Features are read from ``feature_table`` if given. Otherwise they are computed from only that
    day's headlines and the last 20 days of prices.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.forest(model_dir)
    if feature_table:
        features_df = features.latest_vectors(read_table(spark, feature_table))
    else:
        features_df = inputs.features_on(inputs.calendar.last(1))
    with cached(signals.signal_table(model.score(features_df), thresholds)) as df:
        return write_table(
            df, f"{output_dir(spark, out_dir)}/{LATEST_SIGNALS}", skip_empty=True
        )


def explain_latest_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Decompose each symbol's latest probability into per-feature contributions.

    Contributions are exact Shapley values. They sum to the difference from ``base_p_up``, the
    probability with all features at 0. The ``symbol`` feature groups all symbol indicators.
    """
    inputs = ReportInputs(spark, data_dir)
    model = inputs.forest(model_dir)
    features_df = inputs.features_on(inputs.calendar.last(1))
    contributions_df = shapley_values(
        model, features_df, features.feature_columns(features_df)
    )
    return signals.add_signals(contributions_df, thresholds).select(
        "date", "symbol", "signal", "p_up", "base_p_up", "feature", "contribution"
    )


def latest_scoring_matrix(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the model input for the merged table's latest day, showing zero-filled features.

    The merged table has no market features, so this shows why it must not be scored directly.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.forest(model_dir)
    latest_day = inputs.calendar.last(1)
    joined_df = features.join_sentiment(
        build_panel_for_days(inputs.bars, inputs.bars, latest_day),
        inputs.mood(days=latest_day),
    )
    merged_df = features.join_tension_readings(joined_df, inputs.tension)
    features_df = features.average_vectors_per_symbol(
        merged_df, features.feature_columns(merged_df)
    )
    return features.scoring_matrix(features_df, model.tested)


def backfill_signal_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Backfill the signal history for all dates, then rescore the latest, incomplete month.

    Use ``rerun_signal_history`` to rescore other dates later.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.forest(model_dir)
    history = SignalHistory(spark, f"{output_dir(spark, out_dir)}/{SIGNAL_HISTORY}")
    history.reset(signals.signal_table(model.score(inputs.features()), thresholds))
    for latest_day in inputs.calendar.last(1):
        _rescore_date_range(
            history, inputs, model, latest_day.replace(day=1), latest_day, thresholds
        )
    return history.read()


def rerun_signal_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    start: date,
    end: date,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Rescore a range of dates in a stored signal history, leaving all other dates untouched."""
    inputs = Inputs(spark, data_dir)
    history = SignalHistory(spark, f"{out_dir}/{SIGNAL_HISTORY}")
    _rescore_date_range(
        history, inputs, inputs.forest(model_dir), start, end, thresholds
    )
    return history.read()


def _rescore_date_range(
    history: SignalHistory,
    inputs: Inputs,
    model: Forest,
    start: date,
    end: date,
    thresholds: SignalThresholds,
) -> None:
    days = TradingCalendar(day for day in inputs.calendar if start <= day <= end)
    scored_df = model.score(inputs.features_on(days))
    history.replace_range(signals.signal_table(scored_df, thresholds), start, end)


def missing_feature_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Simulate missing features by rescoring all rows with one feature at a time set to 0.

    Returns the mean and maximum change in probability and the count of flipped signals per feature.
    """
    inputs = ReportInputs(spark, data_dir)
    model = inputs.forest(model_dir)
    features_df = inputs.features()
    return zero_fill_impact(
        model, features_df, features.feature_columns(features_df), thresholds
    )


def signals_from_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Derive prediction, signal and confidence from the probabilities in the score log.

    Only the latest score per model, date and symbol is used; if it is invalid, there is no signal.
    """
    return Inputs(spark, data_dir).logged_signals(thresholds)


def signal_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Collapse each run of consecutive identical signals per model and symbol into one row.

    Short runs indicate high turnover.
    """
    return signals.signal_streaks(Inputs(spark, data_dir).logged_signals(thresholds))


def top_signals_per_day(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` BUY and SELL signals by confidence for each model and day.

    Ties are broken by symbol in ascending order.
    """
    return signals.strongest_signals(Inputs(spark, data_dir).logged_signals(), k)
