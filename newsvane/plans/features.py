"""Jobs for feature engineering and analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import features, market, studies
from newsvane.operators.bar_history import features_as_known
from newsvane.plans.shared import Inputs, ReportInputs
from newsvane.storage.scratch import output_dir
from newsvane.storage.tables import read_table, write_table

MERGED_FEATURES = "merged_features"
LABELED_FEATURES = "labeled_features"


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1- and 5-day returns, 5- and 20-day moving averages and 10-day volatility.

    Returns one row per date and symbol. Windows use the shared trading calendar, with no lookahead.
    """
    return market.market_feature_table(Inputs(spark, data_dir).panel())


def exponential_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of each symbol's price and squared returns.

    Unlike the rolling features, these do not jump when an old value leaves the window.
    """
    return market.exponential_features(Inputs(spark, data_dir).panel())


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time market features from the data available at the end of each day.

    Bars loaded later are ignored, so backtests on these rows have no lookahead bias.
    """
    inputs = Inputs(spark, data_dir)
    return features_as_known(inputs.bars, inputs.calendar)


def merge_market_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tone_model_dir: str | None = None,
) -> DataFrame:
    """Join the price panel to news sentiment and tension readings by date and write the result.

    Dates without news get nulls. Tension data is optional; all its columns pass through, and a date
    with multiple readings produces multiple rows per symbol.
    """
    inputs = Inputs(spark, data_dir, tone_model_dir)
    merged = inputs.merged(with_tone=True)
    return write_table(merged, f"{output_dir(spark, out_dir)}/{MERGED_FEATURES}")


def build_labeled_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    merged_table: str | None = None,
    tone_model_dir: str | None = None,
) -> DataFrame:
    """Write a table of price, sentiment, tension and market features labeled by next-day direction.

    It is built from the ``merged_table`` path if given, otherwise from the input tables. Each
    symbol's rows are contiguous and sorted by date.
    """
    if merged_table:
        labeled = features.label_merged_table(read_table(spark, merged_table))
    else:
        inputs = Inputs(spark, data_dir, tone_model_dir)
        labeled = inputs.features(inputs.tone_model())
    ordered = labeled.sortWithinPartitions("symbol", "date")
    return write_table(ordered, f"{output_dir(spark, out_dir)}/{LABELED_FEATURES}")


def covariate_return_correlation(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = (0, 1, 5)
) -> DataFrame:
    """Correlate each symbol's daily return with sentiment and tension lagged by ``lags`` days.

    Only correlations at positive lags are useful for prediction.
    """
    df = ReportInputs(spark, data_dir).features()
    return studies.lagged_correlations(df, features.news_columns(df.columns), lags)


def tension_spike_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    metric_col: str = "strait_tension",
    horizons: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Run an event study of returns after a tension metric exceeds its 30-day high.

    Reports the mean and worst return from the last close before a spike, per symbol and horizon.
    """
    inputs = Inputs(spark, data_dir)
    spikes = studies.tension_spikes(inputs.read("tension_scores"), metric_col)
    return studies.returns_after_events(
        inputs.panel(), inputs.calendar, spikes, horizons
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's monthly mean with its training-set mean.

    ``shift`` is in training standard deviations; a large value suggests the model needs retraining.
    """
    return studies.monthly_drift(ReportInputs(spark, data_dir).training_set())


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    pcts: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Profile each feature's distribution using approximate percentiles.

    Missing values are excluded rather than filled with 0. The rank error is at most 0.05%.
    """
    df = ReportInputs(spark, data_dir).features()
    return studies.feature_quantiles(df, features.feature_columns(df), pcts)


def feature_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature and month, over rows that have a price.

    The model treats missing values as 0, so a news or tension outage would otherwise go unnoticed.
    """
    df = ReportInputs(spark, data_dir).features()
    return studies.monthly_coverage(df, features.feature_columns(df))
