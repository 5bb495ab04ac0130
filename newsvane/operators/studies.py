"""Exploratory feature analysis: correlations, event studies, drift, quantiles and null rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from newsvane.functions.columns import quoted
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.features import daily_tension
from newsvane.operators.market import SYMBOL_WINDOW, forward_return
from newsvane.operators.relational import join_daily, month_of, require_columns
from newsvane.operators.splits import TrainingSet

# Floating-point tolerance: a spike must exceed the trailing maximum by more than this.
SPIKE_MARGIN = 1e-9
# The relative rank error of approx_percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def lagged_correlations(
    features: DataFrame, covariates: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Compute the Pearson correlation of ``ret_1d`` with each lagged covariate, per symbol.

    Lags are in rows. The correlation is null with fewer than two pairs or a constant series.
    """
    require_columns(features, "ret_1d", *covariates)
    lagged = [
        struct(
            lit(name).alias("covariate"),
            expr(f"{lag} AS lag_rows"),
            expr(f"lag(double({quoted(name)}), {lag}) OVER ({SYMBOL_WINDOW}) AS x"),
        )
        for name in covariates
        for lag in lags
    ]
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return (
        features.select("symbol", "ret_1d", array(*lagged).alias("lagged"))
        .selectExpr("symbol", "ret_1d", "inline(lagged)")
        .withColumns(
            {"x": expr("nvl2(ret_1d, x, NULL)"), "y": expr("nvl2(x, ret_1d, NULL)")}
        )
        .groupBy("symbol", "covariate", "lag_rows")
        .agg(
            expr("count(x) AS n_pairs"),
            expr(
                f"if({has_variance}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation"
            ),
        )
    )


def tension_spikes(
    tension: DataFrame, metric_col: str, window_days: int = 30, min_history: int = 10
) -> DataFrame:
    """Return dates when a metric's daily mean exceeds its maximum over the prior ``window_days``.

    Dates with fewer than ``min_history`` daily values in that window are excluded.
    """
    require_columns(tension, "date", metric_col)
    daily = daily_tension(tension.selectExpr("date", f"{quoted(metric_col)} AS level"))
    return (
        daily.filter("level IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {window_days})) AS age")
        .groupBy(expr("date_add(date, age) AS date"))
        .agg(
            expr("max(level) FILTER (WHERE age = 0) AS level"),
            expr("max(level) FILTER (WHERE age > 0) AS earlier_high"),
            expr("count_if(age > 0) AS n_earlier"),
        )
        .filter(f"n_earlier >= {min_history} AND level - earlier_high > {SPIKE_MARGIN}")
        .select("date")
    )


def returns_after_events(
    panel: DataFrame,
    calendar: TradingCalendar,
    events: DataFrame,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute mean and worst returns from the last pre-event close, per symbol and horizon."""
    base_dates = events.select(calendar.before("date").alias("date"))
    event_counts = base_dates.groupBy("date").agg(expr("count(*) AS n"))
    forward_returns = array(
        *(
            struct(lit(h).alias("horizon"), forward_return(h).alias("move"))
            for h in horizons
        )
    )
    n_valid_events = "sum(n) FILTER (WHERE move IS NOT NULL)"
    return (
        join_daily(
            panel.select("date", "symbol", forward_returns.alias("moves")), event_counts
        )
        .selectExpr("symbol", "n", "inline(moves)")
        .groupBy("symbol", "horizon")
        .agg(
            expr(f"coalesce({n_valid_events}, 0) AS n_spikes"),
            expr(f"sum(n * move) / {n_valid_events} AS mean_return"),
            expr("min(move) FILTER (WHERE n > 0) AS worst_return"),
        )
    )


def monthly_drift(training: TrainingSet) -> DataFrame:
    """Compute each feature's monthly mean, standard deviation and shift from the training mean.

    ``shift`` is in training standard deviations, and null if the feature is constant in training.
    """
    columns = [quoted(name) for name in training.features]
    baseline = training.train.selectExpr(
        *(
            f"struct(avg({c}), if(min({c}) < max({c}), stddev_samp({c}), NULL))"
            for c in columns
        )
    ).first()
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            expr(f"avg({column}) AS mean_value"),
            expr(f"stddev_samp({column}) AS std_value"),
            ((avg(column) - mean) / lit(stddev).cast("double")).alias("shift"),
        )
        for name, column, (mean, stddev) in zip(
            training.features, columns, baseline, strict=True
        )
    ]
    return (
        training.rows.groupBy(month_of())
        .agg(expr("count(*) AS n_rows"), array(*feature_stats).alias("features"))
        .selectExpr("month", "n_rows", "inline(features)")
        .selectExpr("feature", "month", "n_rows", "mean_value", "std_value", "shift")
    )


def feature_quantiles(
    df: DataFrame, features: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each feature's non-null values using mergeable sketches."""
    fractions = ", ".join(f"{pct} / 100" for pct in pcts)
    percentile_args = f"array({fractions}), {QUANTILE_ACCURACY}"
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            expr(f"count({quoted(name)}) AS n_values"),
            expr(
                f"approx_percentile(double({quoted(name)}), {percentile_args}) AS estimates"
            ),
        )
        for name in features
    ]
    return (
        df.select(inline(array(*feature_stats)))
        .select("*", posexplode(lit(list(pcts))).alias("place", "pct"))
        .selectExpr("feature", "pct", "n_values", "estimates[place] AS value")
    )


def monthly_coverage(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute null counts and rates per feature and month, over rows that have a price."""
    require_columns(df, "date", "adj_close", *features)
    null_counts = [
        count_if(col(quoted(name)).isNull()).alias(name) for name in features
    ]
    return (
        df.filter("adj_close IS NOT NULL")
        .groupBy(month_of())
        .agg(expr("count(*) AS n_rows"), *null_counts)
        .unpivot(["month", "n_rows"], None, "feature", "n_missing")
        .selectExpr(
            "feature",
            "month",
            "n_rows",
            "n_missing",
            "n_missing / n_rows AS missing_share",
        )
    )
