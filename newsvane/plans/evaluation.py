"""Jobs that evaluate logged model scores against realized returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsvane.errors import NotEnoughDataError
from newsvane.operators import backtest, evaluation
from newsvane.plans.shared import Inputs
from newsvane.settings import SignalThresholds
from newsvane.storage.scratch import cached, output_dir
from newsvane.storage.tables import empty_table, write_table


def signal_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Join each logged signal to its next-day return and flag whether it was correct.

    Signals with a missing return are excluded. The other jobs in this module build on these rows.
    """
    return Inputs(spark, data_dir).outcomes(thresholds)


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report for each logged model, with per-class and averaged metrics.

    ``scope`` is 0, 1, macro or weighted.
    """
    return evaluation.classification_report(
        Inputs(spark, data_dir).outcomes(), ["model"]
    )


def metrics_per_symbol(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write precision, recall, F1 and accuracy per logged model and symbol to CSV.

    Symbols with fewer than five outcomes are skipped, and an empty result is not written.
    """
    path = f"{output_dir(spark, out_dir)}/model_metrics_per_symbol.csv"
    with cached(
        evaluation.symbol_metrics(Inputs(spark, data_dir).outcomes(), ["model"])
    ) as metrics:
        return write_table(metrics, path, skip_empty=True)


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test accuracy of four rule-based baselines to benchmark trained models against.

    The baselines are always-buy, majority training class, previous-day direction and same-day
    sentiment. A null symbol marks the overall result. Returns no rows if the test set is empty.
    """
    try:
        return evaluation.simple_rule_accuracy(Inputs(spark, data_dir).training_set())
    except NotEnoughDataError:
        return empty_table(spark, evaluation.RULE_ACCURACY_SCHEMA)


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact ROC AUC and Brier score, by month and overall.

    Both metrics are threshold-independent. A null month marks the overall result.
    """
    month_rollup = "explode(array(trunc(date, 'month'), NULL)) AS month"
    outcomes = Inputs(spark, data_dir).outcomes().selectExpr("*", month_rollup)
    return evaluation.ranking_metrics(outcomes, ["model", "month"])


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates of price rises, in ten bins per model.

    Signal thresholds can be interpreted as probabilities only if the model is well calibrated.
    """
    return evaluation.calibration(Inputs(spark, data_dir).outcomes(), ["model"])


def accuracy_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy.

    Resamples whole dates because outcomes on the same day are not independent.
    """
    return evaluation.bootstrap_accuracy(Inputs(spark, data_dir).outcomes())


def signal_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    buy_pcts: Sequence[int] = (50, 55, 60, 65, 70),
    sell_pcts: Sequence[int] = (30, 35, 40, 45, 50),
) -> DataFrame:
    """Evaluate the logged scores over a grid of BUY and SELL thresholds, given in percent.

    Returns signal counts by type, hit rate and mean return per model and threshold pair.
    """
    return backtest.compare_thresholds(
        Inputs(spark, data_dir).outcomes(), buy_pcts, sell_pcts
    )


def signal_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Backtest each model as an equal-weighted portfolio, long its BUYs and short its SELLs.

    Returns the daily return, compounded growth and drawdown, all before transaction costs.
    """
    return backtest.equity_curve(Inputs(spark, data_dir).outcomes(thresholds))


def signal_returns_after_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    cost_bp: float = 10,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Run the ``signal_returns`` backtest with a cost of ``cost_bp`` basis points on turnover.

    A high-turnover model may be profitable only before transaction costs.
    """
    return backtest.returns_after_costs(
        Inputs(spark, data_dir).outcomes(thresholds), cost_bp
    )
