"""Jobs that train, tune and compare models of next-day price direction.

Features are computed from the input tables, unless the path of a stored ``feature_table`` is given.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from newsvane.functions.signals import hard_prediction, trade_signal
from newsvane.models import baselines, experiments
from newsvane.models.explain import permutation_importance
from newsvane.models.forest import import_forest, train_forest
from newsvane.models.registry import ModelRegistry
from newsvane.models.training import MODEL, train_and_evaluate
from newsvane.operators.evaluation import accuracy_by, ranking_metrics
from newsvane.operators.features import market_columns
from newsvane.operators.labels import clean_label_sheet, join_labels
from newsvane.operators.splits import build_training_set
from newsvane.plans.shared import Inputs, ReportInputs
from newsvane.plans.signals import latest_signals
from newsvane.settings import ForestSettings, LabelSettings, SignalThresholds
from newsvane.storage.scratch import materialize, output_dir

log = logging.getLogger(__name__)


def train_signal_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feature_table: str | None = None,
    labels: LabelSettings = LabelSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the random forest that predicts whether a symbol rises the next day.

    Trains on the earliest 80% of the labeled rows. Returns precision, recall, F1 and accuracy on
    the rest, for each symbol with at least five test rows.
    """
    training_set = Inputs(spark, data_dir).training_set(labels, feature_table)
    return train_and_evaluate(training_set, output_dir(spark, out_dir), forest).metrics


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feature_table: str | None = None,
    labels: LabelSettings = LabelSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Like ``train_signal_model``, but return the saved model's prediction for every test row."""
    training_set = Inputs(spark, data_dir).training_set(labels, feature_table)
    return train_and_evaluate(
        training_set, output_dir(spark, out_dir), forest
    ).predictions


def train_on_threshold_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    labels: LabelSettings = LabelSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Like ``holdout_predictions``, but train and test only on returns beyond the label threshold.

    Small price moves are mostly noise; they are dropped before the split.
    """
    threshold_labels = replace(labels, use_threshold=True)
    return holdout_predictions(
        spark, data_dir, out_dir, labels=threshold_labels, forest=forest
    )


def train_on_supplied_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    label_table: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Like ``holdout_predictions``, but with user-supplied labels.

    Labels are read from the ``label_table`` path or from ``trade_labels``; IDs are optional. Only
    feature rows with a valid label are used. Any market features in the label table override the
    computed features of the same name.
    """
    inputs = Inputs(spark, data_dir)
    raw_labels_df = inputs.label_sheet(label_table)
    labels_df = clean_label_sheet(raw_labels_df, market_columns(raw_labels_df.columns))
    training_set = build_training_set(
        join_labels(inputs.features(), labels_df), numbered=False
    )
    return train_and_evaluate(
        training_set, output_dir(spark, out_dir), forest
    ).predictions


def tune_signal_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feature_table: str | None = None,
    labels: LabelSettings = LabelSettings(),
    forest: ForestSettings = ForestSettings(),
    space: Mapping[str, Sequence] = experiments.SEARCH_SPACE,
) -> DataFrame:
    """Evaluate ten hyperparameter sets on walk-forward folds, then train and save the best forest.

    Returns each candidate's accuracy per fold. Test rows are excluded from model selection; the
    best model's test metrics are logged and saved. ``forest`` supplies the fixed hyperparameters.
    """
    training_set = Inputs(spark, data_dir).training_set(
        labels, feature_table, numbered=True
    )
    best_settings, report_df = experiments.search_settings(
        training_set, experiments.sample_candidates(forest, space)
    )
    train_and_evaluate(training_set, output_dir(spark, out_dir), best_settings)
    return report_df


def promote_signal_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Compare a newly trained forest with ``forest_trees`` and generate signals from the best one.

    Both are saved under ``models`` and evaluated on the same test rows; ties go to the existing
    model. Promotion is the last step, so a failed run promotes nothing.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    registry = ModelRegistry(spark, f"{out_dir}/models")
    training_set = inputs.training_set()
    paths = {name: registry.new_path(name) for name in ("stored", "candidate")}
    models = {
        "stored": import_forest(inputs.read("forest_trees"), paths["stored"]),
        "candidate": train_forest(training_set, paths["candidate"], forest),
    }
    report_df = experiments.compare_models(models, training_set)
    best_model_dir = paths[report_df.filter("is_live").first().model]
    latest_signals(
        spark, data_dir, out_dir, model_dir=best_model_dir, thresholds=thresholds
    )
    registry.promote(best_model_dir)
    return report_df


def rolling_retrain_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    forest: ForestSettings = ForestSettings(),
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Backtest the latest year, retraining the forest at the start of each quarter.

    Each forest is trained only on labels known before its quarter starts, so all signals are out
    of sample.
    """
    inputs = Inputs(spark, data_dir)
    scored_df = experiments.retrain_quarterly(
        inputs.training_set(), inputs.calendar, forest
    )
    return scored_df.withColumn(
        "signal", trade_signal("p_up", thresholds.buy, thresholds.sell)
    )


def per_symbol_models(
    spark: SparkSession, data_dir: str, *, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train one forest per symbol for comparison with a single pooled model.

    Each symbol with at least 100 train rows gets its own 80/20 split; its test rows are returned.
    """
    return experiments.fit_per_symbol(Inputs(spark, data_dir).training_set(), forest)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, *, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score the test rows with forests trained on news features, market features, and both.

    The gap between the last two is the lift from news. Accuracy and ROC AUC are logged per model.
    """
    training_set = Inputs(spark, data_dir).training_set()
    scored_df = materialize(experiments.ablate_feature_groups(training_set, forest))
    accuracy_df = accuracy_by(
        scored_df.withColumn("prediction", hard_prediction("p_up")), "feature_group"
    )
    for row in accuracy_df.join(
        ranking_metrics(scored_df, ["feature_group"]), "feature_group"
    ).collect():
        log.info(
            "%s features: accuracy %s, ROC area %s",
            row.feature_group,
            row.accuracy,
            row.roc_area,
        )
    return scored_df


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a forest and rank its features by permutation importance.

    See ``permutation_importance`` for the output columns.
    """
    training_set = Inputs(spark, data_dir).training_set(numbered=True)
    model = train_forest(training_set, f"{output_dir(spark, out_dir)}/{MODEL}", forest)
    return permutation_importance(model, training_set, forest.seed)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the standardised features and return its coefficients.

    A coefficient is the change in log odds of a rise per standard deviation. Convergence is logged.
    """
    return baselines.logistic_coefficients(ReportInputs(spark, data_dir).training_set())


def market_regimes(
    spark: SparkSession, data_dir: str, *, n_regimes: int = 4
) -> DataFrame:
    """Cluster symbol-days by 5-day return, volatility, sentiment and strait tension with k-means.

    Rows missing any of these features are excluded. Regime IDs are arbitrary.
    """
    return baselines.cluster_regimes(
        ReportInputs(spark, data_dir).features(), n_regimes=n_regimes
    )
