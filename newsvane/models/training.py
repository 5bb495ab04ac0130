"""Training and holdout evaluation of the signal model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from newsvane.functions.signals import hard_prediction
from newsvane.models.forest import Forest, repartition_for_scoring, train_forest
from newsvane.operators.evaluation import classification_report, symbol_metrics
from newsvane.operators.splits import TrainingSet
from newsvane.settings import ForestSettings
from newsvane.storage.tables import write_table

log = logging.getLogger(__name__)

MODEL = "signal_model"


@dataclass(frozen=True)
class TrainingResult:
    """The saved model, its holdout ``predictions``, and per-symbol ``metrics``."""

    model: Forest
    predictions: DataFrame
    metrics: DataFrame


def train_and_evaluate(
    training: TrainingSet, out_dir: str, settings: ForestSettings = ForestSettings()
) -> TrainingResult:
    """Train and save the model, then write holdout predictions and evaluation metrics.

    Overall and per-symbol metrics are written as CSV. Predictions come from the reloaded model,
    which is never refitted on the test rows.
    """
    model = train_forest(training, f"{out_dir}/{MODEL}", settings)
    test_df = repartition_for_scoring(
        training.test, training.n_kept - training.counts.n_rows
    )
    scored = model.score(test_df, ["label"]).withColumn(
        "prediction", hard_prediction("p_up")
    )
    predictions = write_table(scored, f"{out_dir}/holdout_predictions")
    for row in write_table(
        classification_report(predictions), f"{out_dir}/class_metrics.csv"
    ).collect():
        log.info("hold-out metrics: %s", row.asDict())
    metrics_by_symbol = symbol_metrics(predictions)
    metrics = write_table(
        metrics_by_symbol, f"{out_dir}/metrics_per_symbol.csv", skip_empty=True
    )
    return TrainingResult(model, predictions, metrics)
