"""Jobs that run the end-to-end pipeline, from raw feeds and downloads to signals."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsvane.errors import StageFailedError
from newsvane.operators.mood import tone_changes
from newsvane.operators.scoring import tone_classes
from newsvane.operators.signals import SIGNAL_SCHEMA
from newsvane.plans.features import LABELED_FEATURES, MERGED_FEATURES
from newsvane.plans.prices import PRICES
from newsvane.plans.sentiment import SCORED_HEADLINES
from newsvane.plans.shared import Inputs
from newsvane.plans.signals import LATEST_SIGNALS
from newsvane.plans.stages import ALL_STAGES, TABLE_STAGES, PipelineRun
from newsvane.settings import ForestSettings, LabelSettings, SignalThresholds
from newsvane.storage.scratch import materialize, output_dir
from newsvane.storage.tables import write_table

log = logging.getLogger(__name__)


def end_to_end_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    labels: LabelSettings = LabelSettings(),
    forest: ForestSettings = ForestSettings(),
    tune: bool = False,
    thresholds: SignalThresholds = SignalThresholds(),
    tone_model_dir: str | None = None,
) -> DataFrame:
    """Build tables and a model from raw feeds and downloads; return the latest signal per symbol.

    The seven stages run in order; a failure aborts the run with an error naming the stage. A rerun
    with the same ``out_dir`` skips stages already completed with the same inputs and settings.
    ``tone_model_dir`` is the path to a transformer model for tone classification.
    """
    inputs = Inputs(spark, data_dir, tone_model_dir)
    out_dir = output_dir(spark, out_dir)
    run = PipelineRun(inputs, out_dir, start, end, labels, forest, tune, thresholds)
    run.execute(ALL_STAGES)
    return run.read(LATEST_SIGNALS, SIGNAL_SCHEMA)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure in the merge stage, resume the run and return the labeled table.

    The failure leaves a readable but incomplete merged table. The resumed run skips the three
    completed stages and runs the merge and labeling stages.
    """
    run = PipelineRun(Inputs(spark, data_dir), output_dir(spark, out_dir))
    stages_with_failure = [
        (
            replace(stage, work=_interrupt_merge)
            if stage.output == MERGED_FEATURES
            else stage
        )
        for stage in TABLE_STAGES
    ]
    try:
        run.execute(stages_with_failure)
    except StageFailedError as exc:
        if not isinstance(exc.__cause__, InterruptedError):
            raise
        log.info("%s; restarting", exc)
    run.execute(TABLE_STAGES)
    return run.read(LABELED_FEATURES)


def replace_tone_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tone_model_dir: str,
) -> DataFrame:
    """Rebuild a run's tables with the given transformer tone model and report the daily changes.

    If ``out_dir`` has no completed run, one is created with ``tone_weights`` first. Only the
    scored, merged and labeled tables are then rewritten. A missing model fails before any write.
    """
    inputs = Inputs(spark, data_dir, tone_model_dir)
    classes = tone_classes([inputs.tone_model()])
    run = PipelineRun(inputs, output_dir(spark, out_dir))
    if not run.has_finished(TABLE_STAGES):
        replace(run, inputs=Inputs(spark, data_dir)).execute(TABLE_STAGES)
    old_scores = materialize(
        run.read(SCORED_HEADLINES).select("title", "url", "finbert_sentiment")
    )
    run.execute(TABLE_STAGES)
    return tone_changes(old_scores, run.read(SCORED_HEADLINES), classes)


def _interrupt_merge(run: PipelineRun) -> None:
    write_table(run.read(PRICES), run.path(MERGED_FEATURES))
    raise InterruptedError("stopped before news and tension were merged in")
