"""A resumable seven-stage pipeline from landed data to signals."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, mode

from newsvane.errors import NotEnoughDataError, StageFailedError
from newsvane.models.experiments import sample_candidates, search_settings
from newsvane.models.training import MODEL, train_and_evaluate
from newsvane.operators import features
from newsvane.operators.mood import daily_mood
from newsvane.operators.relational import union_by_name
from newsvane.operators.scoring import SCORE_COLUMNS, score_titles
from newsvane.operators.splits import build_training_set
from newsvane.plans.features import (
    LABELED_FEATURES,
    MERGED_FEATURES,
    build_labeled_features,
)
from newsvane.plans.news import HEADLINES, ingest_news_feeds
from newsvane.plans.prices import PRICES, ingest_price_downloads
from newsvane.plans.sentiment import SCORED_HEADLINES
from newsvane.plans.shared import TONE_MODEL, Inputs
from newsvane.plans.signals import LATEST_SIGNALS, latest_signals
from newsvane.settings import ForestSettings, LabelSettings, SignalThresholds
from newsvane.storage import filesystem
from newsvane.storage.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, with its output table and all of that table's dependencies."""

    name: str
    work: Callable[[PipelineRun], None]
    output: str
    landed: tuple[str, ...] = ()
    upstream: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


@dataclass(frozen=True)
class PipelineRun:
    """The inputs, output directory and settings of a pipeline run.

    A completed stage writes a ``_FINISHED`` marker to its output table, with a fingerprint of its
    input files, settings and upstream markers. Overwriting the table deletes the marker first. As
    a result, a partially written table is never treated as complete, and rerunning a stage
    invalidates its downstream stages.
    """

    inputs: Inputs
    out_dir: str
    start: date | None = None
    end: date | None = None
    labels: LabelSettings = LabelSettings()
    forest: ForestSettings = ForestSettings()
    tune: bool = False
    thresholds: SignalThresholds = SignalThresholds()

    def path(self, table: str) -> str:
        """Return the path of an output table of this run."""
        return f"{self.out_dir}/{table}"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a stage's output table."""
        return read_table(self.inputs.spark, self.path(table), schema)

    def call(self, job: Callable[..., DataFrame], **settings: object) -> DataFrame:
        """Run a job with this run's input and output directories."""
        return job(self.inputs.spark, self.inputs.folder, self.out_dir, **settings)

    def has_finished(self, stages: Sequence[Stage]) -> bool:
        """Return whether all ``stages`` have a completion marker, even if it is stale."""
        return all(self._finish_record(stage.output) for stage in stages)

    def execute(self, stages: Sequence[Stage]) -> list[str]:
        """Run the out-of-date stages in order and return their names."""
        signatures = self._signatures(
            {name for stage in stages for name in stage.landed}
        )
        executed = []
        for stage in stages:
            dependency_state = (
                [signatures.get(name) for name in stage.landed],
                [self._finish_record(table) for table in stage.upstream],
                [getattr(self, name) for name in stage.settings],
            )
            fingerprint = hashlib.sha256(repr(dependency_state).encode()).hexdigest()
            if self._finish_record(stage.output).endswith(fingerprint):
                log.info("stage %s is up to date", stage.name)
                continue
            log.info("running stage %s", stage.name)
            try:
                stage.work(self)
            except Exception as error:
                raise StageFailedError(stage.name, error) from error
            marker = f"{uuid.uuid4()} {fingerprint}"
            filesystem.write_text(
                self.inputs.spark, self._record_path(stage.output), marker
            )
            executed.append(stage.name)
        return executed

    def _record_path(self, table: str) -> str:
        return f"{self.path(table)}/_FINISHED"

    def _finish_record(self, table: str) -> str:
        spark = self.inputs.spark
        path = self._record_path(table)
        return (
            filesystem.read_text(spark, path) if filesystem.exists(spark, path) else ""
        )

    def _signatures(self, tables: set[str]) -> dict[str, int]:
        """Hash each table's file paths, sizes and modification times without reading contents."""
        spark = self.inputs.spark
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listings = [
            reader.load(path).selectExpr(
                f"'{name}' AS name", "xxhash64(path, length, modificationTime) AS file"
            )
            for name, path in ((name, self.inputs.path(name)) for name in tables)
            if filesystem.exists(spark, path)
        ]
        if not listings:
            return {}
        return dict(
            union_by_name(*listings).groupBy("name").agg(bit_xor("file")).collect()
        )


def _ingest_news(run: PipelineRun) -> None:
    if run.call(ingest_news_feeds).isEmpty():
        raise NotEnoughDataError("no provider delivered a headline")


def _ingest_prices(run: PipelineRun) -> None:
    run.call(ingest_price_downloads, start=run.start, end=run.end)


def _score_headlines(run: PipelineRun) -> None:
    headlines_df = run.read(HEADLINES)
    scored_df = score_titles(
        headlines_df, run.inputs.lexicon_scorer(), run.inputs.tone_model()
    )
    write_table(
        scored_df.selectExpr(*headlines_df.columns, *SCORE_COLUMNS),
        run.path(SCORED_HEADLINES),
    )


def _merge_features(run: PipelineRun) -> None:
    scored_df = run.read(SCORED_HEADLINES).withColumnRenamed(
        "finbert_sentiment", "tone"
    )
    tone_mode = mode("tone", deterministic=True).alias("finbert_sentiment")
    joined_df = features.join_sentiment(
        run.read(PRICES), daily_mood(scored_df, tone_mode)
    )
    merged_df = features.join_tension_readings(joined_df, run.inputs.tension)
    write_table(merged_df, run.path(MERGED_FEATURES))


def _label_features(run: PipelineRun) -> None:
    run.call(build_labeled_features, merged_table=run.path(MERGED_FEATURES))


def _train_model(run: PipelineRun) -> None:
    training_set = build_training_set(
        run.read(LABELED_FEATURES), run.labels, numbered=run.tune
    )
    settings = run.forest
    if run.tune:
        settings, report_df = search_settings(training_set, sample_candidates(settings))
        write_table(report_df, run.path("tuning_report.csv"))
    train_and_evaluate(training_set, run.out_dir, settings)


def _generate_signals(run: PipelineRun) -> None:
    input_paths = {
        "feature_table": run.path(LABELED_FEATURES),
        "model_dir": run.path(MODEL),
    }
    run.call(latest_signals, thresholds=run.thresholds, **input_paths)


_TREES_TABLE = f"{MODEL}/trees"

TABLE_STAGES = (
    Stage("ingest_news_feeds", _ingest_news, HEADLINES, landed=("feed_payloads",)),
    Stage(
        "ingest_price_downloads",
        _ingest_prices,
        PRICES,
        landed=("price_downloads", "ticker_aliases"),
        settings=("start", "end"),
    ),
    Stage(
        "score_headlines",
        _score_headlines,
        SCORED_HEADLINES,
        landed=("sentiment_lexicon", TONE_MODEL),
        upstream=(HEADLINES,),
    ),
    Stage(
        "merge_market_features",
        _merge_features,
        MERGED_FEATURES,
        landed=("tension_scores",),
        upstream=(PRICES, SCORED_HEADLINES),
    ),
    Stage(
        "build_labeled_features",
        _label_features,
        LABELED_FEATURES,
        upstream=(MERGED_FEATURES,),
    ),
)
ALL_STAGES = (
    *TABLE_STAGES,
    Stage(
        "train_signal_model",
        _train_model,
        _TREES_TABLE,
        upstream=(LABELED_FEATURES,),
        settings=("labels", "forest", "tune"),
    ),
    Stage(
        "latest_signals",
        _generate_signals,
        LATEST_SIGNALS,
        upstream=(LABELED_FEATURES, _TREES_TABLE),
        settings=("thresholds",),
    ),
)
