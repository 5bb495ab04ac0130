"""Input loading and intermediate results shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from newsvane.models.forest import Forest, forest_from_table, load_forest
from newsvane.models.transformer import TransformerSentimentModel
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.features import (
    build_features_for_days,
    join_daily_tension,
    join_sentiment,
    join_tension_readings,
    label_features,
    clean_panel,
)
from newsvane.operators.lexicon import LexiconScorer
from newsvane.operators.market import LOOKBACK
from newsvane.operators.mood import daily_mood
from newsvane.operators.prices import (
    build_panel,
    clean_bars,
    current_bars,
    build_panel_for_days,
)
from newsvane.operators.scoring import (
    DistinctTitleScorer,
    TitleScorer,
    score_unique_headlines,
    tone_classes,
)
from newsvane.operators.signals import (
    latest_scores,
    join_outcomes,
    next_day_returns,
    signals_from_scores,
)
from newsvane.operators.splits import TrainingSet, build_training_set
from newsvane.operators.tone import LinearToneModel
from newsvane.schemas import SCHEMAS
from newsvane.settings import LabelSettings, SignalThresholds
from newsvane.sources.catalog import Catalog
from newsvane.storage.tables import empty_table, read_table, with_file_order

# Logical input name that a pipeline run uses to track the files of the active tone model.
TONE_MODEL = "tone_model"
# Tension columns that reports include even when there are no readings.
DEFAULT_TENSION_COLUMNS = ("strait_tension", "border_tension")


@dataclass(frozen=True)
class Inputs(Catalog):
    """A catalog of input tables and the intermediate results derived from them.

    ``tone_model_dir`` points to a transformer that overrides the ``tone_weights`` table.
    """

    tone_model_dir: str | None = None

    def path(self, name: str) -> str:
        if name == TONE_MODEL:
            return str(self.tone_model_dir or super().path("tone_weights"))
        return super().path(name)

    def lexicon_scorer(self) -> LexiconScorer:
        """Build the rule-based scorer from the ``sentiment_lexicon`` table."""
        return LexiconScorer(self.read("sentiment_lexicon"))

    def tone_model(self) -> TitleScorer:
        """Return the transformer if configured, otherwise the linear three-class model."""
        if self.tone_model_dir:
            return DistinctTitleScorer(self._transformer)
        return LinearToneModel(self.read("tone_weights"))

    @cached_property
    def _transformer(self) -> TransformerSentimentModel:
        return TransformerSentimentModel.from_onnx(self.spark, self.tone_model_dir)

    def forest(self, model_dir: str | None = None) -> Forest:
        """Load the forest from ``model_dir`` if given, otherwise from ``forest_trees``."""
        if model_dir:
            return load_forest(self.spark, model_dir)
        return forest_from_table(self.read("forest_trees"))

    @cached_property
    def headlines(self) -> DataFrame:
        """The raw headline archive."""
        return self.read("headline_archive")

    @cached_property
    def score_log(self) -> DataFrame:
        """The raw log of model scores."""
        return self.read("score_log")

    @cached_property
    def tension(self) -> DataFrame | None:
        """The tension readings, if available."""
        return self.read_optional("tension_scores")

    @cached_property
    def bars(self) -> DataFrame:
        """All valid price bars, including superseded versions."""
        return clean_bars(self.read("price_bars"))

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The dates on which any symbol has a bar."""
        return TradingCalendar.of(self.bars)

    def panel(self) -> DataFrame:
        """Build the panel of current prices for every symbol and trading day."""
        return build_panel(self.bars, self.calendar)

    def mood(
        self, *extra_scorers: TitleScorer, days: TradingCalendar | None = None
    ) -> DataFrame:
        """Compute daily sentiment with the lexicon and ``extra_scorers``, for ``days`` if given."""
        date_filter = isnotnull("date") if days is None else days.spans() & days.holds()
        scored_df = score_unique_headlines(
            self.headlines.filter(date_filter), self.lexicon_scorer(), *extra_scorers
        )
        return daily_mood(scored_df, classes=tone_classes(extra_scorers))

    def merged(self, *, with_tone: bool = False) -> DataFrame:
        """Join the panel with daily sentiment and tension, repeating rows per tension reading."""
        panel_df = self.panel()
        extra_scorers = [self.tone_model()] if with_tone else []
        joined_df = join_sentiment(
            panel_df, self.mood(*extra_scorers, days=self.calendar)
        )
        return join_tension_readings(joined_df, self.tension)

    def features(self, *extra_scorers: TitleScorer) -> DataFrame:
        """Build the labeled feature table. Tone is opt-in because it is not a model feature."""
        joined_df = join_sentiment(
            self.panel(), self.mood(*extra_scorers, days=self.calendar)
        )
        return label_features(join_daily_tension(joined_df, self.tension))

    def features_on(self, days: TradingCalendar) -> DataFrame:
        """Build features for a range of trading days from only the required bars and headlines."""
        panel_df = build_panel_for_days(
            self.bars, self.bars, self.calendar.around(days, before=LOOKBACK)
        )
        return build_features_for_days(
            panel_df, days, self.mood(days=days), self.tension
        )

    def training_set(
        self,
        labels: LabelSettings = LabelSettings(),
        feature_table: str | None = None,
        *,
        numbered: bool = False,
    ) -> TrainingSet:
        """Build the chronological train/test split, reading from ``feature_table`` if given."""
        stored_df = feature_table and clean_panel(read_table(self.spark, feature_table))
        return build_training_set(
            stored_df or self.features(), labels, numbered=numbered
        )

    def label_sheet(self, path: str | None = None) -> DataFrame:
        """Read labels from ``path`` or ``trade_labels``; ``label_id`` defaults to file order."""
        df = read_table(
            self.spark, path or self.path("trade_labels"), SCHEMAS["trade_labels"]
        )
        return df if "label_id" in df.columns else with_file_order(df, "label_id")

    def logged_signals(
        self, thresholds: SignalThresholds = SignalThresholds()
    ) -> DataFrame:
        """Derive signals from the latest logged model scores."""
        return signals_from_scores(latest_scores(self.score_log), thresholds)

    def outcomes(self, thresholds: SignalThresholds = SignalThresholds()) -> DataFrame:
        """Join the logged signals with their next-day returns."""
        scored_days = TradingCalendar.of(self.score_log)
        returns_df = next_day_returns(
            current_bars(self.bars), self.calendar, scored_days
        )
        return join_outcomes(self.logged_signals(thresholds), returns_df)


class ReportInputs(Inputs):
    """Inputs for per-feature reports, where missing tension data yields all-null columns."""

    @cached_property
    def tension(self) -> DataFrame:
        schema = "date date, " + ", ".join(
            f"{name} double" for name in DEFAULT_TENSION_COLUMNS
        )
        return self.read_optional("tension_scores") or empty_table(self.spark, schema)
