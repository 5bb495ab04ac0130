"""A sentiment classifier trained on hand-labeled titles, for users without a pretrained model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsvane.errors import MissingInputError, NotEnoughDataError
from newsvane.functions.sentiment import SENTIMENT_CLASSES
from newsvane.operators.scoring import with_tokens
from newsvane.storage import filesystem
from newsvane.storage.scratch import cached

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 15


class NaiveBayesSentimentModel:
    """Naive Bayes classifier that adds ``predicted_tone`` based on a title's distinct tokens.

    Training is a single aggregation of integer counts, so it is deterministic for any partitioning.
    """

    def __init__(self, pipeline: PipelineModel) -> None:
        self._pipeline = pipeline

    @classmethod
    def fit(
        cls, headlines: DataFrame, classes: Sequence[str] = SENTIMENT_CLASSES
    ) -> NaiveBayesSentimentModel:
        """Train on the headlines whose ``tone_label`` exactly matches one of ``classes``."""
        labeled = with_tokens(headlines.filter(col("tone_label").isin(*classes)))
        with cached(labeled.select("tone_label", "_tokens")) as train_df:
            indexer = StringIndexer(
                inputCol="tone_label", outputCol="_class", stringOrderType="alphabetAsc"
            ).fit(train_df)
            if not indexer.labels:
                raise NotEnoughDataError("no headline has a usable tone label")
            stages = [
                HashingTF(
                    inputCol="_tokens",
                    outputCol="_slots",
                    numFeatures=NUM_HASH_FEATURES,
                    binary=True,
                ),
                NaiveBayes(
                    featuresCol="_slots",
                    labelCol="_class",
                    predictionCol="_guess",
                    rawPredictionCol="",
                    probabilityCol="",
                    smoothing=0.3,
                ),
                IndexToString(
                    inputCol="_guess", outputCol="predicted_tone", labels=indexer.labels
                ),
            ]
            return cls(Pipeline(stages=stages).fit(indexer.transform(train_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesSentimentModel:
        """Load a model written by ``save``."""
        if not filesystem.exists(spark, path):
            raise MissingInputError(f"model not found: {path}")
        return cls(PipelineModel.load(path))

    @property
    def classes(self) -> list[str]:
        """The class names, ordered by label index."""
        return self._pipeline.stages[-1].getLabels()

    def save(self, path: str) -> None:
        """Save the model and its class names to ``path``."""
        self._pipeline.write().overwrite().save(path)

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        return self._pipeline.transform(df).drop("_slots", "_guess")
