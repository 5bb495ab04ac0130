"""Apply text scorers to the ``title`` column."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame

from newsvane.functions.text import lowercase_elements, tokens
from newsvane.operators.headlines import deduplicate_by_id
from newsvane.operators.relational import require_columns
from newsvane.operators.skew import join_salted
from newsvane.session import shuffle_partitions
from newsvane.storage.scratch import materialize

SCORE_COLUMNS = ("vader_compound", "finbert_sentiment")


class TitleScorer(Protocol):
    """Interface for scorers that add columns computed from a title."""

    def add_scores(self, df: DataFrame) -> DataFrame:
        """Add scores, given non-null ``title``, raw ``_written`` and lower-case ``_tokens``."""


def with_tokens(df: DataFrame) -> DataFrame:
    """Fill null titles and add the token columns that a ``TitleScorer`` expects."""
    require_columns(df, "title")
    if df.isLocal():
        # Spark would otherwise score a local relation on a single driver thread during planning.
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return (
        df.fillna({"title": ""})
        .withColumn("_written", tokens("title"))
        .withColumn("_tokens", lowercase_elements("_written"))
    )


def score_titles(df: DataFrame, *scorers: TitleScorer) -> DataFrame:
    """Tokenise titles once and add each scorer's columns. A null title becomes ``''``."""
    df = with_tokens(df)
    for scorer in scorers:
        df = scorer.add_scores(df)
    return df.drop("_written", "_tokens")


def distinct_titles(headlines: DataFrame) -> DataFrame:
    """Return the distinct titles, treating null as ``''``."""
    return headlines.selectExpr("coalesce(title, '') AS title").distinct()


def tone_classes(scorers: Iterable[TitleScorer]) -> tuple[str, ...]:
    """Return the class labels of the first classifier in ``scorers``, or ``()`` if there is none."""
    return next(
        (tuple(scorer.classes) for scorer in scorers if hasattr(scorer, "classes")), ()
    )


class DistinctTitleScorer:
    """Runs an expensive model once per distinct title and adds the scores with a salted join."""

    def __init__(self, model: TitleScorer) -> None:
        self._model = model
        self.classes = tone_classes([model])

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        # Use an explicit partition count: titles cost far more to score than their size suggests.
        titles = distinct_titles(df).repartition(
            shuffle_partitions(df.sparkSession), "title"
        )
        return join_salted(df, materialize(score_titles(titles, self._model)), "title")


def score_unique_headlines(archive: DataFrame, *scorers: TitleScorer) -> DataFrame:
    """Return ``date`` and the scores of each headline in a stored archive, deduplicated by ID.

    Titles are scored before deduplication to avoid shuffling the text. An archive with fewer
    partitions than cores is deduplicated first instead, because that shuffle adds parallelism.
    """
    n_cores = archive.sparkSession.sparkContext.defaultParallelism
    if archive.select("date").rdd.getNumPartitions() < n_cores:
        return score_titles(deduplicate_by_id(archive, "date", "title"), *scorers)
    scored = score_titles(archive, *scorers)
    return deduplicate_by_id(
        scored, "date", *(name for name in SCORE_COLUMNS if name in scored.columns)
    )
