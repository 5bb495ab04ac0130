"""Incremental daily sentiment for new and late-arriving headlines, scoring each title only once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from newsvane.operators.headlines import deduplicate_by_id
from newsvane.operators.mood import daily_mood
from newsvane.operators.relational import join_daily
from newsvane.operators.scoring import (
    SCORE_COLUMNS,
    TitleScorer,
    distinct_titles,
    score_titles,
)
from newsvane.operators.skew import join_salted
from newsvane.storage import filesystem
from newsvane.storage.scratch import cached, cached_on_disk
from newsvane.storage.tables import empty_table
from newsvane.storage.versioned import VersionedTable

_SCORES_SCHEMA = "vader_compound double, finbert_sentiment string"


class DailySentimentStore:
    """Stores title scores, scored headlines and daily sentiment in one directory.

    The scorers must supply ``vader_compound`` and ``finbert_sentiment``, and must not change for
    the lifetime of the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *scorers: TitleScorer,
        period: str = "month",
    ) -> None:
        self._spark = spark
        self._scorers = scorers
        self._titles = f"{folder}/title_scores"
        headline_schema = (
            f"headline_id bigint, date date, {_SCORES_SCHEMA}, delivery string"
        )
        daily_schema = f"date date, n_headlines bigint, n_added bigint, {_SCORES_SCHEMA}, delivery string"
        self._headlines = VersionedTable(
            spark, f"{folder}/headlines", headline_schema, period
        )
        self._daily = VersionedTable(spark, f"{folder}/daily", daily_schema, "year")

    def title_scores(self) -> DataFrame:
        """Read the scores of all titles seen so far."""
        schema = f"title string, {_SCORES_SCHEMA}"
        if not filesystem.exists(self._spark, self._titles):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            self._titles, recursiveFileLookup=True
        )

    def read(self, batch_id: str) -> DataFrame:
        """Read daily sentiment, with ``n_added`` counting the headlines added by ``batch_id``.

        ``batch_id`` must identify the most recently applied batch.
        """
        n_added = when(col("delivery") == batch_id, col("n_added")).otherwise(0)
        return self._daily.read().withColumn("n_added", n_added).drop("delivery")

    def apply(self, headlines: DataFrame, batch_id: str) -> None:
        """Ingest a batch of headlines and recompute sentiment for the affected dates."""
        incoming = deduplicate_by_id(
            headlines.filter("date IS NOT NULL"), "date", "title"
        ).fillna({"title": ""})
        with cached(incoming):
            partitions = self._headlines.periods_of(incoming)
            if not partitions:
                return
            stored = self._headlines.read(partitions)
            with self._score_new_titles(incoming) as scores:
                inserts = (
                    join_salted(incoming, scores, "title")
                    .join(stored, "headline_id", "left_anti")
                    .withColumn("delivery", lit(batch_id))
                )
                self._headlines.replace(stored.unionByName(inserts.drop("title")))

            dates = incoming.select("date").distinct()
            affected_rows = join_daily(
                self._headlines.read(partitions), dates, "left_semi"
            )
            n_added = count_if(col("delivery") == batch_id).alias("n_added")
            updates = daily_mood(affected_rows, n_added).withColumn(
                "delivery", lit(batch_id)
            )
            self._daily.upsert(updates, ["date"])

    @contextmanager
    def _score_new_titles(self, headlines: DataFrame) -> Iterator[DataFrame]:
        """Score and store new titles, then yield cached scores for all titles in ``headlines``.

        The score table grows with every batch, so it is scanned only once.
        """
        stored = self.title_scores().withColumn("is_known", lit(True))
        titles = distinct_titles(headlines).join(stored, "title", "left")
        has_scores = filesystem.exists(self._spark, self._titles)
        with cached_on_disk(titles) if has_scores else nullcontext():
            existing_scores = titles.filter("is_known").drop("is_known")
            new_titles = titles.filter("is_known IS NULL").select("title")
            new_scores = score_titles(new_titles, *self._scorers).select(
                "title", *SCORE_COLUMNS
            )
            with cached_on_disk(new_scores):
                # Use a new directory for each write, as Spark invalidates data cached from a path
                # it writes to. Titles missed by a failed write are scored again on retry.
                new_scores.write.parquet(f"{self._titles}/batch={uuid.uuid4().hex}")
                yield existing_scores.unionByName(new_scores)
