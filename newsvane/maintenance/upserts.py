"""Upserts into the headline and price tables, with row-level change tracking."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when, xxhash64

from newsvane.operators.headlines import occurrence_rank
from newsvane.operators.prices import PANEL_KEY
from newsvane.schemas import PANEL_SCHEMA, PRICE_FIELDS
from newsvane.storage.scratch import cached
from newsvane.storage.versioned import BucketedTable, VersionedTable

log = logging.getLogger(__name__)

ARTICLE_BUCKETS = 1024


class _MergedTable:
    """A table that tracks each row's last change type and the version in which it changed."""

    schema: str

    def __init__(self, spark: SparkSession, path: str, period: str = "month") -> None:
        schema = f"{self.schema}, change string, changed_in int"
        self._table = VersionedTable(spark, path, schema, period)

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, marking every row as inserted."""
        self._table.overwrite(self._stamped(df.withColumn("change", lit("inserted"))))

    def read(self) -> DataFrame:
        """Read the current rows without the change-tracking columns."""
        return self._table.read().drop("change", "changed_in")

    def read_with_changes(self) -> DataFrame:
        """Read the current rows with their status in the last merge: inserted, updated or kept."""
        change = expr(f"if(changed_in = {self._table.version()}, change, 'kept')")
        return self._table.read().withColumn("change", change).drop("changed_in")

    def _stamped(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn("changed_in", lit(self._table.next_version()))


class HeadlineTable(_MergedTable):
    """One row per title and URL, with the source and date of its earliest occurrence.

    A narrow index in ``n_buckets`` hash buckets maps each article to its candidate dates, so a
    merge reads only the buckets and partitions of the incoming articles. The number of buckets
    must not change for the lifetime of the table.
    """

    schema = "source string, title string, url string, date date"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "day",
        n_buckets: int = ARTICLE_BUCKETS,
    ) -> None:
        super().__init__(spark, path, period)
        index_schema = "article bigint, date date"
        self._index = BucketedTable(
            spark, f"{path}/articles", index_schema, "article", n_buckets
        )

    def reset(self, df: DataFrame) -> None:
        super().reset(df)
        self._index.overwrite(self._index_entries(self.read()))

    def merge(self, incoming: DataFrame) -> None:
        """Insert new articles and update stored ones when an earlier occurrence arrives.

        ``incoming`` must have one row per article. Nothing is deleted, and only partitions that
        gain or lose a row are rewritten. The index is updated first, so a failure at worst leaves
        harmless extra index entries.
        """
        with cached(incoming):
            # Counting materializes the cache, so Spark knows if it is small enough to broadcast.
            log.info("merging %d articles", incoming.count())
            incoming_keys = self._index_entries(incoming)
            index_df = self._index.read(self._index.periods_of(incoming_keys))
            partitions = self._table.periods_of(
                index_df.join(incoming_keys, "article", "left_semi")
            )
            stored = self._table.read(partitions).drop("change", "changed_in")
            stored = stored.toDF("old_source", "old_title", "old_url", "old_date")
            matches = stored.join(incoming, self._same_article(), "left_semi")
            is_new = isnull("old_source")
            is_earlier = occurrence_rank() < occurrence_rank(
                "old_date", "coalesce(old_source, source)"
            )
            changes = (
                incoming.join(matches, self._same_article(), "left")
                .filter(is_new | is_earlier)
                .withColumn("change", when(is_new, "inserted").otherwise("updated"))
            )
            with cached(changes.drop("old_source", "old_title", "old_url")) as changes:
                self._index.replace(index_df.union(self._index_entries(changes)))
                self._apply(changes)

    @staticmethod
    def _index_entries(articles: DataFrame) -> DataFrame:
        return articles.select(xxhash64("title", "url").alias("article"), "date")

    def _apply(self, changes: DataFrame) -> None:
        affected_dates = (
            "explode(array(date, if(change = 'updated', old_date, date))) AS date"
        )
        partitions = self._table.periods_of(changes.selectExpr(affected_dates))
        updated_keys = changes.filter("change = 'updated'").selectExpr(
            "title AS old_title", "url AS old_url"
        )
        unchanged = self._table.read(partitions).join(
            updated_keys, self._same_article(), "left_anti"
        )
        self._table.replace(
            unchanged.unionByName(self._stamped(changes.drop("old_date"))), partitions
        )

    @staticmethod
    def _same_article() -> Column:
        return expr("title = old_title AND url <=> old_url")


class PriceTable(_MergedTable):
    """One row per date and symbol with price data."""

    schema = PANEL_SCHEMA

    def merge(self, incoming: DataFrame) -> None:
        """Upsert prices, replacing all values for existing keys. Nothing is deleted.

        ``incoming`` must have one row per key. Rows whose price fields are all null are calendar
        padding and are skipped.
        """
        bar_struct = f"struct({', '.join(PRICE_FIELDS)})"

        def upsert_prices(stored: DataFrame, updates: DataFrame) -> DataFrame:
            is_changed = "new IS NOT NULL AND new IS DISTINCT FROM old"
            return (
                stored.selectExpr(
                    *PANEL_KEY, f"{bar_struct} AS old", "change", "changed_in"
                )
                .join(
                    updates.selectExpr(*PANEL_KEY, f"{bar_struct} AS new"),
                    PANEL_KEY,
                    "full",
                )
                .selectExpr(
                    *PANEL_KEY,
                    *(
                        f"coalesce(new, old).{field} AS {field}"
                        for field in PRICE_FIELDS
                    ),
                    f"if({is_changed}, nvl2(old, 'updated', 'inserted'), change) AS change",
                    f"if({is_changed}, {self._table.next_version()}, changed_in) AS changed_in",
                )
            )

        self._table.merge(
            incoming.dropna(how="all", subset=list(PRICE_FIELDS)), upsert_prices
        )
