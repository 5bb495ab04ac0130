"""Replay stored tables through streaming jobs for backfills and restart testing."""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from newsvane.sources.catalog import Catalog
from newsvane.storage import filesystem
from newsvane.streaming.runtime import StreamingJob, read_landing_stream

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "feed_payloads": "fetched_at",
    "headline_archive": "landed_at",
    "price_bars": "loaded_at",
    "score_log": "scored_at",
}


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size, ordered by arrival time."""
    quantiles_sql = ", ".join(f"{n} / {n_batches}" for n in range(1, n_batches))
    boundaries = df.selectExpr(
        f"approx_percentile({arrival_column}, array({quantiles_sql}), 100)"
    ).first()[0]
    boundary_conditions = [
        expr(f"{arrival_column} >= TIMESTAMP_NTZ '{boundary}'")
        for boundary in boundaries or ()
    ]
    return [
        df.filter(at_or_after_start & ~at_or_after_end)
        for at_or_after_start, at_or_after_end in pairwise(
            [lit(True), *boundary_conditions, lit(False)]
        )
    ]


class TableReplayer:
    """Feeds tables to a streaming job in batches, through landing directories under ``folder``."""

    def __init__(self, catalog: Catalog, folder: str, n_batches: int = 3) -> None:
        if n_batches < 2:
            raise ValueError("a replay needs at least two deliveries")
        self._catalog = catalog
        self._folder = folder
        self._n_deliveries = n_batches
        self._deliveries: dict[str, list[DataFrame]] = {}

    def stream(self, table_name: str) -> DataFrame:
        """Register a table for replay and return its streaming DataFrame."""
        landing_dir = f"{self._folder}/{table_name}"
        df = self._catalog.read(table_name)
        self._deliveries[landing_dir] = split_by_arrival_time(
            df, ARRIVAL_TIME_COLUMNS[table_name], self._n_deliveries
        )
        filesystem.make_folder(self._catalog.spark, landing_dir)
        return read_landing_stream(self._catalog.spark, landing_dir, table_name)

    def run(self, job: StreamingJob) -> DataFrame:
        """Replay all batches, restarting the job for each one, and return its final result."""
        for _ in range(self._n_deliveries):
            for landing_dir, pending_batches in self._deliveries.items():
                if pending_batches:
                    pending_batches.pop(0).write.parquet(
                        f"{landing_dir}/{uuid.uuid4().hex}"
                    )
            job.catch_up(self._catalog.spark)
        return job.result()
