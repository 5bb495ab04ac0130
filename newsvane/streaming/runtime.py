"""Utilities for streaming from landing directories and running streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsvane.operators.relational import union_by_name
from newsvane.schemas import SCHEMAS
from newsvane.session import shuffle_partitions
from newsvane.storage import filesystem
from newsvane.storage.scratch import cached
from newsvane.storage.tables import empty_table

log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 16 << 30

# Some jobs keep every headline ID in state, so it must be stored on disk, not on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A job's configured stream writers and a function that reads its current result."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, spark: SparkSession, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``.

        ``STATE_SETTINGS`` are defaults; values already set on the session take precedence.
        """
        settings = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": shuffle_partitions(spark),
        }
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            return [writer.trigger(**trigger).start() for writer in self.writers]
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

    def catch_up(self, spark: SparkSession) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        queries = self.start(spark, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the schema of ``table_name``.

    A backlog is processed in micro-batches of about ``max_batch_bytes``, with at least one file each.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def for_each_batch(
    folder: str, handler: Callable[..., None], *streams: DataFrame
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch with one cached DataFrame per stream.

    The streams run as a single query, so they share a checkpoint and never write to the same tables
    concurrently. The last batch is replayed after a failure, so ``handler`` must be idempotent.
    """
    tagged_df = union_by_name(
        *(stream.select(struct("*").alias(f"s{n}")) for n, stream in enumerate(streams))
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        per_stream_dfs = [
            batch_df.filter(f"{tag} IS NOT NULL").select(f"{tag}.*")
            for tag in batch_df.columns
        ]
        with ExitStack() as stack:
            handler(*(stack.enter_context(cached(df)) for df in per_stream_dfs))

    writer = tagged_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/_progress")


def for_each_batch_with_id(
    folder: str, handler: Callable[[int, DataFrame], None], stream: DataFrame
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch's ID and cached DataFrame.

    A replayed batch has the same ID and rows, so ``handler`` can skip batches it already processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Streaming state is only committed if the whole batch is read, which count() ensures.
            log.info("batch %d has %d new rows", batch_id, batch_df.count())
            handler(batch_id, batch_df)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/_progress"
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with one directory per micro-batch, written atomically and exactly once."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless it has already been written."""
        target_path = f"{self.path}/batch={batch_id}"
        if not filesystem.exists(self.spark, target_path):
            staging_path = filesystem.temp_sibling_path(target_path)
            df.to(StructType.fromDDL(self.schema)).write.parquet(staging_path)
            filesystem.move(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not filesystem.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
