"""SparkSession setup with defaults tuned for the newsvane jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Text scoring is CPU-intensive, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The jobs share many transformations, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution does not set one.

    Uses the session's setting, or one partition per core in local mode if it is unset.
    """
    key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(key, None) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get(key))


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also run in any caller-provided session."""
    builder = SparkSession.builder.appName("newsvane").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
