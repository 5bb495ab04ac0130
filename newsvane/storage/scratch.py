"""Working space for intermediate tables, in the folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from newsvane.storage import filesystem
from newsvane.storage.tables import write_table

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsvane-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    path = f"{_scratch_root(spark)}/newsvane-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, path)
    return path


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new scratch directory."""
    return str(out_dir).rstrip("/") if out_dir else scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss, enables downstream column pruning, and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    folder = scratch_dir(rows.sparkSession)
    materialized = write_table(rows, f"{folder}/rows")
    _MATERIALIZED_PATHS[materialized] = folder
    _INTERMEDIATES.get([]).append(materialized)
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files behind ``materialize`` results that will not be read again."""
    for df in dfs:
        filesystem.remove(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def stores_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and release its materialized intermediates."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _INTERMEDIATES.set(materialized := [])
        try:
            materialize(compute(*args, **kwargs))
        finally:
            _INTERMEDIATES.reset(token)
        *intermediates, result = materialized
        release(*(df for df in intermediates if df in _MATERIALIZED_PATHS))
        _INTERMEDIATES.get([]).append(result)
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for actions inside the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but persist to executor disk to leave memory free for task execution."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
