"""Versioned Parquet tables with copy-on-write updates at the partition level."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, pmod
from pyspark.sql.types import StructType

from newsvane.storage import filesystem
from newsvane.storage.scratch import cached
from newsvane.storage.tables import empty_table

# Number of later updates for which a snapshot's files are retained for active readers.
RETAINED_VERSIONS = 10

# Partition values are ISO date prefixes: 2024, 2024-05 or 2024-05-17.
_PERIOD_NAME_LENGTHS = {"year": 4, "month": 7, "day": 10}
_NULL_DATE_PARTITION = "undated"
_PARTITION_PATH_PATTERN = re.compile(r"/version=(\d+)/period=([^/]+)$")


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata: the table version, each partition's version and the last micro-batch ID."""

    version: int = 0
    periods: dict[str, int] = field(default_factory=dict)
    batch: int = -1


class VersionedTable:
    """A table partitioned by the year, month or day of its ``date`` column.

    An update writes the changed partitions to ``version=<n>/period=<p>`` and commits them by
    publishing a manifest of all current partitions. As a result, a failed update has no effect, a
    retried task still finds its original input files, and readers never list old versions.

    Concurrent writers are not supported. A writer deletes its own partition directories once they
    have been superseded for ``kept_versions`` updates. Directories from earlier writers are not
    deleted; use ``superseded_folders`` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: str = "month",
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.period = period
        self._kept_versions = kept_versions
        self._published: deque[_Manifest] = deque()
        self._written: dict[int, set[str]] = {}

    def periods(self, dates: Iterable[date | None]) -> set[str]:
        """Return the partition values for the given dates."""
        prefix_length = _PERIOD_NAME_LENGTHS[self.period]
        return {
            day.isoformat()[:prefix_length] if day else _NULL_DATE_PARTITION
            for day in dates
        }

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            period
            for (period,) in rows.select(self._period_name()).distinct().collect()
        }

    def in_stored_periods(self, dates: Iterable[date]) -> list[date]:
        """Return the dates whose partition exists, without scanning it for matching rows."""
        stored_periods = self._manifest().periods.keys()
        return [day for day in dates if self.periods([day]) <= stored_periods]

    def version(self) -> int:
        """Return the latest committed version, or 0 for a new table."""
        return self._manifest().version

    def next_version(self) -> int:
        """Return the next version number, skipping directories left by failed updates."""
        version = self.version() + 1
        while filesystem.exists(self.spark, self._folder(version)):
            version += 1
        return version

    def last_batch(self) -> int:
        """Return the latest committed micro-batch ID, or -1 if there is none."""
        return self._manifest().batch

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        partition_paths = [
            self._folder(version, period)
            for period, version in self._manifest().periods.items()
            if periods is None or period in periods
        ]
        if not partition_paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *partition_paths, recursiveFileLookup=True
        )

    def replace(
        self, rows: DataFrame, periods: Collection[str] = (), batch_id: int = -1
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``periods``."""
        old_manifest = self._manifest()
        version = self.next_version()
        (
            rows.to(StructType.fromDDL(self.schema))
            .withColumn("period", self._period_name())
            .hint("rebalance", "period")
            .write.partitionBy("period")
            .parquet(self._folder(version), mode="errorifexists")
        )
        written_periods = {period for _, period in self._folders_of(version)}
        period_versions = {
            p: v for p, v in old_manifest.periods.items() if p not in periods
        }
        period_versions |= dict.fromkeys(written_periods, version)
        new_manifest = _Manifest(
            version, period_versions, max(batch_id, old_manifest.batch)
        )
        filesystem.write_text_atomically(
            self.spark, self._manifest_path(version), json.dumps(asdict(new_manifest))
        )
        self._published.append(new_manifest)
        self._written[version] = written_periods
        self._expire()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.replace(rows, self._manifest().periods)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int = -1,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing_df, updates_df)``."""
        with cached(updates_df):
            self.replace(
                merge_fn(self.read(self.periods_of(updates_df)), updates_df),
                (),
                batch_id,
            )

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. A key's date must not change."""
        self.merge(
            updates_df,
            lambda target, source: target.join(
                source, list(key_columns), "left_anti"
            ).unionByName(source),
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to delete."""
        manifest = self._manifest()
        return [
            self._folder(version, period)
            for version, period in self._folders_of("*")
            if version < manifest.version and manifest.periods.get(period) != version
        ]

    def _period_name(self) -> Column:
        date_prefix = left(
            col("date").cast("string"), lit(_PERIOD_NAME_LENGTHS[self.period])
        )
        return coalesce(date_prefix, lit(_NULL_DATE_PARTITION))

    def _folder(self, version: int | str, period: str | None = None) -> str:
        return f"{self.path}/version={version}" + (
            f"/period={period}" if period else ""
        )

    def _folders_of(self, version: int | str) -> list[tuple[int, str]]:
        paths = filesystem.glob(self.spark, self._folder(version, "*"))
        return sorted(
            (int(match[1]), match[2])
            for match in map(_PARTITION_PATH_PATTERN.search, paths)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _manifest(self) -> _Manifest:
        paths = filesystem.glob(self.spark, f"{self.path}/_manifests/[0-9]*.json")
        manifest_json = filesystem.read_text(self.spark, max(paths)) if paths else "{}"
        return _Manifest(**json.loads(manifest_json))

    def _expire(self) -> None:
        if len(self._published) <= self._kept_versions + 1:
            return
        filesystem.remove(
            self.spark, self._manifest_path(self._published.popleft().version)
        )
        referenced = {
            entry for manifest in self._published for entry in manifest.periods.items()
        }
        for version, periods in list(self._written.items()):
            expired_periods = {
                period for period in periods if (period, version) not in referenced
            }
            periods -= expired_periods
            for period in expired_periods if periods else [None]:
                filesystem.remove(self.spark, self._folder(version, period))
            if not periods:
                del self._written[version]


class BucketedTable(VersionedTable):
    """A versioned table partitioned by the hash bucket of a key column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
    ) -> None:
        super().__init__(spark, path, schema)
        self._key, self._n_buckets = key, n_buckets

    def _period_name(self) -> Column:
        return pmod(F.hash(self._key), lit(self._n_buckets)).cast("string")
