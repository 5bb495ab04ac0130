"""Look up input tables by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsvane.schemas import SCHEMAS
from newsvane.storage import filesystem
from newsvane.storage.tables import read_optional, read_table


@dataclass(frozen=True)
class Catalog:
    """A directory of input tables, each stored as ``<name>.parquet`` or ``<name>.csv``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, preferring Parquet if both formats exist."""
        paths = [f"{self.folder}/{name}.parquet", f"{self.folder}/{name}.csv"]
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), paths[0]
        )

    def read(self, name: str) -> DataFrame:
        """Read a required table."""
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def read_optional(self, name: str) -> DataFrame | None:
        """Read an optional table, returning None if it is missing or empty."""
        return read_optional(self.spark, self.path(name), SCHEMAS[name])
