"""File-based model registry that tracks which saved model is live."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from newsvane.errors import MissingInputError
from newsvane.storage import filesystem


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of immutable models with a sequentially numbered promotion log."""

    spark: SparkSession
    folder: str

    def new_path(self, name: str) -> str:
        """Return a unique path for a new model, which is not live until it is promoted."""
        return f"{self.folder}/{name}-{uuid.uuid4().hex}"

    def live_path(self) -> str:
        """Return the path of the most recently promoted model."""
        if not (record_paths := self._records()):
            raise MissingInputError(f"no model is live in {self.folder}")
        return f"{self.folder}/{filesystem.read_text(self.spark, max(record_paths))}"

    def promote(self, path: str) -> None:
        """Atomically make the model at ``path`` live. The path must come from ``new_path``."""
        next_version = int(max(self._records(), default="0").rpartition("/")[2]) + 1
        record_path = f"{self.folder}/live/{next_version:09d}"
        filesystem.write_text_atomically(
            self.spark, record_path, path.rpartition("/")[2]
        )

    def _records(self) -> list[str]:
        return filesystem.glob(self.spark, f"{self.folder}/live/[0-9]*")
