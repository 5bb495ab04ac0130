"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from newsvane.session import build_session
from tests import awkward_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate small tables with many nulls, duplicates, ties and malformed values."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_input_tables(folder)
    return str(folder)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables span multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
