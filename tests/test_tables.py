"""Tests for reading and writing tables."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from newsvane.errors import MissingInputError
from newsvane.sources.catalog import Catalog
from newsvane.storage import filesystem
from newsvane.storage.scratch import materialize, scratch_dir, stores_result
from newsvane.storage.tables import (
    read_optional,
    read_table,
    literal_table,
    write_table,
)
from newsvane.storage.versioned import VersionedTable
from tests.support import assert_same_rows, day, get_file_mtimes, table, collect_tuples

DATED_SCHEMA = "date date, name string"
SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(list("\"\\,'#\n\r\t \u00a0\ufeff\x00aé📉")), min_size=1
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(SPECIAL_CHAR_TEXT, min_size=40, max_size=80))
@example(
    ["a\r\nb", "a\nb", "a\rb", "NA", "null", "00417", '""', "\\", " x ", "x" * 50_000]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, titles):
    path = f"{scratch_dir(spark)}/titles.csv"
    rows = list(enumerate(titles))
    write_table(table(spark, "id int, title string", rows).coalesce(2), path)
    assert_same_rows(read_table(spark, path, "id int"), rows)


def test_csv_output_uses_standard_quoting(spark, tmp_path):
    df = table(spark, DATED_SCHEMA, [(day(0), 'say "no", twice\n')]).coalesce(1)
    write_table(df, f"{tmp_path}/out.csv")
    (part_file,) = (tmp_path / "out.csv").glob("*.csv")
    with part_file.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["date", "name"],
            ["2024-01-01", 'say "no", twice\n'],
        ]


def test_csv_read_matches_columns_by_name_and_infers_extra_columns(spark, tmp_path):
    Path(tmp_path, "tension_scores.csv").write_bytes(
        b"sea_tension,symbol,date\r\n0.5,007,2024-01-01\r\n"
    )
    assert collect_tuples(Catalog(spark, str(tmp_path)).read("tension_scores")) == [
        (0.5, "007", day(0))
    ]


def test_missing_table_raises_unless_optional(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, f"{tmp_path}/absent.csv")
    assert read_optional(spark, f"{tmp_path}/absent") is None
    write_table(table(spark, DATED_SCHEMA, []), f"{tmp_path}/empty")
    assert read_optional(spark, f"{tmp_path}/empty") is None


def test_skip_empty_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/kept.csv"
    write_table(table(spark, DATED_SCHEMA, [(day(0), "old")]), path)
    assert write_table(table(spark, DATED_SCHEMA, []), path, skip_empty=True).isEmpty()
    assert collect_tuples(read_table(spark, path, DATED_SCHEMA)) == [(day(0), "old")]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_stores_result_deletes_only_intermediate_files(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    @stores_result
    def double_ids(df):
        intermediate_df = materialize(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert_same_rows(double_ids(input_df), [(0,), (2,), (4,)])
    assert input_df.count() == 3 and not any(
        filesystem.exists(spark, file) for file in intermediate_files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    ROWS = [
        (date(2024, 1, 5), "january"),
        (date(2024, 2, 5), "february"),
        (None, "undated"),
    ]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        versioned_table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA)
        assert versioned_table.read().isEmpty()
        versioned_table.overwrite(table(spark, DATED_SCHEMA, self.ROWS))
        return versioned_table

    def test_upsert_writes_only_affected_partitions(self, spark, stored, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        snapshot_df = stored.read()
        stored.upsert(table(spark, DATED_SCHEMA, [(date(2024, 2, 5), "new")]), ["date"])
        assert_same_rows(
            stored.read(), [self.ROWS[0], (date(2024, 2, 5), "new"), self.ROWS[2]]
        )
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        assert stored.superseded_folders() == [f"{tmp_path}/version=1/period=2024-02"]
        assert_same_rows(snapshot_df, self.ROWS)

    def test_replace_with_empty_input_clears_partitions(self, spark, stored):
        stored.replace(
            table(spark, DATED_SCHEMA, []), stored.periods([date(2024, 1, 31), None])
        )
        assert_same_rows(stored.read(), [self.ROWS[1]])

    def test_failed_write_leaves_table_unchanged(self, spark, stored):
        with pytest.raises(Exception, match="disk full"):
            stored.overwrite(stored.read().withColumn("name", raise_error("disk full")))
        assert_same_rows(stored.read(), self.ROWS)
        stored.replace(table(spark, DATED_SCHEMA, [(date(2024, 3, 1), "march")]))
        assert_same_rows(stored.read(), [*self.ROWS, (date(2024, 3, 1), "march")])

    def test_version_retention_bounds_file_count(self, spark, stored, tmp_path):
        reopened_table = VersionedTable(
            spark, str(tmp_path), DATED_SCHEMA, kept_versions=2
        )
        for i in range(50):
            reopened_table.replace(
                literal_table(spark, DATED_SCHEMA, [(date(2024, 2, 5), str(i))])
            )
        assert_same_rows(
            reopened_table.read(),
            [self.ROWS[0], (date(2024, 2, 5), "49"), self.ROWS[2]],
        )
        versions = {path.name for path in tmp_path.glob("version=*")}
        assert versions == {f"version={version}" for version in (1, 49, 50, 51)}
        assert len(list(tmp_path.glob("_manifests/*.json"))) == 4
        assert (
            f"{tmp_path}/version=1/period=2024-02"
            in reopened_table.superseded_folders()
        )
