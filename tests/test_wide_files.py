"""Tests for reading directories with many wide-format files."""

from __future__ import annotations

from newsvane.sources.wide_files import read_wide_files
from tests.support import assert_same_rows


def test_small_wide_files_are_packed_into_few_partitions(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n in range(100 * n_cores):
        (tmp_path / f"{n}.csv").write_text(f"Date,Close_A,Open_A\n2024-01-01,{n},")
    df = read_wide_files(spark, str(tmp_path))
    assert len(df.inputFiles()) <= 2 * n_cores + 1
    expected = [(float(n), None) for n in range(100 * n_cores)]
    assert_same_rows(df.select("close", "open"), expected)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
