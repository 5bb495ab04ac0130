"""End-to-end tests for pipeline outputs, restarts and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsvane import cli
from newsvane.errors import MissingInputError, StageFailedError
from newsvane.plans import runs
from newsvane.plans.features import build_labeled_features, merge_market_features
from newsvane.plans.shared import Inputs
from newsvane.plans.signals import latest_signals
from newsvane.plans.stages import ALL_STAGES, TABLE_STAGES, PipelineRun
from newsvane.plans.training import train_signal_model
from newsvane.settings import ForestSettings, LabelSettings, SignalThresholds
from newsvane.storage.tables import read_table
from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    get_file_mtimes,
    sql_result,
    collect_tuples,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=30)


@pytest.fixture(scope="module")
def ingested_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case tables, replacing the headlines and price bars with ingestion output."""
    data_dir = copy_tables(awkward_dir, tmp_path_factory.mktemp("ingested") / "data")
    for statement, table_name, id_column in (
        ("ingest_news_feeds", "headline_archive", "headline_id"),
        ("ingest_price_downloads", "price_bars", "bar_id"),
    ):
        rows = sql_result(awkward_dir, statement)
        rows = rows.append_column(id_column, pa.array(range(len(rows))))
        rows = rows.append_column(
            "loaded_at", pa.array([datetime(2025, 1, 1)] * len(rows))
        )
        pq.write_table(rows, f"{data_dir}/{table_name}.parquet")
    return data_dir


def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, ingested_dir, tmp_path, caplog
):
    with caplog.at_level("INFO", "newsvane"):
        labeled_df = runs.resume_stopped_run(spark, awkward_dir, tmp_path)
    assert_same_rows(labeled_df, sql_result(ingested_dir, "build_labeled_features"))
    merged_df = spark.read.parquet(f"{tmp_path}/merged_features")
    assert_same_rows(merged_df, sql_result(ingested_dir, "merge_market_features"))
    attempt_counts = [
        caplog.text.count(f"running stage {stage.name}") for stage in TABLE_STAGES
    ]
    assert attempt_counts == [1, 1, 1, 2, 1]
    mtimes_before = get_file_mtimes(tmp_path)
    runs.resume_stopped_run(spark, awkward_dir, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reruns_only_stages_with_changed_inputs_or_settings(
    spark, awkward_dir, tmp_path
):
    data_dir = copy_tables(awkward_dir, tmp_path / "data")
    run = PipelineRun(
        Inputs(spark, data_dir), f"{tmp_path}/out", forest=SMALL_FOREST_SETTINGS
    )
    stage_names = [stage.name for stage in ALL_STAGES]
    assert run.execute(ALL_STAGES) == stage_names
    signals = run.read("signals_latest.csv").toArrow()
    assert_same_rows(
        runs.end_to_end_signals(spark, data_dir, forest=SMALL_FOREST_SETTINGS), signals
    )

    run = replace(run, thresholds=SignalThresholds(buy=0.0))
    assert run.execute(ALL_STAGES) == ["latest_signals"]
    prices = sql_result(data_dir, "ingest_price_downloads").to_pandas()
    expected = [(prices.date.max(), symbol, "BUY") for symbol in set(prices.symbol)]
    assert_same_rows(
        run.read("signals_latest.csv").select("date", "symbol", "signal"), expected
    )

    Path(data_dir, "tension_scores.parquet").unlink()
    labels = LabelSettings(use_threshold=True, horizon=2)
    run = replace(run, inputs=Inputs(spark, data_dir), start=day(0), labels=labels)
    assert run.execute(ALL_STAGES) == [stage_names[1], *stage_names[3:]]
    assert "strait_tension" not in run.read("labeled_features").columns


def test_tuning_saves_best_of_ten_hyperparameter_candidates(
    spark, awkward_dir, tmp_path
):
    signals_df = runs.end_to_end_signals(spark, awkward_dir, tmp_path, tune=True)
    report = read_table(spark, f"{tmp_path}/tuning_report.csv").collect()
    settings = json.loads((tmp_path / "signal_model/trees/_model.json").read_text())[
        "settings"
    ]
    assert [row[:3] for row in report if row.is_best] == [tuple(settings.values())[:3]]
    assert len(report) == 10 and signals_df.count() > 0


def test_stage_failure_aborts_run_and_reports_stage_name(spark, awkward_dir, tmp_path):
    data_dir = copy_tables(awkward_dir, tmp_path / "data", without=["ticker_aliases"])
    with pytest.raises(
        StageFailedError, match="ingest_price_downloads.*ticker_aliases"
    ):
        runs.end_to_end_signals(spark, data_dir, tmp_path / "out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["headlines"]


def test_stages_run_individually_on_csv_inputs(
    spark, awkward_dir, ingested_dir, tmp_path
):
    data_dir = copy_tables(
        awkward_dir, tmp_path / "data", without=["headline_archive", "price_bars"]
    )
    for statement, path in (
        ("ingest_news_feeds", f"{data_dir}/headline_archive.csv"),
        ("ingest_price_downloads", f"{data_dir}/price_bars.csv"),
    ):
        sql_result(awkward_dir, statement).to_pandas().to_csv(path, index=False)
    merged_csv = f"{tmp_path}/merged.csv"
    labeled_csv = f"{tmp_path}/labeled.csv"
    out = f"{tmp_path}/out"

    merge_market_features(spark, data_dir).toPandas().to_csv(merged_csv, index=False)
    labeled_df = build_labeled_features(spark, data_dir, merged_table=merged_csv)
    assert_same_rows(labeled_df, sql_result(ingested_dir, "build_labeled_features"))
    # A period with no news produces an all-null sentiment column, which must not cause a failure.
    labeled_df.toPandas().assign(vader_compound=None).to_csv(labeled_csv, index=False)
    train_signal_model(
        spark, data_dir, out, feature_table=labeled_csv, forest=SMALL_FOREST_SETTINGS
    )
    signals_df = latest_signals(
        spark, data_dir, feature_table=labeled_csv, model_dir=f"{out}/signal_model"
    )
    assert_same_rows(
        signals_df, latest_signals(spark, data_dir, model_dir=f"{out}/signal_model")
    )
    with pytest.raises(MissingInputError, match="absent"):
        latest_signals(spark, data_dir, feature_table=f"{tmp_path}/absent")


def test_cli_passes_settings_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    argv = [
        "signals_from_scores",
        "--data",
        awkward_dir,
        "--out",
        str(tmp_path),
        "--buy",
        "0",
    ]
    assert cli.main(argv) == 0
    output_df = spark.read.parquet(f"{tmp_path}/signals_from_scores")
    assert collect_tuples(output_df.select("signal").distinct()) == [("BUY",)]
    assert "BUY" in capsys.readouterr().out


def test_cli_reports_missing_input(spark, tmp_path, caplog):
    assert cli.main(["price_panel", "--data", str(tmp_path)]) == 1
    assert "price_bars" in caplog.text
