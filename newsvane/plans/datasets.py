"""Jobs that label data and build training, validation and test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import splits
from newsvane.operators.features import add_unseen_symbols, symbol_vocabulary
from newsvane.operators.label_tables import labeled_rows
from newsvane.operators.labels import (
    add_binary_label,
    add_threshold_labels,
    clean_label_sheet,
    count_labels_by_setting,
    ensure_target_label,
)
from newsvane.plans.shared import Inputs
from newsvane.settings import LabelSettings
from newsvane.storage.scratch import output_dir
from newsvane.storage.tables import read_table, write_table


def threshold_labels(
    spark: SparkSession, data_dir: str, *, labels: LabelSettings = LabelSettings()
) -> DataFrame:
    """Label rows BUY or SELL when the forward return is beyond a threshold.

    Rows with a smaller or missing return are kept with a null label.
    """
    labeled = add_threshold_labels(Inputs(spark, data_dir).panel(), labels)
    return labeled.select("date", "symbol", "fwd_return", "target_label")


def supplied_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate a user's label sheet to one 0/1 label per date and symbol.

    Rows without a valid date or a symbol are dropped, and unrecognized labels become null. Logs
    the selected label column.
    """
    return clean_label_sheet(Inputs(spark, data_dir).label_sheet())


def join_label_table(
    spark: SparkSession,
    data_dir: str,
    *,
    label_table: str,
    merged_table: str | None = None,
    labels: LabelSettings = LabelSettings(),
) -> DataFrame:
    """Join a label table that has its own market features to the news and tension features.

    Uses the first ``label_table`` row per date and symbol. The merged table is built from the input
    tables unless ``merged_table`` is given. Logs the label column and the retained row count.
    """
    inputs = Inputs(spark, data_dir)
    merged = read_table(spark, merged_table) if merged_table else inputs.merged()
    return labeled_rows(merged, inputs.label_sheet(label_table), labels)


def label_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (1, 5, 10),
    thresholds_bp: Sequence[int] = (0, 30, 100),
) -> DataFrame:
    """Count labels per symbol for each horizon and threshold, to help tune those settings.

    Thresholds are in basis points.
    """
    return count_labels_by_setting(
        Inputs(spark, data_dir).panel(), horizons, thresholds_bp
    )


def training_set(
    spark: SparkSession, data_dir: str, *, labels: LabelSettings = LabelSettings()
) -> DataFrame:
    """Build labeled feature rows with sample weights and a chronological 80/20 train/test split.

    Missing features are filled with 0. Logs retained and dropped row counts; raises if none remain.
    """
    return Inputs(spark, data_dir).training_set(labels, numbered=True).rows


def walk_forward_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 3
) -> DataFrame:
    """Assign training rows to expanding-window cross-validation folds for tuning.

    Each fold's validation rows come after all of its training rows. Requires only price data.
    """
    labeled = add_binary_label(ensure_target_label(Inputs(spark, data_dir).panel()))
    training = splits.split_chronologically(labeled.select("date", "symbol", "label"))
    folds = splits.expanding_folds(training, n_folds)
    return folds.selectExpr("fold", "date", "symbol", "position", "role", "label")


def purged_date_split(
    spark: SparkSession, data_dir: str, *, horizon: int = 5
) -> DataFrame:
    """Split labeled rows at a date boundary and purge rows whose label horizon crosses it.

    With a multi-day horizon, an unpurged split would leak test prices into training labels.
    """
    return splits.purged_split(Inputs(spark, data_dir).panel(), horizon)


def encode_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the symbols that have prices for one-hot encoding, and write the vocabulary.

    Tracked symbols without prices are returned with a null index and encode as all zeros.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{output_dir(spark, out_dir)}/symbol_vocabulary"
    vocabulary = write_table(symbol_vocabulary(inputs.bars), path)
    return add_unseen_symbols(vocabulary, inputs.read("ticker_aliases"))
