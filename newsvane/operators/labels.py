"""Derive training labels from the next price, a return threshold or a user-supplied sheet."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from newsvane.errors import MissingColumnsError
from newsvane.functions.cleaning import finite, has_text, normalize_symbol, parse_day
from newsvane.functions.columns import as_column
from newsvane.functions.labels import (
    binary_from_number,
    binary_from_text,
    direction_label,
    threshold_label,
)
from newsvane.operators.market import forward_return
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import (
    first_per_key,
    numeric_columns,
    cross_join_values,
    require_columns,
)
from newsvane.settings import LabelSettings

log = logging.getLogger(__name__)

# Accepted label column names, in priority order.
LABEL_COLUMNS = ("target_label", "label", "target", "signal", "class", "direction", "y")


def find_label_column(df: DataFrame) -> str | None:
    """Return the highest-priority label column, if any. Its nulls are not filled from others."""
    return next((name for name in LABEL_COLUMNS if name in df.columns), None)


def _to_binary_label(df: DataFrame, column: str) -> Column:
    log.info("taking labels from the column %s", column)
    return (binary_from_number if column in numeric_columns(df) else binary_from_text)(
        column
    )


def ensure_target_label(panel: DataFrame) -> DataFrame:
    """Add ``target_label`` from the next row's price, unless the table already has that column."""
    if "target_label" in panel.columns:
        return panel
    require_columns(panel, *PANEL_KEY, "adj_close")
    returns = panel.withColumn("_move", forward_return())
    return returns.withColumn("target_label", direction_label("_move")).drop("_move")


def add_threshold_labels(
    panel: DataFrame, settings: LabelSettings = LabelSettings()
) -> DataFrame:
    """Add ``fwd_return``, and a ``target_label`` only where its magnitude exceeds the threshold."""
    require_columns(panel, *PANEL_KEY, "adj_close")
    returns = panel.withColumn("fwd_return", forward_return(settings.horizon))
    return returns.withColumn(
        "target_label", threshold_label("fwd_return", settings.threshold)
    )


def add_binary_label(
    features: DataFrame, settings: LabelSettings = LabelSettings()
) -> DataFrame:
    """Add ``label``: 1 for a price increase, 0 for a decrease, null if unknown.

    Uses the table's label column, or threshold labels if they are requested or no label column
    exists.
    """
    column = find_label_column(features)
    if settings.use_threshold or column is None:
        log.info(
            "labeling moves beyond %s over %d rows",
            settings.threshold,
            settings.horizon,
        )
        features = add_threshold_labels(features, settings)
        column = "target_label"
    return features.withColumn("label", _to_binary_label(features, column))


def deduplicate_label_entries(
    sheet: DataFrame, feature_names: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a label sheet by normalized date and symbol, keeping the lowest ``label_id``.

    The result has the ``feature_names`` columns as finite doubles and, if the sheet has a label
    column, a binary ``label``. The first entry is kept even if its label cannot be parsed.
    """
    require_columns(sheet, *PANEL_KEY, "label_id")
    values = [
        finite(as_column(name).try_cast("double")).alias(name) for name in feature_names
    ]
    if column := find_label_column(sheet):
        values.append(_to_binary_label(sheet, column).alias("label"))
    entries = sheet.filter(has_text("symbol")).select(
        parse_day("date").alias("date"),
        normalize_symbol("symbol").alias("symbol"),
        "label_id",
        *values,
    )
    return first_per_key(entries.filter("date IS NOT NULL"), PANEL_KEY, ["label_id"])


def clean_label_sheet(sheet: DataFrame, feature_names: Sequence[str] = ()) -> DataFrame:
    """Apply ``deduplicate_label_entries`` to a user-supplied sheet, requiring a label column."""
    if find_label_column(sheet) is None:
        raise MissingColumnsError(
            f"the label sheet has none of the columns {LABEL_COLUMNS}"
        )
    return deduplicate_label_entries(sheet, feature_names)


def join_labels(
    features: DataFrame, entries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join cleaned label entries to ``features`` on date and symbol.

    Label and feature columns in ``entries`` replace their counterparts in ``features``.
    """
    require_columns(features, *PANEL_KEY)
    require_columns(entries, *PANEL_KEY)
    entries = entries.drop("label_id")
    replaced = set(entries.columns) | set(
        LABEL_COLUMNS if "label" in entries.columns else ()
    )
    return features.drop(*replaced.difference(PANEL_KEY)).join(entries, PANEL_KEY, how)


def count_labels_by_setting(
    panel: DataFrame, horizons: Sequence[int], thresholds_bp: Sequence[int]
) -> DataFrame:
    """Count the labels in each class per symbol, horizon and threshold (in basis points)."""
    structs = array(
        *(
            struct(lit(h).alias("horizon"), forward_return(h).alias("move"))
            for h in horizons
        )
    )
    returns = panel.select("symbol", structs.alias("moves")).selectExpr(
        "symbol", "inline(moves)"
    )
    return (
        cross_join_values(returns, threshold_bp=thresholds_bp)
        .withColumn("threshold", expr("threshold_bp / 10000"))
        .groupBy("symbol", "horizon", "threshold_bp")
        .agg(
            expr("count_if(move > threshold) AS n_buy"),
            expr("count_if(move < -threshold) AS n_sell"),
            expr("count_if(abs(move) <= threshold) AS n_band"),
            expr("count_if(move IS NULL) AS n_unknown"),
        )
    )
