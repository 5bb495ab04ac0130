"""Build training data from the merged table and a label table with its own market features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsvane.functions.columns import quoted
from newsvane.operators.features import (
    SENTIMENT_FEATURE,
    align_features,
    normalize_keys,
    nullify_non_finite,
    market_columns,
    news_columns,
    clean_panel,
)
from newsvane.operators.labels import (
    add_binary_label,
    deduplicate_label_entries,
    join_labels,
)
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import require_columns
from newsvane.operators.splits import count_labeled
from newsvane.settings import LabelSettings
from newsvane.storage.scratch import materialize


def labeled_rows(
    merged: DataFrame, label_table: DataFrame, settings: LabelSettings = LabelSettings()
) -> DataFrame:
    """Return news features, market features and ``label`` for merged rows with a valid label.

    Label entries are deduplicated by date and symbol, keeping the lowest ``label_id``. Threshold
    labels are derived from the merged prices if requested or if ``label_table`` has no label
    column. Duplicate merged rows are kept, and missing features are filled with 0. Raises an error
    if no labeled rows remain.
    """
    require_columns(merged, *PANEL_KEY, SENTIMENT_FEATURE)
    merged = nullify_non_finite(normalize_keys(merged))
    market = market_columns(label_table.columns)
    entries = deduplicate_label_entries(label_table, market)
    if settings.use_threshold or "label" not in entries.columns:
        require_columns(merged, "adj_close")
        labels = add_binary_label(
            clean_panel(merged.select(*PANEL_KEY, "adj_close")), settings
        )
        entries = join_labels(entries, labels.select(*PANEL_KEY, "label"))
    feature_names = [*news_columns(merged.columns), *market]
    df = align_features(
        join_labels(merged, entries, "left"), feature_names, [*PANEL_KEY, "label"]
    )
    df = materialize(df.selectExpr(*PANEL_KEY, *map(quoted, feature_names), "label"))
    count_labeled(df)
    return df.filter("label IS NOT NULL")
