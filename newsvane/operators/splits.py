"""Chronological splits of labeled rows, so that test data never predates training data."""

from __future__ import annotations

import logging
import math
from bisect import bisect_right
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from newsvane.errors import NotEnoughDataError
from newsvane.functions.columns import quoted
from newsvane.operators.features import align_features, feature_columns
from newsvane.operators.labels import add_binary_label
from newsvane.operators.market import SYMBOL_WINDOW
from newsvane.operators.ordering import with_position
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import cross_join_values, require_columns
from newsvane.settings import LabelSettings
from newsvane.storage.scratch import cached, materialize

log = logging.getLogger(__name__)

TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class ClassCounts:
    """Counts of training rows labeled 0 (down) and 1 (up)."""

    n_down: int
    n_up: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the rows of each class in the ``label`` column."""
        return cls(*df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())

    @property
    def n_rows(self) -> int:
        """The total number of rows in both classes."""
        return self.n_down + self.n_up

    @property
    def n_classes(self) -> int:
        """The number of classes with at least one row."""
        return (self.n_down > 0) + (self.n_up > 0)

    @property
    def up_weight(self) -> float:
        """The positive class weight, relative to the negative class, that balances the two."""
        return self.n_down / self.n_up if self.n_classes == 2 else 1.0

    def weight(self) -> Column:
        """Return balanced sample weights, with the same total per class and a mean of 1."""
        class_size = f"if(label = 1, {self.n_up}L, {self.n_down}L)"
        return expr(f"try_divide({self.n_rows}L, {self.n_classes} * {class_size})")


@dataclass(frozen=True)
class TrainingSet:
    """Labeled feature rows with ``split``, ``weight`` and optional ``position`` columns.

    ``rows`` is read from a scratch table and is safe to reuse. ``counts`` covers the training
    split only.
    """

    rows: DataFrame
    features: tuple[str, ...]
    counts: ClassCounts
    n_kept: int
    n_dropped: int

    @property
    def train(self) -> DataFrame:
        """The training split (the earlier rows)."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test split (the later rows)."""
        return self.rows.filter("split = 'test'")


def build_training_set(
    features: DataFrame,
    label_settings: LabelSettings = LabelSettings(),
    train_fraction: float = TRAIN_FRACTION,
    *,
    numbered: bool = True,
) -> TrainingSet:
    """Fill missing features with 0, drop unlabeled rows, and split the rest by date and symbol."""
    require_columns(features, *PANEL_KEY)
    feature_cols = feature_columns(features)
    df = align_features(
        add_binary_label(features, label_settings), feature_cols, [*PANEL_KEY, "label"]
    )
    df = df.selectExpr(*PANEL_KEY, *map(quoted, feature_cols), "label")
    return split_chronologically(df, train_fraction, numbered=numbered)


def count_labeled(df: DataFrame) -> tuple[dict[date, int], int]:
    """Return labeled row counts by date and the unlabeled total. Raise if no row is labeled."""
    counts = df.groupBy("date").agg(count("label"), count("*")).collect()
    daily_counts = dict(sorted((day, n_labeled) for day, n_labeled, _ in counts))
    n_kept = sum(daily_counts.values())
    n_dropped = sum(row[2] - row[1] for row in counts)
    log.info("kept %d labeled rows and dropped %d without a label", n_kept, n_dropped)
    if n_kept == 0:
        raise NotEnoughDataError(f"none of the {n_dropped} rows has a usable label")
    return daily_counts, n_dropped


def _precedes_position(
    labeled: DataFrame, daily_counts: dict[date, int], position: int
) -> Column:
    """Build a predicate for the rows before ``position``, sorting only the cutoff date's rows."""
    cum_counts = list(accumulate(daily_counts.values()))
    if (index := bisect_right(cum_counts, position)) == len(cum_counts):
        return lit(True)
    day = list(daily_counts)[index]
    symbols = with_position(
        labeled.filter(col("date") == day).select("symbol"), ["symbol"]
    )
    cutoff = symbols.filter(
        col("position") == position - cum_counts[index] + daily_counts[day]
    ).first()
    return (col("date") < day) | (
        (col("date") == day) & (col("symbol") < cutoff.symbol)
    )


def split_chronologically(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, *, numbered: bool = True
) -> TrainingSet:
    """Split rows of ``date``, ``symbol``, features and ``label``; one date may span both splits.

    Only ``numbered`` requires a global sort. Otherwise the cutoff is derived from daily counts.
    """
    with cached(df) if numbered else nullcontext(materialize(df)) as persisted:
        daily_counts, n_dropped = count_labeled(persisted)
        labeled, n_kept = persisted.filter("label IS NOT NULL"), sum(
            daily_counts.values()
        )
        n_train = math.floor(train_fraction * n_kept)
        if numbered:
            labeled, is_train = (
                with_position(labeled, PANEL_KEY),
                col("position") < n_train,
            )
        else:
            is_train = _precedes_position(labeled, daily_counts, n_train)
    counts = ClassCounts.of(labeled.filter(is_train))
    split_cols = {
        "split": when(is_train, "train").otherwise("test"),
        "weight": when(is_train, counts.weight()),
    }
    feature_cols = tuple(
        name for name in df.columns if name not in (*PANEL_KEY, "label")
    )
    return TrainingSet(
        labeled.withColumns(split_cols), feature_cols, counts, n_kept, n_dropped
    )


def expanding_folds(training_set: TrainingSet, n_folds: int = 3) -> DataFrame:
    """Repeat each training row per ``fold`` that uses it, with a ``role`` of train or validate.

    This is expanding-window cross-validation: the latest rows are split into ``n_folds`` equal
    blocks, and each fold validates on one block and trains on all rows before it.
    """
    n_rows = training_set.counts.n_rows
    fold_size = n_rows // (n_folds + 1)
    if fold_size == 0:
        raise NotEnoughDataError(
            f"{n_folds} folds need {n_folds + 1} train rows, not {n_rows}"
        )
    validation_start = f"{n_rows}L - ({n_folds} - fold) * {fold_size}L"
    return (
        cross_join_values(training_set.train, fold=range(n_folds))
        .filter(f"position < {validation_start} + {fold_size}L")
        .withColumn(
            "role", expr(f"if(position < {validation_start}, 'train', 'validate')")
        )
    )


def purged_split(
    panel: DataFrame, horizon: int = 5, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the rows that can be labeled into train, purged and test at a date boundary.

    A row before the cutoff is purged if its label date is on or after the cutoff, because that
    label would leak a test price into training.
    """
    require_columns(panel, *PANEL_KEY, "adj_close")
    df = materialize(
        panel.selectExpr(
            "*",
            f"lead(date, {horizon}) OVER ({SYMBOL_WINDOW}) AS label_date",
            f"lead(adj_close, {horizon}) OVER ({SYMBOL_WINDOW}) AS label_price",
        )
        .filter("adj_close <> 0 AND label_price IS NOT NULL")
        .select(*PANEL_KEY, "label_date")
    )
    daily_counts = sorted(df.groupBy("date").count().collect())
    cum_counts = list(accumulate(n_rows for _, n_rows in daily_counts))
    cutoff = (
        daily_counts[
            bisect_right(cum_counts, math.floor(train_fraction * cum_counts[-1]))
        ].date
        if cum_counts
        else None
    )
    split = when(col("date") >= cutoff, "test").when(
        col("label_date") >= cutoff, "purged"
    )
    return df.withColumn("split", split.otherwise("train"))
