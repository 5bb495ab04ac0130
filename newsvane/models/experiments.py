"""Experiments that fit multiple forests. Each experiment runs all its fits in one Spark job."""

from __future__ import annotations

import logging
import random
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct

from newsvane.functions.columns import collection_literal
from newsvane.functions.signals import hard_prediction
from newsvane.models.forest import Forest
from newsvane.models.groves import Variant
from newsvane.models.trials import fit_and_score, fit_and_score_per_symbol
from newsvane.operators.calendar import TradingCalendar
from newsvane.operators.features import market_columns, news_columns
from newsvane.operators.relational import repartition_by_symbol, cross_join_values
from newsvane.operators.splits import TRAIN_FRACTION, TrainingSet, expanding_folds
from newsvane.settings import ForestSettings
from newsvane.storage.tables import literal_table

log = logging.getLogger(__name__)

# Hyperparameter search space. A max_depth of None means unlimited depth.
SEARCH_SPACE = {
    "n_trees": (100, 300, 500),
    "max_depth": (4, 6, 8, None),
    "min_leaf": (2, 4, 6),
}


def sample_candidates(
    base: ForestSettings = ForestSettings(),
    space: Mapping[str, Sequence] = SEARCH_SPACE,
    n_candidates: int = 10,
) -> list[ForestSettings]:
    """Sample distinct hyperparameter combinations from ``space``, seeded by ``base.seed``."""
    grid = [
        replace(base, **dict(zip(space, values))) for values in product(*space.values())
    ]
    return random.Random(base.seed).sample(grid, min(n_candidates, len(grid)))


def search_settings(
    training: TrainingSet, candidates: Sequence[ForestSettings], n_folds: int = 3
) -> tuple[ForestSettings, DataFrame]:
    """Return the candidate with the best mean walk-forward accuracy, and a per-candidate report.

    Uses only training rows. Each fold computes class weights from its own training split.
    """
    variants = {
        f"p{i}": Variant(training.features, params)
        for i, params in enumerate(candidates)
    }
    folds = expanding_folds(training, n_folds)
    scored = fit_and_score(
        folds.selectExpr("*", "fold AS fit", "role = 'train' AS is_train"), variants
    )
    accuracy = avg((hard_prediction("p_up") == col("label")).cast("int"))
    scores = {
        row[:2]: row[2]
        for row in scored.groupBy("variant", "fit").agg(accuracy).collect()
    }
    fold_accuracies = [
        [scores[name, fold] for fold in range(n_folds)] for name in variants
    ]
    means = [sum(accuracies) / n_folds for accuracies in fold_accuracies]
    best = candidates[means.index(max(means))]
    log.info("best setting: %s, with a mean accuracy of %.4f", best, max(means))

    report = [
        (
            params.n_trees,
            params.max_depth,
            params.min_leaf,
            *accuracies,
            mean,
            params is best,
        )
        for params, accuracies, mean in zip(
            candidates, fold_accuracies, means, strict=True
        )
    ]
    fold_fields = ", ".join(f"accuracy_{fold} double" for fold in range(n_folds))
    schema = (
        f"n_trees int, max_depth int, min_leaf int, {fold_fields}, "
        "mean_accuracy double, is_best boolean"
    )
    return best, literal_table(scored.sparkSession, schema, report)


def retrain_quarterly(
    training: TrainingSet,
    calendar: TradingCalendar,
    settings: ForestSettings,
    horizon: int = 1,
) -> DataFrame:
    """Score each quarter of the latest year with a forest trained only on earlier data.

    A row's label becomes known ``horizon`` trading days after its date. To avoid leakage, the row
    is used for training only if that day is before the quarter start (``trained_before``).
    """
    counts_by_date = dict(training.rows.groupBy("date").count().collect())
    quarters = []
    for month in (1, 4, 7, 10):
        start = date(max(counts_by_date).year, month, 1)
        train_days = [day for day in calendar if day < start][:-horizon]
        n_train = sum(counts_by_date.get(day, 0) for day in train_days)
        quarters.append(
            {"start": start, "last": max(train_days, default=None), "n_train": n_train}
        )
    quarter = collection_literal(
        quarters, "array<struct<start: date, last: date, n_train: bigint>>"
    )
    quarter = quarter[col("fit")]

    folds = (
        cross_join_values(training.rows, fit=range(len(quarters)))
        .withColumn("quarter", quarter)
        .withColumn("is_train", expr("coalesce(date <= quarter.last, false)"))
        .filter("is_train OR trunc(date, 'quarter') = quarter.start")
    )
    scored = fit_and_score(folds, {"p_up": Variant(training.features, settings)})
    return scored.withColumn("quarter", quarter).selectExpr(
        "date",
        "symbol",
        "quarter.start AS trained_before",
        "quarter.n_train",
        "label",
        "p_up",
    )


def fit_per_symbol(
    training: TrainingSet, settings: ForestSettings, min_train_rows: int = 100
) -> DataFrame:
    """Fit one forest per symbol with enough history and score that symbol's own holdout split."""
    n_train = f"floor({TRAIN_FRACTION}D * count(*) OVER (PARTITION BY symbol))"
    split_df = (
        repartition_by_symbol(training.rows)
        .selectExpr("*", f"{n_train} AS n_train")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY symbol ORDER BY date) <= n_train AS is_train",
        )
        .filter(col("n_train") >= min_train_rows)
    )
    scored = fit_and_score_per_symbol(split_df, Variant(training.features, settings))
    return scored.selectExpr("date", "symbol", "n_train", "label", "p_up")


def ablate_feature_groups(training: TrainingSet, settings: ForestSettings) -> DataFrame:
    """Return holdout probabilities for the news-only, market-only and full feature sets."""
    groups = {
        "news": news_columns(training.features),
        "market": market_columns(training.features),
        "all": training.features,
    }
    variants = {
        name: Variant(tuple(features), settings) for name, features in groups.items()
    }
    split_df = training.rows.selectExpr("*", "0 AS fit", "split = 'train' AS is_train")
    scored = fit_and_score(split_df, variants)
    return scored.selectExpr(
        "variant AS feature_group", "date", "symbol", "label", "p_up"
    )


def compare_models(models: Mapping[str, Forest], training: TrainingSet) -> DataFrame:
    """Count each model's correct test predictions, and how many of those all other models miss.

    ``is_live`` flags the model with the most correct predictions. Ties go to the first model.
    """
    df = training.test
    columns = ["label", *training.features]
    for i, model in enumerate(models.values()):
        df = model.score(df, columns, {f"_p{i}": {}})
        columns.append(f"_p{i}")
    correct = [
        (hard_prediction(p) == col("label")).cast("int")
        for p in columns[-len(models) :]
    ]
    agg_exprs = [
        struct(F.sum(flag), count_if(flag * sum(correct) == 1)) for flag in correct
    ]
    n_rows, *results = df.agg(count("*"), *agg_exprs).first()
    best_index = max(range(len(models)), key=lambda i: results[i][0])
    report = [
        (name, n_rows, n_correct, n_correct / n_rows, n_unique_correct, i == best_index)
        for i, (name, (n_correct, n_unique_correct)) in enumerate(
            zip(models, results, strict=True)
        )
    ]
    schema = (
        "model string, n_rows bigint, n_right bigint, accuracy double, n_only_right bigint, "
        "is_live boolean"
    )
    return literal_table(df.sparkSession, schema, report)
