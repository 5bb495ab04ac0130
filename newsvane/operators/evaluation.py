"""Model evaluation metrics. Inputs have a binary ``label`` and a ``prediction`` or ``p_up``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile

from newsvane.operators.lexicon import ZERO_TOLERANCE
from newsvane.operators.ordering import RANGE_ID, partition_by_range
from newsvane.operators.relational import cross_join_values, require_columns
from newsvane.operators.splits import TrainingSet

# Minimum row count required to report per-symbol metrics.
MIN_ROWS_PER_SYMBOL = 5
RULE_ACCURACY_SCHEMA = (
    "rule string, symbol string, n_rows bigint, n_right bigint, accuracy double"
)


def _confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``labeled_c``, ``predicted_c`` and correct (``right_c``) rows per group and class c."""
    require_columns(predictions, *keys, "label", "prediction")
    counts = [expr("count(*) AS n_rows")]
    for c in (0, 1):
        counts += [
            expr(f"count_if(label = {c}) AS labeled_{c}"),
            expr(f"count_if(prediction = {c}) AS predicted_{c}"),
            expr(f"count_if(label = {c} AND prediction = {c}) AS right_{c}"),
        ]
    confusion = predictions.groupBy(*keys).agg(*counts).filter("n_rows > 0")
    return confusion.selectExpr("*", "(right_0 + right_1) / n_rows AS accuracy")


def _class_metrics(c: int) -> dict[str, str]:
    """Build SQL expressions for the precision, recall and F1 of class ``c``.

    Metrics are null if the class never occurs. Any other division by zero yields 0.
    """
    fractions = {
        "precision": f"right_{c}, predicted_{c}",
        "recall": f"right_{c}, labeled_{c}",
        "f1": f"2 * right_{c}, labeled_{c} + predicted_{c}",
    }
    return {
        name: f"if(labeled_{c} + predicted_{c} > 0, coalesce(try_divide({fraction}), 0D), NULL)"
        for name, fraction in fractions.items()
    }


def classification_report(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    down, up = _class_metrics(0), _class_metrics(1)
    macro = {m: f"coalesce(({down[m]} + {up[m]}) / 2, {down[m]}, {up[m]})" for m in up}
    weighted = {
        m: f"(coalesce({down[m]}, 0) * labeled_0 + coalesce({up[m]}, 0) * labeled_1) / n_rows"
        for m in up
    }

    def build_row_sql(scope: str, metrics: dict[str, str], support: str) -> str:
        fields = ", ".join(f"{sql} AS {name}" for name, sql in metrics.items())
        return f"struct('{scope}' AS scope, {fields}, {support} AS support)"

    report_rows = [
        build_row_sql("0", down, "labeled_0"),
        build_row_sql("1", up, "labeled_1"),
        build_row_sql("macro", macro, "n_rows"),
        build_row_sql("weighted", weighted, "n_rows"),
    ]
    return (
        _confusion_counts(predictions, keys)
        .selectExpr(*keys, f"inline(array({', '.join(report_rows)}))", "accuracy")
        .filter("f1 IS NOT NULL")
    )


def symbol_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = MIN_ROWS_PER_SYMBOL,
) -> DataFrame:
    """Compute wide-format metrics per ``keys`` and symbol, skipping groups below ``min_rows``."""
    columns = []
    for c in (0, 1):
        columns.append(f"labeled_{c} AS support_{c}")
        columns += [f"{sql} AS {name}_{c}" for name, sql in _class_metrics(c).items()]
    confusion = _confusion_counts(predictions, [*keys, "symbol"]).filter(
        col("n_rows") >= min_rows
    )
    return confusion.selectExpr(*keys, "symbol", *columns, "accuracy")


def accuracy_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows``, ``n_right`` and ``accuracy`` per group."""
    return (
        predictions.groupBy(*keys)
        .agg(
            expr("count(*) AS n_rows"), expr("count_if(prediction = label) AS n_right")
        )
        .selectExpr("*", "n_right / n_rows AS accuracy")
    )


def simple_rule_accuracy(
    training: TrainingSet, min_rows: int = MIN_ROWS_PER_SYMBOL
) -> DataFrame:
    """Compute the holdout accuracy of four baselines, per symbol and overall (null symbol)."""
    baselines = {
        "always_buy": "1",
        "train_majority": str(int(training.counts.n_up >= training.counts.n_down)),
        "momentum": "int(ret_1d > 0)",
        "news_mood": f"int(vader_compound > {ZERO_TOLERANCE})",
    }
    n_correct = ", ".join(
        f"'{name}', count_if(label = {sql})" for name, sql in baselines.items()
    )
    return (
        training.test.rollup("symbol")
        .agg(expr("count(*) AS n_rows"), expr(f"map({n_correct}) AS by_rule"))
        .filter(f"symbol IS NULL OR n_rows >= {min_rows}")
        .selectExpr("*", "explode(by_rule) AS (rule, n_right)")
        .selectExpr(
            "rule", "symbol", "n_rows", "n_right", "n_right / n_rows AS accuracy"
        )
    )


def ranking_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score per group.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counted as 0.5.
    Pairs are counted within balanced range partitions of the probabilities and then across them,
    which avoids materializing the pairs or sorting a whole group in a single task.
    """

    def count_pairs(
        counts: DataFrame, group_keys: Sequence[str], order_by: str
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {order_by}"
        negatives_below = f"sum(n_down) OVER ({window}) - n_down"
        return (
            counts.withColumn(
                "ranked_right",
                expr(f"ranked_right + double(n_up) * ({negatives_below})"),
            )
            .groupBy(*group_keys)
            .agg(
                *(
                    expr(f"sum({c}) AS {c}")
                    for c in ("n_up", "n_down", "ranked_right", "error")
                )
            )
        )

    by_score = (
        scored.groupBy(*keys, "p_up")
        .agg(expr("count_if(label = 1) AS n_up"), expr("count_if(label = 0) AS n_down"))
        .selectExpr(
            "*",
            "0.5D * n_up * n_down AS ranked_right",
            "n_up * pow(1 - p_up, 2) + n_down * pow(p_up, 2) AS error",
        )
    )
    by_range = count_pairs(
        partition_by_range(by_score, [*keys, "p_up"]), [*keys, RANGE_ID], "p_up"
    )
    return count_pairs(by_range, keys, RANGE_ID).selectExpr(
        *keys,
        "n_up + n_down AS n_rows",
        "n_up",
        "try_divide(ranked_right, double(n_up) * n_down) AS roc_area",
        "error / (n_up + n_down) AS brier",
    )


def calibration(scored: DataFrame, keys: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compare mean ``p_up`` with the observed rate in equal-width bins, including empty bins."""
    binned = scored.groupBy(
        *keys, expr(f"int(least(floor(p_up * {n_bins}), {n_bins - 1})) AS bin")
    )
    per_group = (
        binned.agg(
            expr(
                "struct(count(*) AS n, avg(p_up) AS stated, avg(label) AS seen) AS cell"
            )
        )
        .groupBy(*keys)
        .agg(expr("map_from_entries(collect_list(struct(bin, cell))) AS cells"))
    )
    return cross_join_values(per_group, bin=range(n_bins)).selectExpr(
        *keys,
        "bin",
        "coalesce(cells[bin].n, 0) AS n_rows",
        "cells[bin].stated AS mean_p_up",
        "cells[bin].seen AS up_rate",
    )


def bootstrap_accuracy(
    predictions: DataFrame,
    n_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each model's accuracy with a percentile bootstrap confidence interval.

    Whole dates are resampled because symbols are correlated within a date. Rows are pre-aggregated
    to two counts per date, so the cost of resampling is independent of the number of symbols.
    Sampling is hash-based, which makes it deterministic across partitionings and task retries.
    """
    model_stats = (
        accuracy_by(predictions, "model", "date")
        .groupBy("model")
        .agg(
            expr("count(*) AS n_dates"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_right) / sum(n_rows) AS accuracy"),
            expr("sort_array(collect_list(struct(date, n_rows, n_right))) AS days"),
        )
    )
    summary_columns = ["model", "n_dates", "n_rows", "accuracy"]
    sampled_day = f"days[int(pmod(xxhash64({int(seed)}, resample, draw), n_dates))]"
    tail_probability = (1 - confidence) / 2
    return (
        model_stats.selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .selectExpr("*", "explode(sequence(1, n_dates)) AS draw")
        .selectExpr(*summary_columns, "resample", f"{sampled_day} AS day")
        .groupBy(*summary_columns, "resample")
        .agg(expr("sum(day.n_right) / sum(day.n_rows) AS resampled"))
        .groupBy(*summary_columns)
        .agg(
            percentile("resampled", tail_probability).alias("accuracy_low"),
            percentile("resampled", 1 - tail_probability).alias("accuracy_high"),
        )
    )
