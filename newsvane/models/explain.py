"""Feature importance and attribution for forests. All scenarios of a row are scored in one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, lit, map_from_arrays, xxhash64

from newsvane.functions.columns import quoted
from newsvane.functions.signals import trade_signal
from newsvane.models.forest import Forest
from newsvane.operators.features import INDICATOR_PREFIX, align_features
from newsvane.operators.ordering import with_position
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import repartition_by_symbol
from newsvane.operators.splits import TrainingSet
from newsvane.settings import SignalThresholds

ALL_INDICATORS = f"{INDICATOR_PREFIX}*"


def _score_scenarios(
    model: Forest, df: DataFrame, keep: list[str], scenarios: dict
) -> DataFrame:
    """Score all scenarios and unpivot to one row per input row and scenario (``feature``).

    ``p_up`` is the baseline probability and ``changed`` is the probability under the scenario.
    """
    scored = model.score(df, keep, {"p_up": {}, **scenarios})
    return scored.unpivot([*PANEL_KEY, *keep, "p_up"], None, "feature", "changed")


def zero_fill_impact(
    model: Forest,
    df: DataFrame,
    features: Sequence[str],
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Measure the probability change and count flipped signals when each feature is set to 0."""
    scenarios = {name: {name: "_zero"} for name in features}
    before, after = (
        trade_signal(p, thresholds.buy, thresholds.sell) for p in ("p_up", "changed")
    )
    return (
        _score_scenarios(model, df.withColumn("_zero", lit(0.0)), [], scenarios)
        .groupBy("feature")
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(abs(changed - p_up)) AS mean_change"),
            expr("max(abs(changed - p_up)) AS max_change"),
            count_if(before != after).alias("n_flipped"),
        )
    )


def permutation_importance(
    model: Forest, training: TrainingSet, seed: int = 42
) -> DataFrame:
    """Rank features by the mean absolute change in holdout probability when each is permuted.

    ``importance`` is ``mean_change`` normalized by its total. ``brier_increase`` shows whether the
    feature improves predictions: it is near 0 for a pure-noise feature, even if the forest uses it.
    Symbol indicators are zeroed out as a group and reported as ``sym_*``.
    """
    permuted_cols = {name: f"_donor_{i}" for i, name in enumerate(training.features)}
    exprs = [f"{quoted(name)} AS {alias}" for name, alias in permuted_cols.items()]
    random_order = [xxhash64(lit(seed), *PANEL_KEY), *PANEL_KEY]
    permuted = with_position(
        training.test.selectExpr(*PANEL_KEY, *exprs), random_order
    ).selectExpr(
        f"position + {training.counts.n_rows} AS position", *permuted_cols.values()
    )
    df = repartition_by_symbol(training.test.join(permuted, "position")).withColumn(
        "_no_symbol", lit("")
    )
    scenarios = {name: {name: alias} for name, alias in permuted_cols.items()}
    scenarios[ALL_INDICATORS] = {"symbol": "_no_symbol"}
    ranking = (
        "sort_array(collect_list(struct(mean_change, brier_increase, feature)), false)"
    )
    return (
        _score_scenarios(model, df, ["label"], scenarios)
        .groupBy("feature")
        .agg(
            expr("avg(abs(changed - p_up)) AS mean_change"),
            expr(
                "avg(pow(changed - label, 2) - pow(p_up - label, 2)) AS brier_increase"
            ),
        )
        .selectExpr(
            f"posexplode({ranking}) AS (place, entry)",
            "sum(mean_change) AS all_changes",
        )
        .selectExpr(
            "place + 1 AS place",
            "entry.feature",
            "coalesce(try_divide(entry.mean_change, all_changes), 0D) AS importance",
            "entry.mean_change",
            "entry.brier_increase",
        )
    )


def shapley_values(model: Forest, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact Shapley ``contribution`` to ``p_up - base_p_up``, per row.

    The players are ``features`` plus ``symbol``, which represents all symbol indicators. The value
    of a subset is the row's probability with all other players set to 0. Every row is scored once
    per subset, so the cost doubles with each feature.
    """
    players = [*features, "symbol"]
    n, full_mask = len(players), 2 ** len(players) - 1
    baselines = [*["0D"] * len(features), "''"]
    masked_cols = {
        f"_{bit}": expr(
            f"if(bit_get(subset, {bit}) = 1, {quoted(name)}, {baselines[bit]})"
        )
        for bit, name in enumerate(players)
    }
    aligned = repartition_by_symbol(align_features(df, features, df.columns))
    subsets = aligned.selectExpr("*", f"explode(sequence(0, {full_mask})) AS subset")
    scenario = {"worth": dict(zip(players, masked_cols, strict=True))}
    subset_scores = model.score(subsets.withColumns(masked_cols), ["subset"], scenario)

    # Shapley weights by subset size: the fraction of permutations in which exactly the members of
    # a given subset precede a player.
    weights = (
        f"array({', '.join(f'1D / {n * math.comb(n - 1, size)}' for size in range(n))})"
    )
    weight_in = f"{weights}[bit_count(subset) - 1]"
    weight_out = f"-{weights}[bit_count(subset)]"
    return (
        subset_scores.groupBy(*PANEL_KEY)
        .agg(
            expr(f"max(if(subset = {full_mask}, worth, NULL)) AS p_up"),
            expr("max(if(subset = 0, worth, NULL)) AS base_p_up"),
            map_from_arrays(
                lit(players),
                array(
                    *(
                        expr(
                            f"sum(worth * if(bit_get(subset, {bit}) = 1, {weight_in}, {weight_out}))"
                        )
                        for bit in range(n)
                    )
                ),
            ).alias("by_player"),
        )
        .selectExpr(
            "* EXCEPT (by_player)", "explode(by_player) AS (feature, contribution)"
        )
        .withColumn("contribution", F.round("contribution", 13))
    )
