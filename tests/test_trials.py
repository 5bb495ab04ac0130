"""Tests for batch training and scoring of temporary forests."""

from __future__ import annotations

from newsvane.models.groves import Variant
from newsvane.models.trials import fit_and_score
from newsvane.settings import ForestSettings
from newsvane.storage.scratch import materialize


def test_batched_scoring_matches_per_forest_scoring(spark):
    df = spark.range(600).selectExpr(
        "date_add(DATE '2022-01-01', int(id)) AS date",
        "'S' || id % 5 AS symbol",
        "sin(id) AS wave",
        "cos(3 * id) AS noise",
        "int(sin(id) > 0) AS label",
        "int(id % 3) AS fit",
        "id < 450 AND id % 3 != 1 AS is_train",
    )
    variants = {
        "informed": Variant(("wave", "noise"), ForestSettings(n_trees=9, n_groves=2)),
        "blind": Variant(
            ("noise",), ForestSettings(n_trees=1, n_groves=2, max_depth=2)
        ),
    }
    materialized_df = materialize(df)
    batched_predictions = sorted(fit_and_score(materialized_df, variants).collect())
    assert batched_predictions == sorted(
        fit_and_score(materialized_df, variants, max_broadcast_nodes=0).collect()
    )
    assert len(batched_predictions) == 200 and {
        row.fit for row in batched_predictions
    } == {0, 2}
    correct_prediction_variants = [
        row.variant for row in batched_predictions if (row.p_up > 0.5) == row.label
    ]
    assert (
        correct_prediction_variants.count("informed")
        >= 90
        > correct_prediction_variants.count("blind")
    )


def test_single_file_holdout_is_scored_across_multiple_partitions(spark):
    df = spark.range(0, 30_100, 1, 1).selectExpr(
        "date_add(DATE '2022-01-01', int(id / 100)) AS date",
        "'S' || id % 100 AS symbol",
        "sin(id) AS wave",
        "int(sin(id) > 0) AS label",
        "0 AS fit",
        "id < 100 AS is_train",
    )
    variants = {"only": Variant(("wave",), ForestSettings(n_trees=2))}
    partition_ids_df = fit_and_score(materialize(df), variants).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 16_000
