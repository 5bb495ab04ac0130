"""Simple, interpretable MLlib baselines: logistic regression and market regime clustering."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, greatest, least, lit

from newsvane.errors import NotConvergedError, NotEnoughDataError
from newsvane.functions.columns import quoted
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import require_columns
from newsvane.operators.splits import TrainingSet
from newsvane.storage.scratch import materialize
from newsvane.storage.tables import literal_table

log = logging.getLogger(__name__)

REGIME_FEATURES = ("ret_5d", "vol_10d", "vader_compound", "strait_tension")
# Clip z-scores at this magnitude so that a few outlier days do not form their own regime.
REGIME_CLIP = 3.0

_MAX_ITERATIONS = 200
_MAX_RESTARTS = 5
_POINTS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def _standardise_features(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return each feature's z-score using the population standard deviation, or 0 if constant."""
    columns = [quoted(name) for name in features]
    moments = rows.selectExpr(
        *(
            f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), NULL))"
            for c in columns
        )
    ).first()
    # Floating-point sums vary slightly with partitioning, so round to keep the fit reproducible.
    return [
        expr(f"({column} - {mean:.10e}) / {stddev:.10e}" if stddev else "0D")
        for column, (mean, stddev) in zip(columns, moments, strict=True)
    ]


def logistic_coefficients(
    training: TrainingSet, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a class-balanced logistic regression on the training split and return its coefficients.

    Coefficients are per standard deviation of each feature. The loss is the weighted mean log loss
    plus ``l2_penalty`` times the sum of squared coefficients.
    """
    if training.counts.n_classes < 2:
        raise NotEnoughDataError("a logistic model needs train rows of both classes")
    vector = array_to_vector(
        array(*_standardise_features(training.train, training.features))
    )
    model = LogisticRegression(
        regParam=2 * l2_penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-12,
        maxIter=_MAX_ITERATIONS,
    ).fit(training.train.select("label", "weight", vector.alias("features")))
    iterations = model.summary.totalIterations
    if iterations < _MAX_ITERATIONS:
        log.info("the logistic fit converged after %d iterations", iterations)
    else:
        log.warning("the logistic fit did not converge in %d iterations", iterations)
    terms = [
        *zip(training.features, model.coefficients.toArray().tolist(), strict=True)
    ]
    terms.append(("intercept", model.intercept))
    return literal_table(
        training.rows.sparkSession, "term string, coefficient double", terms
    )


def cluster_regimes(
    rows: DataFrame,
    features: Sequence[str] = REGIME_FEATURES,
    n_regimes: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Assign a k-means ``regime`` to each symbol and date with no missing features.

    Raises ``NotConvergedError`` if no attempt converges to ``n_regimes`` non-empty clusters, or to
    one cluster per distinct point when there are fewer distinct points.
    """
    require_columns(rows, *PANEL_KEY, *features)
    valid_df = materialize(rows.select(*PANEL_KEY, *map(quoted, features)).dropna())
    n_rows = valid_df.count()
    if n_rows == 0:
        return valid_df.selectExpr(*PANEL_KEY, "0 AS regime")
    limit = lit(REGIME_CLIP)
    clipped = [
        greatest(-limit, least(limit, z))
        for z in _standardise_features(valid_df, features)
    ]
    points = valid_df.select(
        *PANEL_KEY, array_to_vector(array(*clipped)).alias("features")
    )

    # Seeded initialisation depends on partitioning and row order, so derive both from the data.
    n_partitions = _MIN_PARTITIONS + n_rows // _POINTS_PER_PARTITION
    partitioned_df = points.repartition(n_partitions, *PANEL_KEY).sortWithinPartitions(
        *PANEL_KEY
    )
    # Leave this uncached so MLlib caches its own vectors instead of decoding it every iteration.
    features_df = partitioned_df.select("features")
    for attempt in range(_MAX_RESTARTS):
        kmeans = KMeans(
            k=n_regimes, seed=seed + attempt, initSteps=2 + attempt, tol=1e-3
        )
        model = (
            kmeans.setMaxIter(_MAX_ITERATIONS)
            .setPredictionCol("regime")
            .fit(features_df)
        )
        n_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        converged = model.summary.numIter < _MAX_ITERATIONS
        if converged and (
            n_clusters == n_regimes or n_clusters == features_df.distinct().count()
        ):
            return model.transform(points).drop("features")
    raise NotConvergedError(
        f"no {n_regimes} stable regimes after {_MAX_RESTARTS} starts"
    )
