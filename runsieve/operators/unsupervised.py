"""Unsupervised anomaly scoring and clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    greatest,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

from runsieve.functions.algebra import dot
from runsieve.functions.numeric import finite_or_null
from runsieve.operators.baseline import MetricStats, fit_baseline

# Quantiles that describe a metric's central range. They are robust to a few percent of outliers.
_BULK_PROBABILITIES = (0.1, 0.5, 0.9)

# The log scale becomes linear below this fraction of the median, to handle zero and negatives.
_LOG_FLOOR = 1e-3

_CLUSTERING_ATTEMPTS = 5


def _scaled_median_distance(value: Column, stats: MetricStats) -> Column:
    """Return the distance from the median, scaled by the median-to-quantile range on that side.

    Takes the larger of the linear and log-scale distances: a dataset of ten rows is only two
    deviations below the typical size, but four orders of magnitude smaller.
    """
    if not stats.stddev:
        return lit(0.0)
    lower, median, upper = (stats.quantiles[p] for p in _BULK_PROBABILITIES)
    lower = lower if lower < median else median - stats.stddev
    upper = upper if upper > median else median + stats.stddev
    bound = when(value > median, upper).otherwise(lower)
    centre = lit(median)
    linear_threshold = (abs(median) or stats.stddev) * _LOG_FLOOR
    distances = [
        try_divide(scale(value) - scale(centre), scale(bound) - scale(centre))
        for scale in (lambda x: x, lambda x: asinh(x / linear_threshold))
    ]
    return nanvl(greatest(*distances, lit(0.0)), lit(0.0))


def learn_anomaly_score(df: DataFrame, metrics: Sequence[str]) -> Column:
    """Fit a baseline on ``df`` and return a score from 0 to 1 for a row's distance from it.

    Missing measurements are treated as typical values, so the score is never null.
    """
    baseline = fit_baseline(df, metrics, _BULK_PROBABILITIES)
    distances = [
        _scaled_median_distance(finite_or_null(col(m).cast("double")), baseline[m])
        for m in metrics
    ]
    return 1 - 1 / (1 + sqrt(dot(distances, distances)))


def cluster_rows(
    df: DataFrame, features: Sequence[str], num_clusters: int, seed: int = 42
) -> DataFrame:
    """Add ``cluster_no`` using k-means, with no empty clusters if there are enough distinct points.

    ``df`` is read more than once.
    """
    points = df.withColumn("_features", array_to_vector(array(*features)))
    effective_k = df.select(*features).distinct().limit(num_clusters).count()
    if effective_k < 2:
        return df.withColumn("cluster_no", lit(0))
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            featuresCol="_features",
            predictionCol="cluster_no",
            k=effective_k,
            initSteps=2 + 3 * attempt,
            maxIter=100,
            tol=1e-3,
            seed=seed + attempt,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            return model.transform(points).drop("_features")
    raise RuntimeError(
        f"k-means left a cluster empty in {_CLUSTERING_ATTEMPTS} attempts"
    )
