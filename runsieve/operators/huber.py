"""Robust (Huber) linear regression, fitted for all groups of a table at once.

A Newton step reaches the minimum of the Huber loss once the outliers are correctly classified, but
can overshoot before that. An iteratively reweighted least squares (IRLS) step never increases the
loss, but converges slowly. They differ only in the outliers' weight in the Hessian, so each
iteration evaluates both plus an intermediate step, and keeps the one with the lowest loss.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exists,
    first,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    signum,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from runsieve.functions.algebra import Matrix, Vector, determinant, dot, solve
from runsieve.functions.logic import all_of
from runsieve.operators.covariance import NEGLIGIBLE_VARIANCE
from runsieve.operators.joins import Lookup

# The outliers' weight in the Hessian for each candidate step: 0 is Newton, 1 is IRLS.
_DAMPING = [0.0, 0.1, 1.0]


def huber_fit(
    df: DataFrame,
    group_by: Sequence[str],
    features: Sequence[str],
    target: str,
    delta: float,
    min_rows: int = 1,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """Return ``cnt``, ``coefficients`` and ``mean_loss`` per group of at least ``min_rows`` rows.

    The coefficients, intercept first, minimise the Huber loss, which is quadratic for residuals up
    to ``delta`` and linear beyond. They are null where the features are linearly dependent. Each
    iteration aggregates ``df`` once and the fits are never collected to the driver, so this scales
    with both the size and the number of groups.
    """
    x = [lit(1.0), *map(col, features)]
    candidate = [col("trial")[i] for i in range(len(x))]
    residual = (col(target) - dot(x, candidate)).alias("residual")
    aggregates = [
        array(*map(first, candidate)).alias("coefficients"),
        *_loss_and_derivatives(x, delta),
    ]
    steps = _steps(len(x))

    def run_iteration(fits: Lookup) -> DataFrame:
        candidates_df = (
            fits.join(df)
            .select(
                *group_by,
                *features,
                target,
                posexplode("trials").alias("trial_no", "trial"),
            )
            .select("*", residual)
            .groupBy(*group_by, "trial_no")
            .agg(count("*").alias("cnt"), *aggregates)
        )
        best = min_by(
            struct(*candidates_df.columns), struct("mean_loss", "trial_no")
        ).alias("best")
        best_df = (
            candidates_df.groupBy(*group_by)
            .agg(best)
            .select("best.*")
            .withColumn("steps", steps)
        )
        return best_df.select(
            *group_by, "cnt", "coefficients", "mean_loss", _next_candidates(tolerance)
        )

    initial_fits_df = (
        df.groupBy(*group_by)
        .agg(
            count("*").alias("cnt"),
            _least_squares(features, target).alias("coefficients"),
        )
        .filter(col("cnt") >= min_rows)
        .withColumn("mean_loss", lit(None).cast("double"))
        .withColumn("trials", when(isnotnull("coefficients"), array("coefficients")))
    )
    fits = Lookup(initial_fits_df, group_by)
    for _ in range(max_iterations):
        if not fits.rows.filter("trials IS NOT NULL").count():
            return fits.rows.drop("trials")
        fits = Lookup(
            run_iteration(fits).unionByName(fits.rows.filter("trials IS NULL")),
            group_by,
        )
    raise RuntimeError(f"the robust fit did not settle in {max_iterations} passes")


def _symmetric_matrix(size: int, entry_fn: Callable[[int, int], Column]) -> Matrix:
    upper = {
        pair: entry_fn(*pair) for pair in combinations_with_replacement(range(size), 2)
    }
    return [[upper[min(i, j), max(i, j)] for j in range(size)] for i in range(size)]


def _least_squares(features: Sequence[str], target: str) -> Column:
    """Aggregate to the OLS intercept and slopes, or null if the features are linearly dependent."""
    covariance = _symmetric_matrix(
        len(features), lambda i, j: covar_pop(features[i], features[j])
    )
    slopes = solve(covariance, [covar_pop(name, target) for name in features])
    intercept = avg(target) - dot(slopes, [avg(name) for name in features])
    correlation_det = determinant(covariance)
    for i in range(len(features)):
        correlation_det = try_divide(correlation_det, covariance[i][i])
    all_non_constant = all_of(F.min(name) < F.max(name) for name in features)
    return when(
        all_non_constant & (correlation_det > NEGLIGIBLE_VARIANCE),
        array(intercept, *slopes),
    )


def _loss_and_derivatives(x: Vector, delta: float) -> list[Column]:
    """Build aggregates for the loss, negative gradient, and inlier and outlier Hessian terms."""
    residual = col("residual")
    abs_residual = F.abs("residual")
    clipped = least(abs_residual, lit(delta))
    inlier_weight = (abs_residual <= delta).cast("double")
    outlier_weight = when(abs_residual > delta, delta / abs_residual).otherwise(0.0)
    aggregates = [avg(clipped * (abs_residual - clipped / 2)).alias("mean_loss")]
    aggregates += [
        F.sum(signum(residual) * clipped * xi).alias(f"pull_{i}")
        for i, xi in enumerate(x)
    ]
    for i, j in combinations_with_replacement(range(len(x)), 2):
        aggregates.append(F.sum(inlier_weight * x[i] * x[j]).alias(f"inner_{i}_{j}"))
        aggregates.append(F.sum(outlier_weight * x[i] * x[j]).alias(f"outer_{i}_{j}"))
    return aggregates


def _steps(size: int) -> Column:
    """Return the candidate coefficient updates, with the most conservative (IRLS) last."""

    def solve_step(damping: Column) -> Column:
        hessian = _symmetric_matrix(
            size, lambda i, j: col(f"inner_{i}_{j}") + damping * col(f"outer_{i}_{j}")
        )
        return array(*solve(hessian, [col(f"pull_{i}") for i in range(size)]))

    return F.filter(
        transform(lit(_DAMPING), solve_step), lambda step: step[0].isNotNull()
    )


def _next_candidates(tolerance: float) -> Column:
    """Return the next candidate coefficients, or null once the IRLS step is within tolerance."""
    not_converged = exists(
        try_element_at("steps", lit(-1)), lambda d: F.abs(d) > tolerance
    )
    candidates = transform(
        "steps", lambda step: zip_with("coefficients", step, lambda coef, d: coef + d)
    )
    return when(not_converged, candidates).alias("trials")
