"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

Implements the regularised estimator of Boudt et al. (2020) with the concentration steps (C-steps)
of Rousseeuw and Van Driessen (1999): select the points nearest the current estimate, then refit.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
)

from runsieve.operators.joins import Lookup

_FIT_KEYS = ["group", "size", "start"]

# Relative width of the distance bins at the previous cut-off. Bins widen further away from it.
_MIN_BIN_WIDTH = 0.002


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(600)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of array ``x`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * num_dims + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return expr(" + ".join(terms))


def fit_groups(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit an MCD estimate of ``x`` per ``group``, returning ``size, centre, precision, log_det``.

    Groups with fewer than two points per dimension are skipped. Each estimate uses
    ``support_fraction`` of its group. The squares of ``std_floors`` are added to the variances, so
    a feature that is constant on the support does not make the covariance singular.

    Each group is initialised from both its median and its mean, and the fit with the smaller
    determinant is returned. Iteration stops once every log-determinant changes by less than
    ``tolerance``, or after ``max_steps``. Each step is one aggregation over all points.
    """
    estimates = Lookup(_starts(points, std_floors), ["group"])
    for _ in range(max_steps):
        estimates = Lookup(
            _run_concentration_step(
                estimates.join(points), std_floors, support_fraction
            ),
            ["group"],
        )
        if not estimates.rows.filter(F.abs("gain") >= tolerance).count():
            break
    best_fit = F.min(struct("log_det", "centre", "precision")).alias("best")
    return (
        estimates.rows.groupBy("group", "size")
        .agg(best_fit)
        .select("group", "size", "best.*")
    )


def _starts(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    # Rounding values to multiples of the floor keeps the median's frequency table small.
    medians = [
        f"median(rint(x[{i}] / {floor}D)) * {floor}D"
        for i, floor in enumerate(std_floors)
    ]
    means = [f"avg(x[{i}])" for i in range(len(std_floors))]
    centres = expr(f"array(array({', '.join(medians)}), array({', '.join(means)}))")
    groups = points.groupBy("group").agg(
        centres.alias("centres"), count("*").alias("size")
    )
    precision = [
        (i == j) / std_floors[i] ** 2
        for i, j in product(range(len(std_floors)), repeat=2)
    ]
    return groups.filter(col("size") >= 2 * len(std_floors)).select(
        "group",
        "size",
        posexplode("centres").alias("start", "centre"),
        lit(precision).alias("precision"),
        lit(math.inf).alias("log_det"),
        lit(float(len(std_floors))).alias("cut_off"),
    )


def _run_concentration_step(
    points: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Re-estimate each fit from its nearest points.

    To avoid sorting each group, points are aggregated into a few dozen distance bins, and the bin
    at the support boundary gets a fractional weight. As the cut-off converges, that bin narrows to
    points with nearly equal distances.
    """
    num_dims = len(std_floors)
    pairs = list(combinations_with_replacement(range(num_dims), 2))
    moments = {f"m{i}": f"x[{i}]" for i in range(num_dims)}
    moments |= {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}

    with_distance = points.withColumn(
        "distance", greatest(squared_distance(num_dims), lit(1e-12))
    )
    bin_index = expr(
        f"floor(2 * asinh(ln(distance / cut_off) / {_MIN_BIN_WIDTH}D)) AS ring"
    )
    bins = with_distance.groupBy(*_FIT_KEYS, bin_index).agg(
        count("*").alias("n"),
        F.min("distance").alias("nearest"),
        F.max("distance").alias("farthest"),
        F.max("log_det").alias("log_det"),
        *[expr(f"sum({term}) AS {name}") for name, term in moments.items()],
    )
    window = "PARTITION BY `group`, start"
    remaining = f"ceil({support_fraction}D * sum(n) OVER ({window})) - (sum(n) OVER ({window} ORDER BY ring) - n)"
    support_bins = bins.withColumn(
        "share", expr(f"least(({remaining}) / n, 1)")
    ).filter("share > 0")
    means = support_bins.groupBy(*_FIT_KEYS).agg(
        expr("max(nearest + share * (farthest - nearest)) AS cut_off"),
        F.max("log_det").alias("last_log_det"),
        *[expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in moments],
    )

    # The consistency factor corrects for the variance lost by truncating a normal distribution.
    consistency = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )
    covariance = ", ".join(
        f"{consistency}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * std_floors[i] ** 2}D"
        for i, j in product(range(num_dims), repeat=2)
    )
    return means.withColumn(
        "swept", _sweep_matrix(f"array({covariance})", num_dims)
    ).select(
        *_FIT_KEYS,
        array(*[f"m{i}" for i in range(num_dims)]).alias("centre"),
        transform("swept.a", lambda entry: -entry).alias("precision"),
        "swept.log_det",
        "cut_off",
        expr("last_log_det - swept.log_det AS gain"),
    )


def _sweep_matrix(matrix: str, size: int) -> Column:
    """Sweep a flattened symmetric matrix, returning its negated inverse ``a`` and ``log_det``."""
    row = f"int(n DIV {size})"
    column = f"n % {size}"
    pivot = f"s.a[k * {size + 1}]"
    return expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            struct({matrix} AS a, 0D AS log_det),
            (s, k) -> struct(
                transform(s.a, (entry, n) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN entry / {pivot}
                    ELSE entry - s.a[{row} * {size} + k] * s.a[k * {size} + {column}] / {pivot}
                END) AS a,
                s.log_det + ln({pivot}) AS log_det))
        """)
