"""Distribution drift metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    log,
    try_divide,
    when,
    zip_with,
)

from runsieve.operators.baseline import fit_baseline
from runsieve.operators.frames import unpivot_metrics
from runsieve.operators.series import Series
from runsieve.sources.tables import create_local_df

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001


def population_stability(
    df: DataFrame,
    metrics: Sequence[str],
    period_col: str,
    is_baseline: Column,
    num_bins: int = 10,
) -> DataFrame:
    """Compute ``cnt`` and population stability index ``psi`` per metric and non-baseline period.

    Bin edges are the baseline's exact quantiles. A value equal to an edge falls in the lower bin.
    """
    probabilities = [k / num_bins for k in range(1, num_bins)]
    baseline = fit_baseline(df.filter(is_baseline), metrics, probabilities)
    bin_edges = create_local_df(
        df.sparkSession,
        [
            (m, list(stats.quantiles.values()))
            for m, stats in baseline.items()
            if stats.cnt
        ],
        "metric string, cuts array<double>",
    )
    bin_no = " + ".join(f"int(cuts[{i}] < metric_value)" for i in range(num_bins - 1))
    comparison_period = when(~is_baseline, col(period_col))
    labelled = df.withColumns(
        {"_is_baseline": is_baseline, period_col: comparison_period}
    )
    bin_counts = (
        unpivot_metrics(labelled, ["_is_baseline", period_col], metrics)
        .join(broadcast(bin_edges), "metric")
        .groupBy("metric", "_is_baseline", period_col, expr(bin_no).alias("bin_no"))
        .count()
    )
    shares = [
        expr(
            f"greatest(sum(IF(bin_no = {i}, count, 0)) / sum(count), {_MIN_BIN_SHARE}D)"
        )
        for i in range(num_bins)
    ]
    histograms = bin_counts.groupBy("metric", "_is_baseline", period_col).agg(
        F.sum("count").alias("cnt"), array(*shares).alias("shares")
    )
    # Each window partition holds only one row per period.
    expected = expr("max(IF(_is_baseline, shares, NULL)) OVER (PARTITION BY metric)")
    terms = zip_with("shares", "expected", lambda a, b: (a - b) * log(a / b))
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    comparisons = histograms.withColumn("expected", expected).filter("NOT _is_baseline")
    return comparisons.select("metric", period_col, "cnt", psi.alias("psi"))


def ks_distances(
    df: DataFrame, by: Sequence[str], value_col: str, is_after: Column
) -> DataFrame:
    """Compute both sample sizes and the exact Kolmogorov-Smirnov ``ks_distance`` per group."""
    counts = df.groupBy(*by, value_col).agg(
        count_if(~is_after).alias("_before"), count_if(is_after).alias("_after")
    )
    cumulative_counts = Series(df, by, [value_col]).running_sums(
        counts,
        {"before": col("_before"), "after": col("_after")},
        totals=["before", "after"],
    )
    cdf_diff = F.abs(
        try_divide("before", "before_total") - try_divide("after", "after_total")
    )
    return cumulative_counts.groupBy(*by).agg(
        F.sum("_before").alias("before_count"),
        F.sum("_after").alias("after_count"),
        F.max(cdf_diff).alias("ks_distance"),
    )
