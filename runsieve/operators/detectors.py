"""Statistical outlier tests, as column predicates and as DataFrame filters.

All thresholds are exclusive, and null or non-finite values are never outliers. If no ``baseline``
is given, a filter fits one on its input DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide, when

from runsieve.functions.logic import any_of, is_true
from runsieve.operators.baseline import (
    QUARTILES,
    Baseline,
    MetricStats,
    attach_group_baseline,
    fit_baseline,
)
from runsieve.operators.frames import nullify_non_finite, unpivot_metrics
from runsieve.sources.tables import create_local_df

# Conventional thresholds for the z-score, interquartile range (IQR) and percentile tests.
Z_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5
TAIL_PROBABILITIES = (0.01, 0.99)

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745


def is_zscore_outlier(
    metric: str, stats: MetricStats, threshold: float = Z_THRESHOLD
) -> Column:
    """Check whether the value is more than ``threshold`` standard deviations from the mean."""
    return F.abs(stats.zscore(col(metric))) > threshold


def out_of_range_side(metric: str, lower: Column, upper: Column) -> Column:
    """Return ``below`` or ``above`` for a value outside the inclusive range, otherwise null."""
    return when(col(metric) < lower, "below").when(col(metric) > upper, "above")


def is_iqr_outlier(
    metric: str, stats: MetricStats, k: float = IQR_MULTIPLIER
) -> Column:
    """Check whether the value is outside Tukey's fences."""
    return ~col(metric).between(*stats.fences(k))


def is_percentile_outlier(
    metric: str, stats: MetricStats, tails: tuple[float, float] = TAIL_PROBABILITIES
) -> Column:
    """Check whether the value is below the lower quantile or above the upper quantile."""
    return ~col(metric).between(*map(stats.quantile, tails))


def _filter_flagged(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    flagged_df = nullify_non_finite(df).withColumns(
        {name: is_true(flag) for name, flag in flags.items()}
    )
    return flagged_df.filter(any_of(map(col, flags)))


def zscore_outliers(
    df: DataFrame,
    metrics: Sequence[str],
    threshold: float = Z_THRESHOLD,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return z-score outliers on any metric, with absolute scores in ``<metric>_zscore``."""
    baseline = baseline or fit_baseline(df, metrics)
    scores = {f"{m}_zscore": F.abs(baseline[m].zscore(col(m))) for m in metrics}
    scored_df = nullify_non_finite(df).withColumns(scores)
    return scored_df.filter(any_of(col(score) > threshold for score in scores))


def iqr_outliers(
    df: DataFrame,
    metrics: Sequence[str],
    k: float = IQR_MULTIPLIER,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return rows outside the IQR fences of any metric, with ``<metric>_outlier`` flags."""
    baseline = baseline or fit_baseline(df, metrics, QUARTILES)
    return _filter_flagged(
        df, {f"{m}_outlier": is_iqr_outlier(m, baseline[m], k) for m in metrics}
    )


def percentile_outliers(
    df: DataFrame,
    metrics: Sequence[str],
    tails: tuple[float, float] = TAIL_PROBABILITIES,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return rows in either tail of any metric, with ``<metric>_extreme`` flags."""
    baseline = baseline or fit_baseline(df, metrics, tails)
    return _filter_flagged(
        df,
        {f"{m}_extreme": is_percentile_outlier(m, baseline[m], tails) for m in metrics},
    )


def group_outliers(df: DataFrame, group_by: Sequence[str], metric: str) -> DataFrame:
    """Return per-group outliers, with ``by_zscore``, ``by_iqr`` and ``by_percentile`` flags."""
    with_stats_df, baseline = attach_group_baseline(
        df, group_by, [metric], QUARTILES + TAIL_PROBABILITIES
    )
    flags = {
        "by_zscore": is_zscore_outlier(metric, baseline[metric]),
        "by_iqr": is_iqr_outlier(metric, baseline[metric]),
        "by_percentile": is_percentile_outlier(metric, baseline[metric]),
    }
    return _filter_flagged(with_stats_df, flags).select(*df.columns, *flags)


def mad_outliers(
    df: DataFrame,
    id_columns: Sequence[str],
    metrics: Sequence[str],
    threshold: float = 3.5,
) -> DataFrame:
    """Return one row per outlying value, based on the median absolute deviation (MAD).

    Uses the modified z-score of Iglewicz and Hoaglin (1993).
    """
    medians = {
        m: stats.quantiles[0.5] for m, stats in fit_baseline(df, metrics, [0.5]).items()
    }
    deviations_df = df.select(
        *[F.abs(col(m) - (medians[m] or 0.0)).alias(m) for m in metrics]
    )
    deviation_stats = fit_baseline(deviations_df, metrics, [0.5])
    mad_df = create_local_df(
        df.sparkSession,
        [(m, medians[m], deviation_stats[m].quantiles[0.5]) for m in metrics],
        "metric string, median_value double, mad double",
    )
    score = try_divide(_NORMAL_MAD * (col("metric_value") - col("median_value")), "mad")
    return (
        unpivot_metrics(df, id_columns, metrics)
        .join(broadcast(mad_df), "metric")
        .select(*id_columns, "metric", "metric_value", "median_value", "mad")
        .withColumn("robust_zscore", score)
        .filter(F.abs("robust_zscore") > threshold)
    )
