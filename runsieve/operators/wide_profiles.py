"""Wide-format profiles: one row per group, with columns ``<metric>_cnt``, ``<metric>_mean``, etc.

When there are almost as many groups as rows, a long-format profile with one row per group and
metric would be larger than the source table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from runsieve.functions.numeric import moment_aggregates

_STATISTICS = ("cnt", "mean", "stddev", "min_val", "max_val")


def _columns(metric: str) -> list[Column]:
    return [col(f"{metric}_{name}") for name in _STATISTICS]


def _alias_statistics(prefix: str, values: Sequence[Column]) -> list[Column]:
    return [value.alias(prefix + name) for name, value in zip(_STATISTICS, values)]


def _sum_of_squares(count: Column, stddev: Column, between_m2: Column) -> Column:
    return coalesce(stddev * stddev * (count - 1), lit(0.0)) + coalesce(
        between_m2, lit(0.0)
    )


def _stddev(count: Column, m2: Column, min_val: Column, max_val: Column) -> Column:
    return when(
        count > 1, when(min_val == max_val, 0.0).otherwise(sqrt(m2 / (count - 1)))
    )


def wide_moments(metrics: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions for a wide profile. Values must be finite or null."""
    return [
        column
        for metric in metrics
        for column in _alias_statistics(f"{metric}_", moment_aggregates(metric))
    ]


def unpivot_profile(metrics: Sequence[str]) -> Column:
    """Return a ``select`` expression that unpivots a wide profile to the format of ``profile``."""
    structs = [
        struct(lit(m).alias("metric"), *_alias_statistics("", _columns(m)))
        for m in metrics
    ]
    return inline(array(*structs))


def merge_profiles(
    partial_profiles: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Merge the partial profiles of each group and compute any additional ``aggregates``.

    Expects few partial profiles per group. Sums of squares are centred on the group mean to avoid
    catastrophic cancellation.
    """
    window = Window.partitionBy(*by)
    group_means = {}
    merged_stats = []
    for metric in metrics:
        count, mean, stddev, min_val, max_val = _columns(metric)
        group_mean_col = f"_{metric}_centre"
        group_means[group_mean_col] = try_divide(
            F.sum(count * mean).over(window), F.sum(count).over(window)
        )
        delta = mean - col(group_mean_col)
        total_count = F.sum(count)
        min_max = (F.min(min_val), F.max(max_val))
        merged_stddev = _stddev(
            total_count,
            F.sum(_sum_of_squares(count, stddev, delta * delta * count)),
            *min_max,
        )
        merged_stats += _alias_statistics(
            f"{metric}_", [total_count, F.max(group_mean_col), merged_stddev, *min_max]
        )
    return (
        partial_profiles.withColumns(group_means)
        .groupBy(*by)
        .agg(*merged_stats, *aggregates)
    )


def with_earlier_profile(
    profiles: DataFrame, metrics: Sequence[str], window: WindowSpec, is_included: Column
) -> DataFrame:
    """Add ``earlier_<metric>_cnt``, ``_mean`` and ``_stddev`` over the preceding rows.

    Only rows matching ``is_included`` contribute. Uses the same pairwise update as
    ``accumulate_profiles`` and likewise expects few rows per window partition.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    m2_increments = {}
    statistics = []
    for metric in metrics:
        count, mean, stddev, min_val, max_val = (
            when(is_included, column) for column in _columns(metric)
        )
        prior_count = F.sum(count).over(preceding)
        m2_col = f"_{metric}_squares"
        prior_mean = try_divide(F.sum(count * mean).over(preceding), prior_count)
        between_m2 = try_divide(
            (mean - prior_mean) * (mean - prior_mean) * count * prior_count,
            count + prior_count,
        )
        m2_increments[m2_col] = _sum_of_squares(count, stddev, between_m2)
        min_max = F.min(min_val).over(preceding), F.max(max_val).over(preceding)
        prior_stddev = _stddev(prior_count, F.sum(m2_col).over(preceding), *min_max)
        statistics += _alias_statistics(
            f"earlier_{metric}_", [prior_count, prior_mean, prior_stddev]
        )
    return profiles.withColumns(m2_increments).select(*profiles.columns, *statistics)
