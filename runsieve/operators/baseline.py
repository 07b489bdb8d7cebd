"""Exact baseline statistics, per table or per group, that detectors compare rows against."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, try_divide, when

from runsieve.functions.logic import any_of
from runsieve.functions.numeric import (
    as_fraction,
    finite_or_null,
    is_finite,
    quantile_name,
)
from runsieve.operators.frames import unpivot_metrics
from runsieve.operators.histogram import Histogram, Moments
from runsieve.operators.joins import Lookup, null_safe_join
from runsieve.operators.profile import profile
from runsieve.operators.series import Series

QUARTILES = (0.25, 0.75)

Statistic = float | Column | None


@dataclass(frozen=True)
class MetricStats:
    """Statistics for one metric: scalars for a table-wide baseline, columns for a per-group one.

    Scalars become literals in the query plan, so a table-wide baseline needs no join.
    """

    cnt: int | Column = 0
    mean: Statistic = None
    stddev: Statistic = None
    min_val: Statistic = None
    max_val: Statistic = None
    quantiles: Mapping[float, Statistic] = field(default_factory=dict)

    @classmethod
    def in_columns(
        cls, probabilities: Sequence[float] = (), prefix: str = ""
    ) -> "MetricStats":
        """Build statistics that reference the output columns of ``profile`` and ``group_quantiles``."""
        names = ("cnt", "mean", "stddev", "min_val", "max_val")
        quantiles = {p: col(prefix + quantile_name(p)) for p in probabilities}
        return cls(*[col(prefix + name) for name in names], quantiles)

    def zscore(self, value: Column) -> Column:
        """Return the signed z-score, or null if the stddev is null, zero or non-finite."""
        return try_divide(
            value - _as_double(self.mean), finite_or_null(_as_double(self.stddev))
        )

    def quantile(self, probability: float) -> Column:
        return _as_double(self.quantiles[probability])

    def fences(self, k: float = 1.5) -> tuple[Column, Column]:
        """Return Tukey's fences, ``k`` interquartile ranges outside the quartiles."""
        q1, q3 = map(self.quantile, QUARTILES)
        margin = k * (q3 - q1)
        return q1 - margin, q3 + margin


Baseline = Mapping[str, MetricStats]


def _as_double(statistic: Statistic) -> Column:
    return lit(statistic).cast("double")


def fit_baseline(
    df: DataFrame, metrics: Sequence[str], probabilities: Sequence[float] = ()
) -> Baseline:
    """Compute moments and exact nearest-rank quantiles of each metric's finite values.

    Moments alone take one scan; quantiles take a few, so ``df`` should be cheap to read.
    """
    if not probabilities:
        return {
            metric: MetricStats(*stats)
            for metric, *stats in profile(df, metrics).collect()
        }
    histogram = Histogram(df, metrics)
    return {
        metric: MetricStats(
            **asdict(Moments.of(histogram.cells(metric))), quantiles=quantiles
        )
        for metric, quantiles in histogram.quantiles(probabilities).items()
    }


def group_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``cnt`` and exact nearest-rank quantiles (``p25``, ...) of finite values per group.

    Duplicate values are pre-aggregated before the shuffle, and large groups are ranked in blocks,
    so this scales to any number and size of groups.
    """
    values = df.select(*by, col(value_col).cast("double").alias("_value"))
    values = values.filter(is_finite("_value"))
    counts = values.groupBy(*by, "_value").agg(count("*").alias("_copies"))
    series = Series(values, by, ["_value"])
    ranked = series.running_sums(counts, {"_rank": col("_copies")}, totals=["_rank"])
    quantile_conditions = {}
    for probability in probabilities:
        fraction = as_fraction(probability)
        target_rank = (
            f"(_rank_total * {fraction.numerator} - 1) DIV {fraction.denominator} + 1"
        )
        quantile_conditions[quantile_name(probability)] = expr(
            f"greatest({target_rank}, 1) BETWEEN _rank - _copies + 1 AND _rank"
        )
    return (
        ranked.filter(any_of(quantile_conditions.values()))
        .groupBy(*by)
        .agg(
            F.max("_rank_total").alias("cnt"),
            *[
                F.max(when(condition, col("_value"))).alias(name)
                for name, condition in quantile_conditions.items()
            ],
        )
    )


def attach_statistics(
    df: DataFrame,
    statistics: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    probabilities: Sequence[float] = (),
) -> tuple[DataFrame, Baseline]:
    """Return ``df`` joined with per-group metric ``statistics``, and a baseline referencing them."""
    stats_struct = struct(*statistics.drop(*by, "metric").columns)
    group_stats = statistics.groupBy(*by).agg(
        *[
            F.max(when(col("metric") == m, stats_struct)).alias(f"_{m}_stats")
            for m in metrics
        ]
    )
    baseline = {
        m: MetricStats.in_columns(probabilities, f"_{m}_stats.") for m in metrics
    }
    return Lookup(group_stats, by).join(df, "left"), baseline


def attach_group_baseline(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    probabilities: Sequence[float],
) -> tuple[DataFrame, Baseline]:
    """Compute exact per-group statistics from ``df`` and join them via ``attach_statistics``."""
    keys = [*by, "metric"]
    quantiles = group_quantiles(
        unpivot_metrics(df, by, metrics), keys, "metric_value", probabilities
    )
    statistics = null_safe_join(profile(df, metrics, by), quantiles.drop("cnt"), keys)
    return attach_statistics(df, statistics, by, metrics, probabilities)
