"""Compact summaries that can be stored and merged later without rereading the source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from runsieve.functions.numeric import finite_or_null, quantile_name
from runsieve.operators.frames import unpivot_metrics

# Sketches of this size take up to 200 kB. Their rank error is below 0.04% with 99% confidence,
# well within a 0.1% tolerance.
SKETCH_SIZE = 8192

# Sketches are merged in two stages so that no task receives one from every input partition.
_SKETCH_BUCKETS = 256


def accumulate_profiles(
    profiles: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Convert the output of ``profile`` to cumulative profiles, ordered by ``order_col``.

    Uses the pairwise update of Chan, Golub and LeVeque (1979) to avoid catastrophic cancellation
    in the sums of squares. Each group is expected to have few rows, such as one per month.
    """
    window = Window.partitionBy(*by).orderBy(order_col)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    count = col("cnt")
    mean = col("mean")
    stddev = col("stddev")

    preceding_count = F.sum(count).over(preceding)
    delta = mean - try_divide(F.sum(count * mean).over(preceding), preceding_count)
    between_m2 = try_divide(
        delta * delta * count * preceding_count, count + preceding_count
    )
    m2_increment = coalesce(stddev * stddev * (count - 1), lit(0.0)) + coalesce(
        between_m2, lit(0.0)
    )

    total_count = F.sum(count).over(cumulative)
    min_val = F.min("min_val").over(cumulative)
    max_val = F.max("max_val").over(cumulative)
    m2 = when(min_val == max_val, 0.0).when(
        total_count > 1, F.sum("_added").over(cumulative)
    )
    return profiles.withColumn("_added", m2_increment).select(
        order_col,
        *by,
        total_count.alias("cnt"),
        try_divide(F.sum(count * mean).over(cumulative), total_count).alias("mean"),
        sqrt(try_divide(m2, total_count - 1)).alias("stddev"),
        min_val.alias("min_val"),
        max_val.alias("max_val"),
    )


def quantile_sketches(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``cnt`` and a mergeable KLL ``sketch`` of the finite values per group and metric.

    Groups with no finite values for a metric get no row for it.
    """
    return _merge(_partial_sketches(unpivot_metrics(df, by, metrics), by), by)


def approximate_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute ``cnt`` and approximate quantiles of finite values per group and metric in one scan.

    Groups with no finite values are kept, with null quantiles.
    """
    values = df.unpivot(list(by), list(metrics), "metric", "metric_value")
    values = values.withColumn(
        "metric_value", finite_or_null(col("metric_value").cast("double"))
    )
    return merged_quantiles(_partial_sketches(values, by), by, probabilities)


def _partial_sketches(values: DataFrame, by: Sequence[str]) -> DataFrame:
    bucketed = values.withColumn("_lane", spark_partition_id() % _SKETCH_BUCKETS)
    sketch = kll_sketch_agg_double("metric_value", SKETCH_SIZE).alias("sketch")
    return bucketed.groupBy(*by, "metric", "_lane").agg(
        F.count("metric_value").alias("cnt"), sketch
    )


def _merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*by, "metric").agg(
        F.sum("cnt").alias("cnt"),
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )


def merged_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge sketches per group and metric, and return ``cnt`` and the estimated quantiles."""
    merged = _merge(sketches, by)
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(probabilities)))
    return merged.withColumn("estimates", when(col("cnt") > 0, estimates)).select(
        *by,
        "metric",
        "cnt",
        *[
            col("estimates")[i].alias(quantile_name(p))
            for i, p in enumerate(probabilities)
        ],
    )
