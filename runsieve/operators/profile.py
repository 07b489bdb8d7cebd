"""Descriptive statistics of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from runsieve.functions.numeric import moment_aggregates
from runsieve.operators.frames import nullify_non_finite, unpivot_metrics
from runsieve.operators.joins import Lookup
from runsieve.operators.series import Series
from runsieve.sources.tables import create_local_df


def profile_aggregate(metrics: Sequence[str]) -> Column:
    """Build an aggregate over finite values that yields one struct of statistics per metric."""
    return array(
        *[
            struct(lit(name).alias("metric"), *moment_aggregates(name))
            for name in metrics
        ]
    )


def profile(
    df: DataFrame, metrics: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation and range per group and metric in one scan.

    Partial aggregation reduces each task's rows to a few values per group, so large groups add no
    extra cost.
    """
    statistics = profile_aggregate(metrics).alias("statistics")
    summary_df = (
        nullify_non_finite(df.select(*group_by, *metrics))
        .groupBy(*group_by)
        .agg(statistics)
    )
    return summary_df.select(*group_by, inline("statistics"))


def equal_width_histograms(
    df: DataFrame, metrics: Sequence[str], bins: int = 50
) -> DataFrame:
    """Count each metric's values in ``bins`` equal-width bins from its minimum to its maximum."""
    spark = df.sparkSession
    min_max_df = (
        profile(df, metrics).filter("cnt > 0").select("metric", "min_val", "max_val")
    )
    ranges_df = create_local_df(
        spark, min_max_df.collect(), "metric string, low double, high double"
    )
    low = col("low")
    width = col("high") - col("low")
    raw_bin_no = floor(try_divide((col("metric_value") - low) * bins, width))
    bin_no = least(coalesce(raw_bin_no, lit(0)), lit(bins - 1)).cast("int")
    values_df = unpivot_metrics(df, [], metrics).join(broadcast(ranges_df), "metric")
    counts_df = values_df.groupBy("metric", bin_no.alias("bin_no")).count()
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    )
    count = coalesce("count", lit(0))
    return all_bins_df.join(counts_df, ["metric", "bin_no"], "left").select(
        "metric",
        "bin_no",
        (low + col("bin_no") * width / bins).alias("bin_start"),
        count.alias("cnt"),
        F.sum(count)
        .over(Window.partitionBy("metric").orderBy("bin_no"))
        .alias("cumulative_cnt"),
    )


def cumulative_shares(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add ``<metric>_rank``: the fraction of the metric's finite values at or below this row's.

    Only distinct values are ranked, and the ranks are joined back to the rows. ``df`` is scanned
    several times.
    """
    values_df = unpivot_metrics(df, [], metrics)
    counts_df = values_df.groupBy("metric", "metric_value").count()
    series = Series(values_df, ["metric"], ["metric_value"])
    cumulative_df = series.running_sums(
        counts_df, {"reached": col("count")}, totals=["reached"]
    )
    share = (col("reached") / col("reached_total")).alias("share")
    ranks = Lookup(
        cumulative_df.select("metric", "metric_value", share),
        ["metric", "metric_value"],
    )
    ranked_df = df
    for metric in metrics:
        metric_ranks = ranks
        if not ranks.is_small:
            # Size each metric's lookup separately, so only high-cardinality metrics need a shuffle.
            metric_ranks = Lookup(ranks.rows.filter(col("metric") == metric), ranks.on)
        join_keys = {"metric": lit(metric), "metric_value": col(metric).cast("double")}
        joined_df = metric_ranks.join(
            ranked_df.withColumns(join_keys), "left", keys=df.withColumns(join_keys)
        )
        ranked_df = joined_df.select(
            *ranked_df.columns, col("share").alias(f"{metric}_rank")
        )
    return ranked_df
