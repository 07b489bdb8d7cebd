"""Shared DataFrame helpers for reshaping, cleaning and sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from runsieve.functions.numeric import finite_or_null, is_finite
from runsieve.operators.joins import deduplicate_hot_keys
from runsieve.settings import MIN_SPLIT_ROWS, SHUFFLE_PARTITIONS


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_columns``, ``metric`` and ``metric_value``."""
    long_df = df.unpivot(list(id_columns), list(metrics), "metric", "metric_value")
    long_df = long_df.withColumn("metric_value", col("metric_value").cast("double"))
    return long_df.filter(is_finite("metric_value"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    latest = max_by(struct(*df.columns), struct(*order_by)).alias("latest")
    return df.groupBy(*key).agg(latest).select("latest.*")


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows, breaking ties by input partition ID so skewed sort keys can span several tasks."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*order_by, "_origin").drop("_origin")


def sort_distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate and sort in one shuffle, as range partitioning co-locates duplicates."""
    dedup_window = Window.partitionBy(key, *df.drop(key).columns).orderBy(key)
    partitioned_df = deduplicate_hot_keys(df, [key]).repartitionByRange(key)
    numbered_df = partitioned_df.withColumn("_copy_no", row_number().over(dedup_window))
    return numbered_df.filter("_copy_no = 1").drop("_copy_no").orderBy(key)


def shuffle_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like ``sort_rows``, for a small result that is expensive to compute.

    A sort evaluates its input twice, first to sample it. An extra shuffle of the result is much
    cheaper than rescanning the whole table.
    """
    shuffled_df = df.withColumn("_origin", spark_partition_id()).repartition(
        "_origin", *df.columns
    )
    return shuffled_df.orderBy(*order_by, "_origin").drop("_origin")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``row_no``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("row_no", row_number().over(Window.orderBy(*order_by)))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``copy_no``.

    Copies are split into batches that are repartitioned before being exploded, so no single task
    generates them all.
    """
    spark = df.sparkSession
    batch_size = MIN_SPLIT_ROWS.get(spark)
    batch_starts = sequence(lit(1), num_copies, lit(batch_size))
    batches_df = df.filter(num_copies > 0).withColumn("_first", explode(batch_starts))
    partitioned_df = batches_df.repartition(
        SHUFFLE_PARTITIONS.get(spark), *batches_df.columns
    )
    copy_numbers = sequence(
        "_first", least(col("_first") + (batch_size - 1), num_copies)
    )
    return partitioned_df.withColumn("copy_no", explode(copy_numbers)).drop("_first")
