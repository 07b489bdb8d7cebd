"""Shared DataFrame helpers for materializing large tables, sampling and computing prefix sums."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from runsieve.llm.batches import Batches, start_offsets
from runsieve.operators.joins import Lookup
from runsieve.operators.series import Series
from runsieve.session import preferring
from runsieve.sources.scratch import materialize, scratch_path, scratch_scope, store

# Token IDs compress poorly with the default codec, and small row groups limit writer memory.
_BULK_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024**2}

# Keep batches small: several copies of each are held off-heap and in the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_SAMPLE_HASH_RANGE = 2**53


def materialize_bulk(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with write settings tuned for corpus-sized data."""
    path = scratch_path(df.sparkSession, "bulk")
    with preferring(df.sparkSession, _SMALL_BATCH_CONF):
        df.write.options(**_BULK_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        return store(compute(), path)


def bounded_sample(df: DataFrame, size: int, seed: int, total_rows: int) -> pa.Table:
    """Sample at most ``size`` distinct rows out of about ``total_rows`` by hashing their values.

    Rows are filtered before the shuffle, so the final sort sees only a small multiple of ``size``.
    """
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 4 * size / max(total_rows, 1))
    return (
        df.filter(row_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )


def sort_across_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally and add the partition ID as ``task``. Equal keys may span partitions."""
    keys = [*order_by, "origin"]
    tagged_df = df.withColumn("origin", spark_partition_id())
    sorted_df = (
        tagged_df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("origin")
    )
    return sorted_df.withColumn("task", spark_partition_id())


def add_partition_offsets(
    stored_df: DataFrame, column: str, value: Column, keys: Sequence[str] = ("task",)
) -> DataFrame:
    """Convert ``column`` from a per-partition running total of ``value`` to a global one.

    Partitions are identified by ``keys``. Only their totals are sorted; the rows are not shuffled
    unless there are too many totals to broadcast.
    """
    totals = materialize(stored_df.groupBy(*keys).agg(F.sum(value).alias("total")))
    cumsums = Series(totals, [], keys).running_sums(totals, {"reached": col("total")})
    joined_df = Lookup(
        cumsums.selectExpr(*keys, "reached - total AS carry"), keys
    ).join(stored_df)
    return joined_df.withColumn(column, col(column) + col("carry")).select(
        stored_df.columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add ``before``, the sum of the bigint ``column`` over all preceding rows."""

    def add_local_sums(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            values = batch[column].to_numpy()
            yield batch.append_column("before", pa.array(total + start_offsets(values)))
            total += values.sum()

    sorted_df = sort_across_partitions(df, *order_by)
    stored_df = materialize(
        sorted_df.mapInArrow(
            add_local_sums, f"{sorted_df.schema.toDDL()}, before bigint"
        )
    )
    return add_partition_offsets(stored_df, "before", col(column)).drop("task")
