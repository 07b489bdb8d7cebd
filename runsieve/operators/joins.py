"""Null-safe equi-joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from runsieve.settings import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS, SHUFFLE_PARTITIONS
from runsieve.sources import files
from runsieve.sources.scratch import scratch_path, store

# A key is hot if at least this many of its rows appear in the sample.
_SAMPLED_ROWS_PER_HOT_KEY = 20

# Assumed maximum compression ratio. Files this many times smaller than the broadcast limit skip
# the in-memory size estimate.
_WORST_COMPRESSION = 100

# Maximum 64-bit words that ``bloom_prefilter`` aggregates and broadcasts, regardless of key count.
_FILTER_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def key_hash(on: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of the key columns. ``on`` may be empty."""
    return f"xxhash64({', '.join(f'`{name}`' for name in on) or 'NULL'})"


def key_hash_in(on: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether the ``key_hash`` is in ``hashes``, which may hold thousands of values."""
    return expr(f"{key_hash(on)} IN ({', '.join(f'{value}L' for value in hashes)})")


def _hot_key_hashes(
    rows: DataFrame, on: Sequence[str], num_partitions: int
) -> list[int]:
    """Return the hot keys' hashes. Any other key holds under a quarter of an average partition."""
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / MIN_SPLIT_ROWS.get(rows.sparkSession)
    )
    sample_df = rows.select(expr(key_hash(on)).alias("key")).sample(fraction, seed=0)
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    return [
        row.key for row in hot_keys_df.orderBy(desc("count")).head(4 * num_partitions)
    ]


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Check whether a row's key is too frequent for one task, based on a sample of ``rows``."""
    hashes = _hot_key_hashes(rows, on, SHUFFLE_PARTITIONS.get(rows.sparkSession))
    return key_hash_in(on, hashes) if hashes else lit(False)


def deduplicate_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop duplicate rows for hot keys only, as they would skew a shuffle by key."""
    is_hot = has_hot_key(rows, on)
    return rows.filter(~is_hot).union(rows.filter(is_hot).distinct())


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all ``rows`` that match a row of ``keys`` on its columns, plus any false positives.

    Uses a Bloom filter of bounded size, so neither table is shuffled. The false positive rate is
    under 1% for a million keys, and about 20% for ten million.
    """
    hash_sql = key_hash(keys.columns)
    word_index = expr(f"shiftright({hash_sql}, 12) & {_FILTER_WORDS - 1}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (0, 6)
        )
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join skewed ``rows`` to a ``lookup_df`` with few rows per key, salting hot keys.

    Hot keys are salted by input partition ID, and only their lookup rows are replicated across the
    salt values. ``how`` must be an inner, left, semi or anti join. Hot keys are detected by sampling
    ``rows``, or ``keys`` if given as a cheaper source of the same join keys.
    """
    num_partitions = SHUFFLE_PARTITIONS.get(rows.sparkSession)
    hashes = _hot_key_hashes(rows if keys is None else keys, on, num_partitions)
    if not hashes:
        return null_safe_join(rows, lookup_df, on, how)
    num_salts = when(key_hash_in(on, hashes), min(4 * num_partitions, 1024)).otherwise(
        1
    )
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the rows' size in a hash table, which can far exceed their compressed file size."""
    variable_size_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType | StructType | ArrayType)
    ]
    row_size_sql = " + ".join([str(8 * (len(df.columns) + 4)), *variable_size_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


class Lookup:
    """A lookup table with few rows per key, such as per-group statistics, to join to a large table.

    It is materialized once, and its size determines the join strategy: a broadcast join if it is
    small enough, otherwise a salted shuffle join.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        spark = df.sparkSession
        path = scratch_path(spark, "lookup")
        broadcast_limit = MAX_BROADCAST_BYTES.get(spark)
        self.on = on
        self.rows = store(df, path)
        disk_bytes = files.size_in_bytes(spark, path)
        self.is_small = disk_bytes * _WORST_COMPRESSION <= broadcast_limit or (
            disk_bytes <= broadcast_limit
            and _estimate_memory_bytes(self.rows) <= broadcast_limit
        )

    def join(
        self, rows: DataFrame, how: str = "inner", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to this lookup table. See ``salted_join`` for the arguments."""
        if self.is_small:
            return null_safe_join(rows, broadcast(self.rows), self.on, how)
        return salted_join(rows, self.rows, self.on, how, keys)
