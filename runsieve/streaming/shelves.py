"""Time-partitioned tables that let a batch read only the partitions near its event times.

The partition column ``shelf`` identifies a day, a month, a year or all time. Rows are stored in
their day's partition, daily aggregates in their month's, monthly aggregates in their year's, and so
on. For any day, three small partitions therefore summarise the full history, whatever its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    substring,
    when,
)

from runsieve.operators.joins import Lookup, bloom_prefilter, deduplicate_hot_keys
from runsieve.settings import SHUFFLE_PARTITIONS
from runsieve.sources.scratch import materialize
from runsieve.sources.stored import StoredTable

ALL_TIME = "all"

# Lengths of the timestamp prefixes that identify a day, a month and a year.
DAY, MONTH, YEAR = 10, 7, 4

# Fallback partition for timestamps that are null or in another format.
_UNDATED = "undated"

_PARTITIONS_PER_TASK = 16
_ROWS_PER_TASK = 1_000_000

# Up to this many partitions, writing a file to each from every task is cheaper than a shuffle.
_SMALL_PARTITION_COUNT = 48


def time_partition(timestamp: Column | str, length: int = DAY) -> Column:
    """Return the day, month or year partition (``shelf``) of a timestamp or timestamp string."""
    prefix = (
        (col(timestamp) if isinstance(timestamp, str) else timestamp)
        .cast("string")
        .substr(1, length)
    )
    is_valid = (F.length(prefix) == length) & prefix.rlike(
        r"\A\d{4}(-[01]\d(-[0-3]\d)?)?\z"
    )
    return when(is_valid, prefix).otherwise(_UNDATED).alias("shelf")


def explode_periods(time_col: str) -> Column:
    """Explode a timestamp into day, month and year rows of ``length``, ``period`` and ``shelf``.

    Use in a ``select``. Periods are string prefixes, so even malformed timestamps form contiguous
    ranges in sort order.
    """
    partitions = {
        DAY: time_partition(time_col, MONTH),
        MONTH: time_partition(time_col, YEAR),
        YEAR: lit(ALL_TIME),
    }
    periods = [
        struct(
            lit(length).alias("length"),
            substring(time_col, 1, length).alias("period"),
            partition.alias("shelf"),
        )
        for length, partition in partitions.items()
    ]
    return inline(array(*periods))


class TimePartitionedTable:
    """A stream's stored table, partitioned by the ``shelf`` column and versioned by batch ID."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = ()):
        self._table = StoredTable(spark, root, key and [*key, "shelf"], ["shelf"])

    def read(self) -> DataFrame:
        return self._table.read().drop("shelf")

    def matching(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches that match a row of ``lookup_keys`` on all its columns.

        The columns must include ``shelf``. Its distinct values are collected to the driver; their
        count is bounded by the number of calendar periods.
        """
        lookup = Lookup(lookup_keys.distinct(), lookup_keys.columns)
        return lookup.join(self.on_shelves(lookup.rows, batch_id), "left_semi")

    def maybe_matching(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Like ``matching``, but avoids a shuffle and may keep other rows in those partitions."""
        return bloom_prefilter(self.on_shelves(lookup_keys, batch_id), lookup_keys)

    def on_shelves(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Read all rows from earlier batches in the ``shelf`` partitions of ``lookup_keys``."""
        partitions = lookup_keys.agg(collect_set("shelf")).first()[0]
        return self._table.read_partitions(partitions, before=batch_id)

    def unseen(self, batch: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Materialize the batch's distinct rows whose ``key`` is not yet in their partition."""
        new_rows, join_keys = batch, [key, "shelf"]
        if batch_id > 0:
            # The join co-locates duplicates, so dropping them needs no second shuffle.
            seen_keys = self.maybe_matching(batch.select(join_keys), batch_id).select(
                join_keys
            )
            new_rows = deduplicate_hot_keys(batch, join_keys).join(
                seen_keys, join_keys, "left_anti"
            )
        return materialize(new_rows.select(batch.columns).distinct())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append with balanced tasks and few files per partition. ``df`` must be cheap to read."""
        num_rows, num_partitions = df.agg(
            count("*"), size(collect_set("shelf"))
        ).first()
        num_tasks = 1 + max(
            num_partitions // _PARTITIONS_PER_TASK, num_rows // _ROWS_PER_TASK
        )
        if num_partitions <= _SMALL_PARTITION_COUNT:
            output_df = df.coalesce(num_tasks)
        else:
            num_tasks = min(num_tasks, SHUFFLE_PARTITIONS.get(df.sparkSession))
            output_df = df.repartitionByRange(num_tasks, "shelf", F.hash(*df.columns))
        self._table.append(output_df, batch_id)
