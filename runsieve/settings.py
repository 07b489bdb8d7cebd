"""Size thresholds for selecting execution strategies. They do not affect query results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count at which a skewed group or join key is worth splitting across tasks.
MIN_SPLIT_ROWS = Setting("spark.runsieve.minSplitRows", 25_000)

# Maximum size of a broadcast lookup table, both on disk and in memory.
MAX_BROADCAST_BYTES = Setting("spark.runsieve.maxBroadcastBytes", 64 * 1024 * 1024)

# Maximum rows in a series segment for change point detection to run in a single task.
MAX_SEGMENT_ROWS = Setting("spark.runsieve.maxSegmentRows", 250_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
