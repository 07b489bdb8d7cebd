"""Recommended Spark configuration. The library's functions work with any SparkSession."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many short steps reuse generated code, but overflow the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

STREAM_DEFAULTS = {
    # Streams that accept arbitrarily late data never evict state, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on a watermark, so defer state eviction to the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Without this cap, each micro-batch launches one file listing task per input file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Narrow rows grow tenfold when decoded, so larger partitions spill in sorts and aggregations.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # Each micro-batch is written several times before it reaches the target tables.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName("runsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys the user has not set."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies ``STREAM_DEFAULTS`` for any unset config keys."""
    return preferring(spark, STREAM_DEFAULTS)
