"""Base classes and helpers for streaming jobs: file sources, checkpointing and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runsieve.session import stream_defaults
from runsieve.sources.landing import landing_reader
from runsieve.sources.scratch import materialize, scratch_scope
from runsieve.sources.stored import StoredTable
from runsieve.streaming.shelves import TimePartitionedTable

# Approximate limit on input bytes per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    return landing_reader(spark, max_batch_bytes).schema(schema).parquet(folder)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle, and the batch timestamp, which is stable across replays,
    identifies new rows. State is never evicted, so this is best suited to low-volume streams.
    """
    timestamped_df = stream_df.withColumn("_seen", current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.min("_seen").alias("_first_seen")
    )
    return seen_df.filter(col("_first_seen") == current_timestamp()).drop("_first_seen")


def merge_new_rows(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Materialize the deduplicated union, setting ``is_new`` on rows not in ``existing_df``."""
    df = batch_df.withColumn("is_new", lit(True))
    if existing_df is not None:
        df = df.unionByName(existing_df.withColumn("is_new", lit(False)))
    return materialize(
        df.groupBy(*batch_df.columns).agg(F.min("is_new").alias("is_new"))
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``.

    Restarting on the same folder after a stop or a crash neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        with stream_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        with stream_defaults(self.spark):
            self.start(*streams).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter: ...


class TableUpdatingJob(StreamJob):
    """A job that commits each micro-batch to stored tables, using the batch ID as the version."""

    def _table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", key)

    def _shelved_table(
        self, name: str, key: Sequence[str] = ()
    ) -> TimePartitionedTable:
        return TimePartitionedTable(self.spark, f"{self.output}/{name}", key)

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators commit their state only when the batch is fully consumed. This also
        # applies to a replayed batch whose tables are already committed.
        batch_df.persist()
        try:
            if batch_df.count() or batch_id == 0:
                with scratch_scope(self.spark):
                    self._update(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_update``."""

    @abstractmethod
    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent, as it may be replayed."""
