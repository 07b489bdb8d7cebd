"""Streaming ingestion of run files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from runsieve.schema import RUN_COLUMNS, RUN_SCHEMA
from runsieve.streaming.base import StreamJob

# An upload's ID is encoded in its directory or file name, e.g. file_id=17/runs.csv.
_FILE_ID = r".*file_id=(-?\d+)"


class RunIngest(StreamJob):
    """Appends runs from ``stream_run_files`` to a Parquet table with exactly-once semantics."""

    def _writer(self, runs: DataFrame) -> DataStreamWriter:
        file_id = regexp_extract("file_path", _FILE_ID, 1).try_cast("bigint")
        typed_runs = runs.select(file_id.alias("file_id"), *RUN_COLUMNS)
        return typed_runs.writeStream.format("parquet").option(
            "path", f"{self.output}/runs"
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(f"file_id bigint, {RUN_SCHEMA}")
        return reader.parquet(f"{self.output}/runs")
