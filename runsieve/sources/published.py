"""Locations that expose one published snapshot of a table at a time.

Snapshots are stored in a subfolder that Spark's file listing skips, and a commit points to the
current one. Readers therefore never see a stale or incomplete snapshot, and none has to be deleted.
"""

from pyspark.sql import SparkSession

from runsieve.sources import files
from runsieve.sources.stored import current_folder, live_versions


def snapshots_root(target: str) -> str:
    """Return the folder that holds the snapshots of ``target``."""
    return f"{target}/_copies"


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest snapshot published to ``target``, or None if there is none."""
    root = snapshots_root(target)
    return current_folder(spark, root) if live_versions(spark, root) else None


def record_row_count(spark: SparkSession, snapshot_path: str, row_count: int) -> None:
    """Write a snapshot's expected row count to a metadata file in its folder."""
    files.write_text(spark, f"{snapshot_path}/_row_count", str(row_count))


def recorded_row_count(spark: SparkSession, snapshot_path: str) -> int:
    """Read the row count written by ``record_row_count``."""
    return int(files.read_text(spark, f"{snapshot_path}/_row_count"))
