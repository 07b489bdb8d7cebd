"""Publish runs as CSV snapshots, or with injected anomalies and a ground-truth manifest."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from runsieve.analyses.calibration import SEED, inject_anomalies
from runsieve.operators.frames import sort_distinct_rows, sort_rows
from runsieve.operators.planting import outlier_manifest
from runsieve.schema import CSV_HEADER, CSV_SCHEMA, RUN_COLUMNS
from runsieve.sources import files, published
from runsieve.sources.quoted_csv import read_csv, write_csv
from runsieve.sources.stored import StoredTable, new_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Location and write statistics of a published snapshot."""

    folder: str
    file_count: int
    size_bytes: int
    row_count: int


def publish_runs(runs: DataFrame, target: str, distinct: bool = False) -> PublishResult:
    """Publish the runs, sorted by ID, as the current CSV snapshot under ``target``.

    The new snapshot replaces the previous one only after its row count is validated. Given
    ``target``, ``read_run_files`` reads the current snapshot and ``set_up_runs_table``
    registers it.

    ``distinct`` deduplicates rows in the same shuffle as the sort.
    """
    spark = runs.sparkSession
    df = runs.select(*RUN_COLUMNS)
    observation = Observation()
    sorted_df = (
        sort_distinct_rows(df, "run_id") if distinct else sort_rows(df, "run_id")
    )
    # Count rows during the write to avoid recomputing the DataFrame.
    observed_df = sorted_df.observe(observation, count("*").alias("sent"))
    with new_version(spark, published.snapshots_root(target)) as path:
        write_csv(observed_df.toDF(*CSV_HEADER), path)
        written_df = read_csv(spark, path, CSV_SCHEMA)
        expected = observation.get["sent"]
        actual = written_df.count()
        result = PublishResult(
            path, len(written_df.inputFiles()), files.size_in_bytes(spark, path), actual
        )
        if not result.file_count or actual != expected:
            raise RuntimeError(f"sent {expected} rows, but found {result}")
        published.record_row_count(spark, path, expected)
    log.info("published %s", result)
    return result


def write_runs_with_anomalies(
    runs: DataFrame, output: str, anomalies_per_class: int = 5, seed: int = SEED
) -> DataFrame:
    """Write runs with injected anomalies to ``planted_runs``; write and return the ``manifest``."""
    spark = runs.sparkSession
    injected_df = StoredTable(spark, f"{output}/planted_runs").replace(
        inject_anomalies(runs, anomalies_per_class, seed)
    )
    manifest = outlier_manifest(injected_df, "run_id").toDF(
        "planted_class", "run_count", "run_ids"
    )
    return StoredTable(spark, f"{output}/manifest").replace(manifest)
