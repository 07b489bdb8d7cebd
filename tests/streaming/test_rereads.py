"""The number of history rows a batch scans must not grow with the size of the stored history."""

from datetime import datetime, timedelta

import pytest

from runsieve.sources.stored import StoredTable
from runsieve.streaming.drift import DriftAlerts
from runsieve.streaming.incidents import Incidents
from runsieve.streaming.profiles import AdaptiveScoring
from runsieve.streaming.serving import ServingGapAlerts
from tests.streaming.test_jobs import ingest_batch
from tests.support import run

LAST_DAY = datetime(2025, 3, 3, 12)
RUNS_PER_DAY = 100


@pytest.mark.parametrize(
    "job_type", [DriftAlerts, Incidents, AdaptiveScoring, ServingGapAlerts]
)
def test_rows_scanned_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, job_type
):
    def make_faulty_run(number: int) -> dict:
        day = LAST_DAY - timedelta(days=max(number, 0) // RUNS_PER_DAY)
        return run(number, run_timestamp=str(day), dataset_size=5)

    scanned_files = []
    original_scan = StoredTable._scan

    def record_scan(*args):
        df = original_scan(*args)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    monkeypatch.delattr(StoredTable, "read")
    extra_tables = {"model_metrics": []} if job_type is ServingGapAlerts else {}
    rows_read = []
    for days in (3, 30):
        job = job_type(spark, f"{tmp_path}/{days}")
        ingest_batch(
            job,
            training_runs=list(map(make_faulty_run, range(days * RUNS_PER_DAY))),
            **extra_tables,
        )
        scanned_files.clear()
        ingest_batch(job, training_runs=[make_faulty_run(-1)], **extra_tables)
        rows_read.append(
            spark.read.schema("run_id string").parquet(*scanned_files).count()
        )
    # The previous month adds at most one row per metric.
    assert 0 < rows_read[0] <= rows_read[1] <= rows_read[0] + 4
