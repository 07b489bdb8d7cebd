"""A batch shuffles and writes only a few rows per run, even when every run has a distinct model."""

from pathlib import Path

from runsieve.streaming.base import StreamJob
from runsieve.streaming.drift import DriftAlerts
from runsieve.streaming.profiles import AdaptiveScoring
from runsieve.streaming.serving import ServingGapAlerts
from tests.streaming.test_jobs import ingest_batch
from tests.support import rows_moved, run, settings

MODELS = 500
NO_BROADCAST_CONF = {
    "spark.runsieve.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def measure_io_rows_per_run(job: StreamJob, **extra_tables: list[dict]) -> float:
    """Ingest two batches and return the rows shuffled and written per run in the second."""
    runs = [
        run(number, model_name=f"model-{number % MODELS}")
        for number in range(2 * MODELS)
    ]
    with settings(job.spark, NO_BROADCAST_CONF):
        ingest_batch(job, training_runs=runs[:MODELS], **extra_tables)
        with rows_moved(job.spark, Path(job.output)) as row_counts:
            ingest_batch(job, training_runs=runs[MODELS:], **extra_tables)
    return row_counts.total() / MODELS


def test_adaptive_scoring_avoids_per_metric_fan_out(spark, tmp_path):
    assert 1 <= measure_io_rows_per_run(AdaptiveScoring(spark, str(tmp_path))) < 25


def test_serving_gap_alerts_avoid_per_day_fan_out(spark, tmp_path):
    assert (
        1
        <= measure_io_rows_per_run(
            ServingGapAlerts(spark, str(tmp_path)), model_metrics=[]
        )
        < 8
    )


def test_drift_alerts_find_adjacent_runs_without_shuffling_history(spark, tmp_path):
    assert 1 <= measure_io_rows_per_run(DriftAlerts(spark, str(tmp_path))) < 30
