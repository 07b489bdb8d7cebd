"""Each job restarts for every input batch and must replay its last batch after a simulated crash."""

import math
import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from runsieve.analyses.reports import build_drift_alert_report
from runsieve.analyses.runs import RUN_SCORECARD
from runsieve.operators.profile import profile
from runsieve.schema import (
    CORRECTION_SCHEMA,
    EVALUATION_SCHEMA,
    KEY_METRICS,
    RUN_SCHEMA,
)
from runsieve.sources.landing import stream_run_files
from runsieve.sources.stored import StoredTable
from runsieve.streaming.alerts import OpenAlerts, OutlierAlerts
from runsieve.streaming.base import StreamJob, stream_parquet
from runsieve.streaming.drift import DriftAlerts
from runsieve.streaming.incidents import Incidents
from runsieve.streaming.ingest import RunIngest
from runsieve.streaming.profiles import AdaptiveScoring, RunningProfile
from runsieve.streaming.serving import EvaluationWindows, ServingGapAlerts
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_rows,
    run,
    create_runs_df,
    write_run_file,
)

SCHEMAS = {
    "training_runs": RUN_SCHEMA,
    "run_corrections": CORRECTION_SCHEMA,
    "model_metrics": EVALUATION_SCHEMA,
}
START = datetime(2025, 3, 9)


def hours_after_start(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def remove_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
    commits_dir = Path(job.output, "progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def ingest_batch(job: StreamJob, crash: bool = False, **tables: list[dict]) -> None:
    """Write one landing file per table and process the backlog with a new streaming query.

    Each file's modification time is set a month earlier than the previous file's.
    """
    streams = []
    for name, rows in tables.items():
        table_dir = Path(job.output, "landing", name)
        file_index = len(list(table_dir.glob("*")))
        awkward.write_table(table_dir / f"{file_index}.parquet", name, rows)
        os.utime(
            table_dir / f"{file_index}.parquet",
            (time.time() - file_index * 30 * 86_400,) * 2,
        )
        streams.append(stream_parquet(job.spark, str(table_dir), SCHEMAS[name]))
    job.catch_up(*streams)
    if crash:
        remove_last_commit(job)


@pytest.fixture(scope="module")
def awkward_runs():
    return awkward.generate_tables()["training_runs"]


def ingest_in_three_batches(job: StreamJob, runs: list[dict]) -> None:
    for batch_index in range(3):
        ingest_batch(job, crash=batch_index == 1, training_runs=runs[batch_index::3])


def test_ingest_processes_each_line_exactly_once(spark, landing, tmp_path):
    job = RunIngest(spark, str(tmp_path))
    job.catch_up(stream_run_files(spark, landing, max_batch_bytes=1))
    remove_last_commit(job)
    write_run_file(Path(landing, "file_id=3/again.csv"), [run(30), run(30)])
    write_run_file(Path(landing, "unnumbered.csv"), [run(31)])
    job.catch_up(stream_run_files(spark, landing, max_batch_bytes=10**6))
    assert_same_rows(
        job.result().groupBy("file_id").count(), [(1, 30), (2, 1), (3, 2), (None, 1)]
    )
    assert_same_rows(
        job.result().filter("file_id IS NULL"), [(None, *run(31).values())]
    )


def test_each_outlier_alert_is_raised_once(spark, tmp_path, awkward_runs):
    runs_df = create_runs_df(spark, awkward_runs)
    job = OutlierAlerts(spark, str(tmp_path), RUN_SCORECARD.fit(runs_df))
    ingest_in_three_batches(
        job, awkward_runs + random.Random(0).sample(awkward_runs, 400)
    )
    expected_df = RUN_SCORECARD.alerts(runs_df).select(job.result().columns).distinct()
    assert_same_rows(job.result(), collect_rows(expected_df))


def test_running_profile_matches_batch_profile(spark, tmp_path, awkward_runs):
    job = RunningProfile(spark, str(tmp_path))
    ingest_in_three_batches(job, awkward_runs)
    expected_df = profile(
        create_runs_df(spark, awkward_runs), KEY_METRICS, ["model_name"]
    )
    assert_same_rows(job.result(), collect_rows(expected_df))


@pytest.mark.usefixtures("split_everything")
def test_drift_alerts_match_batch_report_for_out_of_order_input(
    spark, tmp_path, awkward_runs
):
    job = DriftAlerts(spark, str(tmp_path))
    for batch in (awkward_runs[20:], awkward_runs[10:25], awkward_runs[:10]):
        ingest_batch(job, training_runs=batch)
    actual_df = job.result().drop("prev_run_id")
    expected_df = build_drift_alert_report(create_runs_df(spark, awkward_runs)).select(
        actual_df.columns
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_late_run_retracts_and_raises_alerts_in_other_months(
    spark, tmp_path, monkeypatch
):
    def make_monthly_run(number, model, month, accuracy):
        timestamp = f"2025-{month:02d}-01 00:00:00"
        return run(number, model_name=model, run_timestamp=timestamp, accuracy=accuracy)

    job = DriftAlerts(spark, str(tmp_path))
    initial_runs = [
        (1, "a", 1, 0.6),
        (2, "a", 9, 0.75),
        (3, None, 1, 0.6),
        (4, None, 9, 0.6),
    ]
    ingest_batch(
        job, training_runs=[make_monthly_run(*fields) for fields in initial_runs]
    )
    assert_same_rows(job.result(), [("run-00002", "a", "run-00001", 0.75, 0.6, 0.15)])

    original_append = StoredTable.append

    def fail_on_history_append(table, *args):
        if table.root.endswith("history"):
            raise OSError("storage lost")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="storage lost"):
        patch.setattr(StoredTable, "append", fail_on_history_append)
        ingest_batch(
            job,
            training_runs=[
                make_monthly_run(5, "a", 5, 0.68),
                make_monthly_run(6, None, 5, 0.9),
            ],
        )
    ingest_batch(job, training_runs=[])
    assert_same_rows(
        job.result(),
        [
            ("run-00006", None, "run-00003", 0.9, 0.6, 0.3),
            ("run-00004", None, "run-00006", 0.6, 0.9, -0.3),
        ],
    )


def test_late_run_merges_two_incidents(spark, tmp_path):
    def make_faulty_runs(*hours, **fields):
        return [
            run(
                int(h * 10) + len(fields),
                run_timestamp=str(hours_after_start(h)),
                cost_usd=2000.0,
                **fields,
            )
            for h in hours
        ]

    job = Incidents(spark, str(tmp_path))
    ingest_batch(
        job,
        training_runs=[
            *make_faulty_runs(1, 2, 14, 20.5),
            *make_faulty_runs(2, model_name=None),
            run(999),
        ],
    )
    assert job.result().count() == 4
    ingest_batch(job, crash=True, training_runs=make_faulty_runs(8, 2, 2))
    ingest_batch(
        job,
        training_runs=[
            *make_faulty_runs(0, 8),
            *make_faulty_runs(20.5, framework="other"),
        ],
    )
    assert_same_rows(
        job.result(),
        [
            ("ranker", "runaway_cost", hours_after_start(0), hours_after_start(14), 5),
            (
                "ranker",
                "runaway_cost",
                hours_after_start(20.5),
                hours_after_start(20.5),
                2,
            ),
            (None, "runaway_cost", hours_after_start(2), hours_after_start(2), 1),
        ],
    )


def test_incident_extends_across_year_boundary(spark, tmp_path):
    job = Incidents(spark, str(tmp_path), gap_hours=30)
    timestamps = [
        datetime(2025, 12, 30, 12),
        datetime(2025, 12, 31, 12),
        datetime(2026, 1, 1, 12),
    ]
    for number, timestamp in enumerate([*timestamps, datetime(2025, 12, 29, 6)]):
        ingest_batch(
            job,
            training_runs=[run(number, run_timestamp=str(timestamp), dataset_size=5)],
        )
    expected = ("ranker", "tiny_dataset", datetime(2025, 12, 29, 6), timestamps[-1], 4)
    assert_same_rows(job.result(), [expected])


def test_stale_upsert_does_not_restore_deleted_run(spark, tmp_path):
    def make_correction(change_id, hour, kind, number, **fields):
        metadata = {
            "change_id": change_id,
            "changed_at": hours_after_start(hour),
            "change_kind": kind,
        }
        return metadata | run(number, **fields)

    job = OpenAlerts(spark, str(tmp_path))
    initial_df = create_runs_df(
        spark, [run(number, dataset_size=5) for number in (1, 1, 2, 3)]
    )
    job.open_initial_alerts(initial_df)
    corrections = [
        make_correction(1, 5, "delete", 2),
        make_correction(2, 5, "upsert", 3),
        make_correction(3, 9, "purge", 1),
    ]
    ingest_batch(
        job,
        crash=True,
        run_corrections=[
            *corrections,
            make_correction(8, 5, "upsert", 4, accuracy=-1.0),
        ],
    )
    job.open_initial_alerts(initial_df)
    stale_corrections = [
        make_correction(9, 4, "upsert", 2, dataset_size=5),
        make_correction(7, 5, "delete", 4),
    ]
    ingest_batch(job, run_corrections=stale_corrections)
    assert_same_rows(
        job.result(),
        [
            ("run-00001", "ranker", "tiny_dataset", None),
            ("run-00004", "ranker", "logging_bug", 8),
        ],
    )


def make_evaluation(eval_id, evaluated_hour, received_hour, accuracy, run_number=1):
    return {
        "eval_id": eval_id,
        "run_id": f"run-{run_number:05d}",
        "evaluated_at": (
            None if evaluated_hour is None else hours_after_start(evaluated_hour)
        ),
        "received_at": hours_after_start(received_hour),
        "metrics": {"accuracy": accuracy},
    }


def test_windows_count_each_on_time_evaluation_once(spark, tmp_path):
    job = EvaluationWindows(spark, str(tmp_path))
    on_time = make_evaluation(1, 0, 1, 0.5)
    future_dated = make_evaluation(2, 2400, 2, math.nan)
    ingest_batch(job, model_metrics=[on_time, on_time, future_dated])
    at_cutoff = make_evaluation(3, 2.5, 26.5, 0.7)
    past_cutoff = make_evaluation(4, 2, 26.5, 0.1)
    ingest_batch(job, crash=True, model_metrics=[future_dated, at_cutoff, past_cutoff])
    ingest_batch(
        job, model_metrics=[at_cutoff, past_cutoff, make_evaluation(5, None, 27, 0.1)]
    )
    assert_same_rows(
        job.result(),
        [
            (None, hours_after_start(-offset), 2, 2, 0.6, 0.5)
            for offset in (0, 6, 12, 18)
        ]
        + [
            (None, hours_after_start(2400 - offset), 1, 0, None, None)
            for offset in (0, 6, 12, 18)
        ],
    )
    assert sorted(row.eval_id for row in job.set_aside().collect()) == [4, 5]


def test_evaluation_in_file_delayed_by_weeks_is_counted_once(spark, tmp_path):
    job = EvaluationWindows(spark, str(tmp_path))
    delayed_eval = make_evaluation(3, 1, 2, 0.7)
    ingest_batch(
        job,
        model_metrics=[
            make_evaluation(1, 0, 1, 0.5),
            make_evaluation(2, 900, 901, 0.5),
        ],
    )
    for _ in range(2):
        ingest_batch(job, model_metrics=[delayed_eval])
    counts_df = job.result().groupBy("eval_count", "mean_accuracy").count()
    assert_same_rows(counts_df, [(2, 0.6, 4), (1, 0.5, 4)])


def test_serving_gaps_are_detected_regardless_of_arrival_order(spark, tmp_path):
    month_end_hour = 22 * 24
    runs = [
        run(number, run_timestamp=str(hours_after_start(month_end_hour)))
        for number in (1, 2)
    ]

    def make_serving_eval(eval_id, delay_hours, accuracy, run_number):
        return make_evaluation(
            eval_id, month_end_hour + delay_hours, 0, accuracy, run_number
        )

    early_arrival = make_serving_eval(1, 168, 0.5, 2)
    late_arrival = make_serving_eval(2, 0, 0.6, 1)
    non_alerting = [
        make_serving_eval(3, 169, 0.5, 1),
        make_serving_eval(4, -1, 0.5, 1),
        make_serving_eval(5, 1, 0.95, 1),
    ]
    job = ServingGapAlerts(spark, str(tmp_path))
    ingest_batch(
        job, training_runs=runs[:1], model_metrics=[early_arrival, early_arrival]
    )
    ingest_batch(job, crash=True, training_runs=runs[1:], model_metrics=[])
    ingest_batch(
        job,
        training_runs=runs,
        model_metrics=[early_arrival, late_arrival, *non_alerting],
    )
    assert_same_rows(
        job.result(),
        [(1, "run-00002", "ranker", 0.8, 0.5), (2, "run-00001", "ranker", 0.8, 0.6)],
    )


def make_dated_run(number: int, day: str, cost: float, **fields) -> dict:
    return run(number, run_timestamp=f"{day} 12:00:00", cost_usd=cost, **fields)


ADAPTIVE_RUNS = [
    make_dated_run(0, "2024-06-01", 90.0),
    make_dated_run(1, "2025-01-31", 100.0),
    make_dated_run(2, "2025-02-01", 110.0),
    make_dated_run(3, "2025-02-01", 5000.0),
    make_dated_run(4, "2025-02-02", 140.0),
    make_dated_run(5, "2025-02-02", 110.0),
    make_dated_run(6, "2025-02-02", 140.0, model_name=None),
    make_dated_run(7, "2025-02-30", 140.0),
    make_dated_run(8, "2026-01-01", 140.0),
]
UNSCORED = (0, None, 0)
EXPECTED_ADAPTIVE_SCORES = [
    *[UNSCORED] * 3,
    (0, None, 1),
    (3, 4.0, 1),
    (3, 1.0, 0),
    *[UNSCORED] * 2,
]
EXPECTED_ADAPTIVE_SCORES += [(5, 30 / math.sqrt(350), 0)]


def collect_adaptive_scores(job: AdaptiveScoring) -> list[tuple]:
    scores_df = job.result().orderBy("run_id")
    return collect_rows(
        scores_df.select("history_count", "max_zscore", "outlier_score")
    )


def test_adaptive_scores_are_unaffected_by_batching_and_duplicates(spark, tmp_path):
    job = AdaptiveScoring(spark, str(tmp_path), min_history=3)
    for stop in (2, 3, 5, 8, 9):
        ingest_batch(job, crash=stop == 5, training_runs=ADAPTIVE_RUNS[:stop])
    assert_same_rows(
        collect_adaptive_scores(job), EXPECTED_ADAPTIVE_SCORES, ordered=True
    )


def test_adaptive_baseline_updates_within_batch_and_late_run_causes_no_rescoring(
    spark, tmp_path
):
    job = AdaptiveScoring(spark, str(tmp_path), min_history=3)
    ingest_batch(job, training_runs=ADAPTIVE_RUNS)
    ingest_batch(job, training_runs=[make_dated_run(9, "2025-02-02", 80.0)])
    assert_same_rows(
        collect_adaptive_scores(job),
        [*EXPECTED_ADAPTIVE_SCORES, (3, 2.0, 0)],
        ordered=True,
    )
    baseline_df = job.baselines().filter(
        "model_name = 'ranker' AND metric = 'cost_usd'"
    )
    assert_same_rows(
        baseline_df.filter("period = '2025'").select("cnt", "mean"), [(5, 108.0)]
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = Incidents(spark, f"{tmp_path}/job")
    query = job.start(
        stream_parquet(spark, str(landing_dir), RUN_SCHEMA), interval="100 milliseconds"
    )
    try:
        for count in (1, 2):
            runs = [run(number, dataset_size=5) for number in range(count)]
            awkward.write_table(landing_dir / ".incomplete", "training_runs", runs)
            (landing_dir / ".incomplete").rename(landing_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert job.result().first().run_count == count
    finally:
        query.stop()
