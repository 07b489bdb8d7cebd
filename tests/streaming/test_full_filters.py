"""Check results when key filters are saturated and match every key, as in a very large batch."""

import random
from datetime import date, timedelta
from statistics import mean, stdev

import pytest

from runsieve.analyses.reports import build_drift_alert_report
from runsieve.operators import joins
from runsieve.streaming import profiles
from runsieve.streaming.drift import DriftAlerts
from tests.streaming.test_jobs import (
    collect_adaptive_scores,
    make_dated_run,
    ingest_batch,
)
from tests.support import assert_same_rows, collect_rows, create_runs_df

pytestmark = pytest.mark.usefixtures("split_everything")


@pytest.fixture
def deliveries(monkeypatch) -> list[list[dict]]:
    """Return overlapping batches of out-of-order runs, skewed to one model, across a year boundary."""
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    rng = random.Random(0)
    models = [None, *["large"] * 20, *"abcdefghijklmnopqrstuvwxyz"]
    runs = [
        make_dated_run(
            run_number,
            str(date(2024, 11, 20) + timedelta(days=11 * rng.randrange(8))),
            rng.uniform(50, 150),
            model_name=rng.choice(models),
        )
        for run_number in range(240)
    ]
    return [runs[:80], runs[70:160], runs[150:]]


def test_adaptive_scores_count_each_earlier_run_once(
    spark, tmp_path, monkeypatch, deliveries
):
    monkeypatch.setattr(profiles, "_RUNS_PER_TASK", 30)
    job, ingested_runs, expected_scores = (
        profiles.AdaptiveScoring(spark, str(tmp_path), min_history=2),
        {},
        {},
    )
    for runs in deliveries:
        ingest_batch(job, training_runs=runs)
        ingested_runs |= {run["run_id"]: run for run in runs}
        for run in runs:
            model_runs = [
                r
                for r in ingested_runs.values()
                if r["model_name"] == run["model_name"]
            ]
            costs = [
                r["cost_usd"]
                for r in model_runs
                if r["run_timestamp"] < run["run_timestamp"]
            ]
            score = (0, None, 0)
            if len(costs) >= 2:
                zscore = abs(run["cost_usd"] - mean(costs)) / stdev(costs)
                score = (len(costs), zscore, int(zscore > 3))
            expected_scores.setdefault(run["run_id"], score)
    assert_same_rows(
        collect_adaptive_scores(job), expected_scores.values(), ordered=True
    )


def test_drift_alerts_match_batch_report(spark, tmp_path, deliveries):
    job = DriftAlerts(spark, str(tmp_path))
    ingested_runs = []
    for runs in deliveries:
        runs_with_accuracy = [
            run | {"accuracy": round(run["cost_usd"] / 200, 4)} for run in runs
        ]
        ingest_batch(job, training_runs=runs_with_accuracy)
        ingested_runs += runs_with_accuracy
    actual_df = job.result().drop("prev_run_id")
    expected_df = build_drift_alert_report(create_runs_df(spark, ingested_runs)).select(
        actual_df.columns
    )
    assert_same_rows(actual_df, collect_rows(expected_df))
