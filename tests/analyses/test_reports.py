"""Tests for combining outlier signals and causes, using hand-calculated expected values."""

import math

from runsieve.analyses import reports
from runsieve.analyses.runs import RUN_SCORECARD
from tests.support import run, create_runs_df

NORMAL_RUNS = [run(number) for number in range(100, 130)]


def test_scores_and_causes_are_independent(spark):
    baseline_runs = [
        run(i, cost_usd=100.0 + 20 * i, accuracy=0.5 + 0.1 * i) for i in range(5)
    ]
    cases = [
        (run(0, cost_usd=1400.0), 2, None),
        (run(1, dataset_size=10), 1, "tiny_dataset"),
        (run(2, accuracy=-0.2, cost_usd=3000.0), 5, "logging_bug"),
        (run(3, accuracy=0.999, loss=0.01), 1, None),
        (run(4, accuracy=0.999, loss=0.009), 1, "data_leakage"),
        (run(5, accuracy=math.nan, cost_usd=math.inf), 0, None),
        (run(6, training_hours=100.0), 1, None),
    ]
    baseline = RUN_SCORECARD.fit(create_runs_df(spark, baseline_runs))
    scored_df = RUN_SCORECARD.score(
        create_runs_df(spark, [case[0] for case in cases]), baseline
    )
    assert scored_df.select("outlier_score", "likely_cause").collect() == [
        c[1:] for c in cases
    ]


def test_missing_metric_does_not_mask_outlier_in_another_metric(spark):
    runs = create_runs_df(
        spark, [*NORMAL_RUNS, run(1, cost_usd=math.nan, training_hours=90.0)]
    )
    baseline = reports.standard_baseline(runs)
    (zscore_row,) = reports.build_zscore_report(runs, baseline).collect()
    (iqr_row,) = reports.build_iqr_report(runs, baseline).collect()
    assert (zscore_row.cost_usd, zscore_row.cost_zscore, zscore_row.hours_zscore) == (
        None,
        None,
        5.39,
    )
    assert (iqr_row.cost_outlier, iqr_row.hours_outlier) == ("no", "YES")


def test_drift_alerts_break_timestamp_ties_by_run_id(spark):
    runs = create_runs_df(
        spark, [run(2, accuracy=0.5), run(2, accuracy=0.5), run(1, accuracy=0.9)]
    )
    (alert,) = reports.build_drift_alert_report(runs).collect()
    assert (alert.run_id, alert.prev_accuracy, alert.accuracy_delta) == (
        "run-00002",
        0.9,
        -0.4,
    )
