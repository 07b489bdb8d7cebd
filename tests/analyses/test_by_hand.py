"""Tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from runsieve.plans.registry import QUERIES
from tests import awkward
from tests.support import assert_same_rows, run

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that executes a registered query on the given runs and other tables."""

    def run_query(name: str, runs=(), **tables):
        rows_by_table = {"training_runs": list(runs), **tables}
        return QUERIES[name](spark, awkward.write_folder(tmp_path, rows_by_table))

    return run_query


def on(month_day: str, run_number: int, **fields) -> dict:
    return run(run_number, run_timestamp=f"2025-{month_day} 00:00:00", **fields)


def make_review(review_id: int, run_number: int, verdict: str | None) -> dict:
    return run(run_number, review_id=review_id, reviewed_at=NEW_YEAR, verdict=verdict)


def test_detects_spend_spikes_with_constant_and_varying_history(answer):
    constant = [on(f"01-{day:02}", day, cost_usd=100.0) for day in range(1, 20)]
    costs = [90.0, 90.0, 90.0, 100.0, 110.0, 110.0, 110.0, 140.0]
    varying = [
        on(f"01-0{i + 1}", 50 + i, framework=None, cost_usd=c)
        for i, c in enumerate(costs)
    ]
    stable = [
        on(f"01-0{i + 1}", 70 + i, framework="x", cost_usd=100.0 + i // 7)
        for i in range(8)
    ]
    spike = on("01-20", 20, cost_usd=100_000.0)
    assert_same_rows(
        answer("daily_spend_spikes", [*constant, spike, spike, *varying, *stable]),
        [
            ("loom", date(2025, 1, 20), 1, 100_000.0, 19, 100.0, None),
            (None, date(2025, 1, 8), 1, 140.0, 7, 100.0, 4.0),
        ],
    )


def test_limits_apply_per_model_and_valid_to_is_exclusive(answer):
    limits = [
        {
            "limit_id": 1,
            "metric": "cost_usd",
            "upper_limit": 100,
            "valid_to": datetime(2025, 2, 1),
        },
        {
            "limit_id": 2,
            "metric": "accuracy",
            "lower_limit": 0.9,
            "model_name": "strict",
        },
    ]
    runs = [
        on("01-31", 1, cost_usd=101.0),
        on("02-01", 2, cost_usd=101.0),
        on("01-31", 3),
    ]
    runs += [runs[0], run(4, model_name="strict", run_timestamp="soon", cost_usd=101.0)]
    assert_same_rows(
        answer("limit_violations", runs, metric_limits=limits),
        [
            ("run-00001", 1, "ranker", "cost_usd", 101.0, "above"),
            ("run-00004", 2, "strict", "accuracy", 0.8, "below"),
        ],
    )


def test_degradation_episodes_require_three_low_runs_and_skip_nulls(answer):
    values = [*[0.8] * 8, 0.6, None, 0.5, 0.6, 0.8, 0.6, 0.6, 0.8, 0.4, 0.6, 0.6]
    assert_same_rows(
        answer(
            "degradation_episodes", [run(i, accuracy=x) for i, x in enumerate(values)]
        ),
        [
            ("ranker", "run-00008", "run-00011", 3, 0.8, 0.5, True),
            ("ranker", "run-00016", "run-00018", 3, 0.8, 0.4, False),
        ],
    )


def test_psi_is_zero_for_identical_month_and_large_for_single_bin_month(answer):
    runs = [
        on(f"0{m}-01", 10 * m + i, cost_usd=float(i)) for m in (3, 4) for i in range(10)
    ]
    shifted_psi = 0.9 * math.log(10) + 9 * 0.0999 * math.log(1000)
    result = answer("monthly_distribution_drift", [*runs, on("05-01", 99)])
    expected = [
        ("cost_usd", "2025-04", 10, 0.0),
        ("cost_usd", "2025-05", 1, shifted_psi),
    ]
    assert_same_rows(result.filter("metric = 'cost_usd'"), expected)


def test_flags_shift_only_when_ks_distance_exceeds_critical_value(answer):
    before = [on("06-30", i, accuracy=i / 100, loss=i / 100) for i in range(10)]
    after = [
        on("07-01", 10 + i, accuracy=(i + 7) / 100, loss=(i + 6) / 100)
        for i in range(10)
    ]
    assert_same_rows(
        answer("model_distribution_shift", [*before, *after]),
        [
            ("ranker", "accuracy", 10, 10, 0.7, True),
            ("ranker", "loss", 10, 10, 0.6, False),
        ],
    )


def test_weekly_drift_starts_weeks_on_monday_and_skips_empty_weeks(answer):
    accuracy_by_day = {"01-06": 0.9, "01-12": 0.7, "01-13": 0.75, "03-05": 0.5}
    runs = [
        on(day, i, accuracy=x) for i, (day, x) in enumerate(accuracy_by_day.items())
    ]
    assert_same_rows(
        answer("weekly_model_drift", runs),
        [
            ("ranker", date(2025, 1, 6), 2, 0.7, None, None, "first_week"),
            ("ranker", date(2025, 1, 13), 1, 0.75, date(2025, 1, 6), 0.7, "stable"),
            ("ranker", date(2025, 3, 3), 1, 0.5, date(2025, 1, 13), 0.75, "DRIFT"),
        ],
    )


def test_lift_is_ratio_of_group_cause_rate_to_overall_rate(answer):
    # Three of 30 runs on one framework are faulty, and one of 50 on the other.
    runs = [
        run(i, framework="ab"[i >= 30], dataset_size=5 if 27 <= i <= 30 else 500)
        for i in range(80)
    ]
    result = (
        answer("cause_risk_factors", runs).filter("factor = 'framework'").drop("factor")
    )
    assert_same_rows(
        result, [("tiny_dataset", "a", 30, 3, 2.0), ("tiny_dataset", "b", 50, 1, 0.4)]
    )


def test_excess_cost_is_relative_to_model_median_of_valid_runs(answer):
    runs = [run(i, cost_usd=cost) for i, cost in enumerate([100.0, 300.0, 2000.0])]
    runs += [
        run(3, cost_usd=3000.0, model_name="new"),
        run(4, cost_usd=40.0, dataset_size=5),
    ]
    assert_same_rows(
        answer("excess_cost_by_cause", [*runs, runs[2]]),
        [
            ("loom", "runaway_cost", 2, 5000.0, 1900.0),
            ("loom", "tiny_dataset", 1, 40.0, 0.0),
        ],
    )


def test_model_name_variants_map_to_most_frequent_spelling(answer):
    names = ["ranker", "ranker", "Ranker", " ranker", "rank er", "alone", None]
    result = answer(
        "model_name_variants", [run(i, model_name=n) for i, n in enumerate(names)]
    )
    assert_same_rows(result, [("Ranker", 1, "ranker", 2), (" ranker", 1, "ranker", 2)])


def test_cause_confusion_uses_latest_non_null_verdict(answer):
    runs = [run(1, cost_usd=2000.0), run(2), run(3), run(4), run(5)]
    verdicts = [
        (1, "normal"),
        (1, "runaway_cost"),
        (1, None),
        (2, "runaway_cost"),
        (3, "normal"),
    ]
    reviews = [
        make_review(i, *verdict) for i, verdict in enumerate([*verdicts, (9, "normal")])
    ]
    assert_same_rows(
        answer("cause_confusion", runs, run_reviews=reviews),
        [
            ("runaway_cost", "runaway_cost", 1, 0.5),
            ("runaway_cost", None, 1, 0.5),
            ("normal", None, 1, 1.0),
        ],
    )


def test_latency_baseline_covers_exactly_the_previous_four_weeks(answer):
    latencies_by_day = {
        datetime(2025, 1, 12): [10, 10, 10, 10, 50, -1, math.nan],
        datetime(2025, 2, 3): [15] * 5,
        datetime(2025, 2, 10): [23] * 5,
    }
    samples = [
        (day, latency)
        for day, latencies in latencies_by_day.items()
        for latency in latencies
    ]
    evaluations = [
        {
            "eval_id": i,
            "evaluated_at": day,
            "received_at": day,
            "metrics": {"latency_ms": latency},
        }
        for i, (day, latency) in enumerate(samples)
    ]
    result = answer("latency_regressions", model_metrics=evaluations * 2)
    assert_same_rows(
        result.drop("model_name", "environment"),
        [
            (date(2025, 1, 6), 5, 10.0, 50.0, 0, None, None, "unknown"),
            (date(2025, 2, 3), 5, 15.0, 15.0, 5, 10.0, 50.0, "stable"),
            (date(2025, 2, 10), 5, 23.0, 23.0, 5, 15.0, 15.0, "REGRESSION"),
        ],
    )


def test_deployments_at_risk_reports_each_risk_type_and_excludes_resolved(answer):
    runs = [
        run(1, accuracy=-1.0),
        run(3),
        *(run(n, cost_usd=2000.0) for n in (4, 5, 6)),
    ]
    corrections = [
        run(run_number, change_id=run_number, changed_at=NEW_YEAR, change_kind=kind)
        for run_number, kind in ((1, "delete"), (6, "upsert"))
    ]
    deployments = [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        (None, 4),
        ("d", 5),
        ("e", 1),
        ("e", 6),
    ]
    evaluations = [
        run(
            run_number,
            eval_id=i,
            environment=env,
            evaluated_at=NEW_YEAR,
            received_at=NEW_YEAR,
        )
        for i, (env, run_number) in enumerate(deployments)
    ]
    reviews = [
        make_review(1, 2, "normal"),
        make_review(2, 3, "data_leakage"),
        make_review(3, 5, "normal"),
    ]
    tables = {
        "run_corrections": corrections,
        "model_metrics": evaluations,
        "run_reviews": reviews,
    }
    assert_same_rows(
        answer("deployments_at_risk", runs, **tables).drop("model_name"),
        [
            ("a", "run-00001", None, None, "withdrawn"),
            ("b", "run-00002", None, "normal", "unknown_run"),
            ("c", "run-00003", None, "data_leakage", "confirmed"),
            (None, "run-00004", "runaway_cost", None, "suspected"),
        ],
    )
