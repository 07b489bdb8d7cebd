import pytest
from runsieve.jobs.backfill import MonthlyReports
from runsieve.jobs.baselines import MonthlyMoments, MonthlySketches
from runsieve.plans import sql
from runsieve.sources.catalog import scratch_database
from runsieve.sources.stored import live_versions
from runsieve.sources.tables import create_local_df
from tests.support import assert_same_rows, run, create_runs_df


def make_upload(spark, *run_numbers):
    lines = [
        "header",
        *(",".join(map(str, run(number).values())) for number in run_numbers),
    ]
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, 1)]
    return create_local_df(spark, rows, "file_id bigint, line_no int, line_text string")


def make_changes(spark, change_kind, *run_numbers):
    changes_df = create_runs_df(
        spark, [run(number, loss=0.9) for number in run_numbers]
    )
    metadata_exprs = "7L AS change_id", "TIMESTAMP_NTZ '2025-01-01' AS changed_at"
    return changes_df.selectExpr(
        *metadata_exprs, f"'{change_kind}' AS change_kind", "*"
    )


def monthly_runs(month: int, costs) -> list[dict]:
    timestamp = f"2025-{month:02d}-15 12:00:00"
    return [
        run(100 * month + i, run_timestamp=timestamp, cost_usd=c)
        for i, c in enumerate(costs)
    ]


def test_reloading_month_overwrites_its_summaries(spark, tmp_path):
    moments = MonthlyMoments(spark, f"{tmp_path}/moments")
    sketches = MonthlySketches(spark, f"{tmp_path}/sketches")
    for month, costs in ((2, [5.0]), (1, [100.0, 200.0, 300.0]), (1, [1.0, 3.0])):
        for summaries in (moments, sketches):
            summaries.load(create_runs_df(spark, monthly_runs(month, costs)))
    assert_same_rows(
        moments.baselines().filter("metric = 'cost_usd'").drop("metric"),
        [("2025-01", 2, 2.0, 2**0.5, 1.0, 3.0), ("2025-02", 3, 3.0, 2.0, 1.0, 5.0)],
    )
    assert_same_rows(
        sketches.cut_offs()
        .filter("metric = 'cost_usd'")
        .select("period_name", "cnt", "p50"),
        [
            ("2025-01", 2, 1.0),
            ("2025-02", 1, 5.0),
            ("2025-Q1", 3, 3.0),
            ("all", 3, 3.0),
        ],
    )


def test_backfill_resumes_and_rebuilds_month_without_affecting_others(spark, tmp_path):
    flat_costs = [100.0] * 20
    spike_costs = [100.0] * 20 + [4000.0]
    rows = (
        monthly_runs(1, spike_costs)
        + monthly_runs(2, flat_costs)
        + monthly_runs(3, spike_costs)
    )
    runs = create_runs_df(spark, rows)
    assert MonthlyReports(runs, str(tmp_path)).backfill(max_months=2) == [
        "2025-01",
        "2025-02",
    ]
    resumed = MonthlyReports(runs, str(tmp_path))
    assert (resumed.backfill(), resumed.backfill()) == (["2025-03"], [])
    march_row = ("2025-03", "run-00320", "ranker", 3)
    assert_same_rows(resumed.read(), [("2025-01", "run-00120", "ranker", 3), march_row])

    corrected = MonthlyReports(runs.filter("cost_usd < 4000"), str(tmp_path))
    corrected.build(["2025-01"])
    assert_same_rows(corrected.read(), [march_row])
