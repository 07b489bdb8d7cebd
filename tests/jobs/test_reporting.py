import time
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from runsieve.jobs import reporting
from runsieve.jobs.database import set_up_runs_table
from runsieve.jobs.previews import preview_reports
from runsieve.jobs.time_limit import time_limit
from runsieve.plans.registry import equivalent_sql
from runsieve.sources.catalog import scratch_database
from runsieve.sources.tables import read_runs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    rows_moved,
    run,
    create_runs_df,
    settings,
)


def test_stored_standard_reports_match_duckdb(spark, awkward_dir, tmp_path):
    analyses = reporting.build_standard_analyses(read_runs(spark, awkward_dir))
    results = reporting.run_analyses(spark, analyses, str(tmp_path)).collect()
    assert len(results) == 6
    for result in results:
        expected = (
            connect_duckdb(awkward_dir).sql(equivalent_sql(result.report)).fetchall()
        )
        assert (result.status, result.row_count) == ("SUCCEEDED", len(expected))
        assert result.seconds > 0
        report_table = reporting.get_report_table(spark, str(tmp_path), result.report)
        assert_same_rows(report_table.read().drop("change_size"), expected)


def test_failed_analysis_is_recorded_leaves_no_files_and_does_not_block_others(
    spark, tmp_path
):
    df = spark.range(0, 100, 1, 1)
    analyses = {
        "misspelt": lambda: df.select("no_such_column"),
        "midway": lambda: df.select((1 / (col("id") - 99)).alias("x")),
        "../escape": lambda: df,
        "fine": lambda: df,
    }
    *failed, succeeded = reporting.run_analyses(
        spark, analyses, f"{tmp_path}/out"
    ).collect()
    assert [(row.status, row.row_count) for row in failed] == [("FAILED", None)] * 3
    assert "no_such_column" in failed[0].reason and "DIVIDE_BY_ZERO" in failed[1].reason
    assert (succeeded.status, succeeded.row_count, succeeded.reason) == (
        "SUCCEEDED",
        100,
        None,
    )
    output_files = [
        path.relative_to(tmp_path) for path in tmp_path.rglob("*") if path.is_file()
    ]
    output_dirs = {path.parts[1] for path in output_files}
    assert output_dirs == {"fine", "run_log"}


def test_custom_sql_has_read_only_database_access(spark, landing, tmp_path):
    database = scratch_database(spark)
    set_up_runs_table(spark, database, landing)
    statements = {
        "harmful": "DROP TABLE ml_training_runs",
        "dearest": """WITH bills AS (SELECT run_id, cost_usd FROM ml_training_runs)
                      SELECT run_id FROM bills ORDER BY cost_usd DESC LIMIT 1;""",
    }
    analyses = reporting.build_sql_analyses(spark, database, statements)
    results = reporting.run_analyses(spark, analyses, str(tmp_path))
    assert dict(results.select("report", "status").collect()) == {
        "harmful": "FAILED",
        "dearest": "SUCCEEDED",
    }
    report_table = reporting.get_report_table(spark, str(tmp_path), "dearest")
    assert_same_rows(report_table.read(), [("run-00030",)])
    assert spark.catalog.currentDatabase() == "default"


def test_report_pipeline_is_idempotent(spark, landing, tmp_path):
    database = scratch_database(spark)
    for _ in range(2):
        report = reporting.run_report_pipeline(
            spark, landing, database, f"{tmp_path}/reports"
        )
        assert_same_rows(
            report,
            [
                (
                    "run-00030",
                    "ranker",
                    4000.0,
                    0.6,
                    0.2,
                    10.0,
                    100_000,
                    4,
                    "runaway_cost",
                )
            ],
        )


def test_timed_out_analysis_is_cancelled_and_others_succeed(spark, tmp_path):
    slow_df = spark.range(10**15, numPartitions=2).filter("id = 0 OR xxhash64(id) = 0")
    analyses = {"endless": lambda: slow_df, "beside": lambda: spark.range(3)}
    analyses |= {"after": lambda: spark.range(4)}
    time_limits = {"endless": 1.5, "beside": None}
    results = reporting.run_analyses(
        spark, analyses, str(tmp_path), 2, time_limits
    ).collect()
    assert [row[:4] for row in results] == [
        ("endless", "FAILED", True, None),
        ("beside", "SUCCEEDED", False, 3),
        ("after", "SUCCEEDED", False, 4),
    ]
    assert results[0].seconds >= 1.5 and "time limit" in results[0].reason
    assert not reporting.get_report_table(spark, str(tmp_path), "endless").exists()

    get_executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos
    deadline = time.monotonic() + 30
    while any(executor.numRunningTasks() for executor in get_executors()):
        assert time.monotonic() < deadline, "the cancelled tasks are still running"
        time.sleep(0.1)


def test_cancelled_union_releases_executor_cores(spark, tmp_path):
    union_df = spark.range(10**15, numPartitions=1).union(spark.range(3))
    analyses = {"endless": lambda: union_df.agg(F.max(xxhash64("id")).alias("largest"))}
    results = reporting.run_analyses(
        spark, analyses, str(tmp_path), time_limits={"endless": 3}
    )
    assert results.first()[:4] == ("endless", "FAILED", True, None)

    get_executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos
    deadline = time.monotonic() + 30
    while any(executor.numRunningTasks() for executor in get_executors()):
        assert time.monotonic() < deadline, "the cancelled tasks are still running"
        time.sleep(0.1)


@pytest.mark.parametrize("own", [{}, {"spark.sql.codegen.wholeStage": "true"}])
def test_config_is_restored_when_last_overlapping_time_limit_exits(spark, own):
    with settings(spark, own):
        original_conf = spark.conf.getAll
        with ExitStack() as stack:
            with time_limit(spark):
                stack.enter_context(time_limit(spark))
            assert spark.conf.get("spark.sql.codegen.wholeStage") == "false"
        spark.sparkContext.setLocalProperty("spark.job.interruptOnCancel", None)
        assert spark.conf.getAll == original_conf


def test_previews_include_all_columns_and_skip_empty_and_failed_reports(
    spark, tmp_path, caplog
):
    runs = create_runs_df(
        spark, [run(n, cost_usd=100.0 if n > 2 else 2000.0 + n) for n in range(20)]
    )
    analyses = reporting.build_standard_analyses(runs) | {
        "profile_median": lambda: runs.select("oops")
    }
    reporting.run_analyses(spark, analyses, str(tmp_path))
    previews = preview_reports(spark, str(tmp_path), rows=2)
    assert previews.keys() == {"iqr_outliers", "combined_outliers"}
    iqr_df = previews["iqr_outliers"].select(
        "row_no", "run_id", "cost_outlier", "total_rows"
    )
    assert_same_rows(iqr_df, [(1, "run-00002", "YES", 3), (2, "run-00001", "YES", 3)])
    assert (
        "profile_median failed" in caplog.text
        and "drift_alerts is empty" in caplog.text
    )


def test_outlier_report_shuffles_rows_once(spark, tmp_path):
    runs = create_runs_df(
        spark, [run(n, cost_usd=2000.0, dataset_size=5) for n in range(100)]
    )
    report = reporting.build_standard_analyses(
        reporting.materialize_report_columns(runs)
    )["combined_outliers"]()
    with rows_moved(spark, tmp_path) as row_counts:
        reporting.get_report_table(spark, str(tmp_path), "combined_outliers").replace(
            report
        )
    assert row_counts == {"shuffled": 100, "written": 100}
