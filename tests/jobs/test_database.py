import uuid
from pathlib import Path

import pytest

from runsieve.jobs.database import (
    explore_database,
    set_up_runs_table,
    tear_down_runs_table,
)
from runsieve.jobs.screening import screen_database
from runsieve.schema import RUN_SCHEMA
from runsieve.sources import catalog
from tests.support import assert_same_rows, run, write_run_file


def list_table_names(spark, database):
    return sorted(
        row.table_name for row in catalog.list_tables(spark, database).collect()
    )


def test_setup_fails_on_missing_path_and_retries_idempotently(spark, landing):
    database = f"team_{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError, match="ml_training_runs"):
        set_up_runs_table(spark, database, f"{landing}/absent")
    assert list_table_names(spark, database) == []
    files_before = sorted(Path(landing).iterdir())
    assert [set_up_runs_table(spark, database, landing) for _ in range(2)] == [
        (31, 13, True)
    ] * 2
    assert sorted(Path(landing).iterdir()) == files_before
    assert (
        spark.table(f"{database}.ml_training_runs").filter("cost_usd = 4000").count()
        == 1
    )


def test_setup_rerun_picks_up_new_files_and_rejects_new_location(
    spark, landing, tmp_path
):
    database = catalog.scratch_database(spark)
    assert set_up_runs_table(spark, database, landing).row_count == 31
    write_run_file(Path(landing, "later.csv"), map(run, range(7)))
    assert set_up_runs_table(spark, database, landing).row_count == 38
    write_run_file(tmp_path / "elsewhere/runs.csv", [])
    with pytest.raises(ValueError, match="tear it down first"):
        set_up_runs_table(spark, database, f"{tmp_path}/elsewhere")


def test_setup_fails_on_row_count_mismatch(spark, landing):
    database = catalog.scratch_database(spark)
    # Without the header option, the table reads both header lines as data rows.
    catalog.create_external_table(
        spark, f"{database}.ml_training_runs", landing, "csv", RUN_SCHEMA
    )
    with pytest.raises(RuntimeError, match="has 33 rows, but .* holds 31"):
        set_up_runs_table(spark, database, landing)


def test_screening_finds_nested_measures_and_skips_other_columns(spark):
    database = catalog.scratch_database(spark)
    struct_expr = "named_struct('a.b', IF(id = 0, 100.0, 0.0), 'sortkey', id) AS stats"
    spark.range(16).selectExpr("id AS row_id", struct_expr).write.saveAsTable(
        f"{database}.measures"
    )
    spark.range(3).selectExpr("string(id) AS name").write.saveAsTable(
        f"{database}.names"
    )
    expected = ("measures", "stats.a.b", 16, 6.25, 25.0, 0.0, 0.0, 0.0, 100.0, 1, 1, 0)
    assert_same_rows(screen_database(spark, database), [expected])


def test_teardown_preserves_files_database_and_other_tables(spark, landing):
    database = catalog.scratch_database(spark)
    set_up_runs_table(spark, database, landing)
    spark.range(2).write.saveAsTable(f"{database}.neighbour")
    for _ in range(2):
        tear_down_runs_table(spark, database)
    tear_down_runs_table(spark, "no_such_database")
    assert list_table_names(spark, database) == ["neighbour"]
    assert len(list(Path(landing).iterdir())) == 2


def test_teardown_rejects_managed_table(spark):
    database = catalog.scratch_database(spark)
    spark.range(2).write.saveAsTable(f"{database}.ml_training_runs")
    with pytest.raises(ValueError, match="not an external table"):
        tear_down_runs_table(spark, database)
    assert spark.table(f"{database}.ml_training_runs").count() == 2


def test_explore_previews_first_match_and_skips_unmatched_search_terms(spark):
    database = catalog.scratch_database(spark)
    for name, row_count in {"weekly_Sales": 3, "a_csv_export": 9, "other": 1}.items():
        spark.range(row_count).write.saveAsTable(f"{database}.{name}")
    spark.range(1).createOrReplaceTempView("json_scratchpad")
    assert_same_rows(
        explore_database(spark, database),
        [
            ("a_csv_export", "csv", 9, 5),
            ("other", None, 1, None),
            ("weekly_sales", None, 3, None),
        ],
    )
