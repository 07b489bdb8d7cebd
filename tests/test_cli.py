import uuid

from runsieve.cli import main
from runsieve.plans.registry import QUERIES
from runsieve.sources.stored import StoredTable
from runsieve.streaming.ingest import RunIngest


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["run", "rule_screening", "--data", str(tmp_path)], spark) == 1
    assert "training_runs not found" in caplog.text


def test_run_table_lifecycle(spark, landing, tmp_path, capsys):
    db_args = ["--database", f"team_{uuid.uuid4().hex}"]
    query_path = tmp_path / "frameworks.sql"
    query_path.write_text("SELECT DISTINCT framework FROM ml_training_runs")
    for command in (
        ["setup", "--folder", landing],
        ["register", "csv", "--folder", landing, "--table", "raw_csv"],
        ["report", str(query_path), "--output", f"{tmp_path}/reports", "--time-limit"],
        ["teardown"],
    ):
        assert main([*command, *db_args], spark) == 0
    assert (
        StoredTable(spark, f"{tmp_path}/reports/frameworks").read().first().framework
        == "loom"
    )
    assert (
        StoredTable(spark, f"{tmp_path}/reports/combined_outliers").read().count() == 1
    )
    capsys.readouterr()
    assert main(["show", "--output", f"{tmp_path}/reports"], spark) == 0
    assert "runaway_cost" in capsys.readouterr().out
    assert main(["explore", *db_args], spark) == 0
    stdout = capsys.readouterr().out
    assert "raw_csv" in stdout and "ml_training_runs" not in stdout


def test_ingested_runs_are_scored_against_a_stored_baseline(
    spark, small_dir, landing, tmp_path
):
    for command in (
        [
            "run",
            "baseline_stats",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/baseline",
        ],
        ["follow", "ingest", landing, "--output", f"{tmp_path}/ingest"],
        [
            "follow",
            "outlier-alerts",
            f"{tmp_path}/ingest/runs",
            "--output",
            f"{tmp_path}/scoring",
        ]
        + ["--baseline", f"{tmp_path}/baseline/tables"],
    ):
        assert main(command, spark) == 0
    assert RunIngest(spark, f"{tmp_path}/ingest").result().count() == 31
    (alert,) = StoredTable(spark, f"{tmp_path}/scoring/alerts").read().collect()
    assert (alert.run_id, alert.likely_cause) == ("run-00030", "runaway_cost")


def test_published_runs_are_registered_and_screened(spark, small_dir, tmp_path, capsys):
    folder_args = ["--folder", str(tmp_path)]
    db_args = ["--database", f"team_{uuid.uuid4().hex}"]
    assert main(["publish", "--data", small_dir, *folder_args], spark) == 0
    assert main(["setup", *folder_args, *db_args], spark) == 0
    assert main(["screen", *db_args], spark) == 0
    assert "learning_rate" in capsys.readouterr().out
