import csv
import math
from pathlib import Path

from runsieve.jobs.database import read_runs_table, set_up_runs_table
from runsieve.jobs.publish import publish_runs
from runsieve.jobs.reporting import run_report_pipeline
from runsieve.schema import CSV_HEADER, CSV_SCHEMA
from runsieve.sources.catalog import scratch_database
from runsieve.sources.landing import read_run_files
from tests.support import rows_moved, run, create_runs_df, settings

EDGE_CASE_NAMES = [
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "#hash",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\ttab",
    "模型 🙂",
    "null",
    "x" * 9000,
]
EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    None,
    -0.0,
    0.1 + 0.2,
    5e-324,
    1e-05,
]


def test_publish_round_trips_edge_case_values(spark, tmp_path):
    runs = [run(i, model_name=name) for i, name in enumerate(EDGE_CASE_NAMES)]
    runs += [
        run(100 + i, cost_usd=x, framework=None)
        for i, x in enumerate(EDGE_CASE_NUMBERS)
    ]
    runs += [runs[0], run(0, run_id="#first")]
    publish_runs(create_runs_df(spark, [*runs, run(999, model_name="")]), str(tmp_path))
    expected = [*runs, run(999, model_name=None)]
    actual = [row.asDict() for row in read_run_files(spark, str(tmp_path)).collect()]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_files_have_headers_and_are_globally_sorted_by_run_id(spark, tmp_path):
    runs = [
        run(i * 37 % 200, model_name=EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)])
        for i in range(200)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = publish_runs(create_runs_df(spark, runs), str(tmp_path))
    paths = sorted(Path(result.folder).glob("*.csv"))
    actual = []
    for path in paths:
        with path.open(newline="") as file:
            header, *rows = csv.reader(file)
        assert tuple(header) == CSV_HEADER
        actual += [(row[0], row[2]) for row in rows]
    assert actual == sorted((r["run_id"], r["model_name"]) for r in runs)
    assert (result.row_count, result.file_count) == (200, len(paths))
    assert len(paths) > 1 and result.size_bytes >= sum(
        path.stat().st_size for path in paths
    )


def test_republish_replaces_previous_version_for_all_readers(spark, tmp_path):
    database = scratch_database(spark)
    target = f"{tmp_path}/published"
    for run_numbers in ([1, 2], [3]):
        runs = [
            run(n, model_name="a, b", cost_usd=2000.0, dataset_size=5)
            for n in run_numbers
        ]
        publish_runs(create_runs_df(spark, runs), target)
        assert set_up_runs_table(spark, database, target) == (len(runs), 13, True)
        for df in (read_runs_table(spark, database), read_run_files(spark, target)):
            assert [row.asDict() for row in sorted(df.collect())] == runs
    report = run_report_pipeline(spark, target, database, f"{tmp_path}/reports")
    assert [row[:2] for row in report.collect()] == [("run-00003", "a, b")]
    for recursive in (False, True):
        raw_df = spark.read.csv(
            target, CSV_SCHEMA, header=True, recursiveFileLookup=recursive
        )
        assert raw_df.filter("run_id != 'run-00003'").isEmpty()


def test_publish_deduplicates_and_sorts_in_one_shuffle(spark, tmp_path):
    runs = [run(number) for number in range(2000)]
    duplicated_df = create_runs_df(
        spark, [*reversed(runs), *runs[:100], *[runs[7]] * 60_000]
    )
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        rows_moved(spark, tmp_path) as row_counts,
    ):
        result = publish_runs(duplicated_df, str(tmp_path), distinct=True)
    paths = sorted(Path(result.folder).glob("*.csv"))
    lines = [line for path in paths for line in path.read_text().splitlines()[1:]]
    assert [line.split(",")[0] for line in lines] == [r["run_id"] for r in runs]
    assert len(paths) > 1 and result.row_count == 2000
    assert 2000 <= row_counts["shuffled"] < 2200
