"""Check that every upload reader skips exactly the first line, using synthetic edge-case files."""

import os
import time

import pytest

from runsieve.jobs.database import (
    read_runs_table,
    set_up_runs_table,
    tear_down_runs_table,
)
from runsieve.jobs.reporting import run_report_pipeline
from runsieve.schema import RUN_SCHEMA
from runsieve.sources import line_format
from runsieve.sources.catalog import list_tables, scratch_database
from runsieve.sources.landing import count_lines, read_run_files, stream_run_files
from runsieve.streaming.ingest import RunIngest
from tests.support import assert_same_rows, collect_rows, run

OUTLIER_RUN = run(99, cost_usd=4000.0)
TABS_ONLY_ROW = dict.fromkeys(OUTLIER_RUN) | {"run_id": "\t\t"}


def to_csv_line(fields: dict) -> str:
    return ",".join(map(str, fields.values()))


# Maps each case name to its file content and expected rows.
FILE_CASES = {
    "blank": (
        f"\n{to_csv_line(OUTLIER_RUN)}\n{to_csv_line(run(1))}\n",
        [OUTLIER_RUN, run(1)],
    ),
    "spaces": (f"  \r\n{to_csv_line(run(2))}\r\n \r\n", [run(2)]),
    "mark": (f"\N{BOM}\n{to_csv_line(run(3))}", [run(3)]),
    "tabs": (f"header\n\t\t\n{to_csv_line(run(4))}\n", [TABS_ONLY_ROW, run(4)]),
    "return": (
        "header\n" + to_csv_line(run(5, framework="a\rb")),
        [run(5, framework="a\rb")],
    ),
}
EXPECTED_ROWS = [
    tuple(fields.values()) for _, rows in FILE_CASES.values() for fields in rows
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("odd files")
    for name, (text, _) in {
        **FILE_CASES,
        "empty": ("", []),
        "_hidden": FILE_CASES["blank"],
    }.items():
        (landing_dir / f"{name}.csv").write_bytes(text.encode())
    return str(landing_dir)


def test_batch_reader_skips_only_first_line(spark, folder):
    assert_same_rows(read_run_files(spark, folder), EXPECTED_ROWS)


def test_registered_table_and_report_skip_only_first_line(spark, folder, tmp_path):
    database = scratch_database(spark)
    assert set_up_runs_table(spark.newSession(), database, folder) == (
        len(EXPECTED_ROWS),
        13,
        True,
    )
    assert_same_rows(read_runs_table(spark.newSession(), database), EXPECTED_ROWS)
    report_df = run_report_pipeline(spark.newSession(), folder, database, str(tmp_path))
    assert [row.run_id for row in report_df.collect()] == [OUTLIER_RUN["run_id"]]
    tear_down_runs_table(spark.newSession(), database)
    assert list_tables(spark, database).isEmpty() and os.listdir(folder)


def test_stream_skips_only_first_line_and_ingests_files_of_any_age(spark, tmp_path):
    job = RunIngest(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for names, age_days in ((["blank"], 0), (list(FILE_CASES)[1:], 30), ([], 0)):
        for name in names:
            (landing_dir / name).write_bytes(FILE_CASES[name][0].encode())
            os.utime(landing_dir / name, (time.time() - age_days * 86_400,) * 2)
        job.catch_up(stream_run_files(spark, str(landing_dir), 10**6))
    assert_same_rows(job.result().drop("file_id"), EXPECTED_ROWS)


@pytest.mark.parametrize("name", FILE_CASES)
def test_each_edge_case_is_flagged_as_incompatible_with_csv_source(
    spark, tmp_path, name
):
    text, rows = FILE_CASES[name]
    (tmp_path / name).write_bytes(text.encode())
    assert count_lines(spark, str(tmp_path)) == (len(rows), False)


def test_line_format_matches_batch_reader_regardless_of_split_boundaries(
    spark, tmp_path
):
    numbers = "+5 -0 5. .5 1e-05 1e999 nan 24GB 2147483647 2147483648 -2147483648 ٣ ++1".split()
    lines = ["", *(f"é{i},,,,{n},{n}" for i, n in enumerate(numbers)), "a" + "," * 20]
    (tmp_path / "runs.csv").write_bytes("\r\n".join(lines).encode())
    format_name = line_format.register(spark, f"file:{tmp_path}", task_bytes=16)
    expected = collect_rows(read_run_files(spark, str(tmp_path)))
    assert_same_rows(spark.read.format(format_name).schema(RUN_SCHEMA).load(), expected)
