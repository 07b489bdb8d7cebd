"""Tests for reading raw CSV and JSON files. The malformed lines are synthetic."""

import pytest

from runsieve.schema import CSV_HEADER
from runsieve.sources.catalog import scratch_database
from runsieve.sources.json_lines import evaluation_fields, register_inferred_json
from runsieve.sources.landing import read_run_files
from runsieve.sources.quoted_csv import register_inferred_csv
from tests.support import assert_same_rows, settings

HEADER = ",".join(CSV_HEADER)


def test_malformed_fields_and_ragged_rows_do_not_affect_valid_data(spark, tmp_path):
    lines = [
        f"\N{BOM}{HEADER}",
        "a,soon, Ünï ,loom,x,1.5,24GB,nan,,12.5,1e-05,32,9.5,extra",
        "   ",
        'b,,"x,y"',
        "",
        "c,,,,7",
    ]
    (tmp_path / "first.csv").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    (tmp_path / "second.csv").write_text(f"skipped,though it is no header\n{HEADER}")
    assert_same_rows(
        read_run_files(spark, str(tmp_path)),
        [
            (
                "a",
                "soon",
                " Ünï ",
                "loom",
                None,
                1.5,
                None,
                None,
                None,
                None,
                1e-05,
                32,
                9.5,
            ),
            ("b", None, '"x', 'y"', *[None] * 9),
            ("c", None, None, None, 7, *[None] * 8),
            (*CSV_HEADER[:4], *[None] * 9),
        ],
    )


def test_large_file_is_split_into_partitions_and_only_header_is_skipped(
    spark, tmp_path
):
    (tmp_path / "runs.csv").write_text("\n".join([HEADER, *map(str, range(3000))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        runs_df = read_run_files(spark, str(tmp_path))
        assert runs_df.rdd.getNumPartitions() > 5
        assert sorted(int(row.run_id) for row in runs_df.collect()) == list(range(3000))


def test_missing_folder_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="folder of run files"):
        read_run_files(spark, f"{tmp_path}/absent")


def test_csv_types_are_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,price,note\n1,2," two\nlines"\n')
    (tmp_path / "b.csv").write_text("id,price,note\n5000000000,2.5,\n")
    database = scratch_database(spark)
    sales_df = register_inferred_csv(
        spark, database, "sales", str(tmp_path), multi_line=True
    )
    assert sales_df.dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("note", "string"),
    ]
    assert_same_rows(sales_df, [(1, 2.0, " two\nlines"), (5_000_000_000, 2.5, None)])


def parse_evaluation_lines(spark, log_dir, lines):
    (log_dir / "log.json").write_text("\n".join(lines))
    logs_df = register_inferred_json(
        spark, scratch_database(spark), "logs", str(log_dir)
    )
    rows = evaluation_fields(logs_df).collect()
    return [{k: v for k, v in row.asDict().items() if v is not None} for row in rows]


def test_only_lines_with_single_valid_json_object_become_rows(spark, tmp_path):
    malformed = [
        '{"eval_id": 2',
        "",
        "WARN stalled",
        "[{}]",
        "null",
        "7",
        "{}{}",
        "{} x",
        "{'a': 3}",
    ]
    malformed += [
        """{"eval_id":1,"run_id":'x'}""",
        '{"a": {"b": NaN}}',
        '{"a": "raw\ttab"}',
    ]
    lines = ['{"eval_id": 1}', "{}", ' {"eval_id": 1} ', *malformed]
    assert parse_evaluation_lines(spark, tmp_path, lines) == [
        {"eval_id": 1},
        {},
        {"eval_id": 1},
    ]


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    lines = [
        '{"eval_id": 9007199254740993, "metrics": {"accuracy": "0.81", "loss": ""}, "tag_list":[]}',
        '{"metrics": {"latency_ms": 7, "accuracy": "pending"}, "eval_id": "2", "it\'s `odd`": 1}',
        '{"model_name": " \\u00e9 ", "metrics": "lost", "tag_list": "none", "sample_count": 12.0}',
        '{"evaluated_at": "2025-01-01 10:00:00", "tag_list": ["b", "a"], "sample_count": 0.5}',
    ]
    assert parse_evaluation_lines(spark, tmp_path, lines) == [
        {"eval_id": 9007199254740993, "accuracy": 0.81, "tag_list": []},
        {"eval_id": 2, "latency_ms": 7.0},
        {"model_name": " é ", "sample_count": 12},
        {"evaluated_at": "2025-01-01 10:00:00", "tag_list": ["b", "a"]},
    ]


def test_log_without_fields_can_be_registered(spark, tmp_path):
    assert parse_evaluation_lines(spark, tmp_path, ["{}", "broken"]) == [{}]


def test_keys_differing_only_in_case_map_to_separate_columns(spark, tmp_path):
    lines = [
        '{"run_id": "a", "trace": 1, "metrics": {"Loss": 9, "loss": 0.5}, "trace_2": 0}',
        '{"Run_ID": "b", "Trace": [{"x": 1, "X": 2}], "Eval_Id": 3, "raw_line": "c"}',
    ]
    assert parse_evaluation_lines(spark, tmp_path, lines) == [
        {"run_id": "a", "loss": 0.5},
        {},
    ]
    logs_df = register_inferred_json(
        spark, scratch_database(spark), "logs", str(tmp_path)
    )
    renamed_df = logs_df.selectExpr("Run_ID_2", "Trace_3[0].X_2", "raw_line_2")
    assert_same_rows(renamed_df, [(None, None, None), ("b", 2, "c")])
