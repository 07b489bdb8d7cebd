import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from runsieve.sources import files, stored
from runsieve.sources.scratch import materialize, scratch_scope, shared_folder
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import create_local_df
from tests.support import assert_same_rows, get_physical_plan


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/with space")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])


def test_failed_write_leaves_no_orphan_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    files_before = {path for path in tmp_path.rglob("*") if path.is_file()}
    with pytest.raises(Exception, match="stopped midway"):
        df = spark.range(9, numPartitions=1)
        table.replace(
            df.selectExpr("IF(id < 8, id, raise_error('stopped midway')) AS id")
        )
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == files_before
    assert table.read().count() == 3


def test_uncommitted_files_from_crashed_write_are_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, ("a", 1)))
    create_key_value_df(spark, ("lost", 0)).write.parquet(
        f"{tmp_path}/version=1/attempt=crashed"
    )
    table.append(create_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_append_ignores_duplicate_and_stale_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version in (0, 0, 10, 10, 9):
        table.append(create_key_value_df(spark, ("a", version)), version)
    assert_same_rows(table.read(), [("a", 0), ("a", 10)])


def test_compaction_merges_similar_sized_versions_and_skips_large_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD", 3)
    monkeypatch.setattr(stored, "LARGEST_FOLDED_SHARE", 0.5)
    base_rows = [(f"row {i}", i) for i in range(5000)]
    rows = [("odd" if version % 2 else None, version) for version in (1, 2, 5, 6)]
    for key_cols, expected in (([], rows), (["key"], rows[-2:])):
        table = StoredTable(spark, f"{tmp_path}/{len(key_cols)}", key_cols)
        table.replace(create_key_value_df(spark, *base_rows))
        (base_version,) = stored.live_versions(spark, table.root)
        for row in rows:
            table.append(create_key_value_df(spark, row), version=row[1])
        assert_same_rows(table.read(), [*base_rows, *expected])
        oldest, *newer = stored.live_versions(spark, table.root)
        assert (oldest, [version.number for version in newer]) == (base_version, [5, 6])


def test_live_versions_needs_few_existence_checks_after_many_commits(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_commits").mkdir()
    for commit in range(3000):
        manifest = [{"number": commit, "name": "made up", "size_bytes": 0}]
        (tmp_path / f"_commits/{commit}.json").write_text(json.dumps(manifest))
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "find")
    assert [
        version.number for version in stored.live_versions(spark, str(tmp_path))
    ] == [2999]
    assert exists_spy.call_count <= 21


def test_read_partitions_filters_partitions_and_supports_time_travel(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    for version in (0, 1):
        table.append(
            create_key_value_df(spark, ("a", version), ("b", version)), version
        )
    assert_same_rows(table.read_partitions(["a", "c"]), [("a", 0), ("a", 1)])
    assert_same_rows(table.read_partitions(["a"], before=1), [("a", 0)])
    assert_same_rows(table.read_partitions([]), [])


def test_arbitrary_column_names_can_be_stored(spark, tmp_path):
    df = spark.range(1).selectExpr("id AS version", "id AS `avg(metrics.loss)`")
    assert StoredTable(spark, str(tmp_path)).replace(df).collect() == df.collect()


def test_partitions_keep_their_type_and_are_pruned(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.append(create_key_value_df(spark))
    assert table.read().isEmpty()
    table.append(create_key_value_df(spark, ("007", 1), ("b", 2)))
    filtered_df = table.read().filter("key = '007'")
    assert_same_rows(filtered_df, [("007", 1)])
    assert "PartitionFilters: [isnotnull(key" in get_physical_plan(filtered_df)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = [
            Path(urlparse(uri).path) for uri in materialize(outer_df).inputFiles()
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"
