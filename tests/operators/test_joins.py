import pytest
from pyspark.sql.functions import expr

from runsieve.operators.frames import latest_per_key, sort_rows
from runsieve.operators.joins import Lookup, null_safe_join
from runsieve.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def facts(spark):
    skewed_key = expr("CASE WHEN id % 4 < 2 THEN 1 WHEN id % 4 = 2 THEN id % 97 END")
    return spark.range(0, 4000, numPartitions=32).select("id", skewed_key.alias("key"))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(None, "null"), (1, "again"), *[(key, str(key)) for key in range(50)]]
    return create_local_df(spark, rows, "key bigint, label string")


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(facts, labels, how):
    expected = collect_rows(null_safe_join(facts, labels, ["key"], how))
    assert_same_rows(Lookup(labels, ["key"]).join(facts, how), expected)


@pytest.mark.usefixtures("split_everything")
def test_large_lookup_is_not_broadcast_and_salts_hot_key(facts, labels):
    joined_df = Lookup(labels, ["key"]).join(facts, "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        get_max_partition_fraction(null_safe_join(facts, labels, ["key"], "left")) > 0.5
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_small_lookup_is_broadcast_and_matches_null_keys(facts, labels):
    joined_df = Lookup(labels, ["key"]).join(facts)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert joined_df.filter("label = 'null'").count() == 1000


def test_sort_distributes_skewed_keys_across_partitions(facts):
    sorted_df = sort_rows(facts.fillna(-1), "key")
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert get_max_partition_fraction(sorted_df) < 0.3


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    df = create_local_df(spark, rows, "key string, at int, id int, text string")
    assert_same_rows(latest_per_key(df, ["key"], ["at", "id"]), rows[2:])
