"""Check that series split into blocks match a standard window partitioned by group."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    lag,
    last,
    lit,
    row_number,
    when,
)

from runsieve.operators.asof import asof_join
from runsieve.operators.series import Series
from runsieve.operators.smoothing import exponential_smoothing
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("split_everything")


def reference_window():
    return Window.partitionBy("g").orderBy(asc_nulls_last("t"), "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Create rows with a skewed group, a null group, and tied, null or microsecond-apart times."""
    rng = random.Random(1)
    times = [datetime(2025, 3, 9, 2) + timedelta(microseconds=i) for i in range(40)]
    data = [
        (
            rng.choice(["big", "big", "big", None, f"small {i % 30}"]),
            rng.choice([None, times[0], *rng.choices(times, k=2)]),
            i,
            rng.choice([None, rng.random(), rng.random()]),
        )
        for i in range(1500)
    ]
    return materialize(
        create_local_df(spark, data, "g string, t timestamp_ntz, id int, x double")
    )


def test_lag_crosses_block_boundaries_without_skipping_nulls(rows):
    duplicated_df = rows.union(rows.filter("id % 3 = 0"))
    expected_df = rows.withColumn("prev_x", lag("x").over(reference_window()))
    assert_same_rows(
        Series(duplicated_df, ["g"], ["t", "id"]).with_previous(["x"]),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("copies", [2, 800])
def test_history_preserves_duplicates_and_is_sorted(rows, copies):
    extra_df = (
        rows.filter("id = 5")
        .withColumn("n", explode(array_repeat("id", copies)))
        .drop("n")
    )
    duplicated_df = rows.union(extra_df)
    lagged_df = duplicated_df.withColumns(
        {
            "prev_id": lag("id").over(reference_window()),
            "n": row_number().over(reference_window()),
        }
    )
    expected_df = lagged_df.orderBy(asc_nulls_last("g"), "n").drop("n")
    history_df = Series(duplicated_df, ["g"], ["t", "id"]).history(["id"])
    assert_same_rows(history_df, collect_rows(expected_df), ordered=True)
    assert get_max_partition_fraction(history_df) < 0.25


@pytest.mark.parametrize("is_cut", [True, False])
def test_sorted_history_uses_one_shuffle_and_no_higher_order_functions(
    spark, rows, is_cut
):
    with settings(spark, {} if is_cut else {"spark.runsieve.minSplitRows": "100000"}):
        plan = get_physical_plan(Series(rows, ["g"], ["t", "id"]).history(["x"]))
    assert plan.count("Exchange") == 1
    assert ("_block" in plan) == is_cut and "lambdafunction" not in plan


def test_skewed_group_is_distributed_across_partitions(rows):
    series = Series(rows, ["g"], ["t", "id"])
    assert (
        get_max_partition_fraction(
            rows.withColumn("n", row_number().over(reference_window()))
        )
        > 0.55
    )
    assert get_max_partition_fraction(series.with_previous(["x"])) < 0.3
    assert get_max_partition_fraction(series.running_sums(rows, {"n": lit(1)})) < 0.3


def test_sparse_value_is_forward_filled_across_blocks(rows):
    sparse_value = when(col("id") % 400 == 0, col("id"))
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumn(
        "seen", last(sparse_value, True).over(preceding_window)
    )
    filled_df = Series(rows, ["g"], ["t", "id"]).latest_before(
        rows, sparse_value, "seen"
    )
    assert_same_rows(filled_df, collect_rows(expected_df))


@pytest.mark.parametrize("kept", ["true", "id % 25 = 0"])
def test_running_sums_and_trailing_windows_handle_sparse_blocks(rows, kept):
    series = Series(rows, ["g"], ["t", "id"])
    subset_df = rows.filter(kept)
    sums_df = subset_df.select(
        "*",
        F.sum("id").over(reference_window()),
        F.sum("id").over(Window.partitionBy("g")),
    )
    assert_same_rows(
        series.running_sums(subset_df, {"s": col("id")}, totals=["s"]),
        collect_rows(sums_df),
    )
    trailing_df = subset_df.select(
        "*", F.sum("id").over(reference_window().rowsBetween(-30, -1))
    )
    assert_same_rows(
        series.trailing(subset_df, 30, {"s": F.sum("id")}), collect_rows(trailing_df)
    )


@pytest.mark.parametrize("alpha", [0.01, 0.2, 0.95])
def test_smoothing_matches_recurrence_after_extreme_value(spark, alpha):
    rng = random.Random(2)
    values = [1e120 if i == 7 else rng.random() for i in range(2000)]
    data = [(None if i % 10 else "short", i, x) for i, x in enumerate(values)]
    levels, expected = {}, []
    for group, i, x in data:
        prev_level = levels.get(group)
        levels[group] = (
            x if prev_level is None else alpha * x + (1 - alpha) * prev_level
        )
        expected.append((group, i, x, prev_level, levels[group]))
    df = materialize(create_local_df(spark, data, "g string, id int, x double"))
    assert_same_rows(
        exponential_smoothing(df, Series(df, ["g"], ["id"]), "x", alpha), expected
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(3)

    def generate_rows(count):
        times = [None, 5, 5, 5, *range(20)]
        return [
            (rng.choice(["a", "a", "b", None]), rng.choice(times), i)
            for i in range(count)
        ]

    left = generate_rows(400)
    right = generate_rows(60)
    expected = []
    for group, time, i in left:
        has_join_keys = group is not None and time is not None
        group_rows = [
            (t, j)
            for g, t, j in right
            if has_join_keys and g == group and t is not None
        ]
        candidates = [(t, j) for t, j in group_rows if t <= time]
        expected.append((i, max(candidates)[1] if candidates else None))
    dfs = [
        create_local_df(spark, rows, "g string, t int, id int")
        for rows in (left, right)
    ]
    assert_same_rows(
        asof_join(*dfs, ["g"], "t", "id", "hit").select("id", "hit.id"), expected
    )
