from collections import Counter

import pytest

from runsieve.llm.frames import with_exclusive_prefix_sum
from runsieve.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_clean_rows, words_in
from tests.support import assert_same_rows, collect_rows, settings

ROWS = [*make_clean_rows(240), *EDGE_CASE_ROWS, (2000, "", "en", "Empty")]
WEIGHTS = {
    "Empty": 5.0,
    "books": 2.0,
    "news": 1.0,
    "web": 5.0,
    "wiki": 2.0,
    "Ω": 1.0,
    None: 5.0,
}


@pytest.fixture(scope="module")
def weights(spark):
    return create_local_df(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(documents(spark, ROWS), weights).collect()


@pytest.mark.parametrize(
    "volume, targets",
    [
        # The first source exceeds its cap; redistributing the excess pushes the second over its cap.
        (1, [30, 360, 610, 0]),
        (0.008, [5, 2, 1, 0]),
        (10, [30, 360, 2400, 0]),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, volume, targets
):
    rows = [(10, 5.0), (120, 2.0), (800, 1.0), (70, 0.0)]
    targets_df = water_fill(
        create_local_df(spark, rows, "source_size long, weight double"), volume, 3
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(targets)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    assert (
        dict(collect_rows(assign_cyclic_weights(documents(spark, ROWS), (5, 2, 1))))
        == WEIGHTS
    )


def test_each_source_is_within_half_a_document_of_target(plan):
    sizes = [(row[0], len(words_in(row[1]))) for row in ROWS]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        copies = {row.copies for row in source_rows}
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert max(copies) <= min(3, min(copies) + 1)
        error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert error <= max(row.size for row in source_rows) / 2 + 1
        assert error <= target / 100 or any(
            row.size > target / 2 for row in source_rows
        )


def test_mix_matches_plan_regardless_of_order_and_partitioning(
    spark, weights, plan, split_everything
):
    df = documents(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix_sources(df, weights)
    assert mixed_df.columns == df.columns
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == expected
    )


def test_different_seed_samples_different_documents(spark, weights, plan):
    other_plan = plan_mix(
        documents(spark, ROWS), weights, MixSettings(seed=1)
    ).collect()
    assert set(other_plan) != set(plan)


def test_prefix_sum_carries_across_partitions(spark):
    df = spark.range(500).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_exclusive_prefix_sum(df, ["id"], "id")
    assert_same_rows(totals, [(n, n * (n - 1) // 2) for n in range(500)])
