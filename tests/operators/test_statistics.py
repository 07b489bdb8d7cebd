"""Check baselines, sigma clipping and sketches against pure Python reference results."""

import math
import random
import re
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from runsieve.operators import histogram
from runsieve.operators.baseline import MetricStats, fit_baseline, group_quantiles
from runsieve.operators.clipping import sigma_clip
from runsieve.operators.profile import equal_width_histograms, profile
from runsieve.operators.summaries import (
    accumulate_profiles,
    approximate_quantiles,
    merged_quantiles,
    quantile_sketches,
)
from tests.support import (
    assert_same_rows,
    create_values_df,
    nearest_rank_quantile,
    get_physical_plan,
)

PROBABILITIES = (0, 0.01, 0.07, 0.25, 0.5, 0.99, 1)

_rng = random.Random(4)
DISTRIBUTIONS = {
    "continuous": [_rng.lognormvariate(0, 2) - 1 for _ in range(3000)],
    "mostly one value": [0.5 if i % 3 else _rng.gauss(0.5, 0.01) for i in range(3000)],
    "far from zero": [1e9 + _rng.gauss(0, 300) ** 3 / 1e4 for _ in range(3000)],
    "every magnitude": [
        _rng.choice([-1, 1]) * 10.0 ** _rng.uniform(-150, 150) for _ in range(700)
    ],
}


@pytest.fixture
def coarse_splits(monkeypatch):
    """Limit cells per scan so small inputs need several refinement passes, as large inputs do."""
    monkeypatch.setattr(histogram, "_CELLS_PER_SCAN", 64)


@pytest.mark.usefixtures("coarse_splits")
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_baseline_statistics_are_exact(spark, shape):
    values = DISTRIBUTIONS[shape]
    df = create_values_df(spark, [*values, None, math.nan, math.inf])
    stats = fit_baseline(df, ["x"], PROBABILITIES)["x"]
    assert stats.quantiles == {
        p: nearest_rank_quantile(values, p) for p in PROBABILITIES
    }
    assert (stats.cnt, stats.min_val, stats.max_val) == (
        len(values),
        min(values),
        max(values),
    )
    assert stats.mean == pytest.approx(statistics.fmean(values), rel=1e-9)
    assert stats.stddev == pytest.approx(statistics.stdev(values), rel=1e-9)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=60
    )
)
def test_quantiles_are_exact_for_any_finite_doubles(spark, values):
    stats = fit_baseline(create_values_df(spark, values), ["x"], PROBABILITIES)["x"]
    assert stats.quantiles == {
        p: nearest_rank_quantile(values, p) for p in PROBABILITIES
    }


def test_statistics_are_undefined_with_too_few_values(spark):
    df = create_values_df(spark, [3.0, None]).withColumn("none", lit(math.nan))
    assert fit_baseline(df, ["x", "none"], [0.5]) == {
        "x": MetricStats(1, 3.0, None, 3.0, 3.0, {0.5: 3.0}),
        "none": MetricStats(quantiles={0.5: None}),
    }


@pytest.mark.usefixtures("split_everything")
def test_group_quantiles_are_exact_for_groups_of_any_size(spark):
    values = DISTRIBUTIONS["mostly one value"]
    groups = {"one": values[:1], None: values[1:101], "many": values[101:]}
    group_key = expr("CASE WHEN id = 0 THEN 'one' WHEN id > 100 THEN 'many' END")
    df = create_values_df(spark, [*values, math.nan]).withColumn("g", group_key)
    assert_same_rows(
        group_quantiles(df, ["g"], "x", PROBABILITIES),
        [
            (g, len(xs), *[nearest_rank_quantile(xs, p) for p in PROBABILITIES])
            for g, xs in groups.items()
        ],
    )


def brute_force_sigma_clip(values, max_passes):
    retained, passes = values, 0
    while passes < max_passes:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [x for x in retained if abs(x - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    stats = (
        statistics.fmean(retained),
        statistics.stdev(retained),
        min(retained),
        max(retained),
    )
    return "x", passes, len(retained), len(values) - len(retained), *stats


@pytest.mark.usefixtures("coarse_splits")
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_sigma_clipping_matches_brute_force(spark, shape):
    result_df = sigma_clip(
        create_values_df(spark, [*DISTRIBUTIONS[shape], math.inf]), ["x"]
    )
    assert_same_rows(result_df, [brute_force_sigma_clip(DISTRIBUTIONS[shape], 50)])


def test_profile_scans_table_once_and_prunes_columns(spark, small_dir):
    runs_df = spark.read.parquet(f"{small_dir}/training_runs.parquet")
    plan = get_physical_plan(profile(runs_df, ["accuracy", "cost_usd"]))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<accuracy:double,cost_usd:double>" in plan


def test_constant_metric_falls_in_first_bin(spark):
    bins_df = equal_width_histograms(create_values_df(spark, [2.0, 2.0]), ["x"], bins=2)
    assert_same_rows(bins_df, [("x", 0, 2.0, 2, 2), ("x", 1, 2.0, 0, 2)])


def test_accumulated_profiles_handle_nulls_and_large_offset(spark):
    values = [None] * 3 + [1e7, None, None] + [None] * 3 + [1e7 + i for i in range(9)]
    df = create_values_df(spark, values).withColumn("step", expr("id DIV 3"))
    expected = []
    for step in range(6):
        xs = [x for x in values[: 3 * step + 3] if x is not None]
        mean = statistics.fmean(xs) if xs else None
        stddev = statistics.stdev(xs) if len(xs) > 1 else None
        min_max = min(xs, default=None), max(xs, default=None)
        expected.append((step, "x", len(xs), mean, stddev, *min_max))
    step_profiles_df = profile(df, ["x"], ["step"])
    assert_same_rows(
        accumulate_profiles(step_profiles_df, ["metric"], "step"), expected
    )


def test_approximate_quantiles_have_low_rank_error_on_large_input(spark):
    count = 300_000
    probabilities = (0.01, 0.25, 0.5, 0.99)
    df = spark.range(count).select(
        expr(f"id * 7919 % {count} AS x"), expr("id % 5 AS part")
    )
    merged_df = merged_quantiles(
        quantile_sketches(df, ["x"], ["part"]), [], probabilities
    )
    for estimates_df in (
        approximate_quantiles(df, ["x"], [], probabilities),
        merged_df,
    ):
        row = estimates_df.first()
        assert row.cnt == count
        assert [x / count for x in row[-4:]] == pytest.approx(probabilities, abs=0.001)


def test_skewed_group_is_sketched_in_two_stages_and_empty_group_is_preserved(spark):
    count = 600_000
    df = spark.range(-10, count, numPartitions=24).selectExpr(
        "id >= 0 AS is_busy", f"IF(id >= 0, id * 7919 % {count}, double('nan')) AS x"
    )
    estimates_df = approximate_quantiles(df, ["x"], ["is_busy"], (0.01, 0.5, 0.99))
    assert re.search(
        r"hashpartitioning\(is_busy[^)]*_lane", get_physical_plan(estimates_df)
    )
    empty_group, skewed_group = sorted(estimates_df.collect())
    assert empty_group == (False, "x", 0, None, None, None)
    assert [x / count for x in skewed_group[2:]] == pytest.approx(
        [1, 0.01, 0.5, 0.99], abs=0.001
    )
