"""Tests of queries that SQL cannot express, against in-memory reference implementations."""

from fractions import Fraction
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from runsieve.analyses import drift, models, outliers
from runsieve.analyses.runs import MEASURES
from runsieve.plans import sql
from runsieve.plans.registry import QUERIES
from runsieve.schema import KEY_METRICS
from tests.support import (
    assert_same_rows,
    load_distinct_runs,
    connect_duckdb,
    nearest_rank_quantile,
    run,
    create_runs_df,
    settings,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("split_everything")
    return request.getfixturevalue(request.param)


def group_by_model(runs: pd.DataFrame):
    return (
        (g.model_name.iloc[0], g) for _, g in runs.groupby("model_name", dropna=False)
    )


def test_mahalanobis_outliers(spark, data_dir):
    runs = load_distinct_runs(data_dir).dropna(subset=MEASURES)
    centred = runs[list(MEASURES)].to_numpy(float)
    centred -= centred.mean(axis=0)
    runs["distance"] = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(
        axis=1
    )
    expected = runs.loc[runs.distance > 20.515, ["run_id", "model_name", "distance"]]
    assert len(expected)
    assert_same_rows(
        QUERIES["mahalanobis_outliers"](spark, data_dir), expected.values.tolist()
    )


def test_mahalanobis_outliers_is_empty_for_collinear_metrics(spark, small_dir):
    runs = spark.read.parquet(f"{small_dir}/training_runs.parquet")
    assert outliers.find_mahalanobis_outliers(
        runs.withColumn("loss", 1 - runs.accuracy)
    ).isEmpty()


def test_isolated_runs(spark, data_dir):
    runs = load_distinct_runs(data_dir).dropna(subset=KEY_METRICS)
    points = runs[list(KEY_METRICS)].to_numpy(float)
    points /= points.std(axis=0, ddof=1)
    runs["near"] = [
        int((np.linalg.norm(points - p, axis=1) <= 0.5).sum()) - 1 for p in points
    ]
    expected = runs.loc[runs.near < 5, ["run_id", "model_name", "near"]]
    assert_same_rows(
        QUERIES["isolated_runs"](spark, data_dir), expected.values.tolist()
    )


def test_isolated_runs_counts_identical_neighbours_and_ignores_constant_metrics(spark):
    costs = [100.0] * 300 + [900.0] * 5 + [2000.0] * 6
    runs = create_runs_df(
        spark, [run(i, cost_usd=cost) for i, cost in enumerate(costs)]
    )
    expected = [(f"run-{i:05d}", "ranker", 4) for i in range(300, 305)]
    assert_same_rows(outliers.find_isolated_runs(runs), expected)


def test_smoothed_accuracy(spark, data_dir):
    expected = []
    for model, series in group_by_model(
        load_distinct_runs(data_dir).dropna(subset="accuracy")
    ):
        ewma = series.accuracy.iloc[0]
        for run_id, accuracy in zip(series.run_id, series.accuracy):
            flag = "DRIFT" if round(abs(accuracy - ewma), 8) > 0.1 else "stable"
            ewma = 0.2 * accuracy + 0.8 * ewma
            expected.append((run_id, model, accuracy, ewma, flag))
    assert_same_rows(QUERIES["smoothed_accuracy_drift"](spark, data_dir), expected)


def test_slow_accuracy_declines(spark, data_dir):
    expected = []
    for model, series in group_by_model(
        load_distinct_runs(data_dir).query("0 <= accuracy < 0.999")
    ):
        median = nearest_rank_quantile(series.accuracy, 0.5)
        cusum = 0
        chart = []
        for run_id, accuracy in zip(series.run_id, series.accuracy):
            cusum = max(0, cusum + round((median - accuracy - 0.02) * 1e6))
            chart.append((run_id, cusum / 1e6))
        for _, segment in groupby(chart, lambda point: point[1] > 0):
            ids, cusums = zip(*segment)
            if alarms := [run_id for run_id, value in zip(ids, cusums) if value > 0.5]:
                expected.append(
                    (model, median, ids[0], alarms[0], ids[-1], len(ids), max(cusums))
                )
    assert expected
    assert_same_rows(QUERIES["slow_accuracy_declines"](spark, data_dir), expected)


def segments_by_brute_force(series: pd.DataFrame) -> list[pd.DataFrame]:
    x, n = series.accuracy.to_numpy(), len(series)
    shifts = {
        split: abs(x[:split].mean() - x[split:].mean()) for split in range(20, n - 19)
    }
    gains = {split: split * (n - split) * d * d for split, d in shifts.items()}
    best_split = next(
        (s for s, gain in gains.items() if gain >= max(gains.values()) * (1 - 1e-9)),
        None,
    )
    if best_split is None or round(shifts[best_split], 8) <= 0.05:
        return [series]
    return segments_by_brute_force(series[:best_split]) + segments_by_brute_force(
        series[best_split:]
    )


def expected_segments(runs: pd.DataFrame) -> list[tuple]:
    return [
        (
            model,
            number,
            segment.run_id.iloc[0],
            segment.run_id.iloc[-1],
            len(segment),
            segment.accuracy.mean(),
        )
        for model, series in group_by_model(
            runs[(runs.accuracy >= 0) & (runs.accuracy < 0.999)]
        )
        for number, segment in enumerate(segments_by_brute_force(series), 1)
    ]


def test_change_points(spark, data_dir):
    expected = expected_segments(load_distinct_runs(data_dir))
    assert_same_rows(QUERIES["accuracy_change_points"](spark, data_dir), expected)


@pytest.mark.parametrize("task_rows", ["45", "1000"])
def test_change_points_are_independent_of_task_count(spark, task_rows):
    accuracies_by_model = {
        "tied cuts": [0.5] * 30 + [0.9] * 10 + [0.5] * 30,
        "steps": [0.5] * 60 + [0.7] * 25 + [0.6] * 20 + [0.9] * 40,
        None: [0.7] * 50 + [0.75] * 50,
    }
    runs = [
        run(1000 * group + i, model_name=model, accuracy=accuracy)
        for group, (model, series) in enumerate(accuracies_by_model.items())
        for i, accuracy in enumerate(series)
    ]
    expected = expected_segments(pd.DataFrame(runs))
    assert len(expected) == 8
    with settings(spark, {"spark.runsieve.maxSegmentRows": task_rows}):
        assert_same_rows(drift.segment_accuracy(create_runs_df(spark, runs)), expected)


def huber_by_reweighting(group: pd.DataFrame) -> tuple:
    x = np.log(group[["training_hours", "gpu_memory_gb"]].to_numpy(float))
    x = np.column_stack([np.ones(len(x)), x])
    y = np.log(group.cost_usd.to_numpy())
    weights = np.ones(len(y))
    for _ in range(3000):
        beta = np.linalg.solve((x.T * weights) @ x, (x.T * weights) @ y)
        error = np.abs(y - x @ beta)
        weights = 0.2 / np.maximum(error, 0.2)
    loss = np.where(error <= 0.2, error**2 / 2, 0.2 * (error - 0.1)).mean()
    return group.framework.iloc[0], len(y), np.exp(beta[0]), beta[1], beta[2], loss


def assert_price_curves(actual, runs: pd.DataFrame) -> None:
    positive = runs[
        runs[["cost_usd", "training_hours", "gpu_memory_gb"]].fillna(0).min(axis=1) > 0
    ]
    groups = [
        group
        for _, group in positive.groupby("framework", dropna=False)
        if len(group) >= 50
    ]
    fits = map(huber_by_reweighting, groups)
    expected = {fit[0]: pytest.approx(fit[1:], rel=1e-7) for fit in fits}
    assert {row[0]: row[1:] for row in actual.collect()} == expected


def test_robust_cost_fit(spark, data_dir):
    assert_price_curves(
        QUERIES["robust_cost_fit"](spark, data_dir), load_distinct_runs(data_dir)
    )


def test_robust_cost_fit_converges_when_most_costs_are_outliers(spark):
    rng = np.random.default_rng(5)
    runs = [
        run(
            i,
            training_hours=1.0 + i % 17,
            gpu_memory_gb=8 << i % 3,
            cost_usd=rng.lognormal(5, 4),
        )
        for i in range(80)
    ]
    assert_price_curves(
        models.fit_cost_curves(create_runs_df(spark, runs)), pd.DataFrame(runs)
    )


def test_robust_cost_fit_returns_nulls_for_collinear_features(spark):
    constant = [run(i, framework="one size", training_hours=1.0 + i) for i in range(50)]
    collinear = [
        run(
            100 + i,
            framework="tied",
            training_hours=0.3 * (i + 1) ** 2,
            gpu_memory_gb=i + 1,
        )
        for i in range(50)
    ]
    curves = models.fit_cost_curves(create_runs_df(spark, constant + collinear))
    assert_same_rows(
        curves, [(name, 50, None, None, None, None) for name in ("one size", "tied")]
    )


def test_duration_residual_outliers(spark, data_dir):
    feature_cols = ["dataset_size", "num_epochs", "gpu_memory_gb"]
    runs = load_distinct_runs(data_dir).dropna(subset=feature_cols)
    runs = runs.query(
        "training_hours > 0 and dataset_size >= 100", engine="python"
    ).copy()
    x = np.column_stack(
        [np.ones(len(runs)), np.log(runs[feature_cols].to_numpy(float))]
    )
    y = np.log(runs.training_hours)
    fit_mask = runs.training_hours <= 100
    fitted = x @ np.linalg.lstsq(x[fit_mask], y[fit_mask])[0]
    runs["expected"], runs["z"] = (
        np.exp(fitted),
        (y - fitted) / (y - fitted)[fit_mask].std(),
    )
    columns = ["run_id", "model_name", "training_hours", "expected", "z"]
    expected = runs.loc[runs.z.abs() > 3, columns].values.tolist()
    assert_same_rows(QUERIES["duration_residual_outliers"](spark, data_dir), expected)


def test_signal_weights_converge_to_zero_gradient(spark, data_dir):
    odds = dict(QUERIES["signal_weights"](spark, data_dir).collect())
    labelled_runs = connect_duckdb(data_dir).sql(
        f"SELECT signals || ['intercept'], is_fault FROM {sql.scored_runs(sql.DISTINCT_RUNS)} "
        f"JOIN {sql.VERDICTS} USING (run_id)"
    )
    signals, y = zip(*labelled_runs.fetchall())
    x = np.array(
        [[name in present for name in odds] for present in signals], dtype=float
    )
    weights = np.log(list(odds.values()))
    penalty = 0.01 * weights * [name != "intercept" for name in odds]
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + penalty
    assert len(odds) == 11
    assert np.abs(gradient).max() < 1e-10


def assert_near_quantiles(row, values: pd.Series, tolerance: Fraction) -> None:
    values = values.dropna()
    assert row.cnt == len(values)
    for percent, estimate in zip((1, 25, 50, 75, 99), row[-5:]):
        if values.empty:
            assert estimate is None
        else:
            p = Fraction(percent, 100)
            low = nearest_rank_quantile(values, p - tolerance)
            high = nearest_rank_quantile(values, p + tolerance)
            assert low <= estimate <= high


def test_approximate_quantiles_by_model(spark, data_dir):
    groups = dict(
        group_by_model(connect_duckdb(data_dir).sql(f"FROM {sql.ALL_ROWS}").df())
    )
    rows = QUERIES["approx_quantiles_by_model"](spark, data_dir).collect()
    assert len(rows) == 4 * len(groups)
    for row in rows:
        assert_near_quantiles(
            row, groups[row.model_name][row.metric], Fraction(1, 1000)
        )


def test_quantile_summary_rollup(spark, data_dir):
    periods = "unnest([run_month, year(run_time) || '-Q' || quarter(run_time), 'all']) AS period"
    runs = connect_duckdb(data_dir).sql(f"SELECT *, {periods} FROM {sql.ALL_ROWS}").df()
    groups = dict(list(runs.groupby("period")))
    rows = QUERIES["quantile_summary_rollup"](spark, data_dir).collect()
    assert {row.period_name for row in rows} == set(groups)
    for row in rows:
        assert_near_quantiles(
            row, groups[row.period_name][row.metric], Fraction(5, 1000)
        )
