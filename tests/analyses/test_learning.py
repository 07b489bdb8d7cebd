"""Tests for the ML models, evaluated on held-out labels or by intrinsic quality metrics."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from runsieve.analyses.models import compute_anomaly_scores
from runsieve.jobs.classifier import classify_causes, predict_causes, train_classifier
from runsieve.operators.unsupervised import cluster_rows, learn_anomaly_score
from runsieve.plans.registry import QUERIES
from runsieve.schema import KEY_METRICS
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import read_runs, read_table, create_local_df
from tests.support import (
    assert_same_rows,
    create_values_df,
    load_distinct_runs,
    collect_rows,
    run,
    create_runs_df,
)


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir, tmp_path):
    result = QUERIES["cause_classifier"](spark, medium_dir, str(tmp_path)).toPandas()
    assert sorted(result.run_id) == sorted(load_distinct_runs(medium_dir).run_id)
    assert set(result.predicted_cause) <= set(
        result.verdict[result.data_role == "train"]
    )
    test_pdf = result[result.data_role == "test"]
    is_correct = test_pdf.predicted_cause == test_pdf.verdict
    metrics = (
        len(test_pdf),
        is_correct.mean(),
        is_correct[test_pdf.verdict != "normal"].mean(),
    )
    assert metrics[0] >= 200 and metrics[1] >= 0.93 and metrics[2] >= 0.85
    assert_same_rows(StoredTable(spark, f"{tmp_path}/accuracy").read(), [metrics])


def test_held_out_labels_do_not_change_predictions(spark, awkward_dir, tmp_path):
    runs = read_runs(spark, awkward_dir)
    reviews = read_table(spark, awkward_dir, "run_reviews")
    altered_reviews = reviews.withColumn(
        "verdict", expr("IF(reviewed_at >= '2025-11-01', reverse(verdict), verdict)")
    )
    original_predictions, altered_predictions = (
        collect_rows(classify_causes(runs, reviews_df, str(tmp_path)).drop("verdict"))
        for reviews_df in (reviews, altered_reviews)
    )
    assert all(cause is not None for *_, cause in original_predictions)
    assert_same_rows(original_predictions, altered_predictions)


def test_classifier_trained_on_single_label_predicts_all_runs(spark, tmp_path):
    runs = create_runs_df(
        spark, [run(1), run(2, cost_usd=1e308, training_hours=1e-9, loss=None)]
    )
    reviews = create_local_df(
        spark,
        [(1, "run-00001", datetime(2025, 1, 1), "normal")],
        "review_id bigint, run_id string, reviewed_at timestamp_ntz, verdict string",
    )
    assert_same_rows(
        classify_causes(runs, reviews, str(tmp_path)),
        [
            ("run-00001", "train", "normal", "normal"),
            ("run-00002", "unlabelled", None, "normal"),
        ],
    )


def test_faulty_runs_score_higher_than_normal_runs(spark, medium_dir):
    result = QUERIES["learned_anomaly_scores"](spark, medium_dir).toPandas()
    faulty, normal = (
        result.anomaly_score[result.is_fault == x].to_numpy() for x in (True, False)
    )
    assert result.run_id.is_unique and result.anomaly_score.between(0, 1).all()
    assert np.searchsorted(np.sort(normal), faulty).mean() / len(normal) > 0.94


def test_anomaly_scores_ignore_labels_and_are_never_null(spark, awkward_dir):
    runs = read_runs(spark, awkward_dir)
    reviews = read_table(spark, awkward_dir, "run_reviews")
    scores = collect_rows(compute_anomaly_scores(runs, reviews).drop("is_fault"))
    assert all(0 <= score <= 1 for _, score in scores)
    assert_same_rows(
        compute_anomaly_scores(runs, reviews.limit(0)).drop("is_fault"), scores
    )


def test_anomaly_score_ranks_outliers_in_mostly_zero_metric(spark):
    df = create_values_df(spark, [0] * 50 + [None, 1, -1e6])
    *normal, rare, extreme = (
        row[0] for row in df.select(learn_anomaly_score(df, ["x"])).collect()
    )
    assert 0 == max(normal) < rare < extreme < 1


def test_outliers_form_five_compact_clusters(spark, medium_dir):
    result = QUERIES["outlier_clusters"](spark, medium_dir).toPandas()
    runs = load_distinct_runs(medium_dir).set_index("run_id")
    runs = runs[list(KEY_METRICS)].dropna().astype(float)
    zscores = (runs - runs.mean()) / runs.std()
    expected = zscores[(zscores.abs() > 3).any(axis=1)].reset_index()
    assert_same_rows(
        result.drop(columns="cluster_no").values.tolist(), expected.values.tolist()
    )

    points = result.filter(like="_z")
    centroids = points.groupby(result.cluster_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.cluster_no).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((points - points.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0] * 500 + [1e-6, 1e-3, 1, 1e6], 5), ([1, 1, 2, 3], 3), ([4, 4], 1)],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    clustered_df = cluster_rows(create_values_df(spark, values), ["x"], 5)
    assert {row.cluster_no for row in clustered_df.collect()} == set(range(clusters))


def test_classifier_learns_more_than_100_classes(spark, tmp_path):
    features = [
        "dataset_size",
        "gpu_memory_gb",
        "num_epochs",
        "batch_size",
        "loss",
        "accuracy",
    ]
    features += ["learning_rate"]
    # Binary-encode each class index across the seven features.
    encodings = [
        {name: label >> i & 1 for i, name in enumerate(features)}
        for label in range(120)
    ]
    runs = [
        run(n, framework=f"fault {n % 120}", **encodings[n % 120]) for n in range(1200)
    ]
    train_df = create_runs_df(spark, runs).withColumnRenamed("framework", "verdict")
    train_classifier(train_df, str(tmp_path))
    correct_df = predict_causes(train_df, str(tmp_path)).where(
        "predicted_cause = verdict"
    )
    assert correct_df.select("verdict").distinct().count() == 120
