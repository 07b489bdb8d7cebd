"""Model-based queries: regression baselines, anomaly scoring and cause classification."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import models
from runsieve.jobs.classifier import classify_causes
from runsieve.sources.scratch import scratch_path
from runsieve.sources.tables import read_runs, read_table


def robust_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cost curve per framework that is robust to cost outliers."""
    return models.fit_cost_curves(read_runs(spark, data_dir))


def duration_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose duration is far from the value predicted by their configuration."""
    return models.find_duration_outliers(read_runs(spark, data_dir))


def signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fault odds ratio of each of the ten signals from review verdicts."""
    reviews = read_table(spark, data_dir, "run_reviews")
    return models.compute_signal_odds_ratios(read_runs(spark, data_dir), reviews)


def cause_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a cause for each run using a saved classifier trained on earlier verdicts."""
    reviews = read_table(spark, data_dir, "run_reviews")
    output = output or scratch_path(spark, "classifier")
    return classify_causes(read_runs(spark, data_dir), reviews, output)


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised, threshold-free anomaly score from 0 to 1 for each run."""
    reviews = read_table(spark, data_dir, "run_reviews")
    return models.compute_anomaly_scores(read_runs(spark, data_dir), reviews)


def outlier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the z-score outliers into five clusters."""
    return models.cluster_outliers(read_runs(spark, data_dir))
