"""Queries that evaluate detectors against injected anomalies, each other and reviewer verdicts."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import calibration
from runsieve.jobs.publish import write_runs_with_anomalies
from runsieve.plans import sql
from runsieve.sources.scratch import scratch_path
from runsieve.sources.tables import read_runs, read_table


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs with five labelled anomalies injected for each of the five classes."""
    return calibration.inject_anomalies(read_runs(spark, data_dir))


def outlier_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the runs with injected anomalies and an anomaly manifest, and return the manifest."""
    return write_runs_with_anomalies(
        read_runs(spark, data_dir), output or scratch_path(spark, "planted")
    )


def planted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined score's recall for each class of injected anomaly."""
    return calibration.compute_recall_by_class(read_runs(spark, data_dir))


_PLANTED = """(
    SELECT * REPLACE (
               if(slot = 0, 3500, cost_usd) AS cost_usd,
               if(slot = 1, 0.9995, if(slot = 4, -0.25, accuracy)) AS accuracy,
               if(slot = 2, 350, training_hours) AS training_hours,
               if(slot = 3, 27, dataset_size) AS dataset_size
           )
    FROM (
        SELECT DISTINCT *, ('0x' || md5('42:' || run_id)[:8])::BIGINT % 100 AS slot
        FROM training_runs
    )
)"""
PLANTED_RECALL_SQL = f"""
SELECT coalesce(['runaway_cost', 'perfect_accuracy', 'long_training', 'tiny_dataset',
                 'impossible_metrics'][slot + 1], 'none') AS planted_class,
       count(*) AS run_count,
       count(*) FILTER (outlier_score >= 1) AS signalled_count,
       count(*) FILTER (outlier_score >= 2) AS alert_count,
       alert_count / run_count AS recall
FROM {sql.scored_runs(sql.cleaned_runs(_PLANTED))} GROUP BY planted_class
"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each combination of the four detectors."""
    return calibration.compute_detector_overlap(read_runs(spark, data_dir))


_METRICS = sql.KEY_METRICS.split(", ")
DETECTOR_AGREEMENT_SQL = f"""
SELECT coalesce(greatest({", ".join(map(sql.zscore, _METRICS))}) > 3, false) AS by_zscore,
       {" OR ".join(sql.outside_limits(m, "fences") for m in _METRICS if m != "accuracy")} AS by_iqr,
       {" OR ".join(sql.outside_limits(m, "tails") for m in _METRICS)} AS by_percentile,
       len(broken_rules) > 0 AS by_rule,
       count(*) AS row_count
FROM {sql.with_statistics(sql.ALL_ROWS)} GROUP BY ALL
"""


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against reviewer verdicts at every score threshold."""
    reviews = read_table(spark, data_dir, "run_reviews")
    return calibration.sweep_thresholds(read_runs(spark, data_dir), reviews)


SCORE_THRESHOLD_SWEEP_SQL = f"""
WITH judged AS (SELECT * FROM {sql.scored_runs(sql.DISTINCT_RUNS)} JOIN {sql.VERDICTS} USING (run_id))
SELECT min_score::INT AS min_score,
       count(*) FILTER (is_fault AND outlier_score >= min_score) AS true_alerts,
       count(*) FILTER (NOT is_fault AND outlier_score >= min_score) AS false_alerts,
       count(*) FILTER (is_fault AND outlier_score < min_score) AS missed_faults,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed_faults, 0) AS alert_recall
FROM range(1, 10) thresholds(min_score) LEFT JOIN judged ON true
GROUP BY thresholds.min_score
"""


def cause_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rule-based causes against verdicts, including missed faults."""
    reviews = read_table(spark, data_dir, "run_reviews")
    return calibration.compare_causes_to_verdicts(read_runs(spark, data_dir), reviews)


CAUSE_CONFUSION_SQL = f"""
SELECT verdict, likely_cause, count(*) AS run_count,
       run_count / sum(run_count) OVER (PARTITION BY verdict) AS share_of_verdict
FROM {sql.DISTINCT_RUNS} JOIN {sql.VERDICTS} USING (run_id)
GROUP BY verdict, likely_cause
"""
