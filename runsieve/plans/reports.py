"""Queries for the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import reports
from runsieve.jobs.previews import summarise_previews
from runsieve.jobs.reporting import run_analyses, build_standard_analyses
from runsieve.plans import sql
from runsieve.sources.scratch import scratch_path
from runsieve.sources.tables import read_runs


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and quartiles of the four key metrics."""
    return reports.build_quartile_profile(read_runs(spark, data_dir))


PROFILE_QUARTILES_SQL = f"""
SELECT metric, cnt, round(mean, digits) AS mean, round(stddev, digits) AS stddev, min_val, max_val,
       round(q[1], digits) AS p25, round(q[2], digits) AS p50, round(q[3], digits) AS p75
FROM (
    SELECT metric, if(metric = 'accuracy', 4, 2) AS digits, {sql.moments()},
           quantile_disc(metric_value, [0.25, 0.5, 0.75]) AS q
    FROM unnest({sql.KEY_METRICS.split(", ")}) metrics(metric)
    LEFT JOIN {sql.unpivot_metrics(sql.ALL_ROWS)} USING (metric)
    GROUP BY metric
)
"""


def profile_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``profile_quartiles`` statistics with the median as the only quantile."""
    return reports.build_median_profile(read_runs(spark, data_dir))


PROFILE_MEDIAN_SQL = f"""
SELECT * EXCLUDE (p25, p50, p75), p50 AS median FROM ({PROFILE_QUARTILES_SQL})
"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows more than three standard deviations from the mean on any key metric."""
    return reports.build_zscore_report(read_runs(spark, data_dir))


ZSCORE_OUTLIERS_SQL = f"""
SELECT run_id, model_name, {sql.KEY_METRICS},
       round(z[1], 2) AS cost_zscore, round(z[2], 2) AS acc_zscore,
       round(z[3], 2) AS hours_zscore, round(z[4], 2) AS ds_zscore
FROM (
    SELECT *, [{", ".join(map(sql.zscore, sql.KEY_METRICS.split(", ")))}] AS z
    FROM {sql.with_statistics(sql.ALL_ROWS)}
)
WHERE list_max(z) > 3
ORDER BY cost_zscore DESC NULLS LAST, run_id
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows outside the IQR (Tukey) fences on cost, training hours or dataset size."""
    return reports.build_iqr_report(read_runs(spark, data_dir))


IQR_OUTLIERS_SQL = f"""
SELECT run_id, model_name, cost_usd, training_hours, dataset_size,
       if({sql.outside_limits("cost_usd", "fences")}, 'YES', 'no') AS cost_outlier,
       if({sql.outside_limits("training_hours", "fences")}, 'YES', 'no') AS hours_outlier,
       if({sql.outside_limits("dataset_size", "fences")}, 'YES', 'no') AS dataset_outlier
FROM {sql.with_statistics(sql.ALL_ROWS)}
WHERE 'YES' IN (cost_outlier, hours_outlier, dataset_outlier)
ORDER BY cost_usd DESC NULLS LAST, run_id
"""


def percentile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows below the 1st or above the 99th percentile of any key metric."""
    return reports.build_percentile_report(read_runs(spark, data_dir))


PERCENTILE_OUTLIERS_SQL = f"""
SELECT run_id, model_name, {sql.KEY_METRICS},
       if({sql.outside_limits("cost_usd", "tails")}, 'YES', 'no') AS cost_extreme,
       if({sql.outside_limits("accuracy", "tails")}, 'YES', 'no') AS acc_extreme,
       if({sql.outside_limits("training_hours", "tails")}, 'YES', 'no') AS hours_extreme,
       if({sql.outside_limits("dataset_size", "tails")}, 'YES', 'no') AS dataset_extreme
FROM {sql.with_statistics(sql.ALL_ROWS)}
WHERE 'YES' IN (cost_extreme, acc_extreme, hours_extreme, dataset_extreme)
ORDER BY run_id
"""


def combined_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows flagged by at least two of the ten outlier signals, with their likely cause."""
    return reports.build_combined_report(read_runs(spark, data_dir))


COMBINED_OUTLIERS_SQL = f"""
SELECT run_id, model_name, cost_usd, accuracy, loss, training_hours, dataset_size,
       outlier_score, likely_cause
FROM {sql.scored_runs(sql.ALL_ROWS)}
WHERE outlier_score >= 2
ORDER BY outlier_score DESC, run_id
"""


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with its accuracy and loss deltas from the model's previous run."""
    return reports.build_drift_history_report(read_runs(spark, data_dir))


DRIFT_HISTORY_SQL = f"""
SELECT run_id, model_name, run_timestamp, accuracy, loss,
       before.accuracy AS prev_accuracy, before.loss AS prev_loss,
       round(accuracy - before.accuracy, 4) AS accuracy_delta,
       round(loss - before.loss, 4) AS loss_delta,
       if(abs(accuracy - before.accuracy) > 0.1, 'DRIFT', 'stable') AS drift_flag
FROM (
    SELECT *, lag(struct_pack(accuracy, loss)) OVER series AS before,
           row_number() OVER series AS position
    FROM {sql.ALL_ROWS} WINDOW series AS ({sql.SERIES})
)
ORDER BY model_name NULLS LAST, position
"""


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose accuracy changed by more than 0.1, largest absolute change first."""
    return reports.build_drift_alert_report(read_runs(spark, data_dir))


DRIFT_ALERTS_SQL = f"""
SELECT run_id, model_name, run_timestamp,
       round(COLUMNS('accuracy'), 4), round(COLUMNS('loss'), 4), drift_flag
FROM ({DRIFT_HISTORY_SQL}) history
WHERE drift_flag = 'DRIFT'
ORDER BY abs(history.accuracy - history.prev_accuracy) DESC, run_id
"""


def report_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 rows and total row count of the z-score and drift reports."""
    return reports.build_report_previews(read_runs(spark, data_dir))


REPORT_TOP_ROWS_SQL = f"""
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY sort_value DESC NULLS LAST, run_id)::INT
           AS row_no,
       run_id, model_name, sort_value, count(*) OVER (PARTITION BY report) AS total_rows
FROM (
    SELECT 'zscore_outliers' AS report, run_id, model_name, cost_zscore AS sort_value
    FROM ({ZSCORE_OUTLIERS_SQL})
    UNION ALL
    SELECT 'drift_alerts', run_id, model_name, abs(accuracy - prev_accuracy)
    FROM ({DRIFT_HISTORY_SQL}) WHERE drift_flag = 'DRIFT'
)
QUALIFY row_no <= 30
"""


def stored_report_previews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six standard reports and return each stored report's top 30 rows and row count."""
    output = output or scratch_path(spark, "reports")
    run_analyses(spark, build_standard_analyses(read_runs(spark, data_dir)), output)
    return summarise_previews(spark, output)


STORED_REPORT_PREVIEWS_SQL = f"""
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY sort_value DESC NULLS LAST, item)::INT
           AS row_no,
       item, sort_value, count(*) OVER (PARTITION BY report) AS total_rows
FROM (
    SELECT 'profile_median' AS report, metric AS item, NULL::DOUBLE AS sort_value
    FROM ({PROFILE_MEDIAN_SQL})
    UNION ALL SELECT 'zscore_outliers', run_id, cost_zscore FROM ({ZSCORE_OUTLIERS_SQL})
    UNION ALL SELECT 'iqr_outliers', run_id, cost_usd FROM ({IQR_OUTLIERS_SQL})
    UNION ALL SELECT 'percentile_outliers', run_id, NULL FROM ({PERCENTILE_OUTLIERS_SQL})
    UNION ALL SELECT 'combined_outliers', run_id, outlier_score FROM ({COMBINED_OUTLIERS_SQL})
    UNION ALL
    SELECT 'drift_alerts', run_id, abs(accuracy - prev_accuracy)
    FROM ({DRIFT_HISTORY_SQL}) WHERE drift_flag = 'DRIFT'
)
QUALIFY row_no <= 30
"""
