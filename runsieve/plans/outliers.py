"""Outlier detection queries: per-group, robust, multivariate and threshold-based."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import outliers
from runsieve.operators.detectors import group_outliers
from runsieve.plans import sql
from runsieve.sources.tables import read_runs, read_table


def zscore_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric values more than three standard deviations from their model's mean."""
    return outliers.find_model_zscore_outliers(read_runs(spark, data_dir))


ZSCORE_OUTLIERS_BY_MODEL_SQL = f"""
SELECT run_id, metric, model_name, metric_value,
       avg(metric_value) OVER model AS group_mean,
       stddev_samp(metric_value) OVER model AS group_stddev,
       abs(metric_value - group_mean) / nullif(group_stddev, 0) AS zscore
FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS)}
WINDOW model AS (PARTITION BY model_name, metric)
QUALIFY round(zscore, 6) > 3
"""


def iqr_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric values outside their model's IQR fences."""
    return outliers.find_model_iqr_outliers(read_runs(spark, data_dir))


IQR_OUTLIERS_BY_MODEL_SQL = f"""
SELECT run_id, metric, model_name, metric_value,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
       if(metric_value < lower_fence, 'below', 'above') AS side
FROM (
    SELECT *, quantile_disc(metric_value, [0.25, 0.75]) OVER (PARTITION BY model_name, metric) AS q
    FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS, "cost_usd, training_hours, dataset_size")}
)
WHERE metric_value NOT BETWEEN lower_fence AND upper_fence
"""


def cost_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely billing errors: hourly cost outliers per framework and GPU memory size."""
    return outliers.find_hourly_cost_outliers(read_runs(spark, data_dir))


COST_RATE_OUTLIERS_SQL = f"""
SELECT run_id, framework, gpu_memory_gb, hourly_cost, q[2] AS peer_median, peer_count,
       if(hourly_cost < q[2], 'below', 'above') AS side
FROM (
    SELECT *, cost_usd / training_hours AS hourly_cost, count(*) OVER peers AS peer_count,
           quantile_disc(hourly_cost, [0.25, 0.5, 0.75]) OVER peers AS q
    FROM {sql.DISTINCT_RUNS} WHERE cost_usd IS NOT NULL AND training_hours > 0
    WINDOW peers AS (PARTITION BY framework, gpu_memory_gb)
)
WHERE hourly_cost NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
"""


def daily_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in each framework's total daily cost relative to the previous four weeks."""
    return outliers.find_spend_spikes(read_runs(spark, data_dir))


DAILY_SPEND_SPIKES_SQL = f"""
SELECT *, count(*) OVER before AS history_days, avg(total_cost) OVER before AS usual_cost,
       if(stddev_samp(total_cost) OVER before > 1e-9 * abs(usual_cost),
          (total_cost - usual_cost) / stddev_samp(total_cost) OVER before, NULL) AS zscore
FROM (
    SELECT framework, run_time::DATE AS run_day, count(*) AS run_count, sum(cost_usd) AS total_cost
    FROM {sql.DISTINCT_RUNS} WHERE run_time IS NOT NULL AND cost_usd IS NOT NULL GROUP BY ALL
)
WINDOW before AS (
    PARTITION BY framework ORDER BY run_day
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_days >= 7 AND coalesce(zscore > 3, total_cost - usual_cost > 0.5 * abs(usual_cost))
"""


def mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by median absolute deviation (MAD), which is robust to extreme values."""
    return outliers.find_robust_zscore_outliers(read_runs(spark, data_dir))


MAD_OUTLIERS_SQL = f"""
SELECT *, quantile_disc(abs(metric_value - median_value), 0.5) OVER (PARTITION BY metric) AS mad,
       0.6745 * (metric_value - median_value) / nullif(mad, 0) AS robust_zscore
FROM (
    SELECT run_id, metric, metric_value,
           quantile_disc(metric_value, 0.5) OVER (PARTITION BY metric) AS median_value
    FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS)}
)
QUALIFY abs(robust_zscore) > 3.5
"""


def mahalanobis_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multivariate outliers by Mahalanobis distance, even if no single metric is extreme."""
    return outliers.find_mahalanobis_outliers(read_runs(spark, data_dir))


def isolated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with fewer than five close neighbours, without assuming a distribution."""
    return outliers.find_isolated_runs(read_runs(spark, data_dir))


def limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that violate the metric limits configured for their model and period."""
    limits = read_table(spark, data_dir, "metric_limits")
    return outliers.find_limit_violations(read_runs(spark, data_dir), limits)


LIMIT_VIOLATIONS_SQL = f"""
SELECT run_id, limit_id, run.model_name, metric, metric_value,
       if(metric_value < lower_limit, 'below', 'above') AS side
FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS, sql.KEY_METRICS + ", loss")} run
JOIN metric_limits limits USING (metric)
WHERE (metric_value < lower_limit OR metric_value > upper_limit)
  AND (limits.model_name IS NULL OR limits.model_name = run.model_name)
  AND (valid_from IS NULL OR valid_from <= run_time)
  AND (valid_to IS NULL OR run_time < valid_to)
"""


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score, IQR and percentile outliers in event values, per event type."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", "event_type", "value"
    )
    return group_outliers(events, ["event_type"], "value")


EVENT_VALUE_OUTLIERS_SQL = f"""
WITH measured AS (SELECT * FROM events WHERE isfinite(value))
SELECT event_id, measured.event_type, value,
       coalesce({sql.zscore("value")} > 3, false) AS by_zscore,
       {sql.outside_limits("value", "fences")} AS by_iqr,
       {sql.outside_limits("value", "tails")} AS by_percentile
FROM measured
JOIN (SELECT event_type, {sql.statistics("value")} AS value_stats FROM measured GROUP BY ALL) kinds
    ON measured.event_type IS NOT DISTINCT FROM kinds.event_type
WHERE by_zscore OR by_iqr OR by_percentile
"""
