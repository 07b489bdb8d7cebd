"""Drift detection queries for training runs, metric distributions and deployed models."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import drift, serving
from runsieve.plans import sql
from runsieve.sources.tables import read_runs, read_table


def drift_summary_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and severity of run-to-run accuracy drift per model."""
    return drift.compute_instability_by_model(read_runs(spark, data_dir))


DRIFT_SUMMARY_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS run_count, count(change) AS comparison_count,
       count(*) FILTER (change < -0.1) AS drop_count, count(*) FILTER (change > 0.1) AS gain_count,
       (drop_count + gain_count) / nullif(comparison_count, 0) AS drift_rate,
       min(change) AS worst_change,
       first(run_id ORDER BY change, run_id) FILTER (change IS NOT NULL) AS worst_run_id
FROM (SELECT *, accuracy - lag(accuracy) OVER ({sql.SERIES}) AS change FROM {sql.DISTINCT_RUNS})
GROUP BY model_name
"""


def drift_between_sound_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between runs, skipping those with rule violations to avoid false alerts."""
    return drift.compute_valid_run_drift(read_runs(spark, data_dir))


DRIFT_BETWEEN_SOUND_RUNS_SQL = f"""
SELECT run_id, model_name, lag(run_id) OVER series AS prev_run_id,
       accuracy, lag(accuracy) OVER series AS prev_accuracy,
       round(accuracy - prev_accuracy, 4) AS accuracy_delta,
       position - lag(position) OVER series - 1 AS skipped_runs
FROM (SELECT *, row_number() OVER ({sql.SERIES}) AS position FROM {sql.DISTINCT_RUNS})
WHERE accuracy IS NOT NULL AND len(broken_rules) = 0
WINDOW series AS ({sql.SERIES})
QUALIFY abs(accuracy - prev_accuracy) > 0.1
"""


def rolling_zscore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accuracy outliers by rolling z-score over each model's previous 30 runs."""
    return drift.find_rolling_outliers(read_runs(spark, data_dir))


ROLLING_ZSCORE_DRIFT_SQL = f"""
SELECT run_id, model_name, accuracy, len(history)::INT AS history_count,
       list_avg(history) AS history_mean, list_stddev_samp(history) AS history_stddev,
       (accuracy - history_mean) / history_stddev AS zscore
FROM (
    SELECT *,
           list(accuracy) OVER ({sql.SERIES} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history
    FROM {sql.DISTINCT_RUNS} WHERE accuracy IS NOT NULL
)
WHERE history_count >= 10 AND list_min(history) < list_max(history) AND round(abs(zscore), 6) > 3
"""


def smoothed_accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed accuracy per model and flag runs that deviate from it."""
    return drift.smooth_accuracy(read_runs(spark, data_dir))


def degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive runs well below the model's median accuracy."""
    return drift.find_low_accuracy_episodes(read_runs(spark, data_dir))


DEGRADATION_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({sql.SERIES}) AS position, count(*) OVER model AS length,
           quantile_disc(accuracy, 0.5) OVER model AS usual_accuracy
    FROM {sql.DISTINCT_RUNS} WHERE accuracy IS NOT NULL
    WINDOW model AS (PARTITION BY model_name)
),
low AS (
    SELECT *, position - row_number() OVER ({sql.SERIES}) AS episode
    FROM numbered WHERE usual_accuracy - accuracy > 0.1
)
SELECT model_name, arg_min(run_id, position) AS first_run_id,
       arg_max(run_id, position) AS last_run_id, count(*) AS run_count, usual_accuracy,
       min(accuracy) AS lowest_accuracy, max(position) < max(length) AS recovered
FROM low GROUP BY model_name, usual_accuracy, episode HAVING run_count >= 3
"""


def slow_accuracy_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual accuracy declines with CUSUM and report the run that triggered each alarm."""
    return drift.detect_cusum_declines(read_runs(spark, data_dir))


def accuracy_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each model's run history at change points in mean accuracy."""
    return drift.segment_accuracy(read_runs(spark, data_dir))


def weekly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's median accuracy week over week, skipping weeks without runs."""
    return drift.compute_weekly_medians(read_runs(spark, data_dir))


WEEKLY_MODEL_DRIFT_SQL = f"""
SELECT *, lag(week_start) OVER weeks AS prev_week_start,
       lag(median_accuracy) OVER weeks AS prev_median,
       CASE WHEN prev_median IS NULL THEN 'first_week'
            WHEN abs(median_accuracy - prev_median) > 0.1 THEN 'DRIFT'
            ELSE 'stable' END AS drift_flag
FROM (
    SELECT model_name, date_trunc('week', run_time)::DATE AS week_start, count(*) AS run_count,
           quantile_disc(accuracy, 0.5) AS median_accuracy
    FROM {sql.DISTINCT_RUNS} WHERE run_time IS NOT NULL AND accuracy IS NOT NULL GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY model_name ORDER BY week_start)
"""


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each key metric.

    Runs before April 2025 form the baseline.
    """
    return drift.compute_monthly_psi(read_runs(spark, data_dir))


MONTHLY_DISTRIBUTION_DRIFT_SQL = f"""
WITH measured AS (
    SELECT metric, metric_value, if(run_time < '2025-04-01', 'baseline', run_month) AS run_month
    FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS)}
    WHERE run_time IS NOT NULL AND metric_value IS NOT NULL
),
deciles AS (
    SELECT metric,
           quantile_disc(metric_value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM measured WHERE run_month = 'baseline' GROUP BY metric
),
binned AS (
    SELECT metric, run_month, count(*) AS cnt,
           histogram(len(list_filter(cuts, lambda cut: cut < metric_value))) AS bins
    FROM measured JOIN deciles USING (metric) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(bins[bin_no] / cnt, 0.0001) AS share
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM binned)
)
SELECT metric, a.run_month, a.cnt, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (metric, bin_no)
WHERE a.run_month <> 'baseline' AND b.run_month = 'baseline'
GROUP BY ALL
"""


def model_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-model Kolmogorov-Smirnov tests on accuracy and loss before vs. since July 2025."""
    return drift.run_ks_tests(read_runs(spark, data_dir))


MODEL_DISTRIBUTION_SHIFT_SQL = f"""
SELECT model_name, metric, m AS before_count, n AS after_count, max(gap) AS ks_distance,
       ks_distance > 1.358 * sqrt((m + n) / (m * n)) AS shifted
FROM (
    SELECT model_name, metric, run_time >= '2025-07-01' AS is_after,
           count(*) FILTER (NOT is_after) OVER whole AS m,
           count(*) FILTER (is_after) OVER whole AS n,
           abs(count(*) FILTER (NOT is_after) OVER (whole ORDER BY metric_value) / m
               - count(*) FILTER (is_after) OVER (whole ORDER BY metric_value) / n) AS gap
    FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS, "accuracy, loss")}
    WHERE run_time IS NOT NULL AND metric_value IS NOT NULL
    WINDOW whole AS (PARTITION BY model_name, metric)
)
WHERE m >= 10 AND n >= 10
GROUP BY model_name, metric, m, n
"""


def evaluation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accuracy drift between consecutive evaluations, per model and environment."""
    return serving.find_evaluation_alerts(read_table(spark, data_dir, "model_metrics"))


EVALUATION_DRIFT_SQL = f"""
SELECT eval_id, model_name, environment, lag(eval_id) OVER series AS prev_eval_id,
       accuracy, lag(accuracy) OVER series AS prev_accuracy,
       round(accuracy - prev_accuracy, 4) AS accuracy_delta,
       round(loss - lag(loss) OVER series, 4) AS loss_delta
FROM {sql.EVALUATIONS}
WINDOW series AS (PARTITION BY model_name, environment ORDER BY evaluated_at NULLS LAST, eval_id)
QUALIFY abs(accuracy - prev_accuracy) > 0.1
"""


def training_serving_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluation's accuracy with that of its matching training run."""
    evaluations = read_table(spark, data_dir, "model_metrics")
    return serving.compute_training_serving_gaps(
        evaluations, read_runs(spark, data_dir)
    )


TRAINING_SERVING_GAP_SQL = f"""
WITH runs AS {sql.DISTINCT_RUNS},
last_per_instant AS (
    SELECT model_name, run_time, max(run_id) AS run_id FROM runs GROUP BY ALL
),
matched AS (
    SELECT eval_id, coalesce(named.run_id, latest.run_id) AS matched_run_id,
           CASE WHEN named.run_id IS NOT NULL THEN 'run_id'
                WHEN latest.run_id IS NOT NULL THEN 'latest_run' ELSE 'none' END AS matched_by,
           served.accuracy AS served_accuracy
    FROM {sql.EVALUATIONS} served
    LEFT JOIN runs named USING (run_id)
    ASOF LEFT JOIN last_per_instant latest
        ON served.model_name = latest.model_name AND served.evaluated_at >= latest.run_time
)
SELECT matched.*, accuracy AS trained_accuracy,
       CASE abs(served_accuracy - accuracy) > 0.1
           WHEN true THEN 'DRIFT' WHEN false THEN 'stable' ELSE 'unknown' END AS drift_flag
FROM matched LEFT JOIN runs ON matched_run_id = run_id
"""


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's weekly latency with its previous four weeks."""
    return serving.compute_weekly_latency(read_table(spark, data_dir, "model_metrics"))


LATENCY_REGRESSIONS_SQL = """
WITH measured AS (
    SELECT DISTINCT eval_id, model_name, environment, metrics.latency_ms AS latency,
           date_trunc('week', evaluated_at)::DATE AS week_start
    FROM model_metrics WHERE evaluated_at IS NOT NULL AND isfinite(latency) AND latency >= 0
),
weeks AS (
    SELECT model_name, environment, week_start, list(latency ORDER BY latency) AS own
    FROM measured GROUP BY ALL
),
paired AS (
    SELECT *, list_sort(flatten(coalesce(list(own) OVER before, []))) AS history
    FROM weeks
    WINDOW before AS (
        PARTITION BY model_name, environment ORDER BY week_start
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
)
SELECT model_name, environment, week_start, len(own) AS eval_count,
       own[(eval_count + 1) // 2] AS median_ms, own[(95 * eval_count + 99) // 100] AS p95_ms,
       len(history) AS history_count, history[(history_count + 1) // 2] AS history_median_ms,
       history[(95 * history_count + 99) // 100] AS history_p95_ms,
       CASE WHEN least(eval_count, history_count) < 5 THEN 'unknown'
            WHEN median_ms > 1.5 * history_median_ms THEN 'REGRESSION'
            ELSE 'stable' END AS latency_flag
FROM paired
"""


def deployments_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployments currently serving a faulty, withdrawn or unknown training run."""
    tables = ("model_metrics", "training_runs", "run_corrections", "run_reviews")
    return serving.find_risky_deployments(
        *[read_table(spark, data_dir, name) for name in tables]
    )


DEPLOYMENTS_AT_RISK_SQL = f"""
SELECT served.model_name, environment, run_id, likely_cause, verdict,
       CASE WHEN run.run_id IS NULL AND deleted.run_id IS NOT NULL THEN 'withdrawn'
            WHEN run.run_id IS NULL THEN 'unknown_run'
            WHEN is_fault THEN 'confirmed'
            WHEN likely_cause IS NOT NULL AND verdict IS NULL THEN 'suspected' END AS risk
FROM (
    SELECT model_name, environment, arg_max(run_id, (evaluated_at, eval_id)) AS run_id
    FROM model_metrics WHERE run_id IS NOT NULL AND evaluated_at IS NOT NULL GROUP BY ALL
) served
LEFT JOIN {sql.cleaned_runs(sql.CORRECTED_RUNS)} run USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id FROM run_corrections WHERE change_kind = 'delete') deleted
    USING (run_id)
LEFT JOIN {sql.VERDICTS} USING (run_id)
WHERE risk IS NOT NULL
"""
