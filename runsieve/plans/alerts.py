"""Queries for alert explanation, ranking, cost analysis and backfills."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import alerts
from runsieve.analyses.runs import MEASURES, deduplicate_runs
from runsieve.jobs.backfill import MonthlyReports
from runsieve.jobs.maintenance import Corrections
from runsieve.plans import sql
from runsieve.sources.scratch import materialize, scratch_path
from runsieve.sources.tables import read_runs, read_table


def rule_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that violate any domain rule. No statistics are required."""
    return alerts.find_rule_violations(read_runs(spark, data_dir))


RULE_SCREENING_SQL = f"""
SELECT run_id, model_name, len(broken_rules)::INT AS rule_score, likely_cause
FROM {sql.DISTINCT_RUNS} WHERE rule_score > 0
"""


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outlier score and the names of the contributing signals."""
    return alerts.score_run_signals(read_runs(spark, data_dir))


SCORE_BREAKDOWN_SQL = f"""
SELECT DISTINCT run_id, outlier_score, signals FROM {sql.scored_runs(sql.ALL_ROWS)}
"""


def top_outliers_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring alerts and the total alert count for each model."""
    return alerts.build_review_queues(read_runs(spark, data_dir))


TOP_OUTLIERS_PER_MODEL_SQL = f"""
SELECT model_name,
       row_number() OVER (model ORDER BY outlier_score DESC, cost_usd DESC NULLS LAST, run_id)::INT
           AS queue_place,
       run_id, outlier_score, cost_usd, count(*) OVER model AS model_alerts
FROM {sql.scored_runs(sql.DISTINCT_RUNS)} WHERE outlier_score >= 2
WINDOW model AS (PARTITION BY model_name)
QUALIFY queue_place <= 3
"""


def excess_cost_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost in excess of each model's typical run, by framework and failure cause."""
    return alerts.compute_failure_costs(read_runs(spark, data_dir))


EXCESS_COST_BY_CAUSE_SQL = f"""
SELECT framework, likely_cause, count(*) AS run_count, coalesce(sum(cost_usd), 0) AS total_cost,
       coalesce(sum(cost_usd - usual) FILTER (cost_usd > usual), 0) AS excess_cost
FROM (
    SELECT *, quantile_disc(if(likely_cause IS NULL, cost_usd, NULL), 0.5)
                  OVER (PARTITION BY model_name) AS usual
    FROM {sql.DISTINCT_RUNS}
)
WHERE likely_cause IS NOT NULL
GROUP BY ALL
"""


def cause_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each failure cause by model, framework and setting."""
    return alerts.compute_risk_factors(read_runs(spark, data_dir))


CAUSE_RISK_FACTORS_SQL = f"""
WITH factors AS (
    SELECT likely_cause,
           count(*) OVER (PARTITION BY likely_cause) / count(*) OVER () AS share,
           unnest(['model_name', 'framework', 'gpu_memory_gb', 'batch_size']) AS factor,
           unnest([model_name, framework, gpu_memory_gb::TEXT, batch_size::TEXT]) AS factor_value
    FROM {sql.DISTINCT_RUNS}
)
SELECT likely_cause, factor, factor_value,
       sum(count(*)) OVER (PARTITION BY factor, factor_value)::BIGINT AS run_count,
       count(*) AS cause_count, cause_count / run_count / share AS lift
FROM factors GROUP BY likely_cause, share, factor, factor_value
QUALIFY run_count >= 30 AND likely_cause IS NOT NULL
"""


def alert_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that are opened, closed or rescored by applying the corrections."""
    original_runs = materialize(deduplicate_runs(read_runs(spark, data_dir), *MEASURES))
    feed = read_table(spark, data_dir, "run_corrections")
    corrections = Corrections.from_feed(feed, original_runs.columns)
    return alerts.diff_alerts(
        original_runs, materialize(corrections.apply_to(original_runs))
    )


ALERT_CHANGES_AFTER_CORRECTIONS_SQL = f"""
SELECT run_id, old.outlier_score AS score_before, new.outlier_score AS score_after,
       CASE WHEN coalesce(score_before, 0) < 2 THEN 'opened'
            WHEN coalesce(score_after, 0) < 2 THEN 'closed'
            ELSE 'rescored' END AS alert_change
FROM {sql.scored_runs(sql.DISTINCT_RUNS)} old
FULL JOIN {sql.scored_runs(sql.cleaned_runs(sql.CORRECTED_RUNS))} new USING (run_id)
WHERE greatest(score_before, score_after) >= 2 AND score_before IS DISTINCT FROM score_after
"""


def monthly_report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the monthly reports in two batches, then rebuild the first batch's last month."""
    output = output or scratch_path(spark, "monthly-reports")
    reports = MonthlyReports(read_runs(spark, data_dir), output)
    first_batch_months = reports.backfill(max_months=6)
    reports.backfill()
    reports.build(first_batch_months[-1:])
    return reports.read()


MONTHLY_REPORT_BACKFILL_SQL = f"""
SELECT run_month, run_id, model_name, outlier_score
FROM {sql.scored_runs(sql.DISTINCT_RUNS, by="run_month")} WHERE outlier_score >= 2
"""
