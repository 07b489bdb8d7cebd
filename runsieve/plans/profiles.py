"""Queries for data profiling, quantiles and stored baselines."""

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import profiles
from runsieve.analyses.reports import STANDARD_QUANTILES
from runsieve.jobs.baselines import MonthlyMoments, MonthlySketches, store_baseline
from runsieve.operators.clipping import sigma_clip
from runsieve.operators.profile import equal_width_histograms
from runsieve.operators.summaries import approximate_quantiles
from runsieve.plans import sql
from runsieve.schema import KEY_METRICS, NUMERIC_COLUMNS
from runsieve.sources.scratch import scratch_path
from runsieve.sources.tables import read_runs


def baseline_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the moments, quartiles and IQR fences used for scoring, and return the stored rows."""
    return store_baseline(
        read_runs(spark, data_dir), output or scratch_path(spark, "baseline")
    )


BASELINE_STATS_SQL = f"""
WITH fenced AS (
    SELECT metric, metric_value,
           quantile_disc(metric_value, 0.25) OVER (PARTITION BY metric) AS q1,
           quantile_disc(metric_value, 0.75) OVER (PARTITION BY metric) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {sql.unpivot_metrics(sql.ALL_ROWS)}
)
SELECT metric, count(metric_value) AS cnt, avg(metric_value) AS mean,
       stddev_samp(metric_value) AS stddev, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (metric_value < lower_fence) AS below_count,
       count(*) FILTER (metric_value > upper_fence) AS above_count
FROM fenced GROUP BY ALL
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p1, p99 and quartiles of all nine numeric columns."""
    return profiles.compute_column_quantiles(read_runs(spark, data_dir))


EXACT_QUANTILES_SQL = f"""
SELECT metric, percent, cnt, ordered[(percent * cnt + 99) // 100] AS quantile_value
FROM (
    SELECT metric, unnest([1, 25, 50, 75, 99]) AS percent, count(metric_value) AS cnt,
           list(metric_value ORDER BY metric_value NULLS LAST) AS ordered
    FROM {sql.unpivot_metrics(sql.ALL_ROWS, ", ".join(NUMERIC_COLUMNS))} GROUP BY metric
)
"""


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and distinct values in each column."""
    return profiles.compute_quality_counts(read_runs(spark, data_dir))


_USABLE = {
    **{
        name: f"trim({name}, ' ') <> ''"
        for name in ("run_id", "model_name", "framework")
    },
    **{name: f"isfinite({name})" for name in NUMERIC_COLUMNS},
    "run_timestamp": f"{sql.valid_time('run_timestamp')} IS NOT NULL",
}
COLUMN_QUALITY_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count({name}) FILTER (NOT ({is_valid})) AS unusable_count,
           count(DISTINCT {name}) FILTER ({is_valid}) AS distinct_count
    FROM training_runs
    """ for name, is_valid in _USABLE.items())


def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of each model name to its most common spelling.

    These variants split a model's runs into separate series.
    """
    return profiles.find_model_name_variants(read_runs(spark, data_dir))


MODEL_NAME_VARIANTS_SQL = """
SELECT model_name, count(DISTINCT run_id) AS run_count,
       first(model_name) OVER alike AS usual_name, first(run_count) OVER alike AS usual_run_count
FROM training_runs GROUP BY model_name
WINDOW alike AS (PARTITION BY lower(trim(model_name, ' ')) ORDER BY run_count DESC, model_name)
QUALIFY model_name <> usual_name
"""


def incremental_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the cumulative baseline for each month by merging stored monthly summaries."""
    summaries = MonthlyMoments(spark, output or scratch_path(spark, "monthly-moments"))
    summaries.load(read_runs(spark, data_dir))
    return summaries.baselines()


INCREMENTAL_BASELINE_SQL = f"""
WITH dated AS (SELECT * FROM {sql.unpivot_metrics(sql.ALL_ROWS)} WHERE run_time IS NOT NULL)
SELECT months.run_month, metric, {sql.moments()}
FROM (SELECT DISTINCT run_month FROM dated) months
JOIN dated ON dated.run_month <= months.run_month
GROUP BY ALL
"""


def profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key metrics by model, by framework, by both and overall."""
    return profiles.profile_by_grain(read_runs(spark, data_dir))


PROFILE_ROLLUP_SQL = f"""
SELECT ['model_framework', 'model', 'framework', 'all'][grouping(model_name, framework) + 1]
           AS grain,
       model_name, framework, metric, {sql.moments()}
FROM {sql.unpivot_metrics(sql.ALL_ROWS)}
GROUP BY metric, CUBE (model_name, framework)
"""


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each key metric with 50 equal-width bins, including empty bins."""
    return equal_width_histograms(read_runs(spark, data_dir), KEY_METRICS)


METRIC_HISTOGRAMS_SQL = f"""
WITH placed AS (
    SELECT metric, min(metric_value) OVER whole AS lo, max(metric_value) OVER whole AS hi,
           if(lo = hi, 0, least(floor((metric_value - lo) * 50 / (hi - lo)), 49)) AS bin_no
    FROM {sql.unpivot_metrics(sql.ALL_ROWS)} WHERE metric_value IS NOT NULL
    WINDOW whole AS (PARTITION BY metric)
),
bins AS (SELECT *, unnest(range(50)) AS bin_no FROM (SELECT DISTINCT metric, lo, hi FROM placed))
SELECT metric, bins.bin_no::INT AS bin_no, lo + bins.bin_no * (hi - lo) / 50 AS bin_start,
       count(*) FILTER (placed.bin_no = bins.bin_no) AS cnt, count(*) AS cumulative_cnt
FROM bins JOIN placed USING (metric, lo, hi)
WHERE placed.bin_no <= bins.bin_no
GROUP BY ALL
"""


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's overall percentile rank on each key metric, in the range (0, 1]."""
    return profiles.compute_percentile_ranks(read_runs(spark, data_dir))


PERCENTILE_RANKS_SQL = f"""
SELECT run_id,
       max(share) FILTER (metric = 'cost_usd') AS cost_rank,
       max(share) FILTER (metric = 'accuracy') AS acc_rank,
       max(share) FILTER (metric = 'training_hours') AS hours_rank,
       max(share) FILTER (metric = 'dataset_size') AS ds_rank
FROM (
    SELECT run_id, metric, if(metric_value IS NULL, NULL, cume_dist() OVER peers) AS share
    FROM {sql.unpivot_metrics(sql.DISTINCT_RUNS)}
    WINDOW peers AS (PARTITION BY metric, metric_value IS NULL ORDER BY metric_value)
)
GROUP BY run_id
"""


def approx_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p1, p99 and quartiles per model in a single scan."""
    runs = read_runs(spark, data_dir)
    return approximate_quantiles(runs, KEY_METRICS, ["model_name"], STANDARD_QUANTILES)


def quantile_summary_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly, quarterly and all-time quantiles from stored monthly sketches."""
    sketches = MonthlySketches(spark, output or scratch_path(spark, "monthly-sketches"))
    sketches.load(read_runs(spark, data_dir))
    return sketches.cut_offs()


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key metric statistics after removing outliers by iterative sigma clipping."""
    return sigma_clip(read_runs(spark, data_dir), KEY_METRICS)
