"""Evaluation drift and training-serving skew for deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from runsieve.analyses.runs import (
    CHANGE_ORDER,
    deduplicate_runs,
    filter_supported_changes,
    get_latest_verdicts,
    with_likely_cause,
)
from runsieve.functions.logic import first_match
from runsieve.functions.numeric import finite_or_null
from runsieve.functions.times import parse_time, week_start
from runsieve.operators.asof import asof_join
from runsieve.operators.baseline import group_quantiles
from runsieve.operators.drift import delta_from_previous, drift_alerts, drift_flag
from runsieve.operators.frames import latest_per_key
from runsieve.operators.joins import Lookup, salted_join
from runsieve.sources.scratch import materialize

DEPLOYMENT_KEYS = ("model_name", "environment")


def find_evaluation_alerts(evaluations: DataFrame) -> DataFrame:
    """Return evaluations whose accuracy changed by over 0.1 since the deployment's previous one."""
    order_by = ["evaluated_at"]
    lag_columns = ["eval_id", "accuracy", "loss"]
    flattened = evaluations.select(
        *DEPLOYMENT_KEYS, *order_by, "eval_id", "metrics.accuracy", "metrics.loss"
    )
    return drift_alerts(
        flattened, DEPLOYMENT_KEYS, order_by, "eval_id", lag_columns, "accuracy"
    ).select(
        "eval_id",
        *DEPLOYMENT_KEYS,
        "prev_eval_id",
        "accuracy",
        "prev_accuracy",
        F.round(delta_from_previous("accuracy"), 4).alias("accuracy_delta"),
        F.round(delta_from_previous("loss"), 4).alias("loss_delta"),
    )


def compute_training_serving_gaps(evaluations: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each evaluation's accuracy with that of its training run.

    Match on ``run_id``, falling back to the model's latest run as of the evaluation time.
    """
    timestamped_runs = runs.withColumn("at", parse_time("run_timestamp"))
    training_runs = materialize(
        deduplicate_runs(timestamped_runs, "model_name", "at", "accuracy")
    )
    serving_evals = evaluations.select(
        "eval_id",
        "run_id",
        "model_name",
        col("evaluated_at").alias("at"),
        finite_or_null("metrics.accuracy").alias("served_accuracy"),
    )
    runs_by_id = training_runs.select(
        "run_id", struct("run_id", "accuracy").alias("named")
    )
    joined = materialize(
        salted_join(serving_evals, runs_by_id, ["run_id"], "left").distinct()
    )
    fallbacks = asof_join(
        joined.filter("named IS NULL"),
        training_runs,
        ["model_name"],
        "at",
        "run_id",
        "latest",
    )
    combined = joined.filter("named IS NOT NULL").unionByName(
        fallbacks, allowMissingColumns=True
    )

    trained_accuracy = coalesce("named.accuracy", "latest.accuracy")
    gap = col("served_accuracy") - trained_accuracy
    matched_by = first_match(
        {
            "run_id": isnotnull("named"),
            "latest_run": isnotnull("latest"),
            "none": lit(True),
        }
    )
    return combined.select(
        "eval_id",
        coalesce("named.run_id", "latest.run_id").alias("matched_run_id"),
        matched_by.alias("matched_by"),
        "served_accuracy",
        trained_accuracy.alias("trained_accuracy"),
        when(gap.isNull(), "unknown").otherwise(drift_flag(gap)).alias("drift_flag"),
    )


def compute_weekly_latency(
    evaluations: DataFrame,
    history_weeks: int = 4,
    min_count: int = 5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each deployment's weekly latency with the preceding ``history_weeks`` weeks.

    The flag is ``REGRESSION`` if the median exceeds ``max_ratio`` times the historical median, and
    ``unknown`` if either period has fewer than ``min_count`` evaluations.
    """
    latency = finite_or_null("metrics.latency_ms").alias("latency")
    week = week_start(col("evaluated_at")).alias("week")
    latencies = evaluations.select("eval_id", *DEPLOYMENT_KEYS, week, latency)
    latencies = materialize(
        latencies.filter("week IS NOT NULL AND latency >= 0").distinct()
    )

    # Explode each evaluation into its own week and the lookback windows of the following weeks.
    exploded = latencies.withColumn(
        "age", explode(sequence(lit(0), lit(history_weeks)))
    )
    window_columns = {
        "week_start": expr("date_add(week, 7 * age)"),
        "is_history": expr("age > 0"),
    }
    group_keys = [*DEPLOYMENT_KEYS, "week_start"]
    quantiles = group_quantiles(
        exploded.withColumns(window_columns),
        [*group_keys, "is_history"],
        "latency",
        [0.5, 0.95],
    )
    weekly_stats = quantiles.groupBy(*group_keys).agg(
        expr("max(struct(cnt, p50, p95)) FILTER (WHERE NOT is_history) AS own"),
        expr("max(struct(cnt, p50, p95)) FILTER (WHERE is_history) AS history"),
    )
    history_count = coalesce("history.cnt", lit(0))
    flag = first_match(
        {
            "unknown": least("own.cnt", history_count) < min_count,
            "REGRESSION": col("own.p50") > max_ratio * col("history.p50"),
            "stable": lit(True),
        }
    )
    return weekly_stats.filter("own IS NOT NULL").select(
        *group_keys,
        col("own.cnt").alias("eval_count"),
        col("own.p50").alias("median_ms"),
        col("own.p95").alias("p95_ms"),
        history_count.alias("history_count"),
        col("history.p50").alias("history_median_ms"),
        col("history.p95").alias("history_p95_ms"),
        flag.alias("latency_flag"),
    )


def find_risky_deployments(
    evaluations: DataFrame, runs: DataFrame, corrections: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return deployments whose latest evaluation references a withdrawn, unknown or faulty run.

    Corrections are applied first. A review verdict overrides the rules: it marks a fault as
    ``confirmed`` or clears the run. A run with a likely cause but no verdict is ``suspected``.
    """
    order_by = ["evaluated_at", "eval_id"]
    valid_evals = evaluations.select(*DEPLOYMENT_KEYS, "run_id", *order_by).dropna(
        subset=["run_id", *order_by]
    )
    deployments = materialize(
        latest_per_key(valid_evals, DEPLOYMENT_KEYS, order_by).drop(*order_by)
    )
    deployed_run_ids = Lookup(deployments.select("run_id").distinct(), ["run_id"])

    # The original run is the first version: its null ``changed_at`` sorts before any correction.
    versions = runs.unionByName(
        filter_supported_changes(corrections), allowMissingColumns=True
    )
    versions = with_likely_cause(deployed_run_ids.join(versions, "left_semi")).select(
        "run_id",
        *CHANGE_ORDER,
        "likely_cause",
        expr("change_kind <=> 'delete' AS is_withdrawn"),
    )
    verdicts = get_latest_verdicts(deployed_run_ids.join(reviews, "left_semi"))
    run_states = latest_per_key(versions, ["run_id"], CHANGE_ORDER).join(
        verdicts, "run_id", "full"
    )

    cause = when(~col("is_withdrawn"), col("likely_cause")).alias("likely_cause")
    risk = first_match(
        {
            "withdrawn": col("is_withdrawn"),
            "unknown_run": isnull("is_withdrawn"),
            "confirmed": col("is_fault"),
            "suspected": isnotnull("likely_cause") & isnull("verdict"),
        }
    )
    classified = (
        Lookup(run_states, ["run_id"])
        .join(deployments, "left")
        .withColumn("risk", risk)
    )
    return classified.dropna(subset="risk").select(
        *DEPLOYMENT_KEYS, "run_id", cause, "verdict", "risk"
    )
