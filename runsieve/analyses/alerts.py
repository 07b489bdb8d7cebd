"""Explanation, ranking and cost analysis of scorecard alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    size,
    try_divide,
)

from runsieve.analyses.runs import (
    MEASURES,
    RUN_SCORECARD,
    deduplicate_runs,
    score_distinct_runs,
    with_likely_cause,
)
from runsieve.functions.logic import all_matches, count_true, first_match
from runsieve.operators.baseline import group_quantiles
from runsieve.operators.joins import Lookup, null_safe_join
from runsieve.sources.scratch import materialize

RISK_FACTORS = ("model_name", "framework", "gpu_memory_gb", "batch_size")


def find_rule_violations(runs: DataFrame) -> DataFrame:
    """Return runs that violate a domain rule. Data leakage and tiny datasets often score only 1."""
    score = count_true(RUN_SCORECARD.rule_signals().values())
    violations = (
        with_likely_cause(runs).withColumn("rule_score", score).filter("rule_score > 0")
    )
    return deduplicate_runs(violations, "model_name", "rule_score", "likely_cause")


def score_run_signals(runs: DataFrame) -> DataFrame:
    """Return each run's outlier score and triggered signals, using a baseline fit on all rows."""
    signals = all_matches(RUN_SCORECARD.signals(RUN_SCORECARD.fit(runs)))
    run_signals = deduplicate_runs(runs, *MEASURES).withColumn("signals", signals)
    return run_signals.select(
        "run_id", size("signals").alias("outlier_score"), "signals"
    )


def build_review_queues(runs: DataFrame, queue_size: int = 3) -> DataFrame:
    """Return each model's top alerts, ranked by score then cost, with its total alert count."""
    scored = score_distinct_runs(runs, "model_name")
    alerts = scored.filter(RUN_SCORECARD.is_alert())
    severity_window = Window.partitionBy("model_name").orderBy(
        desc("outlier_score"), desc_nulls_last("cost_usd"), "run_id"
    )
    rank = row_number().over(severity_window).alias("queue_place")
    ranked = alerts.select("model_name", rank, "run_id", "outlier_score", "cost_usd")
    # Spark also applies this limit before the shuffle, so a model with many alerts causes no skew.
    queues = ranked.filter(col("queue_place") <= queue_size)
    alert_counts = alerts.groupBy("model_name").agg(count("*").alias("model_alerts"))
    return null_safe_join(queues, alert_counts, ["model_name"])


def compute_failure_costs(runs: DataFrame) -> DataFrame:
    """Sum faulty runs' cost in excess of their model's valid-run median, by framework and cause."""
    columns = ("model_name", "framework", "cost_usd", "likely_cause")
    labelled = materialize(deduplicate_runs(with_likely_cause(runs), *columns))
    valid_runs = labelled.filter("likely_cause IS NULL")
    medians = group_quantiles(valid_runs, ["model_name"], "cost_usd", [0.5])
    baseline = Lookup(
        medians.select("model_name", col("p50").alias("usual_cost")), ["model_name"]
    )
    faulty_runs = baseline.join(labelled.filter("likely_cause IS NOT NULL"), "left")
    excess = greatest(col("cost_usd") - col("usual_cost"), lit(0.0))
    return faulty_runs.groupBy("framework", "likely_cause").agg(
        count("*").alias("run_count"),
        coalesce(F.sum("cost_usd"), lit(0.0)).alias("total_cost"),
        F.sum(excess).alias("excess_cost"),
    )


def compute_risk_factors(runs: DataFrame, min_runs: int = 30) -> DataFrame:
    """Compute the lift of each cause for each model, framework, GPU memory size and batch size."""
    labelled = deduplicate_runs(with_likely_cause(runs), "likely_cause", *RISK_FACTORS)
    factor_columns = [col(name).cast("string") for name in RISK_FACTORS]
    causes = list(RUN_SCORECARD.causes)
    counts = (
        labelled.select("likely_cause", *factor_columns)
        .unpivot("likely_cause", list(RISK_FACTORS), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(
            count("*").alias("run_count"),
            *[count_if(col("likely_cause") == cause).alias(cause) for cause in causes],
        )
        .unpivot(
            ["factor", "factor_value", "run_count"],
            causes,
            "likely_cause",
            "cause_count",
        )
        .transform(materialize)
    )
    # Each factor counts every run once, so summing across factors preserves a cause's base rate.
    base_rates = counts.groupBy("likely_cause").agg(
        (F.sum("cause_count") / F.sum("run_count")).alias("overall_share")
    )
    lift = try_divide(col("cause_count") / col("run_count"), "overall_share").alias(
        "lift"
    )
    return (
        counts.filter((col("run_count") >= min_runs) & (col("cause_count") > 0))
        .join(broadcast(base_rates), "likely_cause")
        .select(
            "likely_cause", "factor", "factor_value", "run_count", "cause_count", lift
        )
    )


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return alerts opened, closed or rescored between two snapshots with one row per run.

    Each snapshot is scored against its own baseline, so scores of unmodified runs can change too.
    """
    old_scores, new_scores = (
        RUN_SCORECARD.score(runs).select("run_id", col("outlier_score").alias(name))
        for name, runs in (("score_before", before), ("score_after", after))
    )
    was_alert, is_alert = map(RUN_SCORECARD.is_alert, ("score_before", "score_after"))
    change_type = first_match(
        {"rescored": was_alert & is_alert, "opened": is_alert, "closed": was_alert}
    )
    return (
        old_scores.join(new_scores, "run_id", "full")
        .filter("score_before IS DISTINCT FROM score_after")
        .withColumn("alert_change", change_type)
        .dropna(subset="alert_change")
    )
