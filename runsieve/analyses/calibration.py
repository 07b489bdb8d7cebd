"""Evaluation of the detectors against each other, injected anomalies and review verdicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    try_divide,
)

from runsieve.analyses.runs import (
    IQR_METRICS,
    RUN_SCORECARD,
    deduplicate_runs,
    get_latest_verdicts,
    score_distinct_runs,
    with_likely_cause,
)
from runsieve.functions.logic import any_of, is_true
from runsieve.operators import planting
from runsieve.operators.baseline import QUARTILES, fit_baseline
from runsieve.operators.detectors import (
    TAIL_PROBABILITIES,
    is_zscore_outlier,
    is_percentile_outlier,
    is_iqr_outlier,
)
from runsieve.operators.frames import nullify_non_finite
from runsieve.operators.planting import Uniform
from runsieve.schema import KEY_METRICS

SEED = 42

# Sampling ranges for the fields of each of the five anomaly classes.
ANOMALY_RANGES = {
    "runaway_cost": {"cost_usd": Uniform(2000, 5000, decimals=2)},
    "perfect_accuracy": {
        "accuracy": Uniform(0.999, 1.0, decimals=4),
        "loss": Uniform(0.0001, 0.005, decimals=4),
    },
    "long_training": {"training_hours": Uniform(200, 500, decimals=2)},
    "tiny_dataset": {"dataset_size": Uniform(5, 50)},
    "impossible_metrics": {"accuracy": Uniform(-0.5, -0.01, decimals=4)},
}

# One typical value per class, so that recall does not depend on randomly sampled values.
TYPICAL_ANOMALIES = {
    "runaway_cost": {"cost_usd": 3500},
    "perfect_accuracy": {"accuracy": 0.9995},
    "long_training": {"training_hours": 350},
    "tiny_dataset": {"dataset_size": 27},
    "impossible_metrics": {"accuracy": -0.25},
}

# The two accuracy rules are mutually exclusive, so no run triggers all ten signals.
MAX_SCORE = 9


def inject_anomalies(
    runs: DataFrame, per_class: int = 5, seed: int = SEED
) -> DataFrame:
    """Deduplicate runs, then overwrite and label ``per_class`` of them for each anomaly class."""
    return planting.inject_outliers(
        runs.distinct(), "run_id", ANOMALY_RANGES, per_class, seed
    )


def compute_recall_by_class(runs: DataFrame, seed: int = SEED) -> DataFrame:
    """Inject each anomaly class into about 1% of runs and compute alert recall per class."""
    labelled = planting.label_by_percent(runs, "run_id", list(TYPICAL_ANOMALIES), seed)
    injected = planting.overwrite_labelled(labelled, "run_id", TYPICAL_ANOMALIES, seed)
    scored = score_distinct_runs(injected, "planted_class").fillna(
        "none", "planted_class"
    )
    counts = scored.groupBy("planted_class").agg(
        count("*").alias("run_count"),
        count_if(col("outlier_score") > 0).alias("signalled_count"),
        count_if(RUN_SCORECARD.is_alert()).alias("alert_count"),
    )
    return counts.withColumn("recall", col("alert_count") / col("run_count"))


def compute_detector_overlap(runs: DataFrame) -> DataFrame:
    """Count rows for each combination of the four detectors' flags."""
    stats = fit_baseline(runs, KEY_METRICS, QUARTILES + TAIL_PROBABILITIES)
    detectors = {
        "by_zscore": [is_zscore_outlier(m, stats[m]) for m in KEY_METRICS],
        "by_iqr": [is_iqr_outlier(m, stats[m]) for m in IQR_METRICS],
        "by_percentile": [is_percentile_outlier(m, stats[m]) for m in KEY_METRICS],
        "by_rule": RUN_SCORECARD.rule_signals().values(),
    }
    flags = [
        is_true(any_of(conditions)).alias(name)
        for name, conditions in detectors.items()
    ]
    return nullify_non_finite(runs).groupBy(*flags).agg(count("*").alias("row_count"))


def sweep_thresholds(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall on reviewed runs at every possible score threshold."""
    reviewed = score_distinct_runs(runs).join(get_latest_verdicts(reviews), "run_id")
    score_counts = reviewed.groupBy("outlier_score", "is_fault").count()
    outcomes = {
        "true_alerts": "t.is_fault AND t.outlier_score >= min_score",
        "false_alerts": "NOT t.is_fault AND t.outlier_score >= min_score",
        "missed_faults": "t.is_fault AND t.outlier_score < min_score",
    }
    # Collect into one array: there are at most two rows per score, and each threshold needs them all.
    counts = (
        score_counts.agg(collect_list(struct(*score_counts.columns)).alias("tally"))
        .withColumn("min_score", explode(sequence(lit(1), lit(MAX_SCORE))))
        .withColumns(
            {
                name: expr(
                    f"aggregate(tally, 0L, (n, t) -> n + IF({condition}, t.count, 0))"
                )
                for name, condition in outcomes.items()
            }
        )
    )
    true_positives = col("true_alerts")
    return counts.select(
        "min_score",
        *outcomes,
        try_divide(true_positives, true_positives + col("false_alerts")).alias(
            "alert_precision"
        ),
        try_divide(true_positives, true_positives + col("missed_faults")).alias(
            "alert_recall"
        ),
    )


def compare_causes_to_verdicts(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the distribution of rule-assigned causes within each review verdict."""
    labelled = deduplicate_runs(with_likely_cause(runs), "likely_cause")
    reviewed = labelled.join(get_latest_verdicts(reviews), "run_id")
    counts = reviewed.groupBy("verdict", "likely_cause").agg(
        count("*").alias("run_count")
    )
    share = col("run_count") / F.sum("run_count").over(Window.partitionBy("verdict"))
    return counts.withColumn("share_of_verdict", share)
