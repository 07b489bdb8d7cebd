"""Training run definitions shared by all analyses: outlier signals, series and review verdicts.

Rows with the same ``run_id`` are duplicates. NaN and infinite values are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runsieve.operators.frames import nullify_non_finite, latest_per_key
from runsieve.operators.scorecard import Scorecard
from runsieve.operators.series import Series
from runsieve.sources.scratch import materialize

# The ten outlier signals for a run, and the possible causes in order of precedence.
RUN_SCORECARD = Scorecard(
    zscore_signals={
        "cost_z": "cost_usd",
        "accuracy_z": "accuracy",
        "hours_z": "training_hours",
    },
    fence_signals={"cost_fence": "cost_usd", "hours_fence": "training_hours"},
    rules={
        "perfect_accuracy": "accuracy >= 0.999",
        "negative_accuracy": "accuracy < 0",
        "tiny_dataset": "dataset_size < 100",
        "high_cost": "cost_usd > 1500",
        "long_training": "training_hours > 100",
    },
    causes={
        "logging_bug": "accuracy < 0",
        "data_leakage": "accuracy >= 0.999 AND loss < 0.01",
        "runaway_cost": "cost_usd > 1500",
        "long_training": "training_hours > 100",
        "tiny_dataset": "dataset_size < 100",
    },
)

# Input columns for the scorecard's signals and causes.
MEASURES = ("cost_usd", "accuracy", "loss", "training_hours", "dataset_size")

# IQR fences suit the skewed metrics; accuracy is bounded and covered by the other detectors.
IQR_METRICS = ("cost_usd", "training_hours", "dataset_size")

# Key metric abbreviations used in output column names.
SHORT_NAMES = {
    "cost_usd": "cost",
    "accuracy": "acc",
    "training_hours": "hours",
    "dataset_size": "ds",
}

# Order each model's runs by the raw timestamp string, so malformed timestamps still sort.
SERIES_KEYS = ("model_name",)
SERIES_TIME = ("run_timestamp",)
SERIES_ORDER = (*SERIES_TIME, "run_id")

# Sort key for a run's changes; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def deduplicate_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run with ``run_id`` and ``columns``, deduplicating before the shuffle."""
    return nullify_non_finite(runs.select("run_id", *columns)).distinct()


def get_complete_runs(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Materialize the deduplicated runs with no null ``metrics``, including their model name."""
    return materialize(
        deduplicate_runs(runs, "model_name", *metrics).dropna(subset=metrics)
    )


def with_likely_cause(runs: DataFrame) -> DataFrame:
    """Add the rule-based ``likely_cause`` column, which needs no baseline."""
    return nullify_non_finite(runs).withColumn(
        "likely_cause", RUN_SCORECARD.likely_cause()
    )


def score_distinct_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate runs and score them against a baseline fitted on the deduplicated data."""
    return RUN_SCORECARD.score(materialize(deduplicate_runs(runs, *columns, *MEASURES)))


def build_model_series(runs: DataFrame) -> Series:
    """Build a time-ordered series of runs for each model."""
    return Series(runs, SERIES_KEYS, SERIES_ORDER)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` per run, with ``reviewed_at`` and ``is_fault``."""
    complete_reviews = reviews.select(
        "run_id", "reviewed_at", "review_id", "verdict"
    ).dropna()
    latest = latest_per_key(complete_reviews, ["run_id"], ["reviewed_at", "review_id"])
    return latest.drop("review_id").withColumn("is_fault", col("verdict") != "normal")


def filter_supported_changes(corrections: DataFrame) -> DataFrame:
    """Keep upserts and deletes, ignoring any other ``change_kind``."""
    return corrections.filter(col("change_kind").isin("upsert", "delete"))
