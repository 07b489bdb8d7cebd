"""Models fitted to deduplicated runs, as an alternative to manually set thresholds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log

from runsieve.analyses.runs import (
    MEASURES,
    RUN_SCORECARD,
    SHORT_NAMES,
    deduplicate_runs,
    get_complete_runs,
    get_latest_verdicts,
)
from runsieve.functions.logic import any_of, is_true
from runsieve.operators.baseline import fit_baseline
from runsieve.operators.covariance import Covariance
from runsieve.operators.detectors import Z_THRESHOLD
from runsieve.operators.huber import huber_fit
from runsieve.operators.logistic import fit_signal_weights
from runsieve.operators.unsupervised import cluster_rows, learn_anomaly_score
from runsieve.schema import KEY_METRICS
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import create_local_df


def fit_cost_curves(
    runs: DataFrame, delta: float = 0.2, min_runs: int = 50
) -> DataFrame:
    """Fit ``cost = factor * hours ** a * memory ** b`` for each framework.

    Uses Huber loss in log space, so a residual larger than ``delta`` has no more influence on
    the fit than one equal to ``delta``.
    """
    columns = ("training_hours", "gpu_memory_gb", "cost_usd")
    log_values = deduplicate_runs(runs, "framework", *columns).select(
        "framework", *[log(name).alias(name) for name in columns]
    )
    training_data = materialize(log_values.dropna(subset=columns))
    fits = huber_fit(
        training_data, ["framework"], columns[:2], columns[2], delta, min_runs
    )
    coefficients = col("coefficients")
    return fits.select(
        "framework",
        col("cnt").alias("run_count"),
        exp(coefficients[0]).alias("price_factor"),
        coefficients[1].alias("hours_exponent"),
        coefficients[2].alias("memory_exponent"),
        "mean_loss",
    )


def find_duration_outliers(runs: DataFrame) -> DataFrame:
    """Return runs far slower or faster than predicted from dataset size, epochs and GPU memory.

    The regression is linear in log space. The fit excludes runs the rules already flag as too long.
    """
    columns = ("dataset_size", "num_epochs", "gpu_memory_gb", "training_hours")
    eligible = deduplicate_runs(runs, "model_name", *columns).filter(
        "training_hours > 0 AND dataset_size >= 100 AND num_epochs > 0 AND gpu_memory_gb > 0"
    )
    log_columns = {f"ln_{name}": log(name) for name in columns}
    points = materialize(eligible).withColumns(log_columns)
    expected_hours = zscore = lit(None).cast("double")
    if covariance := Covariance.fit(
        points.filter("training_hours <= 100"), list(log_columns)
    ):
        fit = covariance.regress_last()
        expected_hours = exp(fit.prediction)
        zscore = (col("ln_training_hours") - fit.prediction) / fit.residual_stddev
    return points.filter(F.abs(zscore) > Z_THRESHOLD).select(
        "run_id",
        "model_name",
        "training_hours",
        expected_hours.alias("expected_hours"),
        zscore.alias("residual_zscore"),
    )


def compute_signal_odds_ratios(
    runs: DataFrame, reviews: DataFrame, penalty: float = 0.005
) -> DataFrame:
    """Estimate each signal's odds ratio for a fault verdict among reviewed runs."""
    deduped = materialize(deduplicate_runs(runs, *KEY_METRICS))
    signals = RUN_SCORECARD.signals(RUN_SCORECARD.fit(deduped))
    reviewed = deduped.join(get_latest_verdicts(reviews), "run_id").withColumns(
        {name: is_true(condition) for name, condition in signals.items()}
    )
    weights = fit_signal_weights(reviewed, list(signals), "is_fault", penalty)
    rows = [
        (name, weights and math.exp(weights[name])) for name in (*signals, "intercept")
    ]
    return create_local_df(
        runs.sparkSession, rows, "signal_name string, odds_ratio double"
    )


def compute_anomaly_scores(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each run's unsupervised ``anomaly_score`` with its review verdict, if any."""
    deduped = materialize(deduplicate_runs(runs, *MEASURES))
    score = learn_anomaly_score(deduped, MEASURES)
    scores = deduped.select("run_id", score.alias("anomaly_score"))
    return scores.join(
        get_latest_verdicts(reviews).select("run_id", "is_fault"), "run_id", "left"
    )


def cluster_outliers(runs: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster z-score outliers by their signed z-scores, using only runs with all key metrics."""
    complete_runs = get_complete_runs(runs, KEY_METRICS)
    zscores = {
        f"{SHORT_NAMES[metric]}_z": coalesce(stats.zscore(col(metric)), lit(0.0))
        for metric, stats in fit_baseline(complete_runs, KEY_METRICS).items()
    }
    scored = complete_runs.withColumns(zscores).select("run_id", *zscores)
    outliers = materialize(
        scored.filter(any_of(F.abs(name) > Z_THRESHOLD for name in zscores))
    )
    return cluster_rows(outliers, list(zscores), num_clusters)
