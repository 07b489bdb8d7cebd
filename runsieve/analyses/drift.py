"""Accuracy drift across a model's runs, beyond simple run-to-run deltas.

Runs are deduplicated. A series is one model's runs, ordered as in ``build_model_series``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    rint,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from runsieve.analyses.runs import (
    RUN_SCORECARD,
    SERIES_KEYS,
    SERIES_TIME,
    deduplicate_runs,
    build_model_series,
)
from runsieve.functions.logic import any_of, is_true
from runsieve.functions.times import UNKNOWN_MONTH, month_of, parse_time, week_start
from runsieve.operators.baseline import group_quantiles
from runsieve.operators.detectors import Z_THRESHOLD
from runsieve.operators.drift import (
    DRIFT_THRESHOLD,
    delta_from_previous,
    drift_flag,
    with_previous,
)
from runsieve.operators.frames import nullify_non_finite, unpivot_metrics
from runsieve.operators.joins import Lookup
from runsieve.operators.segments import CutRule, detect_segments
from runsieve.operators.shifts import ks_distances, population_stability
from runsieve.operators.smoothing import exponential_smoothing
from runsieve.schema import KEY_METRICS
from runsieve.sources.scratch import materialize

# The two-sample Kolmogorov-Smirnov coefficient at the 5% significance level.
_KS_COEFFICIENT = 1.358


def _get_runs_with_accuracy(runs: DataFrame) -> DataFrame:
    return deduplicate_runs(runs, "model_name", "run_timestamp", "accuracy").dropna(
        subset="accuracy"
    )


def _get_runs_with_valid_accuracy(runs: DataFrame) -> DataFrame:
    return _get_runs_with_accuracy(runs).filter("accuracy >= 0 AND accuracy < 0.999")


def _with_baseline_accuracy(runs: DataFrame) -> DataFrame:
    medians = group_quantiles(runs, SERIES_KEYS, "accuracy", [0.5])
    baseline = medians.select(*SERIES_KEYS, col("p50").alias("usual_accuracy"))
    return Lookup(baseline, SERIES_KEYS).join(runs)


def compute_instability_by_model(runs: DataFrame) -> DataFrame:
    """Compute each model's drift rate and worst accuracy change between consecutive runs."""
    series = runs.select(*SERIES_KEYS, *SERIES_TIME, "run_id", "accuracy")
    delta = delta_from_previous("accuracy")
    worst = F.min(when(delta.isNotNull(), struct(delta.alias("change"), "run_id")))
    drops = count_if(delta < -DRIFT_THRESHOLD)
    gains = count_if(delta > DRIFT_THRESHOLD)
    return (
        with_previous(series, SERIES_KEYS, SERIES_TIME, "run_id", ["accuracy"])
        .groupBy("model_name")
        .agg(
            count("*").alias("run_count"),
            count(delta).alias("comparison_count"),
            drops.alias("drop_count"),
            gains.alias("gain_count"),
            try_divide(drops + gains, count(delta)).alias("drift_rate"),
            worst["change"].alias("worst_change"),
            worst["run_id"].alias("worst_run_id"),
        )
    )


def compute_valid_run_drift(runs: DataFrame) -> DataFrame:
    """Compute drift between consecutive valid runs (non-null accuracy, no rule violations).

    Runs are grouped by the latest valid run preceding them. Each group contains the invalid runs
    that follow it and at most one valid run, the next one, which is used for the comparison.
    """
    violates_rule = is_true(any_of(RUN_SCORECARD.rule_signals().values()))
    masked = nullify_non_finite(runs).withColumn(
        "accuracy", when(~violates_rule, col("accuracy"))
    )
    valid_run = when(col("accuracy").isNotNull(), struct("run_id", "accuracy"))
    deduped = materialize(
        deduplicate_runs(masked, "model_name", "run_timestamp", "accuracy")
    )
    with_prev_valid = build_model_series(deduped).latest_before(
        deduped, valid_run, "anchor"
    )
    prev_columns = [
        col("anchor")[name].alias(f"prev_{name}") for name in ("run_id", "accuracy")
    ]
    pairs = with_prev_valid.groupBy("model_name", *prev_columns).agg(
        F.max(valid_run).alias("sound"), (count("*") - 1).alias("skipped_runs")
    )
    delta = delta_from_previous("accuracy")
    return (
        pairs.select("*", "sound.*")
        .filter(F.abs(delta) > DRIFT_THRESHOLD)
        .select(
            "run_id",
            "model_name",
            "prev_run_id",
            "accuracy",
            "prev_accuracy",
            F.round(delta, 4).alias("accuracy_delta"),
            "skipped_runs",
        )
    )


def find_rolling_outliers(
    runs: DataFrame, window_size: int = 30, min_periods: int = 10
) -> DataFrame:
    """Return runs with accuracy over three standard deviations from the preceding window's mean."""
    accuracy_runs = materialize(_get_runs_with_accuracy(runs))
    rolling_stats = build_model_series(accuracy_runs).trailing(
        accuracy_runs,
        window_size,
        {
            "history_count": count("accuracy"),
            "history_mean": avg("accuracy"),
            "history_stddev": stddev_samp("accuracy"),
        },
    )
    zscore = try_divide(col("accuracy") - col("history_mean"), "history_stddev")
    is_outlier = (F.abs(zscore) > Z_THRESHOLD) & (
        F.round(F.abs(zscore), 6) > Z_THRESHOLD
    )
    return rolling_stats.filter(
        (col("history_count") >= min_periods) & is_outlier
    ).select(
        "run_id",
        "model_name",
        "accuracy",
        col("history_count").cast("int"),
        "history_mean",
        "history_stddev",
        zscore.alias("zscore"),
    )


def smooth_accuracy(runs: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smooth non-null accuracy per model and flag drift from the previous level."""
    smoothed = exponential_smoothing(
        _get_runs_with_accuracy(runs), build_model_series(runs), "accuracy", alpha
    )
    residual = F.round(col("accuracy") - col("prev_smoothed"), 8)
    return smoothed.select(
        "run_id",
        "model_name",
        "accuracy",
        col("smoothed").alias("smoothed_accuracy"),
        drift_flag(residual).alias("drift_flag"),
    )


def find_low_accuracy_episodes(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find episodes of consecutive runs more than 0.1 below their model's median accuracy.

    Uses gaps-and-islands grouping: low runs with the same count of prior good runs form an episode.
    """
    accuracy_runs = materialize(_get_runs_with_accuracy(runs))
    is_low = col("usual_accuracy") - col("accuracy") > DRIFT_THRESHOLD
    terms = {"position": lit(1), "good_runs": (~is_low).cast("int")}
    series = build_model_series(accuracy_runs)
    cumulative = series.running_sums(
        _with_baseline_accuracy(accuracy_runs), terms, totals=["position"]
    )
    episodes = (
        cumulative.filter(is_low)
        .groupBy("model_name", "usual_accuracy", "good_runs")
        .agg(
            min_by("run_id", "position").alias("first_run_id"),
            max_by("run_id", "position").alias("last_run_id"),
            count("*").alias("run_count"),
            F.min("accuracy").alias("lowest_accuracy"),
            (F.max("position") < F.max("position_total")).alias("recovered"),
        )
    )
    return episodes.filter(col("run_count") >= min_runs).select(
        "model_name",
        "first_run_id",
        "last_run_id",
        "run_count",
        "usual_accuracy",
        "lowest_accuracy",
        "recovered",
    )


def detect_cusum_declines(
    runs: DataFrame, allowance: float = 0.02, threshold: float = 0.5
) -> DataFrame:
    """Detect episodes of cumulative accuracy decline, even if no single run is an outlier.

    Implements Page's (1954) CUSUM. Each run adds its shortfall from the model's median, minus
    ``allowance``, to a deficit floored at zero. An episode lasts while the deficit is positive
    and is reported if the deficit exceeds ``threshold``. The deficit equals the running sum minus
    its running minimum, which avoids a sequential pass. Sums use integer millionths (fixed point),
    so they do not depend on summation order.
    """
    valid_runs = materialize(_get_runs_with_valid_accuracy(runs))
    series = build_model_series(valid_runs)
    shortfall = col("usual_accuracy") - col("accuracy") - allowance
    terms = {"position": lit(1), "total": rint(shortfall * 1e6).cast("bigint")}
    cumulative = materialize(
        series.running_sums(_with_baseline_accuracy(valid_runs), terms)
    )
    # Ties for the minimum go to the latest position, so it also identifies the episode that follows.
    points = cumulative.withColumn("point", expr("struct(total, -position AS age)"))
    running_min = expr("least(lowest, struct(0L AS total, 0L AS age))")
    in_deficit = (
        series.running_min(points, "point", "lowest")
        .withColumns(
            {
                "deficit": (col("total") - running_min["total"]) / 1e6,
                "spell": running_min["age"],
            }
        )
        .filter("deficit > 0")
    )
    alarm_position = when(col("deficit") > threshold, col("position"))
    episodes = in_deficit.groupBy("model_name", "usual_accuracy", "spell").agg(
        min_by("run_id", "position").alias("first_run_id"),
        min_by("run_id", alarm_position).alias("alarm_run_id"),
        max_by("run_id", "position").alias("last_run_id"),
        count("*").alias("run_count"),
        F.max("deficit").alias("peak_deficit"),
    )
    return episodes.dropna(subset="alarm_run_id").drop("spell")


def segment_accuracy(runs: DataFrame, rule: CutRule = CutRule()) -> DataFrame:
    """Split each model's valid accuracy values into segments with a stable mean."""
    series = build_model_series(runs)
    segments = detect_segments(
        _get_runs_with_valid_accuracy(runs), series, "run_id", "accuracy", rule
    )
    return segments.select(
        "model_name",
        col("segment_no").cast("int"),
        col("first_key").alias("first_run_id"),
        col("last_key").alias("last_run_id"),
        col("size").alias("run_count"),
        col("mean").alias("mean_accuracy"),
    )


def compute_weekly_medians(runs: DataFrame) -> DataFrame:
    """Compute each model's weekly median accuracy and compare it to its previous week with runs."""
    with_week = runs.withColumn("week_start", week_start(parse_time("run_timestamp")))
    deduped = deduplicate_runs(with_week, "model_name", "week_start", "accuracy")
    weekly = materialize(deduped.drop("run_id"))
    medians = group_quantiles(
        weekly.dropna(subset="week_start"),
        ["model_name", "week_start"],
        "accuracy",
        [0.5],
    )
    # Window partitions stay small: one row per week, regardless of the model's run count.
    model_window = Window.partitionBy("model_name").orderBy("week_start")
    with_prev_week = medians.select(
        "model_name",
        "week_start",
        col("cnt").alias("run_count"),
        col("p50").alias("median_accuracy"),
        lag("week_start").over(model_window).alias("prev_week_start"),
        lag("p50").over(model_window).alias("prev_median"),
    )
    flag = when(isnull("prev_week_start"), "first_week").otherwise(
        drift_flag(col("median_accuracy") - col("prev_median"))
    )
    return with_prev_week.withColumn("drift_flag", flag)


def compute_monthly_psi(runs: DataFrame, first_month: str = "2025-04") -> DataFrame:
    """Compute monthly PSI per key metric from ``first_month`` on, against all months before it."""
    with_month = runs.withColumn("run_month", month_of("run_timestamp"))
    deduped = materialize(
        deduplicate_runs(with_month, "run_month", *KEY_METRICS).drop("run_id")
    )
    month = col("run_month")
    return population_stability(
        deduped.filter(month != UNKNOWN_MONTH),
        KEY_METRICS,
        "run_month",
        month < first_month,
    )


def run_ks_tests(
    runs: DataFrame, split_date: str = "2025-07-01", min_runs: int = 10
) -> DataFrame:
    """Run per-model KS tests for a shift in accuracy and loss starting at ``split_date``."""
    is_after = parse_time("run_timestamp") >= lit(split_date).cast("timestamp_ntz")
    labelled = runs.withColumn("is_after", is_after)
    metrics = ("accuracy", "loss")
    deduped = materialize(
        deduplicate_runs(labelled, "model_name", "is_after", *metrics).drop("run_id")
    )
    values = unpivot_metrics(
        deduped.dropna(subset="is_after"), ["model_name", "is_after"], metrics
    )
    distances = ks_distances(
        values, ["model_name", "metric"], "metric_value", col("is_after")
    )
    m = col("before_count").cast("double")
    n = col("after_count").cast("double")
    critical_value = _KS_COEFFICIENT * sqrt(try_divide(m + n, m * n))
    return distances.filter(least(m, n) >= min_runs).withColumn(
        "shifted", col("ks_distance") > critical_value
    )
