"""Detection of outliers that global, univariate tests miss. Runs are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from runsieve.analyses.runs import (
    IQR_METRICS,
    MEASURES,
    deduplicate_runs,
    get_complete_runs,
)
from runsieve.functions.times import parse_time
from runsieve.operators import detectors
from runsieve.operators.baseline import (
    QUARTILES,
    MetricStats,
    fit_baseline,
    group_quantiles,
)
from runsieve.operators.covariance import Covariance
from runsieve.operators.detectors import Z_THRESHOLD, out_of_range_side
from runsieve.operators.frames import unpivot_metrics
from runsieve.operators.joins import Lookup
from runsieve.operators.neighbours import isolated_points
from runsieve.operators.profile import profile
from runsieve.schema import KEY_METRICS
from runsieve.sources.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
MAHALANOBIS_LIMIT = 20.515

_MODEL_METRIC_KEYS = ("model_name", "metric")
_MEASUREMENT_COLUMNS = ("run_id", "metric", "model_name", "metric_value")


def find_model_zscore_outliers(runs: DataFrame) -> DataFrame:
    """Return one row per run and key metric over three standard deviations from its model's mean."""
    deduped = deduplicate_runs(runs, "model_name", *KEY_METRICS)
    model_stats = profile(deduped, KEY_METRICS, ["model_name"])
    stats_lookup = Lookup(
        model_stats.select(*_MODEL_METRIC_KEYS, "mean", "stddev"), _MODEL_METRIC_KEYS
    )
    zscore = F.abs(MetricStats.in_columns().zscore(col("metric_value")))
    return (
        stats_lookup.join(unpivot_metrics(runs, ["run_id", "model_name"], KEY_METRICS))
        # In small groups a z-score can equal the threshold; round to ignore floating-point error.
        .filter((zscore > Z_THRESHOLD) & (F.round(zscore, 6) > Z_THRESHOLD))
        .select(
            *_MEASUREMENT_COLUMNS,
            col("mean").alias("group_mean"),
            col("stddev").alias("group_stddev"),
            zscore.alias("zscore"),
        )
        .distinct()
    )


def find_model_iqr_outliers(runs: DataFrame) -> DataFrame:
    """Return one row per run and metric outside its model's exact IQR fences."""
    deduped = materialize(deduplicate_runs(runs, "model_name", *IQR_METRICS))
    values = unpivot_metrics(deduped, ["run_id", "model_name"], IQR_METRICS)
    lower, upper = MetricStats.in_columns(QUARTILES).fences()
    fences = group_quantiles(
        values, _MODEL_METRIC_KEYS, "metric_value", QUARTILES
    ).select(
        *_MODEL_METRIC_KEYS, lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    side = out_of_range_side("metric_value", col("lower_fence"), col("upper_fence"))
    flagged = Lookup(fences, _MODEL_METRIC_KEYS).join(values).withColumn("side", side)
    return flagged.dropna(subset="side").select(
        *_MEASUREMENT_COLUMNS, "lower_fence", "upper_fence", "side"
    )


def find_hourly_cost_outliers(runs: DataFrame) -> DataFrame:
    """Return runs whose hourly cost is outside the IQR fences for their framework and GPU memory."""
    peer_keys = ("framework", "gpu_memory_gb")
    probabilities = (0.5, *QUARTILES)
    hourly_costs = materialize(
        deduplicate_runs(runs, *peer_keys, "cost_usd", "training_hours")
        .filter("cost_usd IS NOT NULL AND training_hours > 0")
        .select(
            "run_id",
            *peer_keys,
            try_divide("cost_usd", "training_hours").alias("hourly_cost"),
        )
    )
    stats_lookup = Lookup(
        group_quantiles(hourly_costs, peer_keys, "hourly_cost", probabilities),
        peer_keys,
    )
    peer_stats = MetricStats.in_columns(probabilities)
    flagged = stats_lookup.join(hourly_costs).select(
        *hourly_costs.columns,
        peer_stats.quantile(0.5).alias("peer_median"),
        peer_stats.cnt.alias("peer_count"),
        out_of_range_side("hourly_cost", *peer_stats.fences()).alias("side"),
    )
    return flagged.dropna(subset="side")


def find_robust_zscore_outliers(runs: DataFrame) -> DataFrame:
    """Return one row per run and key metric whose absolute MAD-based z-score exceeds 3.5."""
    deduped = materialize(deduplicate_runs(runs, *KEY_METRICS))
    return detectors.mad_outliers(deduped, ["run_id"], KEY_METRICS)


def find_mahalanobis_outliers(runs: DataFrame) -> DataFrame:
    """Find outliers among complete runs by Mahalanobis distance, which accounts for correlations."""
    complete_runs = get_complete_runs(runs, MEASURES)
    covariance = Covariance.fit(complete_runs, MEASURES)
    distance_squared = (
        covariance.distance_squared() if covariance else lit(None).cast("double")
    )
    scored = complete_runs.select(
        "run_id", "model_name", distance_squared.alias("distance_squared")
    )
    return scored.filter(col("distance_squared") > MAHALANOBIS_LIMIT)


def find_isolated_runs(
    runs: DataFrame, radius: float = 0.5, min_neighbours: int = 5
) -> DataFrame:
    """Return complete runs with too few neighbours within ``radius`` standard deviations."""
    complete_runs = get_complete_runs(runs, KEY_METRICS)
    zscores = {
        metric: coalesce(stats.zscore(col(metric)), lit(0.0))
        for metric, stats in fit_baseline(complete_runs, KEY_METRICS).items()
    }
    standardized = complete_runs.withColumns(zscores)
    isolated = isolated_points(
        standardized, "run_id", KEY_METRICS, radius, min_neighbours
    )
    return isolated.select("run_id", "model_name", col("neighbour_count").cast("int"))


def find_limit_violations(runs: DataFrame, limits: DataFrame) -> DataFrame:
    """Return one row per run and user-defined limit that it violates.

    A limit applies to one model, or all if its ``model_name`` is null, from ``valid_from`` until
    ``valid_to`` (exclusive). Each run is exploded to its model name and null to allow an equi-join.
    """
    scopes = array_distinct(array("model_name", lit(None)))
    scoped = runs.withColumn("run_time", parse_time("run_timestamp")).withColumn(
        "scope", explode(scopes)
    )
    values = unpivot_metrics(
        scoped, ["run_id", "model_name", "run_time", "scope"], MEASURES
    )
    side = out_of_range_side("metric_value", col("lower_limit"), col("upper_limit"))
    return (
        Lookup(limits.withColumnRenamed("model_name", "scope"), ["scope", "metric"])
        .join(values)
        .filter(side.isNotNull())
        .filter("valid_from IS NULL OR valid_from <= run_time")
        .filter("valid_to IS NULL OR run_time < valid_to")
        .select(
            "run_id",
            "limit_id",
            "model_name",
            "metric",
            "metric_value",
            side.alias("side"),
        )
        .distinct()
    )


def find_spend_spikes(
    runs: DataFrame,
    lookback_days: int = 28,
    min_days: int = 7,
    fallback_ratio: float = 1.5,
) -> DataFrame:
    """Find days when a framework's total cost spikes relative to the previous ``lookback_days``.

    This catches a surge in run volume even if no single run is an outlier. Days without cost data
    are excluded from the history, which must contain at least ``min_days``. If the history has
    zero variance, ``zscore`` is null and a spike is a cost above ``fallback_ratio`` times the mean.
    """
    with_day = runs.withColumn("run_day", parse_time("run_timestamp").cast("date"))
    daily_costs = (
        deduplicate_runs(with_day, "framework", "run_day", "cost_usd")
        .dropna(subset=["run_day", "cost_usd"])
        .groupBy("framework", "run_day")
        .agg(count("*").alias("run_count"), F.sum("cost_usd").alias("total_cost"))
    )
    # Window partitions stay small: one row per day, regardless of the framework's run count.
    window = (
        Window.partitionBy("framework")
        .orderBy(unix_date("run_day"))
        .rangeBetween(-lookback_days, -1)
    )
    rolling_stats = daily_costs.withColumns(
        {
            "history_days": count("*").over(window),
            "usual_cost": avg("total_cost").over(window),
            "spread": stddev_samp("total_cost").over(window),
        }
    )
    excess = col("total_cost") - col("usual_cost")
    baseline = F.abs("usual_cost")
    # Use a tolerance: summation order can introduce floating-point error between equal totals.
    zscore = when(col("spread") > 1e-9 * baseline, excess / col("spread"))
    is_spike = coalesce(zscore > Z_THRESHOLD, excess > (fallback_ratio - 1) * baseline)
    spikes = rolling_stats.filter((col("history_days") >= min_days) & is_spike)
    return spikes.withColumn("zscore", zscore).drop("spread")
