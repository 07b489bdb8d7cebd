"""Per-model statistics, updated incrementally as runs arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from runsieve.analyses.runs import RUN_SCORECARD, with_likely_cause
from runsieve.functions.logic import count_true
from runsieve.functions.times import parse_time
from runsieve.operators.baseline import MetricStats
from runsieve.operators.detectors import Z_THRESHOLD
from runsieve.operators.joins import has_hot_key, salted_join
from runsieve.operators.profile import profile
from runsieve.operators.wide_profiles import (
    merge_profiles,
    unpivot_profile,
    wide_moments,
    with_earlier_profile,
)
from runsieve.schema import KEY_METRICS
from runsieve.sources.scratch import materialize
from runsieve.streaming.base import TableUpdatingJob
from runsieve.streaming.shelves import DAY, explode_periods, time_partition

_MODEL_METRIC = ("model_name", "metric")
_MODEL_DAY = ("model_name", "run_day")
_PERIOD = ("length", "period")

# Maps each daily baseline column to its metric.
_BASELINE = {
    f"earlier_{m}_{name}": m for m in KEY_METRICS for name in ("cnt", "mean", "stddev")
}

# Profiles are much wider than their input runs, so their tasks are sized by row count.
_RUNS_PER_TASK = 100_000


class RunningProfile(TableUpdatingJob):
    """Maintains a running profile of each model's key metrics, with constant state per model."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._profiles = self._table("profiles", key=_MODEL_METRIC)

    def _prepare(self, runs: DataFrame) -> DataFrame:
        return profile(runs, KEY_METRICS, ["model_name"])

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._profiles.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._profiles.read()


class AdaptiveScoring(TableUpdatingJob):
    """Scores each new run against its model's runs on all earlier days, then updates the baseline.

    A run scores one point per violated domain rule, and one per key metric more than three standard
    deviations from its model's mean once the model has ``min_history`` values for that metric. Runs
    that violate a rule are excluded from the baseline, so a burst of faults cannot contaminate it.

    Runs that arrive in date order get the same scores regardless of batching. A late run is scored
    against the days before its own and contributes to the baseline for runs that arrive with or
    after it, but stored scores are never recomputed. A run without a valid timestamp is scored by
    the rules alone. Runs are deduplicated against the stored scores for the same day.
    """

    def __init__(self, spark: SparkSession, output: str, min_history: int = 10):
        super().__init__(spark, output)
        self._min_history = min_history
        self._scores = self._shelved_table("scores")
        self._profiles = self._shelved_table("profiles", key=["model_name", *_PERIOD])

    def _prepare(self, runs: DataFrame) -> DataFrame:
        day = parse_time("run_timestamp").cast("date").cast("string")
        return with_likely_cause(runs).select(
            "run_id",
            "model_name",
            *KEY_METRICS,
            count_true(RUN_SCORECARD.rule_signals().values()).alias("rule_score"),
            "likely_cause",
            day.alias("run_day"),
            time_partition(day),
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        new_runs = self._scores.unseen(batch, "run_id", batch_id)
        profiles = materialize(
            _with_baselines(self._learn(new_runs, batch_id)).filter("is_new")
        )
        self._scores.append(materialize(self._score(new_runs, profiles)), batch_id)
        self._profiles.append(profiles.drop("is_new", *_BASELINE), batch_id)

    def _learn(self, runs: DataFrame, batch_id: int) -> DataFrame:
        """Return each model's profiles in the affected partitions, flagged ``is_new`` if updated.

        Most days have one or two runs, which are smaller than their profile, so small models' runs
        are shuffled unaggregated. Hot-key models are pre-aggregated to at most one row per day.
        """
        valid_metrics = [
            when(col("rule_score") == 0, col(m)).alias(m) for m in KEY_METRICS
        ]
        dated_runs = runs.select(
            "model_name", col("run_day").alias("part"), *valid_metrics
        )
        dated_runs = dated_runs.dropna(subset="part")
        is_hot = has_hot_key(dated_runs, ["model_name"])
        num_tasks = 1 + dated_runs.count() // _RUNS_PER_TASK
        small_model_profiles = _daily_profiles(
            dated_runs.filter(~is_hot).repartition(num_tasks, "model_name")
        )
        other_profiles = _daily_profiles(dated_runs.filter(is_hot))
        if batch_id > 0:
            lookup_keys = dated_runs.select("model_name", explode_periods("part")).drop(
                *_PERIOD
            )
            stored = self._profiles.maybe_matching(lookup_keys, batch_id)
            stored = stored.withColumns({"part": col("period"), "is_new": lit(False)})
            other_profiles = other_profiles.union(stored.select(other_profiles.columns))
        partials = small_model_profiles.union(
            other_profiles.repartition(num_tasks, "model_name")
        )
        # Roll up only new daily profiles to their month and year. Stored ones are already included.
        periods = partials.select("*", explode_periods("part"))
        periods = periods.filter("is_new OR length = length(part)")
        window = Window.partitionBy("model_name", "shelf").orderBy(*_PERIOD)
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        affected = periods.withColumn(
            "is_touched", F.max("is_new").over(window)
        ).filter("is_touched")
        keys = ["model_name", "shelf", *_PERIOD]
        return merge_profiles(
            affected, KEY_METRICS, keys, F.max("is_new").alias("is_new")
        )

    def _score(self, runs: DataFrame, profiles: DataFrame) -> DataFrame:
        baseline_cols = [
            when(col(f"earlier_{metric}_cnt") >= self._min_history, col(name)).alias(
                name
            )
            for name, metric in _BASELINE.items()
        ]
        daily_baselines = profiles.select(
            "model_name", col("period").alias("run_day"), *baseline_cols
        )
        joined = salted_join(
            runs,
            daily_baselines.dropna("all", subset=list(_BASELINE)),
            _MODEL_DAY,
            "left",
        )
        baseline = {
            m: MetricStats.in_columns(prefix=f"earlier_{m}_") for m in KEY_METRICS
        }
        zscores = [
            F.abs(stats.zscore(col(metric))) for metric, stats in baseline.items()
        ]
        score = col("rule_score") + count_true(z > Z_THRESHOLD for z in zscores)
        return joined.select(
            "run_id",
            "model_name",
            col("run_day").cast("date"),
            greatest(lit(0), *[s.cnt for s in baseline.values()]).alias(
                "history_count"
            ),
            greatest(*zscores).alias("max_zscore"),
            score.alias("outlier_score"),
            "likely_cause",
            "shelf",
        )

    def result(self) -> DataFrame:
        return self._scores.read()

    def baselines(self) -> DataFrame:
        """Return the current statistics per model, metric and ``period`` (day, month or year)."""
        profiles = self._profiles.read().select(
            "model_name", "period", unpivot_profile(KEY_METRICS)
        )
        keys = [*_MODEL_METRIC, "period"]
        return profiles.select(*keys, *profiles.drop(*keys).columns)


def _daily_profiles(runs: DataFrame) -> DataFrame:
    profiles = runs.groupBy("model_name", "part").agg(*wide_moments(KEY_METRICS))
    return profiles.withColumn("is_new", lit(True))


def _with_baselines(profiles: DataFrame) -> DataFrame:
    """Add ``_BASELINE`` columns to each daily profile, aggregated over the model's earlier days.

    A month or year with new runs is skipped, because its days or months are also in ``profiles``.
    The remaining rows cover the model's full history exactly once.
    """
    is_day = col("length") == DAY
    window = Window.partitionBy("model_name").orderBy("period")
    baselines = with_earlier_profile(
        profiles, KEY_METRICS, window, is_day | ~col("is_new")
    )
    return baselines.withColumns({name: when(is_day, col(name)) for name in _BASELINE})
