"""Streaming jobs that monitor evaluations of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
    window,
)

from runsieve.functions.logic import is_true
from runsieve.functions.numeric import finite_or_null, is_finite
from runsieve.functions.times import parse_time
from runsieve.operators.joins import bloom_prefilter, salted_join
from runsieve.sources.scratch import materialize
from runsieve.streaming.base import TableUpdatingJob, merge_new_rows
from runsieve.streaming.shelves import MONTH, time_partition


class EvaluationWindows(TableUpdatingJob):
    """Aggregates accuracy per environment over 24-hour windows that slide every six hours.

    Evaluations with a missing timestamp, or received more than a day after their event time, are
    quarantined. There is no watermark, so all others are included however late their files arrive.
    Duplicates share ``received_at``, so they are detected using the stored IDs for that day.
    """

    _WINDOW = ("environment", "window_start")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._seen = self._shelved_table("seen")
        self._windows = self._shelved_table("windows", key=self._WINDOW)
        self._set_aside = self._table("set_aside")

    def _prepare(self, evaluations: DataFrame) -> DataFrame:
        return evaluations.select("*", time_partition("received_at"))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        new_evaluations = self._seen.unseen(batch, "eval_id", batch_id)
        is_on_time = is_true(expr("received_at <= evaluated_at + INTERVAL 24 HOURS"))
        accuracy = finite_or_null("metrics.accuracy")
        increments = new_evaluations.filter(is_on_time).select(
            "environment",
            window("evaluated_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            lit(1).cast("bigint").alias("eval_count"),
            accuracy.isNotNull().cast("bigint").alias("measured_count"),
            accuracy.alias("accuracy_sum"),
            accuracy.alias("min_accuracy"),
        )
        partials = increments.select("*", time_partition("window_start", MONTH))
        keys = [*self._WINDOW, "shelf"]
        if batch_id > 0:
            partials = partials.unionByName(
                self._windows.matching(partials.select(keys), batch_id)
            )
        totals = partials.groupBy(keys).agg(
            *[
                F.sum(name).alias(name)
                for name in ("eval_count", "measured_count", "accuracy_sum")
            ],
            F.min("min_accuracy").alias("min_accuracy"),
        )
        self._windows.append(materialize(totals), batch_id)
        self._set_aside.append(
            new_evaluations.filter(~is_on_time).drop("shelf"), batch_id
        )
        self._seen.append(new_evaluations.select("eval_id", "shelf"), batch_id)

    def result(self) -> DataFrame:
        mean = try_divide("accuracy_sum", "measured_count").alias("mean_accuracy")
        windows = self._windows.read()
        return windows.select(
            *self._WINDOW, "eval_count", "measured_count", mean, "min_accuracy"
        )

    def set_aside(self) -> DataFrame:
        """Return the evaluations quarantined for arriving late or missing a timestamp."""
        return self._set_aside.read()


class ServingGapAlerts(TableUpdatingJob):
    """Alerts when serving accuracy is over ``max_gap`` below training within ``fresh_days``.

    Either side of the join may arrive arbitrarily late, so a stream-stream join could never evict
    its state. Instead, both sides are stored in a table partitioned by day, and each batch looks
    up its run IDs only in the partitions that can contain a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        fresh_days: int = 7,
        max_gap: float = 0.1,
    ):
        super().__init__(spark, output)
        self._fresh = f"INTERVAL {fresh_days:d} DAYS"
        self._max_gap = max_gap
        self._history = self._shelved_table("history")
        self._alerts = self._table("alerts")

    def _prepare(self, runs: DataFrame, evaluations: DataFrame) -> DataFrame:
        training_events = runs.select(
            "run_id", "model_name", parse_time("run_timestamp").alias("at"), "accuracy"
        )
        serving_events = evaluations.select(
            "run_id", "eval_id", col("evaluated_at").alias("at"), "metrics.accuracy"
        )
        return (
            training_events.unionByName(serving_events, allowMissingColumns=True)
            .filter(isnotnull("run_id") & isnotnull("at") & is_finite("accuracy"))
            .select("*", time_partition("at"))
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        events = merge_new_rows(
            batch, self._related(batch, batch_id) if batch_id > 0 else None
        )
        self._alerts.append(self._new_alerts(events), batch_id)
        self._history.append(events.filter("is_new").drop("is_new"), batch_id)

    def _related(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the stored rows that join with or duplicate a row in the batch.

        Candidate days and run IDs are filtered separately, because the set of (day, run ID) pairs
        would be many times larger than the batch.
        """
        days = batch.selectExpr(
            "date(at) AS day", "eval_id IS NULL AS is_run"
        ).distinct()
        range_end = f"IF(is_run, day + {self._fresh}, day - {self._fresh})"
        candidate_days = days.select(
            explode(expr(f"sequence(day, {range_end})")).alias("day")
        )
        stored = self._history.on_shelves(
            candidate_days.select(time_partition("day")), batch_id
        )
        return bloom_prefilter(stored, batch.select("run_id"))

    def _new_alerts(self, events: DataFrame) -> DataFrame:
        training_events = events.filter("eval_id IS NULL").select(
            "run_id", struct("model_name", "at", "accuracy", "is_new").alias("run")
        )
        pairs = salted_join(
            events.filter("eval_id IS NOT NULL"), training_events, ["run_id"]
        )
        return (
            pairs.filter("is_new OR run.is_new")
            .filter(f"at BETWEEN run.at AND run.at + {self._fresh}")
            .filter(col("run.accuracy") - col("accuracy") > self._max_gap)
            .select(
                "eval_id",
                "run_id",
                "run.model_name",
                col("run.accuracy").alias("trained_accuracy"),
                col("accuracy").alias("served_accuracy"),
            )
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
