"""Streaming drift alerts that handle late-arriving runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from runsieve.analyses.runs import SERIES_ORDER, build_model_series
from runsieve.functions.numeric import finite_or_null
from runsieve.operators.drift import DRIFT_THRESHOLD, delta_from_previous
from runsieve.sources.scratch import materialize
from runsieve.streaming.base import TableUpdatingJob, merge_new_rows
from runsieve.streaming.shelves import explode_periods, time_partition

_MODEL_PERIOD_KEY = ("model_name", "length", "period")
_RUN_FIELDS = ("run_id", "run_timestamp", "accuracy")


class DriftAlerts(TableUpdatingJob):
    """Maintains alerts on run-to-run accuracy changes, regardless of arrival order.

    A new run affects only itself and the next run. Each adjacent run is either on the same day or
    is a boundary run: the first or last run of a day in the same month, of a month in the same
    year, or of a year. A batch therefore rereads only the affected days and those boundary runs.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._history = self._shelved_table("history")
        self._ends = self._shelved_table("ends", key=_MODEL_PERIOD_KEY)
        self._alerts = self._table("alerts", key=["run_id"])

    def _prepare(self, runs: DataFrame) -> DataFrame:
        return runs.withColumn("accuracy", finite_or_null("accuracy")).select(
            "model_name", *_RUN_FIELDS
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        boundaries, neighbours = None, None
        if batch_id > 0:
            boundaries = self._stored_ends(batch, batch_id)
            neighbours = self._surroundings(batch, boundaries, batch_id)
        runs = merge_new_rows(batch, neighbours)
        new_runs = runs.filter("is_new").select(
            *batch.columns, time_partition("run_timestamp")
        )
        self._alerts.append(_alert_updates(runs), batch_id)
        self._ends.append(
            materialize(_period_boundary_runs(batch, boundaries)), batch_id
        )
        self._history.append(new_runs, batch_id)

    def _stored_ends(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Read a superset of the stored boundary runs for the batch's models and partitions."""
        periods = batch.select("model_name", explode_periods("run_timestamp"))
        lookup_keys = periods.select("model_name", "shelf")
        return materialize(self._ends.maybe_matching(lookup_keys, batch_id))

    def _surroundings(
        self, batch: DataFrame, boundaries: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a superset of the stored runs adjacent to the batch's runs."""
        day_keys = batch.select("model_name", time_partition("run_timestamp"))
        same_day_runs = self._history.maybe_matching(day_keys, batch_id).drop("shelf")
        return same_day_runs.unionByName(
            boundaries.select("model_name", inline("ends"))
        )

    def result(self) -> DataFrame:
        return self._alerts.read().dropna(subset="accuracy_delta")


def _period_boundary_runs(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return each model's first and last run for every day, month and year in the batch.

    Each is either in the batch or a ``stored`` boundary of that period, so no other run is read.
    """
    runs = batch.select(
        "*", explode_periods("run_timestamp"), lit(True).alias("is_touched")
    )
    if stored is not None:
        stored_runs = stored.select(*_MODEL_PERIOD_KEY, "shelf", inline("ends"))
        runs = runs.unionByName(stored_runs.withColumn("is_touched", lit(False)))
    sort_key = struct(*SERIES_ORDER, "accuracy")
    periods = runs.groupBy(*_MODEL_PERIOD_KEY, "shelf").agg(
        array_distinct(array(F.min(sort_key), F.max(sort_key))).alias("ends"),
        F.max("is_touched").alias("is_touched"),
    )
    boundaries = transform(
        "ends", lambda run: struct(*[run[name].alias(name) for name in _RUN_FIELDS])
    )
    return (
        periods.filter("is_touched").drop("is_touched").withColumn("ends", boundaries)
    )


def _alert_updates(runs: DataFrame) -> DataFrame:
    """Return alert upserts for new runs and their successors. A null delta retracts an alert."""
    pairs = build_model_series(runs).with_previous(["run_id", "accuracy", "is_new"])
    is_drift = F.abs(delta_from_previous("accuracy")) > DRIFT_THRESHOLD
    return pairs.filter(
        when(col("is_new"), is_drift).otherwise(col("prev_is_new"))
    ).select(
        "run_id",
        "model_name",
        "prev_run_id",
        "accuracy",
        "prev_accuracy",
        when(is_drift, F.round(delta_from_previous("accuracy"), 4)).alias(
            "accuracy_delta"
        ),
    )
