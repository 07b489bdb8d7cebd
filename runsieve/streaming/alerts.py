"""Streaming jobs that raise per-run alerts as runs and their corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from runsieve.analyses.runs import (
    CHANGE_ORDER,
    RUN_SCORECARD,
    filter_supported_changes,
    with_likely_cause,
)
from runsieve.operators.baseline import Baseline
from runsieve.operators.frames import latest_per_key
from runsieve.streaming.base import TableUpdatingJob, deduplicate_stream


class OutlierAlerts(TableUpdatingJob):
    """Scores incoming runs against a fixed baseline and raises each alert once.

    Only runs that trigger an alert enter the deduplication state. Duplicates are dropped no matter
    how late they arrive.
    """

    def __init__(self, spark: SparkSession, output: str, baseline: Baseline):
        super().__init__(spark, output)
        self._baseline = baseline
        self._alerts = self._table("alerts")

    def _prepare(self, runs_df: DataFrame) -> DataFrame:
        alerts_df = RUN_SCORECARD.alerts(runs_df, self._baseline)
        columns = ("run_id", "model_name", "outlier_score", "likely_cause")
        return deduplicate_stream(alerts_df.select(*columns))

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class OpenAlerts(TableUpdatingJob):
    """Maintains the set of runs with a likely cause as corrections arrive, possibly out of order.

    The state holds each corrected run's latest change, including deletes, so a late-arriving older
    upsert cannot restore a deleted run. Call ``open_initial_alerts`` before the first start.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._alerts = self._table("alerts", key=["run_id"])

    def open_initial_alerts(self, runs_df: DataFrame) -> None:
        """Seed the alerts table from the uncorrected runs. Repeated calls have no effect."""
        flagged_df = with_likely_cause(runs_df).dropna(subset="likely_cause")
        null_change_id = lit(None).cast("bigint").alias("last_change_id")
        alerts_df = flagged_df.select(
            "run_id", "model_name", "likely_cause", null_change_id
        ).distinct()
        self._alerts.append(alerts_df, version=0)

    def _prepare(self, corrections_df: DataFrame) -> DataFrame:
        if not self._alerts.exists():
            raise RuntimeError(
                "open the initial alerts before following the corrections"
            )
        cause = expr("IF(change_kind = 'upsert', likely_cause, NULL) AS likely_cause")
        changes_df = with_likely_cause(filter_supported_changes(corrections_df))
        updates_df = changes_df.select("run_id", "model_name", cause, *CHANGE_ORDER)
        latest_df = latest_per_key(updates_df, ["run_id"], CHANGE_ORDER)
        return latest_df.drop("changed_at").withColumnRenamed(
            "change_id", "last_change_id"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        return self._alerts.read().dropna(subset="likely_cause")
