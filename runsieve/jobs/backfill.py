"""Backfill monthly outlier reports, scoring each month against its own baseline."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from runsieve.analyses.runs import MEASURES, RUN_SCORECARD, deduplicate_runs
from runsieve.functions.times import UNKNOWN_MONTH, month_of
from runsieve.operators.baseline import QUARTILES, attach_group_baseline
from runsieve.sources.scratch import materialize, scratch_scope
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import create_local_df


class MonthlyReports:
    """Monthly reports for ``runs``, stored under ``output`` with a ledger of committed months.

    Each load writes its report rows, then commits its months to the ledger. Reads filter on the
    ledger, so rows from an interrupted or superseded load are never visible. The ledger and month
    lists have one entry per month, so they are small enough to collect or broadcast.
    """

    def __init__(self, runs: DataFrame, output: str):
        self._spark = runs.sparkSession
        has_month = "run_month" in runs.columns
        self._runs = (
            runs
            if has_month
            else runs.withColumn("run_month", month_of("run_timestamp"))
        )
        self._reports = StoredTable(
            self._spark, f"{output}/reports", partition_by=["run_month"]
        )
        self._ledger = StoredTable(self._spark, f"{output}/ledger", key=["run_month"])

    @cached_property
    def months(self) -> list[str]:
        """The distinct run months in ascending order, with ``unknown`` last."""
        return sorted(
            month for (month,) in self._runs.select("run_month").distinct().collect()
        )

    def unfinished_months(self) -> list[str]:
        if not self._ledger.exists():
            return self.months
        committed_months = {row.run_month for row in self._ledger.read().collect()}
        return [month for month in self.months if month not in committed_months]

    def backfill(self, max_months: int | None = None) -> list[str]:
        """Build and return the earliest ``max_months`` unfinished months (all by default)."""
        months = self.unfinished_months()[:max_months]
        if months or not self._ledger.exists():
            self.build(months)
        return months

    def build(self, months: Sequence[str]) -> None:
        """Build or rebuild the given months in one pass, leaving other months unchanged."""
        load_id = uuid.uuid4().hex
        with scratch_scope(self._spark):
            report = self._alerts_of(months).withColumn("load_id", lit(load_id))
            self._reports.append(report.hint("rebalance", "run_month"))
        entries = [(month, load_id) for month in months]
        self._ledger.append(
            create_local_df(
                self._spark, entries, "run_month string, load_id string"
            ).coalesce(1)
        )

    def _alerts_of(self, months: Sequence[str]) -> DataFrame:
        filtered = self._runs.filter(col("run_month").isin(list(months)))
        if months and UNKNOWN_MONTH not in months:
            # Unlike the derived month, a raw timestamp range can be pushed down to skip row groups.
            filtered = filtered.filter(
                col("run_timestamp").between(min(months), f"{max(months)}-32")
            )
        distinct_runs = materialize(
            deduplicate_runs(filtered, "run_month", "model_name", *MEASURES)
        )
        runs_with_baseline, baseline = attach_group_baseline(
            distinct_runs, ["run_month"], RUN_SCORECARD.metrics, QUARTILES
        )
        alerts = RUN_SCORECARD.alerts(runs_with_baseline, baseline)
        return alerts.select("run_month", "run_id", "model_name", "outlier_score")

    def read(self) -> DataFrame:
        """Read the reports for all committed months."""
        committed_loads = broadcast(self._ledger.read())
        current = self._reports.read().join(
            committed_loads, ["run_month", "load_id"], "left_semi"
        )
        return current.drop("load_id")
