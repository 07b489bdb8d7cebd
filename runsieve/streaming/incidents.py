"""Sessionization of faulty runs into incidents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from runsieve.analyses.runs import with_likely_cause
from runsieve.functions.times import epoch_seconds, parse_time
from runsieve.sources.scratch import materialize
from runsieve.streaming.base import TableUpdatingJob, deduplicate_stream
from runsieve.streaming.shelves import ALL_TIME, DAY, MONTH, YEAR, time_partition

_INCIDENT_KEY = ("model_name", "likely_cause")


class Incidents(TableUpdatingJob):
    """Sessionizes runs by model and cause. A gap longer than ``gap_hours`` starts a new incident.

    Arbitrarily late runs are accepted and may merge two stored incidents, which Spark's session
    windows allow only up to a watermark. Each batch is pre-aggregated to one interval per time
    bucket of ``gap_hours``, since no gap within a bucket can exceed the limit. This leaves at most
    two intervals per bucket to merge for a model, regardless of its run count.

    An incident is stored in the partition of the shortest calendar period that fully contains it.
    A batch reads only the partitions within the session gap of its runs, and the coarser
    partitions hold only the few incidents that span midnight.
    """

    def __init__(self, spark: SparkSession, output: str, gap_hours: int = 6):
        super().__init__(spark, output)
        self._gap_seconds = gap_hours * 3600
        self._incidents = self._shelved_table(
            "incidents", key=[*_INCIDENT_KEY, "started_at"]
        )

    def _prepare(self, runs: DataFrame) -> DataFrame:
        event_time = parse_time("run_timestamp").alias("at")
        events = with_likely_cause(runs).select("run_id", *_INCIDENT_KEY, event_time)
        return deduplicate_stream(events.dropna(subset=["likely_cause", "at"]))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        time_bucket = floor(epoch_seconds(col("at")) / self._gap_seconds).alias("slot")
        intervals = batch.groupBy(*_INCIDENT_KEY, time_bucket).agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            count("*").alias("run_count"),
            lit(True).alias("is_new"),
        )
        intervals = intervals.drop("slot")
        if batch_id > 0:
            candidates = self._incidents.matching(
                self._shelves_in_reach(batch), batch_id
            )
            stored = candidates.filter("run_count > 0").drop("shelf")
            intervals = intervals.unionByName(stored.withColumn("is_new", lit(False)))
        self._incidents.append(materialize(self._merge(intervals)), batch_id)

    def _shelves_in_reach(self, batch: DataFrame) -> DataFrame:
        gap = f"INTERVAL {self._gap_seconds:d} SECONDS"
        days = explode(expr(f"sequence(date(at - {gap}), date(at + {gap}))")).alias(
            "day"
        )
        partitions = [
            *(time_partition("day", length) for length in (DAY, MONTH, YEAR)),
            lit(ALL_TIME),
        ]
        candidate_days = batch.select(*_INCIDENT_KEY, days)
        return candidate_days.select(
            *_INCIDENT_KEY, explode(array(*partitions)).alias("shelf")
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return incidents that gained runs, and zero-count tombstones for those they replace."""
        time_window = Window.partitionBy(*_INCIDENT_KEY).orderBy("started_at", "is_new")
        prev_max_end = F.max("ended_at").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = epoch_seconds(col("started_at")) - epoch_seconds(prev_max_end)
        incident_window = Window.partitionBy(*_INCIDENT_KEY, "incident_no")
        merged = _incident_struct(
            F.min("started_at").over(incident_window),
            F.max("ended_at").over(incident_window),
            F.sum("run_count").over(incident_window),
        )
        tombstone = _incident_struct(
            col("started_at"), col("ended_at"), lit(0).cast("bigint")
        )
        changes = array(expr("IF(opens, whole, NULL)"), when(~col("is_new"), tombstone))
        return (
            intervals.withColumn("opens", coalesce(gap > self._gap_seconds, lit(True)))
            .withColumn("incident_no", count_if("opens").over(time_window))
            .withColumns(
                {"whole": merged, "grew": F.max("is_new").over(incident_window)}
            )
            .filter("grew")
            .select(inline(array_compact(changes)))
            .groupBy(*_INCIDENT_KEY, "started_at", _enclosing_partition())
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.max("run_count").alias("run_count"),
            )
        )

    def result(self) -> DataFrame:
        return self._incidents.read().filter("run_count > 0")


def _incident_struct(start: Column, end: Column, run_count: Column) -> Column:
    interval = start.alias("started_at"), end.alias("ended_at")
    return struct(*_INCIDENT_KEY, *interval, run_count.alias("run_count"))


def _enclosing_partition() -> Column:
    bounds = [
        (time_partition("started_at", n), time_partition("ended_at", n))
        for n in (DAY, MONTH, YEAR)
    ]
    candidates = [when(start == end, start) for start, end in bounds]
    return coalesce(*candidates, lit(ALL_TIME)).alias("shelf")
