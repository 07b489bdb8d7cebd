"""Detect change points in the mean of a series using binary segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from runsieve.operators.joins import Lookup, null_safe_join
from runsieve.operators.series import Series
from runsieve.settings import MAX_SEGMENT_ROWS
from runsieve.sources.scratch import materialize


@dataclass(frozen=True)
class CutRule:
    """Criteria for selecting and accepting a segment's split point.

    A split produces segments of ``l`` and ``r`` rows, both at least ``min_rows``, whose means
    differ by ``d``. The best split is the earliest whose gain ``l * r * d * d`` is within relative
    tolerance ``tie`` of the maximum. It is accepted if ``d``, rounded to eight decimal places,
    exceeds ``min_shift``.
    """

    min_rows: int = 20
    min_shift: float = 0.05
    tie: float = 1e-9


def detect_segments(
    df: DataFrame,
    series: Series,
    key_col: str,
    value_col: str,
    rule: CutRule = CutRule(),
) -> DataFrame:
    """Recursively split each series until no split is accepted, then summarize the segments.

    Returns the group columns, ``segment_no``, ``first_key``, ``last_key``, ``size`` and ``mean``.
    Segments too large for one task are split using distributed aggregations over prefix sums.
    Once a segment fits in a task, the remaining recursion runs locally, regardless of depth.
    """
    by = series.by
    max_task_rows = MAX_SEGMENT_ROWS.get(df.sparkSession)
    terms = {"position": lit(1), "prefix": col(value_col)}
    prefix_sums = series.running_sums(df, terms, totals=terms)
    points = materialize(
        prefix_sums.withColumnsRenamed({key_col: "key", value_col: "value"}).select(
            *by, "key", "value", "position", "prefix", "position_total", "prefix_total"
        )
    )
    assigned_points = _assign_segments(points, by, rule, max_task_rows)
    needs_local_search = col("length").between(2 * rule.min_rows, max_task_rows)
    unsplittable_segments = (
        assigned_points.filter(~needs_local_search)
        .groupBy(*by, "start")
        .agg(
            min_by("key", "position").alias("first_key"),
            max_by("key", "position").alias("last_key"),
            count("*").alias("size"),
            avg("value").alias("mean"),
        )
    )
    local_segments = (
        assigned_points.filter(needs_local_search)
        .groupBy(*by, "start")
        .applyInArrow(
            _make_local_segmenter(by, rule), unsplittable_segments.schema.toNullable()
        )
    )
    segments = materialize(unsplittable_segments.unionByName(local_segments))
    numbered = Series(segments, by, ["start"]).running_sums(
        segments, {"segment_no": lit(1)}
    )
    return numbered.select(*by, "segment_no", "first_key", "last_key", "size", "mean")


def _assign_segments(
    points: DataFrame, by: list[str], rule: CutRule, max_task_rows: int
) -> DataFrame:
    """Add the ``start`` and ``length`` of each point's segment.

    Segments are split until they fit in one task or have no accepted split.
    """
    columns = [*by, "start", "length", "position", "key", "value"]
    unsplit = points.selectExpr("*", "0L AS start", "position_total AS length")
    long_points = points.filter(col("position_total") > max_task_rows)
    if long_points.isEmpty():
        return unsplit.select(columns)

    segments = unsplit.filter(
        (col("length") > max_task_rows) & (col("position") == 1)
    ).select(
        *by,
        "start",
        "length",
        lit(0.0).alias("base"),
        col("prefix_total").alias("total"),
        lit(True).alias("pending"),
    )
    while not (pending := segments.filter("pending")).isEmpty():
        splits = _find_best_cuts(
            _join_to_segments(long_points, pending, by, max_task_rows), by, rule
        )
        subsegments = null_safe_join(pending, splits, [*by, "start"], "left").select(
            *by, inline(_split_segment(max_task_rows))
        )
        segments = materialize(segments.filter("NOT pending").unionByName(subsegments))
    short_points = unsplit.filter(col("length") <= max_task_rows).select(columns)
    return short_points.unionByName(
        _join_to_segments(long_points, segments, by, max_task_rows).select(columns)
    )


def _join_to_segments(
    points: DataFrame, segments: DataFrame, by: list[str], bin_size: int
) -> DataFrame:
    """Range join each point to its segment, using bins of ``bin_size`` rows as a join key."""
    bin_ids = expr(
        f"sequence(start DIV {bin_size}, (start + length - 1) DIV {bin_size})"
    )
    segment_lookup = Lookup(
        segments.withColumn("stretch", explode(bin_ids)), [*by, "stretch"]
    )
    joined = segment_lookup.join(
        points.withColumn("stretch", expr(f"(position - 1) DIV {bin_size}"))
    )
    return joined.filter("position - start BETWEEN 1 AND length")


def _find_best_cuts(
    assigned_points: DataFrame, by: list[str], rule: CutRule
) -> DataFrame:
    """Return the left-side row count and sum for each segment with an accepted split."""
    segment_keys = [*by, "start"]
    left_rows = col("position") - col("start")
    left_sum = col("prefix") - col("base")
    right_rows = col("length") - left_rows
    right_sum = col("total") - left_sum
    shift = F.abs(try_divide(left_sum, left_rows) - try_divide(right_sum, right_rows))
    candidates = assigned_points.filter(
        least(left_rows, right_rows) >= rule.min_rows
    ).select(
        *segment_keys,
        left_rows.alias("left_rows"),
        left_sum.alias("left_sum"),
        shift.alias("shift"),
        (shift * shift * left_rows * right_rows).alias("gain"),
    )
    max_gains = Lookup(
        candidates.groupBy(*segment_keys).agg(F.max("gain").alias("greatest")),
        segment_keys,
    )
    tied = max_gains.join(candidates).filter(
        col("gain") >= col("greatest") * (1 - rule.tie)
    )
    best_splits = tied.groupBy(*segment_keys).agg(
        *[
            min_by(name, "left_rows").alias(name)
            for name in ("left_rows", "left_sum", "shift")
        ]
    )
    return best_splits.filter(F.round("shift", 8) > rule.min_shift)


def _split_segment(max_task_rows: int) -> Column:
    """Build an array of the two subsegments, or of the segment marked final if it has no split."""
    start, length, base, total, left_rows, left_sum = map(
        col, ("start", "length", "base", "total", "left_rows", "left_sum")
    )

    def make_segment(*fields: Column) -> Column:
        names = ("start", "length", "base", "total", "pending")
        return struct(*[field.alias(name) for field, name in zip(fields, names)])

    right_rows = length - left_rows
    unsplit = array(make_segment(start, length, base, total, lit(False)))
    return when(left_rows.isNull(), unsplit).otherwise(
        array(
            make_segment(start, left_rows, base, left_sum, left_rows > max_task_rows),
            make_segment(
                start + left_rows,
                right_rows,
                base + left_sum,
                total - left_sum,
                right_rows > max_task_rows,
            ),
        )
    )


def _make_local_segmenter(by: Sequence[str], rule: CutRule):
    """Build an Arrow function that runs binary segmentation within a single task.

    Returns a closure so that executors do not need to import this package.
    """
    min_rows = rule.min_rows
    min_shift = rule.min_shift
    tie_tolerance = rule.tie

    def find_best_split(values: np.ndarray) -> int | None:
        left_rows = np.arange(min_rows, len(values) - min_rows + 1)
        if not left_rows.size:
            return None
        right_rows = len(values) - left_rows
        sums = np.cumsum(values)
        shift = np.abs(
            sums[left_rows - 1] / left_rows
            - (sums[-1] - sums[left_rows - 1]) / right_rows
        )
        gain = shift * shift * left_rows * right_rows
        best_index = np.argmax(gain >= gain.max() * (1 - tie_tolerance))
        return (
            int(left_rows[best_index])
            if round(shift[best_index], 8) > min_shift
            else None
        )

    def find_segments(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        values = table["value"].to_numpy()
        segments, pending = [], [(0, len(values))]
        while pending:
            start, stop = pending.pop()
            if split := find_best_split(values[start:stop]):
                pending += [(start, start + split), (start + split, stop)]
            else:
                segments.append((start, stop))
        starts, stops = np.array(segments).T
        return pa.table(
            {
                **{name: table[name].take(starts) for name in by},
                "start": table["start"][0].as_py() + starts,
                "first_key": table["key"].take(starts),
                "last_key": table["key"].take(stops - 1),
                "size": stops - starts,
                "mean": [values[start:stop].mean() for start, stop in segments],
            }
        )

    return find_segments
