"""Exact whole-table order statistics from adaptively refined histograms.

The first scan bins every metric into narrow cells. A rank query maps to one cell, and later scans
split only the queried cells until each holds a single distinct value. Only cell aggregates are
shuffled or sorted, never the rows. Logged metrics have few decimal places, so two scans usually
suffice; a trillion distinct values need four.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    var_pop,
)

from runsieve.functions.numeric import as_fraction, is_finite
from runsieve.sources.tables import create_local_df

# Initial cells group doubles by their leading bits, giving at most 2**19 cells per metric.
_SIGNIFICANT_BITS = 8

# The number of cells that one refinement scan may add.
_CELLS_PER_SCAN = 2**18


@dataclass(frozen=True)
class Moments:
    """Summary statistics of the values in a set of cells. Undefined statistics are ``None``."""

    cnt: int = 0
    mean: float | None = None
    stddev: float | None = None
    min_val: float | None = None
    max_val: float | None = None

    @classmethod
    def of(cls, cells: pd.DataFrame) -> "Moments":
        if cells.empty:
            return cls()
        counts = cells["cnt"].to_numpy()
        means = cells["mean"].to_numpy()
        count = int(counts.sum())
        low = float(cells["low"].min())
        high = float(cells["high"].max())
        if low == high:
            return cls(count, low, 0.0 if count > 1 else None, low, high)
        with np.errstate(over="ignore", invalid="ignore"):
            mean = float(counts @ means) / count
            sum_of_squares = float(
                counts @ (cells["variance"].to_numpy() + (means - mean) ** 2)
            )
        return cls(count, mean, math.sqrt(sum_of_squares / (count - 1)), low, high)


def _round_to_leading_bits(value: Column) -> Column:
    """Round to a few significant bits using Veltkamp splitting, which preserves order."""
    clamped = greatest(least(value, lit(1e290)), lit(-1e290))
    scaled = clamped * (2.0 ** (53 - _SIGNIFICANT_BITS) + 1)
    return scaled - (scaled - clamped)


class Histogram:
    """Disjoint cells (bins) that cover the finite values of each metric.

    Every split rescans ``df``, so it should be cheap to read and must not change.
    """

    def __init__(self, df: DataFrame, metrics: Sequence[str]):
        self.metrics = list(metrics)
        metric_array = array(*[col(metric).cast("double") for metric in metrics])
        values = df.select(posexplode(metric_array).alias("metric_no", "value"))
        self._values = values.where(is_finite("value")).withColumn(
            "bucket", _round_to_leading_bits(col("value"))
        )
        self._cells = self._count(self._values)

    def cells(self, metric: str) -> pd.DataFrame:
        """Return the metric's sorted cells: ``low``, ``high``, ``cnt``, ``mean``, ``variance``."""
        metric_mask = self._cells["metric_no"] == self.metrics.index(metric)
        return self._cells[metric_mask].sort_values("low")

    def split(self, labels: Iterable[int]) -> None:
        """Split the cells with these index labels into finer cells, in one scan."""
        parent_cells = self._cells.loc[sorted(set(labels))]
        num_parts = max(2, _CELLS_PER_SCAN // len(parent_cells))
        ranges_df = create_local_df(
            self._values.sparkSession,
            parent_cells[["metric_no", "bucket", "low", "high", "cnt"]].itertuples(
                index=False
            ),
            "metric_no int, bucket double, start double, stop double, size bigint",
        )
        in_range_df = self._values.join(
            broadcast(ranges_df), ["metric_no", "bucket"]
        ).where("value BETWEEN start AND stop")
        part = expr(
            f"IF(size <= {num_parts}, value, floor((value - start) / (stop - start) * {num_parts}))"
        )
        child_cells = self._count(in_range_df.withColumn("part", part), "start", "part")
        self._cells = pd.concat(
            [self._cells.drop(parent_cells.index), child_cells], ignore_index=True
        )

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, dict[float, float | None]]:
        """Return each metric's exact quantiles: the ``ceil(p * n)``-th smallest of ``n`` values."""
        while True:
            cells_by_metric = {
                metric: self._cells_at(metric, probabilities) for metric in self.metrics
            }
            quantile_cells = pd.concat(cells_by_metric.values())
            labels_to_split = quantile_cells.index[
                quantile_cells["low"] < quantile_cells["high"]
            ]
            if labels_to_split.empty:
                break
            self.split(labels_to_split)
        defaults = dict.fromkeys(probabilities)
        return {
            metric: defaults | dict(zip(probabilities, cells["low"].tolist()))
            for metric, cells in cells_by_metric.items()
        }

    def _cells_at(self, metric: str, probabilities: Sequence[float]) -> pd.DataFrame:
        cells = self.cells(metric)
        if cells.empty:
            return cells
        cumulative_counts = cells["cnt"].cumsum().to_numpy()
        ranks = [
            math.ceil(as_fraction(p) * int(cumulative_counts[-1]))
            for p in probabilities
        ]
        return cells.iloc[np.searchsorted(cumulative_counts, ranks)]

    @staticmethod
    def _count(values: DataFrame, *extra_keys: str) -> pd.DataFrame:
        cells_df = values.groupBy("metric_no", "bucket", *extra_keys).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("cnt"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        return cells_df.drop(*extra_keys).toArrow().to_pandas()
