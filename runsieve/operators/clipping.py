"""Sigma clipping: repeat the z-score test until outliers no longer inflate the stddev."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from runsieve.operators.histogram import Histogram, Moments
from runsieve.sources.tables import create_local_df


def _clip_cells(
    cells: pd.DataFrame, sigmas: float, max_iterations: int
) -> tuple[int, Moments, list[int]]:
    """Sigma-clip whole histogram cells.

    Return the iteration count, the moments of the remaining cells, and the labels of cells that
    span a clipping bound. The result is exact if there are no such cells.
    """
    boundary_labels = []
    iterations, moments = 0, Moments.of(cells)
    while iterations < max_iterations and moments.stddev:
        cutoff = sigmas * moments.stddev
        low, mean, high = (
            cells[name].to_numpy() - moments.mean for name in ("low", "mean", "high")
        )
        spans_bound = ((low < -cutoff) & (high >= -cutoff)) | (
            (low <= cutoff) & (high > cutoff)
        )
        boundary_labels += cells.index[spans_bound].tolist()
        in_bounds = abs(mean.clip(low, high)) <= cutoff
        if in_bounds.all():
            break
        cells = cells[in_bounds]
        iterations, moments = iterations + 1, Moments.of(cells)
    return iterations, moments, boundary_labels


def sigma_clip(
    df: DataFrame, metrics: Sequence[str], sigmas: float = 3.0, max_iterations: int = 50
) -> DataFrame:
    """Sigma-clip each metric to convergence and return statistics of the remaining values.

    All iterations run on a histogram, and the table is rescanned only to split cells that span a
    clipping bound. This takes a few scans in total instead of one per iteration.
    """
    histogram = Histogram(df, metrics)
    while True:
        results = {
            m: _clip_cells(histogram.cells(m), sigmas, max_iterations) for m in metrics
        }
        boundary_labels = [label for *_, labels in results.values() for label in labels]
        if not boundary_labels:
            break
        histogram.split(boundary_labels)
    rows = []
    for metric, (iterations, moments, _) in results.items():
        removed_count = Moments.of(histogram.cells(metric)).cnt - moments.cnt
        stats = (moments.mean, moments.stddev, moments.min_val, moments.max_val)
        rows.append((metric, iterations, moments.cnt, removed_count, *stats))
    return create_local_df(
        df.sparkSession,
        rows,
        "metric string, rounds int, kept_count bigint, removed_count bigint, "
        "mean double, stddev double, min_val double, max_val double",
    )
