"""Distance-based outliers (Knorr and Ng, 1998), using a grid to avoid comparing all pairs."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
)

from runsieve.functions.algebra import dot
from runsieve.operators.joins import Lookup
from runsieve.sources.scratch import materialize

# Safety margin on cell sizes, so rounding errors cannot break the grid's distance guarantees.
_TOLERANCE_FACTOR = 1 + 1e-9


def isolated_points(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    radius: float,
    min_neighbours: int,
) -> DataFrame:
    """Return rows with fewer than ``min_neighbours`` other points within ``radius``.

    Points that share a cell with diagonal ``radius`` are all neighbours, so only points in sparse
    cells are outlier candidates. A small sample from each cell prunes most candidates, and only the
    rest are compared against the full table. Candidates are sparse by construction, so each point
    is compared with a bounded number of them, even in dense regions.

    The result includes ``neighbour_count``. ``key`` must be unique and the coordinates finite.
    ``df`` is scanned more than once.
    """
    cell_size = radius / math.sqrt(len(coordinates)) / _TOLERANCE_FACTOR
    cell_indices = {
        f"_cell_{name}": floor(col(name) / cell_size) for name in coordinates
    }
    cell_window = Window.partitionBy(*cell_indices)
    sample_df = materialize(
        df.withColumns(cell_indices)
        # Spark also applies this limit before the shuffle, so dense cells do not cause skew.
        .withColumn("_place", row_number().over(cell_window.orderBy(key)))
        .filter(col("_place") <= min_neighbours + 1)
        .select(
            *df.columns,
            (count("*").over(cell_window) <= min_neighbours).alias("_sparse"),
        )
    )
    candidates_df = sample_df.filter("_sparse")
    for points_df in (sample_df, df):
        counts_df = _count_neighbours(
            candidates_df.select(df.columns), points_df, key, coordinates, radius
        )
        candidates_df = counts_df.filter(col("neighbour_count") < min_neighbours)
    return candidates_df


def _count_neighbours(
    candidates_df: DataFrame,
    points_df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    radius: float,
) -> DataFrame:
    """Count each candidate's neighbours in ``points_df``, which must include the candidates."""
    cell_size = radius * _TOLERANCE_FACTOR
    cell_columns = [f"_box_{name}" for name in coordinates]
    cell_indices = [floor(col(name) / cell_size) for name in coordinates]

    offsets = itertools.product((-1, 0, 1), repeat=len(coordinates))
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, offset))})" for offset in offsets
    )
    adjacent_df = candidates_df.withColumn(
        "_shift", explode(expr(f"array({offsets_sql})"))
    ).select(
        *candidates_df.columns,
        *[
            (index + col("_shift")[i]).alias(cell_columns[i])
            for i, index in enumerate(cell_indices)
        ],
    )
    cell_distances = [
        greatest(
            F.abs(col(name) - (col(cell_column) + 0.5) * cell_size) - cell_size / 2,
            lit(0.0),
        )
        for name, cell_column in zip(coordinates, cell_columns)
    ]
    cell_lookup = Lookup(
        adjacent_df.filter(
            dot(cell_distances, cell_distances) <= cell_size * cell_size
        ),
        cell_columns,
    )

    indexed_df = points_df.select(
        *[
            index.alias(cell_column)
            for index, cell_column in zip(cell_indices, cell_columns)
        ],
        *[col(name).alias(f"_other_{name}") for name in coordinates],
    )
    deltas = [col(name) - col(f"_other_{name}") for name in coordinates]
    neighbours_df = cell_lookup.join(indexed_df).filter(
        dot(deltas, deltas) <= radius * radius
    )
    return neighbours_df.groupBy(*candidates_df.columns).agg(
        (count("*") - 1).alias("neighbour_count")
    )
