"""Exponential smoothing of series of any length, without a sequential pass."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from runsieve.operators.series import Series
from runsieve.sources.scratch import materialize

# Chunks are sized so that a weight decays by this factor per chunk, well clear of double underflow.
_DECAY_PER_CHUNK = 1e-50

# Weights underflow a double after this many chunks, so older chunks contribute nothing.
_LOOKBACK_CHUNKS = 7


def exponential_smoothing(
    df: DataFrame, series: Series, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed`` and ``prev_smoothed`` columns. Values in ``value_col`` must be finite.

    ``smoothed`` starts at the first value, then follows ``alpha * value + (1 - alpha) *
    prev_smoothed``. This recurrence expands to a sum with exponentially decaying weights. The
    series is split into short chunks and each value is weighted relative to the end of its chunk,
    so a running sum gives the smoothed level. Each chunk's total is carried over to later chunks.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha lies strictly between 0 and 1, but got {alpha}")
    decay = 1 - alpha
    chunk_size = math.ceil(math.log(_DECAY_PER_CHUNK) / math.log(decay))
    numbered = materialize(series.running_sums(df, {"_position": lit(1)}))
    position = col("_position")
    rows_to_chunk_end = pmod(-position, lit(chunk_size))
    weight = when(position == 1, 1.0).otherwise(alpha) * F.pow(
        lit(decay), rows_to_chunk_end
    )
    weighted = numbered.withColumns(
        {"_chunk_end": position + rows_to_chunk_end, "_term": weight * col(value_col)}
    )

    chunk_totals = weighted.groupBy(*series.by, "_chunk_end").agg(
        F.sum("_term").alias("total"), count("*").alias("size")
    )
    distances = sequence(
        lit(chunk_size), lit(chunk_size * _LOOKBACK_CHUNKS), lit(chunk_size)
    )
    carry_terms = (
        chunk_totals.filter(col("size") == chunk_size)
        .withColumn("distance", explode(distances))
        .select(
            *series.by,
            (col("_chunk_end") + col("distance")).alias("_chunk_end"),
            (col("total") * F.pow(lit(decay), "distance")).alias("_term"),
        )
    )

    chunk_window = Window.partitionBy(*series.by, "_chunk_end").orderBy(
        position.asc_nulls_first()
    )
    preceding_sum = F.sum("_term").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = coalesce(
        alpha * col(value_col) + decay * col("prev_smoothed"), value_col
    )
    return (
        weighted.unionByName(carry_terms, allowMissingColumns=True)
        .withColumn(
            "prev_smoothed", preceding_sum / F.pow(lit(decay), rows_to_chunk_end + 1)
        )
        .filter(position.isNotNull())
        .select(*df.columns, "prev_smoothed", smoothed.alias("smoothed"))
    )
