"""An as-of join, which Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from runsieve.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row in its group at or before its time.

    The match is added as the struct ``output_col``. On equal times, the right row with the greatest
    ``tiebreak_col`` wins. Null join keys and times never match. Both sides are unioned into one
    timeline, which avoids a pairwise join and spreads left rows across tasks even when many share
    a timestamp. Both inputs are scanned more than once.
    """
    payload_cols = [column for column in right.columns if column not in by]
    right_rows = right.dropna(subset=[*by, time_col]).select(
        *by,
        time_col,
        col(tiebreak_col).alias("_tie"),
        struct(*payload_cols).alias("_offer")
    )
    # Left rows have a null tiebreaker, so they sort after right rows with the same time.
    left_rows = left.withColumn("_spread", xxhash64(*left.columns))
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    series = Series(timeline, by, [time_col, "_tie", "_spread"])
    matched = series.latest_before(timeline, col("_offer"), output_col).filter(
        "_offer IS NULL"
    )
    return matched.select(
        *left.columns,
        when(col(time_col).isNotNull(), col(output_col)).alias(output_col)
    )
