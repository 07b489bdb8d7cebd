"""Drift detection between consecutive rows of a series.

A series is one ``group_by`` group, sorted ascending by ``order_by``. The table's ``key`` breaks
ties, and rows with the same key are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runsieve.operators.frames import nullify_non_finite
from runsieve.operators.series import Series

# The largest absolute change in the monitored metric that still counts as stable.
DRIFT_THRESHOLD = 0.1


def delta_from_previous(metric: str) -> Column:
    """Return the metric minus ``prev_<metric>``."""
    return col(metric) - col(f"prev_{metric}")


def drift_flag(delta: Column, threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return ``DRIFT`` if the absolute delta exceeds the threshold, otherwise ``stable``."""
    return when(F.abs(delta) > threshold, "DRIFT").otherwise("stable")


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate rows and add ``prev_<column>`` from the previous row in each series."""
    return Series(nullify_non_finite(df), group_by, [*order_by, key]).with_previous(
        columns
    )


def drift_alerts(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    key: str,
    columns: Sequence[str],
    metric: str,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``with_previous`` where ``metric`` changed by more than the threshold."""
    return with_previous(df, group_by, order_by, key, columns).filter(
        F.abs(delta_from_previous(metric)) > threshold
    )


def drift_history(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    key: str,
    columns: Sequence[str],
    metric: str,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return all rows in series order, with the previous row's ``columns`` and a ``drift_flag``."""
    history_df = Series(nullify_non_finite(df), group_by, [*order_by, key]).history(
        columns
    )
    return history_df.withColumn(
        "drift_flag", drift_flag(delta_from_previous(metric), threshold)
    )
