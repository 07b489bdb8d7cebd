"""Numeric expressions and aggregates that are robust to dirty data."""

import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    value = col(value) if isinstance(value, str) else value
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Spark orders NaN above every number, so a single NaN would otherwise exceed every upper
    threshold, as well as propagate into the mean.
    """
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def sample_stddev(name: str) -> Column:
    """Return the sample stddev, exactly 0 for constant values regardless of partitioning."""
    quoted = f"`{name}`"
    return expr(
        f"IF(count({quoted}) > 1 AND min({quoted}) = max({quoted}), 0D, stddev_samp({quoted}))"
    )


def moment_aggregates(name: str) -> list[Column]:
    """Return the ``cnt``, ``mean``, ``stddev``, ``min_val`` and ``max_val`` aggregates."""
    return [
        count(name).alias("cnt"),
        avg(name).alias("mean"),
        sample_stddev(name).alias("stddev"),
        F.min(name).cast("double").alias("min_val"),
        F.max(name).cast("double").alias("max_val"),
    ]


def as_fraction(probability: float) -> Fraction:
    """Convert a probability to a fraction to avoid float error in ranks: 0.07 * 100 must be 7."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, but got {probability}")
    return Fraction(probability).limit_denominator(1_000_000)


def quantile_name(probability: float) -> str:
    """Return the column name for a quantile, such as ``p01``, ``p50`` or ``p99_9``."""
    return f"p{probability * 100:02g}".replace(".", "_")
