"""Helpers for run timestamps, which are logged as strings. Independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    date_sub,
    expr,
    lit,
    substring,
    weekday,
    when,
)

UNKNOWN_MONTH = "unknown"

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null if invalid."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def month_of(text: Column | str) -> Column:
    """Return the ``yyyy-MM`` month of a timestamp string, or ``unknown`` if it is invalid."""
    return when(parse_time(text).isNotNull(), substring(text, 1, 7)).otherwise(
        UNKNOWN_MONTH
    )


def quarter_of(month: Column) -> Column:
    """Return a month's quarter (``2025-Q1`` for ``2025-03``), or null for an unknown month."""
    quarter = ceil(substring(month, 6, 2).try_cast("int") / 3)
    return concat(substring(month, 1, 4), lit("-Q"), quarter.cast("string"))


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")
