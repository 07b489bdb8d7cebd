"""Strict parsing of text fields. An invalid field becomes null without affecting other fields."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, left, length, struct, trim, when

from runsieve.functions.numeric import finite_or_null

# Stricter than Spark's casts, which also accept padded text, "NaN", "1d" and hexadecimal floats.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as a ``string``, ``int`` or ``double``, returning null if empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    if data_type == "int":
        return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    if data_type == "double":
        return when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    raise ValueError(f"cannot parse fields of type {data_type!r}")


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return trim(text) == ""


def prevent_inlining(*columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that the optimiser cannot inline them.

    Catalyst copies a column's expression into every filter that references it, which would reparse
    the field for each reference. A generator, even a single-row one, is an optimisation barrier.
    """
    return inline(array(struct(*columns)))
