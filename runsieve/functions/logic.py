"""Helpers for combining boolean conditions. A null condition is never treated as true."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def is_true(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, even when others are null."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if all conditions are true."""
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true."""
    return sum((is_true(condition).cast("int") for condition in conditions), lit(0))


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(None).cast("string"))


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in cases.items()])
    )


def yes_no(condition: Column) -> Column:
    """Format a condition as ``YES`` or ``no``, cased so that flagged rows stand out in reports."""
    return when(condition, "YES").otherwise("no")
