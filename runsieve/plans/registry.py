"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from runsieve.plans import (
    alerts,
    calibration,
    drift,
    models,
    outliers,
    profiles,
    reports,
)

TOPICS = (
    reports,
    profiles,
    outliers,
    alerts,
    calibration,
    drift,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
