"""Run analyses and store their results, isolating failures so that the others still run."""

import logging
import re
import threading
import time
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from runsieve.analyses import reports
from runsieve.analyses.runs import MEASURES
from runsieve.jobs.database import set_up_runs_table
from runsieve.jobs.threads import run_concurrently
from runsieve.jobs.time_limit import time_limit
from runsieve.sources.landing import read_run_files
from runsieve.sources.scratch import materialize, scratch_scope
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import create_local_df

log = logging.getLogger(__name__)

Analysis = Callable[[], DataFrame]

# Timeout in seconds by analysis name; None selects the default timeout.
TimeLimits = Mapping[str, float | None]

RUN_LOG = "run_log"

_MAX_CONCURRENT_ANALYSES = 6

_OUTCOME_SCHEMA = """
    report string, status string, timed_out boolean, row_count bigint, seconds double, reason string
"""

# Analyses are planned one at a time, as they may share a baseline or switch the current database.
_PLANNING_LOCK = threading.Lock()


def materialize_report_columns(runs: DataFrame) -> DataFrame:
    """Materialize the columns used by the standard reports so the source is parsed only once."""
    return materialize(
        runs.select("run_id", "run_timestamp", "model_name", *MEASURES), "zstd"
    )


def build_standard_analyses(runs: DataFrame) -> dict[str, Analysis]:
    """Build the six standard analyses with a shared baseline that is fitted on first use."""
    get_baseline = cache(partial(reports.standard_baseline, runs))
    return {
        "profile_median": lambda: reports.build_median_profile(runs, get_baseline()),
        "zscore_outliers": lambda: reports.build_zscore_report(runs, get_baseline()),
        "iqr_outliers": lambda: reports.build_iqr_report(runs, get_baseline()),
        "percentile_outliers": lambda: reports.build_percentile_report(
            runs, get_baseline()
        ),
        "combined_outliers": lambda: reports.build_combined_report(
            runs, get_baseline()
        ),
        "drift_alerts": lambda: reports.build_drift_alert_report(
            runs, with_change_size=True
        ),
    }


def build_sql_analyses(
    spark: SparkSession, database: str, statements: Mapping[str, str]
) -> dict[str, Analysis]:
    """Build analyses from named SQL queries, resolving unqualified table names in ``database``.

    Each statement is wrapped in a subquery, so DDL and DML fail instead of modifying anything.
    """

    def plan_query(statement: str) -> DataFrame:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
        finally:
            spark.catalog.setCurrentDatabase(previous_database)

    return {
        name: partial(plan_query, statement) for name, statement in statements.items()
    }


def get_report_table(spark: SparkSession, output: str, name: str) -> StoredTable:
    """Validate the report name and return its ``StoredTable`` under ``output``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(f"{name!r} cannot be the name of a report's folder")
    return StoredTable(spark, f"{output}/{name}")


def _run_analysis(
    spark: SparkSession, output: str, limits: TimeLimits, name: str, analysis: Analysis
) -> tuple:
    status = "SUCCEEDED"
    timed_out = False
    row_count = None
    reason = None
    # Time spent waiting for the lock does not count towards the duration or timeout.
    _PLANNING_LOCK.acquire()
    start_time = time.monotonic()
    try:
        with time_limit(spark, limits[name]) if name in limits else nullcontext():
            try:
                result_df = analysis()
            finally:
                _PLANNING_LOCK.release()
            stored_df = get_report_table(spark, output, name).replace(result_df)
        row_count = stored_df.count()
    except Exception as error:
        status, timed_out = "FAILED", isinstance(error, TimeoutError)
        reason = str(error).strip().partition("\n")[0] or repr(error)
    elapsed = time.monotonic() - start_time
    log.info(
        "%s %s in %.1f s: %s", name, status, elapsed, reason or f"{row_count} rows"
    )
    return name, status, timed_out, row_count, elapsed, reason


def run_analyses(
    spark: SparkSession,
    analyses: Mapping[str, Analysis],
    output: str,
    max_workers: int | None = None,
    time_limits: TimeLimits | None = None,
) -> DataFrame:
    """Write each analysis's result to its own directory under ``output`` and return the run log.

    Analyses start in order, up to ``max_workers`` at a time, so stages with few tasks do not leave
    executors idle. Each timeout in ``time_limits`` is measured from that analysis's own start.
    With timeouts, analyses run sequentially by default so that none uses up its time waiting for
    executors held by another.

    A failed or cancelled analysis stores nothing, so its last successful result stays current.
    Statuses, durations and failure reasons are also written to ``run_log`` under ``output``.
    """
    if RUN_LOG in analyses:
        raise ValueError(f"the name {RUN_LOG} is taken by the record of the outcomes")
    limits = time_limits or {}
    steps = [
        partial(_run_analysis, spark, output, limits, *item)
        for item in analyses.items()
    ]
    outcomes = run_concurrently(
        spark, steps, max_workers or (1 if limits else _MAX_CONCURRENT_ANALYSES)
    )
    run_log = create_local_df(spark, outcomes, _OUTCOME_SCHEMA)
    return get_report_table(spark, output, RUN_LOG).replace(run_log.coalesce(1))


def run_report_pipeline(
    spark: SparkSession, path: str, database: str, output: str
) -> DataFrame:
    """Register and validate raw or published run files as a table, then write the reports.

    Returns the combined report. Each step is either skipped or replaces its previous output, so
    the job is safe to rerun after an interruption.
    """
    set_up_runs_table(spark, database, path)
    with scratch_scope(spark):
        runs = materialize_report_columns(read_run_files(spark, path))
        run_log = run_analyses(spark, build_standard_analyses(runs), output)
    if failure := run_log.filter(
        "report = 'combined_outliers' AND status = 'FAILED'"
    ).first():
        raise RuntimeError(f"the combined report failed: {failure.reason}")
    return get_report_table(spark, output, "combined_outliers").read()
