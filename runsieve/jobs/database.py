"""Set up, explore and tear down the runs table in a database shared with other teams."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from runsieve.jobs.threads import run_concurrently
from runsieve.schema import RUN_SCHEMA, RUNS_TABLE
from runsieve.sources import catalog, files, landing, line_format, published, quoted_csv
from runsieve.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Keywords that identify other teams' CSV and JSON tables.
RELATED_TABLE_KEYWORDS = {"csv": ("csv", "sales"), "json": ("json", "model")}


class TableRegistration(NamedTuple):
    """Row count and catalog metadata of a registered table."""

    row_count: int
    column_count: int
    is_external: bool


def set_up_runs_table(
    spark: SparkSession, database: str, path: str
) -> TableRegistration:
    """Register a directory of raw or published run files as the runs table.

    The table's row count is then validated against the source files. Setup is idempotent:
    completed steps are skipped, so a rerun resumes an interrupted setup and picks up newly landed
    files or a newly published snapshot.
    """
    table = catalog.qualified_name(database, RUNS_TABLE)
    path = files.qualify_path(spark, path)
    catalog.create_database(spark, database)
    files.require_path(spark, path, f"the data of table {table}")
    if snapshot := published.current_snapshot(spark, path):
        expected = published.recorded_row_count(spark, snapshot)
        runs = _register_table(
            spark, table, path, snapshot, "csv", quoted_csv.READ_OPTIONS
        )
    else:
        expected, is_csv_compatible = landing.count_lines(spark, path)
        file_format = "csv" if is_csv_compatible else line_format.register(spark, path)
        runs = _register_table(
            spark, table, path, path, file_format, landing.TABLE_OPTIONS
        )

    actual = runs.count()
    # Allow extra rows from files that landed between the two counts.
    upper = (
        expected
        if snapshot or actual == expected
        else landing.count_lines(spark, path).data_lines
    )
    if not expected <= actual <= upper:
        raise RuntimeError(f"{table} has {actual} rows, but {path} holds {expected}")
    is_external = catalog.get_table_storage(spark, table).is_external
    registration = TableRegistration(actual, len(runs.columns), is_external)
    log.info("%s: %s", table, registration)
    return registration


def _register_table(
    spark: SparkSession,
    table: str,
    root: str,
    location: str,
    file_format: str,
    options: Mapping,
) -> DataFrame:
    """Point the table at ``location``. Raise if it already points to data outside ``root``."""
    if existing := catalog.get_table_storage(spark, table):
        if not f"{existing.folder}/".startswith(f"{root}/"):
            raise ValueError(
                f"{table} already stands for {existing.folder}; tear it down first"
            )
        if (existing.file_format, existing.folder) == (file_format, location):
            spark.catalog.refreshTable(table)
            return spark.table(table)
        catalog.drop_table(spark, table)
    return catalog.create_external_table(
        spark, table, location, file_format, RUN_SCHEMA, options
    )


def open_database(spark: SparkSession, database: str) -> None:
    """Register the runs table's custom data source with the session, if it uses one."""
    if spark.catalog.databaseExists(database):
        storage = catalog.get_table_storage(
            spark, catalog.qualified_name(database, RUNS_TABLE)
        )
        if storage and storage.file_format.startswith(line_format.PREFIX):
            line_format.register(spark, storage.folder)


def read_runs_table(spark: SparkSession, database: str) -> DataFrame:
    """Read the runs table, which may have been set up by another session."""
    open_database(spark, database)
    return spark.table(catalog.qualified_name(database, RUNS_TABLE))


def tear_down_runs_table(spark: SparkSession, database: str) -> None:
    """Drop the runs table, leaving its files, the database and all other tables intact."""
    open_database(spark, database)
    catalog.drop_table(spark, catalog.qualified_name(database, RUNS_TABLE))


def explore_database(
    spark: SparkSession,
    database: str,
    keywords_by_label: Mapping[str, Sequence[str]] = RELATED_TABLE_KEYWORDS,
    preview_rows: int = 5,
) -> DataFrame:
    """List the tables with their row counts, and log a preview of each keyword search's match."""
    open_database(spark, database)
    labels_by_table: dict[str, str] = {}
    for label, keywords in keywords_by_label.items():
        if name := catalog.find_table(spark, database, keywords):
            labels_by_table.setdefault(name, label)
        else:
            log.info("no %s table in %s", label, database)

    def describe_table(name: str) -> tuple:
        table = catalog.qualified_name(database, name)
        preview_count = None
        if name in labels_by_table:
            preview = catalog.preview_table(spark, table, preview_rows).collect()
            log.info("%s:\n%s", table, "\n".join(map(str, preview)))
            preview_count = len(preview)
        return (
            name,
            labels_by_table.get(name),
            spark.table(table).count(),
            preview_count,
        )

    tables = catalog.list_tables(spark, database).collect()
    rows = run_concurrently(
        spark, [partial(describe_table, name) for (name,) in tables]
    )
    schema = "table_name string, chosen_as string, row_count bigint, preview_rows int"
    return create_local_df(spark, rows, schema)
