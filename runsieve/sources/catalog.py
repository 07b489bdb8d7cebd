"""Manage databases and external tables in the session catalog, which other teams may share."""

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower
from pyspark.sql.types import StructType

from runsieve.functions.logic import any_of
from runsieve.sources import files
from runsieve.sources.scratch import scratch_path


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name(database: str, table: str) -> str:
    """Return ``database.table``, quoted for use in SQL."""
    return f"{identifier(database)}.{identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = f"LOCATION {sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}")


def scratch_database(spark: SparkSession) -> str:
    """Create an empty, uniquely named database in the shared scratch folder."""
    database = f"runsieve_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_path(spark, "database"))
    return database


def create_external_table(
    spark: SparkSession,
    table: str,
    folder: str,
    file_format: str,
    schema: str | StructType | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create an external table over a folder if the table does not exist, and return it.

    ``table`` is a qualified name. No data is copied. If ``schema`` is omitted, it is inferred from
    all the files.
    """
    files.require_path(spark, folder, f"the data of table {table}")
    clauses = [f"CREATE TABLE IF NOT EXISTS {table}"]
    if schema:
        clauses.append(
            f"({schema if isinstance(schema, str) else schema.toNullable().toDDL()})"
        )
    clauses.append(f"USING {identifier(file_format)}")
    if options:
        pairs = ", ".join(
            " = ".join(map(sql_literal, option)) for option in options.items()
        )
        clauses.append(f"OPTIONS ({pairs})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})")
    clauses.append(f"LOCATION {sql_literal(files.qualify_path(spark, folder))}")
    spark.sql(" ".join(clauses))
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


class TableStorage(NamedTuple):
    """A table's file format and location, and whether it is external."""

    file_format: str
    folder: str
    is_external: bool


def get_table_storage(spark: SparkSession, table: str) -> TableStorage | None:
    """Return a table's storage metadata, if it exists. Its format need not be registered."""
    *namespace, name = re.findall("`(?:[^`]|``)*`|[^.]+", table)
    in_clause = f"IN {'.'.join(namespace)}" if namespace else ""
    tables_df = spark.sql(
        f"SHOW TABLE EXTENDED {in_clause} LIKE {sql_literal(name.strip('`'))}"
    )
    for row in tables_df.collect():
        if not row.isTemporary:
            info = defaultdict(
                str, re.findall(r"^(\w+): (.*)", row.information, re.MULTILINE)
            )
            return TableStorage(
                info["Provider"], unquote(info["Location"]), info["Type"] == "EXTERNAL"
            )
    return None


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, leaving its files and database intact."""
    if (
        spark.catalog.tableExists(table)
        and not get_table_storage(spark, table).is_external
    ):
        raise ValueError(
            f"{table} is not an external table; dropping it could delete its data"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``table_name`` of each table or view in the database, except temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {identifier(database)}")
    return tables_df.filter("NOT isTemporary").select(
        col("tableName").alias("table_name")
    )


def find_table(
    spark: SparkSession, database: str, keywords: Sequence[str]
) -> str | None:
    """Return the first table name in sort order that contains any keyword, ignoring case."""
    matches = any_of(
        lower("table_name").contains(keyword.lower()) for keyword in keywords
    )
    first_row = (
        list_tables(spark, database).filter(matches).orderBy("table_name").first()
    )
    return first_row.table_name if first_row else None


def preview_table(spark: SparkSession, table: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a table, with all its columns."""
    return spark.table(table).limit(num_rows)
