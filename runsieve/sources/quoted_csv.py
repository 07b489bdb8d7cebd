"""RFC 4180 CSV with a header. All values round-trip, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runsieve.sources.catalog import create_external_table, qualified_name
from runsieve.sources.published import current_snapshot

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reader options for files written by ``write_csv``.
READ_OPTIONS = {**_DIALECT, "multiLine": "true"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one file per partition into a new folder."""
    df.write.options(**_DIALECT, emptyValue="", lineSep="\n").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read files written by ``write_csv``, matching fields to the schema by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(folder)


def register_inferred_csv(
    spark: SparkSession, database: str, name: str, folder: str, multi_line: bool = False
) -> DataFrame:
    """Register a folder as a table, inferring the schema from the headers and all the values.

    ``multi_line`` allows line breaks in quoted fields but makes the files unsplittable. If
    ``folder`` has a published snapshot, the current snapshot is registered instead.
    """
    if snapshot_path := current_snapshot(spark, folder):
        folder, multi_line = snapshot_path, True
    options = {**_DIALECT, "inferSchema": "true", "multiLine": str(multi_line)}
    table = qualified_name(database, name)
    return create_external_table(spark, table, folder, "csv", options=options)
