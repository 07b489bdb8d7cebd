"""Read input tables from a data folder and build small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runsieve.schema import CORRECTION_SCHEMA, EVALUATION_SCHEMA, RUN_SCHEMA
from runsieve.sources import files

_DECLARED_SCHEMAS = {
    "training_runs": RUN_SCHEMA,
    "run_corrections": CORRECTION_SCHEMA,
    "model_metrics": EVALUATION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"table {name}")
    schema = _DECLARED_SCHEMAS.get(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training runs from ``data_dir``."""
    return read_table(spark, data_dir, "training_runs")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which needs no tasks and whose size the optimiser knows."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
