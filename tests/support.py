"""Helpers for building small test inputs and comparing results."""

import csv
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from runsieve.plans import sql
from runsieve.schema import CSV_HEADER, RUN_COLUMNS, RUN_SCHEMA
from runsieve.sources.tables import create_local_df

DEFAULT_RUN = {
    "run_timestamp": "2025-01-01 00:00:00",
    "model_name": "ranker",
    "framework": "loom",
    "dataset_size": 100_000,
    "training_hours": 10.0,
    "gpu_memory_gb": 16,
    "accuracy": 0.8,
    "loss": 0.2,
    "num_epochs": 20,
    "learning_rate": 0.001,
    "batch_size": 32,
    "cost_usd": 100.0,
}


def run(number: int, **fields) -> dict:
    """Build a run record from the defaults, with ``fields`` as overrides."""
    return {"run_id": f"run-{number:05d}", **DEFAULT_RUN, **fields}


def create_runs_df(spark: SparkSession, runs: Iterable[Mapping]) -> DataFrame:
    return create_local_df(
        spark, [[r[name] for name in RUN_COLUMNS] for r in runs], RUN_SCHEMA
    )


def create_values_df(spark: SparkSession, values: Iterable[float | None]) -> DataFrame:
    """Create a DataFrame with the values in double column ``x`` and a zero-based ``id``."""
    rows = [(i, None if x is None else float(x)) for i, x in enumerate(values)]
    return create_local_df(spark, rows, "id int, x double")


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def nearest_rank_quantile(
    values: Iterable[float], probability: float | Fraction
) -> float:
    sorted_values = sorted(values)
    rank = math.ceil(Fraction(str(probability)) * len(sorted_values))
    return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order unless ``ordered``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running the SQL statement in DuckDB.

    Row order is checked only if the statement's last line starts with ``ORDER BY``.
    """
    expected = connect_duckdb(data_dir).sql(statement)
    assert actual_df.columns == expected.columns
    ordered = statement.strip().splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(actual_df, expected.fetchall(), ordered)


def load_distinct_runs(data_dir: str) -> pd.DataFrame:
    """Load deduplicated runs into pandas for brute-force checks.

    Rows are sorted by model, timestamp and run ID. Non-finite values become NaN.
    """
    order_by = "model_name, run_timestamp NULLS LAST, run_id"
    return (
        connect_duckdb(data_dir)
        .sql(f"FROM {sql.DISTINCT_RUNS} ORDER BY {order_by}")
        .df()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the final stage's largest partition, without coalescing."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows ``shuffled`` and ``written`` by Spark tasks within the block.

    The yielded counter is populated only after the block exits.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]


def write_run_file(path: Path, runs: Iterable[Mapping]) -> None:
    """Write runs to a CSV file in the format that upstream producers upload."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [CSV_HEADER, *([r[name] for name in RUN_COLUMNS] for r in runs)]
        )
