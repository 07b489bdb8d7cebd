"""Screen every table in a database for outliers, inferring metric columns from the schema."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if
from pyspark.sql.types import NumericType, StructType

from runsieve.jobs.database import open_database
from runsieve.jobs.threads import run_concurrently
from runsieve.operators.baseline import MetricStats, fit_baseline
from runsieve.operators.detectors import Z_THRESHOLD
from runsieve.operators.frames import nullify_non_finite
from runsieve.sources import catalog
from runsieve.sources.tables import create_local_df

# Numeric columns with these suffixes are identifiers, not metrics.
ID_COLUMN_SUFFIXES = ("_id", "key")

_QUANTILES = (0.01, 0.25, 0.75, 0.99)
_SCHEMA = """
    table_name string, column_name string, cnt bigint, mean double, stddev double,
    p01 double, p25 double, p75 double, p99 double,
    zscore_count bigint, iqr_count bigint, percentile_count bigint
"""


def screen_database(spark: SparkSession, database: str) -> DataFrame:
    """Profile each numeric metric column and count its z-score, IQR and percentile outliers.

    Nested struct fields are reported by dotted path. Tables with no metric columns are skipped.
    """
    open_database(spark, database)
    names = [name for (name,) in catalog.list_tables(spark, database).collect()]
    tables = [spark.table(catalog.qualified_name(database, name)) for name in names]
    profiles = run_concurrently(
        spark, [partial(_screen_table, table) for table in tables]
    )
    rows = [
        (name, *stats) for name, profile in zip(names, profiles) for stats in profile
    ]
    return create_local_df(spark, rows, _SCHEMA)


def _screen_table(table: DataFrame) -> list[tuple]:
    paths = {
        f"measure_{i}": path for i, path in enumerate(_iter_metric_paths(table.schema))
    }
    if not paths:
        return []
    quoted_names = [".".join(map(catalog.identifier, path)) for path in paths.values()]
    metrics_df = table.select(
        *[col(name).cast("double") for name in quoted_names]
    ).toDF(*paths)
    baseline = fit_baseline(metrics_df, list(paths), _QUANTILES)
    count_exprs = [
        _count_outliers(col(name), baseline[name]).alias(name) for name in paths
    ]
    outlier_counts = nullify_non_finite(metrics_df).agg(*count_exprs).first()
    return [
        (".".join(paths[name]), stats.cnt, stats.mean, stats.stddev)
        + (*map(stats.quantiles.get, _QUANTILES), *outlier_counts[name])
        for name, stats in baseline.items()
    ]


def _iter_metric_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_metric_paths(field.dataType)
            )
        elif isinstance(field.dataType, NumericType):
            if not field.name.endswith(ID_COLUMN_SUFFIXES):
                yield (field.name,)


def _count_outliers(value: Column, stats: MetricStats) -> Column:
    return array(
        count_if(F.abs(stats.zscore(value)) > Z_THRESHOLD),
        count_if(~value.between(*stats.fences())),
        count_if(~value.between(stats.quantile(0.01), stats.quantile(0.99))),
    )
