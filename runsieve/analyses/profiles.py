"""Data profiling of the runs table, to establish a baseline before detecting anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    grouping_id,
    inline,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from runsieve.analyses.reports import STANDARD_QUANTILES
from runsieve.analyses.runs import SHORT_NAMES, deduplicate_runs
from runsieve.functions.numeric import finite_or_null
from runsieve.functions.parsing import is_blank
from runsieve.functions.times import parse_time
from runsieve.operators.baseline import fit_baseline
from runsieve.operators.frames import nullify_non_finite
from runsieve.operators.joins import salted_join
from runsieve.operators.profile import cumulative_shares, profile_aggregate
from runsieve.schema import KEY_METRICS, NUMERIC_COLUMNS, RUN_COLUMNS
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import create_local_df


def compute_column_quantiles(runs: DataFrame) -> DataFrame:
    """Compute exact tail percentiles and quartiles, one row per numeric column and quantile."""
    rows = [
        (metric, round(probability * 100), stats.cnt, value)
        for metric, stats in fit_baseline(
            runs, NUMERIC_COLUMNS, STANDARD_QUANTILES
        ).items()
        for probability, value in stats.quantiles.items()
    ]
    schema = "metric string, percent int, cnt bigint, quantile_value double"
    return create_local_df(runs.sparkSession, rows, schema)


def compute_quality_counts(runs: DataFrame) -> DataFrame:
    """Count null, invalid and distinct valid values per column.

    Values are grouped first, so each is validated once and a single scan covers all columns.
    """

    def to_value_struct(name: str) -> Column:
        text, number = (
            (None, col(name)) if name in NUMERIC_COLUMNS else (col(name), None)
        )
        return struct(
            lit(RUN_COLUMNS.index(name)).alias("column_no"),
            lit(text).cast("string").alias("text"),
            lit(number).cast("double").alias("number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    text, number = col("text"), col("number")
    is_null = text.isNull() & number.isNull()
    is_timestamp = col("column_no") == RUN_COLUMNS.index("run_timestamp")
    is_valid = (
        when(text.isNull(), finite_or_null(number).isNotNull())
        .when(is_timestamp, parse_time(text).isNotNull())
        .otherwise(~is_blank(text))
    )
    values = runs.select(inline(array(*map(to_value_struct, RUN_COLUMNS))))
    value_counts = (
        values.groupBy(*values.columns).count().withColumn("usable", is_valid)
    )
    column_counts = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(~is_null & ~col("usable")).alias("unusable_count"),
        count_if("usable").alias("distinct_count"),
    )
    schema = "column_no int, column_name string"
    column_names = create_local_df(runs.sparkSession, enumerate(RUN_COLUMNS), schema)
    return (
        column_names.join(column_counts, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def profile_by_grain(runs: DataFrame) -> DataFrame:
    """Profile the key metrics by model and framework, by each separately, and overall."""
    grains = lit(["model_framework", "model", "framework", "all"])
    cube = (
        nullify_non_finite(runs)
        .cube("model_name", "framework")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            profile_aggregate(KEY_METRICS).alias("statistics"),
        )
    )
    return cube.select("grain", "model_name", "framework", inline("statistics"))


def compute_percentile_ranks(runs: DataFrame) -> DataFrame:
    """Compute, for each run and key metric, the fraction of runs with an equal or lower value."""
    ranked = cumulative_shares(
        materialize(deduplicate_runs(runs, *KEY_METRICS)), KEY_METRICS
    )
    rank_columns = [
        col(f"{m}_rank").alias(f"{SHORT_NAMES[m]}_rank") for m in KEY_METRICS
    ]
    return ranked.select("run_id", *rank_columns)


def find_model_name_variants(runs: DataFrame) -> DataFrame:
    """Find model names that differ from a more frequent one only in case or surrounding spaces.

    All analyses match names exactly, so each variant splits its runs into a separate series.
    """
    normalized_name = lower(trim("model_name")).alias("folded")
    variant_counts = materialize(
        deduplicate_runs(runs.dropna(subset="model_name"), "model_name")
        .groupBy(normalized_name, "model_name")
        .agg(count("*").alias("run_count"))
    )
    canonical_names = variant_counts.groupBy("folded").agg(
        min_by("model_name", struct(-col("run_count"), "model_name")).alias(
            "usual_name"
        ),
        F.max("run_count").alias("usual_run_count"),
    )
    joined = salted_join(variant_counts, canonical_names, ["folded"])
    return joined.filter("model_name != usual_name").drop("folded")
