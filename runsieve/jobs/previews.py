"""Preview the stored standard reports without rerunning any analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from runsieve.jobs.reporting import RUN_LOG, get_report_table
from runsieve.operators.frames import top_rows
from runsieve.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Report name -> (descending sort expression, row identifier column).
REPORT_ORDER = {
    "profile_median": ("NULL", "metric"),
    "zscore_outliers": ("cost_zscore", "run_id"),
    "iqr_outliers": ("cost_usd", "run_id"),
    "percentile_outliers": ("NULL", "run_id"),
    "combined_outliers": ("outlier_score", "run_id"),
    "drift_alerts": ("change_size", "run_id"),
}


def preview_reports(
    spark: SparkSession, output: str, rows: int = 30
) -> dict[str, DataFrame]:
    """Return the top rows of each report under ``output``, adding ``row_no`` and ``total_rows``.

    Reports that are missing, empty or failed on their last run are logged and skipped.
    """
    run_log = get_report_table(spark, output, RUN_LOG).read()
    failures = dict(
        run_log.filter("status = 'FAILED'").select("report", "reason").collect()
    )
    previews = {}
    for name, (sort_expr, id_column) in REPORT_ORDER.items():
        table = get_report_table(spark, output, name)
        if name in failures:
            log.warning("%s failed: %s", name, failures[name])
        elif not table.exists():
            log.warning("%s has not been stored", name)
        elif not (total_rows := (report := table.read()).count()):
            log.warning("%s is empty", name)
        else:
            preview = top_rows(
                report, [expr(sort_expr).desc_nulls_last(), id_column], rows
            )
            previews[name] = preview.withColumn(
                "total_rows", lit(total_rows).cast("bigint")
            )
    return previews


def summarise_previews(spark: SparkSession, output: str, rows: int = 30) -> DataFrame:
    """Union the ``preview_reports`` results into a summary of row identifiers and sort values."""
    schema = (
        "report string, row_no int, item string, sort_value double, total_rows bigint"
    )
    summary = create_local_df(spark, [], schema)
    for name, preview in preview_reports(spark, output, rows).items():
        sort_expr, id_column = REPORT_ORDER[name]
        columns = f"'{name}'", "row_no", id_column, f"double({sort_expr})", "total_rows"
        summary = summary.union(preview.selectExpr(*columns))
    return summary
