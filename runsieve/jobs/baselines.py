"""Store baselines and monthly summaries so that downstream jobs need not rescan historical runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from runsieve.analyses.reports import STANDARD_QUANTILES
from runsieve.functions.times import UNKNOWN_MONTH, month_of, quarter_of
from runsieve.operators.baseline import QUARTILES, Baseline, MetricStats, fit_baseline
from runsieve.operators.frames import nullify_non_finite
from runsieve.operators.profile import profile
from runsieve.operators.summaries import (
    accumulate_profiles,
    merged_quantiles,
    quantile_sketches,
)
from runsieve.schema import KEY_METRICS
from runsieve.sources.stored import StoredTable


def store_baseline(runs: DataFrame, path: str) -> DataFrame:
    """Store each key metric's moments, exact quartiles, IQR fences and outlier counts."""
    metric_structs = []
    for metric, stats in fit_baseline(runs, KEY_METRICS, QUARTILES).items():
        lower, upper = stats.fences()
        fields = {
            "metric": lit(metric),
            "cnt": lit(stats.cnt).cast("bigint"),
            "mean": lit(stats.mean).cast("double"),
            "stddev": lit(stats.stddev).cast("double"),
            "q1": stats.quantile(0.25),
            "q3": stats.quantile(0.75),
            "lower_fence": lower,
            "upper_fence": upper,
            "below_count": count_if(col(metric) < lower),
            "above_count": count_if(col(metric) > upper),
        }
        metric_structs.append(
            struct(*[field.alias(name) for name, field in fields.items()])
        )
    summary = nullify_non_finite(runs).agg(array(*metric_structs).alias("entries"))
    return StoredTable(runs.sparkSession, path).replace(
        summary.select(inline("entries"))
    )


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """Load the baseline that ``store_baseline`` wrote to ``path``, one row per key metric."""
    return {
        row.metric: MetricStats(
            row.cnt, row.mean, row.stddev, quantiles={0.25: row.q1, 0.75: row.q3}
        )
        for row in StoredTable(spark, path).read().collect()
    }


@dataclass(frozen=True)
class _MonthlySummaries:
    """A summary table keyed by month and metric. Reloading a month upserts its rows."""

    spark: SparkSession
    root: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.spark, self.root, key=("run_month", "metric"))

    @staticmethod
    def _with_month(runs: DataFrame) -> DataFrame:
        return runs.withColumn("run_month", month_of("run_timestamp"))


class MonthlyMoments(_MonthlySummaries):
    """Counts, means, standard deviations and ranges per month."""

    def load(self, runs: DataFrame) -> None:
        """Upsert the moments for each month in ``runs``, which must contain complete months."""
        self._table.append(profile(self._with_month(runs), KEY_METRICS, ["run_month"]))

    def baselines(self) -> DataFrame:
        """Compute the cumulative baseline through each month, using only the stored summaries."""
        monthly_profiles = self._table.read().filter(col("run_month") != UNKNOWN_MONTH)
        return accumulate_profiles(monthly_profiles, ["metric"], "run_month")


class MonthlySketches(_MonthlySummaries):
    """Quantile sketches per month."""

    def load(self, runs: DataFrame) -> None:
        """Upsert the sketches for each month in ``runs``, which must contain complete months."""
        self._table.append(
            quantile_sketches(self._with_month(runs), KEY_METRICS, ["run_month"])
        )

    def cut_offs(self) -> DataFrame:
        """Merge stored sketches into p01, p99 and quartiles for each month, quarter and ``all``."""
        month = col("run_month")
        periods = array_compact(array(month, quarter_of(month), lit("all")))
        sketches = self._table.read().withColumn("period_name", explode(periods))
        return merged_quantiles(sketches, ["period_name"], STANDARD_QUANTILES)
