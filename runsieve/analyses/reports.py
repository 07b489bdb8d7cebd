"""Standard reports: profile, z-score, IQR and percentile outliers, combined score and drift.

Statistics are computed over the whole table, including outliers and duplicate rows. Each report
fits its own baseline unless one is passed in. ``standard_baseline`` can be shared by all of them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, when

from runsieve.analyses.runs import (
    IQR_METRICS,
    MEASURES,
    RUN_SCORECARD,
    SERIES_KEYS,
    SERIES_TIME,
    SHORT_NAMES,
)
from runsieve.functions.logic import yes_no
from runsieve.operators import detectors, drift
from runsieve.operators.baseline import Baseline, fit_baseline
from runsieve.operators.frames import shuffle_and_sort, sort_rows, top_rows
from runsieve.schema import KEY_METRICS
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import create_local_df

STANDARD_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)

_ID_COLUMNS = ("run_id", "model_name")
_FLAG_NAMES = SHORT_NAMES | {"dataset_size": "dataset"}
_DRIFT_METRICS = ("accuracy", "loss")
_DRIFT_COLUMNS = (*_ID_COLUMNS, "run_timestamp", *_DRIFT_METRICS)


def standard_baseline(runs: DataFrame) -> Baseline:
    """Fit a baseline with every statistic the standard reports need."""
    return fit_baseline(runs, KEY_METRICS, STANDARD_QUANTILES)


def _build_profile_report(
    runs: DataFrame, quantiles: Mapping[str, float], baseline: Baseline | None
) -> DataFrame:
    baseline = baseline or fit_baseline(runs, KEY_METRICS, list(quantiles.values()))
    rows = [
        (metric, stats.cnt, stats.mean, stats.stddev, stats.min_val, stats.max_val)
        + tuple(stats.quantiles[probability] for probability in quantiles.values())
        for metric, stats in baseline.items()
    ]
    stat_names = ("mean", "stddev", "min_val", "max_val", *quantiles)
    stats_ddl = ", ".join(f"{name} double" for name in stat_names)
    profile = create_local_df(
        runs.sparkSession, rows, f"metric string, cnt bigint, {stats_ddl}"
    )
    is_accuracy = col("metric") == "accuracy"
    return profile.withColumns(
        {
            name: when(is_accuracy, F.round(name, 4)).otherwise(F.round(name, 2))
            for name in ("mean", "stddev", *quantiles)
        }
    )


def build_quartile_profile(
    runs: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    """Return each key metric's count, mean, stddev, range and quartiles, rounded for display."""
    return _build_profile_report(runs, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, baseline)


def build_median_profile(
    runs: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    """Return the ``build_quartile_profile`` report with the median as its only quantile."""
    return _build_profile_report(runs, {"median": 0.5}, baseline)


def _select_zscore_outliers(
    runs: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    zscores = [
        F.round(f"{m}_zscore", 2).alias(f"{SHORT_NAMES[m]}_zscore") for m in KEY_METRICS
    ]
    outliers = detectors.zscore_outliers(runs, KEY_METRICS, baseline=baseline)
    return outliers.select(*_ID_COLUMNS, *KEY_METRICS, *zscores)


def build_zscore_report(runs: DataFrame, baseline: Baseline | None = None) -> DataFrame:
    """Return rows with an absolute z-score over 3 on any key metric, highest cost z-score first."""
    return sort_rows(
        _select_zscore_outliers(runs, baseline),
        desc_nulls_last("cost_zscore"),
        "run_id",
    )


def _build_flag_columns(metrics: Sequence[str], suffix: str) -> list[Column]:
    return [
        yes_no(col(f"{m}_{suffix}")).alias(f"{_FLAG_NAMES[m]}_{suffix}")
        for m in metrics
    ]


def build_iqr_report(runs: DataFrame, baseline: Baseline | None = None) -> DataFrame:
    """Return rows outside the IQR fences on cost, hours or dataset size, highest cost first."""
    flags = _build_flag_columns(IQR_METRICS, "outlier")
    outliers = detectors.iqr_outliers(runs, IQR_METRICS, baseline=baseline)
    report = outliers.select(*_ID_COLUMNS, *IQR_METRICS, *flags)
    return sort_rows(report, desc_nulls_last("cost_usd"), "run_id")


def build_percentile_report(
    runs: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    """Return rows in the bottom or top 1% of any key metric, sorted by ``run_id``."""
    flags = _build_flag_columns(KEY_METRICS, "extreme")
    outliers = detectors.percentile_outliers(runs, KEY_METRICS, baseline=baseline)
    return sort_rows(outliers.select(*_ID_COLUMNS, *KEY_METRICS, *flags), "run_id")


def build_combined_report(
    runs: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    """Return rows with at least two signals and their likely cause, highest score first."""
    alerts = RUN_SCORECARD.alerts(runs.select(*_ID_COLUMNS, *MEASURES), baseline)
    return sort_rows(alerts, desc("outlier_score"), "run_id")


def build_drift_history_report(runs: DataFrame) -> DataFrame:
    """Compare each row with the previous row for the same model, in series order."""
    history = drift.drift_history(
        runs.select(*_DRIFT_COLUMNS),
        SERIES_KEYS,
        SERIES_TIME,
        "run_id",
        _DRIFT_METRICS,
        "accuracy",
    )
    deltas = [
        F.round(drift.delta_from_previous(m), 4).alias(f"{m}_delta")
        for m in _DRIFT_METRICS
    ]
    return history.select(
        *_DRIFT_COLUMNS, "prev_accuracy", "prev_loss", *deltas, "drift_flag"
    )


def _select_drift_alerts(runs: DataFrame) -> DataFrame:
    return drift.drift_alerts(
        runs.select(*_DRIFT_COLUMNS),
        SERIES_KEYS,
        SERIES_TIME,
        "run_id",
        _DRIFT_METRICS,
        "accuracy",
    )


def build_drift_alert_report(
    runs: DataFrame, with_change_size: bool = False
) -> DataFrame:
    """Return runs whose accuracy changed by over 0.1 since the model's previous run, largest first.

    ``with_change_size`` keeps the unrounded ``change_size``, needed to re-sort a stored report.
    """
    metric_columns = {}
    for metric in _DRIFT_METRICS:
        metric_columns[metric] = col(metric)
        metric_columns[f"prev_{metric}"] = col(f"prev_{metric}")
        metric_columns[f"{metric}_delta"] = drift.delta_from_previous(metric)
    change_size = F.abs(drift.delta_from_previous("accuracy"))
    report = shuffle_and_sort(
        _select_drift_alerts(runs), change_size.desc(), "run_id"
    ).select(
        *_ID_COLUMNS,
        "run_timestamp",
        *[F.round(column, 4).alias(name) for name, column in metric_columns.items()],
        lit("DRIFT").alias("drift_flag"),
        change_size.alias("change_size"),
    )
    return report if with_change_size else report.drop("change_size")


def build_report_previews(runs: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top rows of the z-score and drift reports, with each report's total row count."""

    def build_preview(name: str, report: DataFrame, sort_value: Column) -> DataFrame:
        entries = materialize(
            report.select(*_ID_COLUMNS, sort_value.alias("sort_value"))
        )
        return top_rows(
            entries, [desc_nulls_last("sort_value"), "run_id"], limit
        ).select(
            lit(name).alias("report"),
            "row_no",
            *entries.columns,
            lit(entries.count()).cast("bigint").alias("total_rows"),
        )

    return build_preview(
        "zscore_outliers", _select_zscore_outliers(runs), col("cost_zscore")
    ).union(
        build_preview(
            "drift_alerts",
            _select_drift_alerts(runs),
            F.abs(drift.delta_from_previous("accuracy")),
        )
    )
