"""Edge cases for each detector, with hand-computed expected values."""

import math

import pytest

from runsieve.operators import detectors
from runsieve.operators.baseline import fit_baseline
from runsieve.operators.drift import drift_alerts, drift_history
from runsieve.operators.scorecard import Scorecard
from tests.support import create_values_df


def collect_flagged_values(df):
    return sorted(row.x for row in df.collect())


def test_zscore_detects_outlier_at_minimum_sample_size(spark):
    (row,) = detectors.zscore_outliers(
        create_values_df(spark, [0] * 10 + [1]), ["x"]
    ).collect()
    assert (row.x, round(row.x_zscore, 2)) == (1, 3.02)


@pytest.mark.parametrize(
    "values",
    [
        [0] * 9 + [1],
        [0.1] * 1000,
        [5],
        [1, 2, math.nan, math.inf],
        [1.7e308, -1.7e308, 1.7e308, 1],
    ],
)
def test_no_zscore_outliers_in_small_constant_non_finite_or_overflowing_samples(
    spark, values
):
    assert detectors.zscore_outliers(create_values_df(spark, values), ["x"]).isEmpty()


@pytest.mark.parametrize(("last", "expected"), [(12, []), (13, [13])])
def test_value_on_iqr_fence_is_not_an_outlier(spark, last, expected):
    df = create_values_df(spark, [*range(1, 8), last])
    assert collect_flagged_values(detectors.iqr_outliers(df, ["x"])) == expected


def test_percentile_thresholds_use_nearest_rank(spark):
    df = create_values_df(spark, range(1, 201))
    assert collect_flagged_values(detectors.percentile_outliers(df, ["x"])) == [
        1,
        199,
        200,
    ]
    assert collect_flagged_values(
        detectors.percentile_outliers(df, ["x"], tails=(0, 0.995))
    ) == [200]


def test_zscore_accepts_baseline_fitted_on_another_table(spark):
    baseline = fit_baseline(create_values_df(spark, [9, 10, 11]), ["x"])
    uploads_df = create_values_df(spark, [13, 50, 50, 50])
    assert collect_flagged_values(
        detectors.zscore_outliers(uploads_df, ["x"], baseline=baseline)
    ) == [50, 50, 50]
    assert (
        len(
            collect_flagged_values(
                detectors.zscore_outliers(uploads_df, ["x"], 2.9, baseline)
            )
        )
        == 4
    )


def test_no_outliers_when_mad_is_zero(spark):
    assert detectors.mad_outliers(
        create_values_df(spark, [1, 1, 1, 99]), ["id"], ["x"]
    ).isEmpty()


def test_scorecard_supports_arbitrary_schemas(spark):
    scorecard = Scorecard(
        {"far": "x"}, {"high": "x"}, {"odd": "x % 2 = 1"}, {"huge": "x > 50"}
    )
    alerts_df = scorecard.alerts(create_values_df(spark, [2] * 30 + [1, 99]))
    assert [tuple(row)[1:] for row in alerts_df.collect()] == [(99, 3, "huge")]


@pytest.mark.parametrize(
    ("values", "flags"),
    [
        ([0.6, 0.7, 0.8], ["stable", "stable", "DRIFT"]),
        ([0.6, math.nan, 0.9], ["stable"] * 3),
    ],
)
def test_drift_compares_unrounded_doubles_and_does_not_skip_nans(spark, values, flags):
    # All rows have the same time, so the key is the tiebreaker.
    tied_df = create_values_df(spark, values).selectExpr("*", "'noon' AS time")
    args = (tied_df, [], ["time"], "id", ["x"], "x")
    assert [row.drift_flag for row in drift_history(*args).collect()] == flags
    assert drift_alerts(*args).count() == flags.count("DRIFT")
