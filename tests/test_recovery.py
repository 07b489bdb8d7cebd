"""Tasks must be deterministic, since they rerun when an executor's shuffle files are lost."""

import pytest

from runsieve.plans.registry import QUERIES
from tests.support import assert_same_rows, collect_rows, settings


def simulate_shuffle_output_loss(spark, shuffle_ids) -> int:
    """Unregister the first map output of each tracked shuffle and return the number affected."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    tracked_ids = [
        shuffle_id for shuffle_id in shuffle_ids if tracker.containsShuffle(shuffle_id)
    ]
    for shuffle_id in tracked_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
    return len(tracked_ids)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize(
    "name",
    [
        "drift_history",
        "percentile_outliers",
        "iqr_outliers_by_model",
        "inject_outliers",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, name):
    next_shuffle_id = spark._jsc.sc().newShuffleId
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = QUERIES[name](spark, awkward_dir)
        first_id = next_shuffle_id()
        expected = collect_rows(result_df)
        assert simulate_shuffle_output_loss(spark, range(first_id, next_shuffle_id()))
        assert_same_rows(result_df, expected)
