from collections import Counter

import pytest

from runsieve.analyses.calibration import ANOMALY_RANGES, inject_anomalies
from runsieve.analyses.runs import RUN_SCORECARD
from runsieve.jobs.publish import write_runs_with_anomalies
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import read_runs
from tests.support import assert_same_rows, collect_rows, run, create_runs_df


def collect_labels(df) -> dict[str, str]:
    return dict(
        df.dropna(subset="planted_class").select("run_id", "planted_class").collect()
    )


def test_each_anomaly_class_changes_only_its_fields_in_exactly_five_runs(
    spark, awkward_dir
):
    runs = read_runs(spark, awkward_dir)
    originals = {row.run_id: row.asDict() for row in runs.collect()}
    result = inject_anomalies(runs).collect()
    assert Counter(row.planted_class for row in result) == {
        **dict.fromkeys(ANOMALY_RANGES, 5),
        None: len(originals) - 25,
    }
    for row in result:
        expected = originals[row.run_id]
        for name, value_range in ANOMALY_RANGES.get(row.planted_class, {}).items():
            assert value_range.low <= row[name] <= value_range.high
            expected[name] = round(row[name], value_range.decimals)
        assert_same_rows([row[:-1]], [tuple(expected.values())])


def test_sampling_depends_on_seed_not_partitioning(spark, awkward_dir):
    runs = read_runs(spark, awkward_dir)
    assert_same_rows(
        inject_anomalies(runs.repartition(5)), collect_rows(inject_anomalies(runs))
    )
    assert (
        collect_labels(inject_anomalies(runs, seed=1)).keys()
        != collect_labels(inject_anomalies(runs)).keys()
    )


def test_anomaly_classes_are_assigned_in_order_for_small_input(spark):
    injected_df = inject_anomalies(create_runs_df(spark, map(run, range(7))))
    assert Counter(collect_labels(injected_df).values()) == {
        "runaway_cost": 5,
        "perfect_accuracy": 2,
    }


def test_rejects_sample_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="exact draw"):
        inject_anomalies(create_runs_df(spark, []), per_class=10**6)


def test_manifest_lists_runs_with_injected_anomalies(spark, awkward_dir, tmp_path):
    manifest = write_runs_with_anomalies(read_runs(spark, awkward_dir), str(tmp_path))
    labels = collect_labels(StoredTable(spark, f"{tmp_path}/planted_runs").read())
    ids_by_class = {
        name: sorted(i for i in labels if labels[i] == name) for name in ANOMALY_RANGES
    }
    assert_same_rows(
        manifest, [(name, 5, ", ".join(ids)) for name, ids in ids_by_class.items()]
    )


def test_two_anomaly_classes_score_below_alert_threshold(spark):
    normal_runs = [
        run(
            i,
            cost_usd=5.0 + i,
            training_hours=1.0 + i % 47,
            accuracy=0.55 + i % 41 / 100,
        )
        for i in range(500)
    ]
    scored_df = RUN_SCORECARD.score(
        inject_anomalies(create_runs_df(spark, normal_runs))
    )
    assert set(
        collect_rows(scored_df.select("planted_class", "outlier_score", "likely_cause"))
    ) == {
        (None, 0, None),
        ("runaway_cost", 3, "runaway_cost"),
        ("long_training", 3, "long_training"),
        ("impossible_metrics", 2, "logging_bug"),
        ("perfect_accuracy", 1, "data_leakage"),
        ("tiny_dataset", 1, "tiny_dataset"),
    }
