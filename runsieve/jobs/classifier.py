"""Predict the cause of faulty runs with a classifier trained on review verdicts instead of rules."""

import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, isnull, lit, when

from runsieve.analyses.runs import deduplicate_runs, get_latest_verdicts
from runsieve.operators.joins import Lookup
from runsieve.operators.series import Series
from runsieve.schema import NUMERIC_COLUMNS
from runsieve.settings import SHUFFLE_PARTITIONS
from runsieve.sources.scratch import materialize, store
from runsieve.sources.stored import StoredTable, current_folder, new_version

log = logging.getLogger(__name__)

# Each training task emits statistics for every candidate split, so small tasks are inefficient.
_EXAMPLES_PER_TASK = 20_000

# Trees split on one feature at a time, so add interaction features that are sensitive to faults.
_DERIVED_FEATURES = (
    "try_divide(cost_usd, training_hours)",
    "try_divide(cost_usd, training_hours * sqrt(abs(double(gpu_memory_gb))))",
    "try_divide(training_hours, dataset_size)",
    "try_divide(training_hours * gpu_memory_gb, double(dataset_size) * num_epochs)",
    "accuracy + loss",
)


def _build_features() -> Column:
    """Assemble raw and derived features, with null indicators to distinguish missing from zero."""
    imputed = [
        f"IF(abs(double({x})) < 1e300, {x}, 0D)"
        for x in (*NUMERIC_COLUMNS, *_DERIVED_FEATURES)
    ]
    null_indicators = [f"double({name} IS NULL)" for name in NUMERIC_COLUMNS]
    return array_to_vector(
        expr(f"array({', '.join(imputed + null_indicators)})")
    ).alias("features")


def assign_train_test_split(
    runs: DataFrame, reviews: DataFrame, test_from: str
) -> DataFrame:
    """Add each run's ``verdict`` and ``data_role``, holding out verdicts from ``test_from`` on."""
    is_test = col("reviewed_at") >= lit(test_from).cast("timestamp_ntz")
    split = (
        when(isnull("verdict"), "unlabelled").when(is_test, "test").otherwise("train")
    )
    joined = deduplicate_runs(runs, *NUMERIC_COLUMNS).join(
        get_latest_verdicts(reviews), "run_id", "left"
    )
    return joined.select(
        "run_id", split.alias("data_role"), "verdict", *NUMERIC_COLUMNS
    )


def train_classifier(train_df: DataFrame, model_root: str) -> None:
    """Train a random forest to predict ``verdict`` and save a new version under ``model_root``."""
    spark = train_df.sparkSession
    verdicts = materialize(
        train_df.groupBy("verdict").agg((-count("*")).alias("rarity"))
    )
    ranked = Series(verdicts, [], ["rarity", "verdict"]).running_sums(
        verdicts, {"rank": lit(1)}
    )
    with new_version(spark, model_root) as version_dir:
        labels = store(
            ranked.selectExpr("verdict", "rank - 1D AS label"), f"{version_dir}/labels"
        )
        # Spark accepts any number of classes declared in the metadata, but requires at least two.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(labels.count(), 2)}
        }
        labelled = (
            Lookup(labels, ["verdict"])
            .join(train_df)
            .withMetadata("label", label_metadata)
        )
        # The forest samples rows by position, so fix partitioning and order for reproducibility.
        num_partitions = min(
            SHUFFLE_PARTITIONS.get(spark), 1 + train_df.count() // _EXAMPLES_PER_TASK
        )
        repartitioned = labelled.repartition(num_partitions, "run_id")
        examples = repartitioned.sortWithinPartitions("run_id").select(
            "label", _build_features()
        )
        classifier = RandomForestClassifier(
            numTrees=15,
            maxDepth=8,
            maxBins=256,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.6",
            seed=42,
        )
        classifier.fit(examples).save(f"{version_dir}/forest")


def predict_causes(runs: DataFrame, model_root: str) -> DataFrame:
    """Add ``predicted_cause`` using the latest saved model. Measures must be finite or null."""
    spark = runs.sparkSession
    version_dir = current_folder(spark, model_root)
    model = RandomForestClassificationModel.load(f"{version_dir}/forest")
    model.setProbabilityCol("").setRawPredictionCol("")
    labels = spark.read.parquet(f"{version_dir}/labels").toDF(
        "predicted_cause", "prediction"
    )
    predictions = model.transform(runs.select("*", _build_features()))
    return (
        Lookup(labels, ["prediction"])
        .join(predictions, "left")
        .drop("features", "prediction")
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size, overall accuracy and accuracy on faulty runs."""
    is_correct = col("predicted_cause").eqNullSafe(col("verdict")).cast("double")
    return predictions.filter("data_role = 'test'").agg(
        count("*").alias("test_runs"),
        avg(is_correct).alias("accuracy"),
        avg(when(col("verdict") != "normal", is_correct)).alias("fault_accuracy"),
    )


def classify_causes(
    runs: DataFrame, reviews: DataFrame, output: str, test_from: str = "2025-11-01"
) -> DataFrame:
    """Train on the verdicts before ``test_from`` and predict a cause for every run.

    The model and its accuracy on the held-out verdicts are stored under ``output``.
    """
    split_df = materialize(assign_train_test_split(runs, reviews, test_from))
    train_df = split_df.filter("data_role = 'train'")
    if train_df.isEmpty():
        predictions = split_df.withColumn("predicted_cause", lit(None).cast("string"))
    else:
        train_classifier(train_df, f"{output}/model")
        predictions = predict_causes(split_df, f"{output}/model")
    accuracy_table = StoredTable(runs.sparkSession, f"{output}/accuracy")
    log.info(
        "cause classifier: %s",
        accuracy_table.replace(compute_test_accuracy(predictions)).first(),
    )
    return predictions.drop(*NUMERIC_COLUMNS)
