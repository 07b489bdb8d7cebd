"""Synthetic anomaly injection, for evaluating detectors against ground truth.

All randomness comes from hashing the seed and the row's key. The same seed therefore selects the
same rows regardless of ordering or partitioning, and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    conv,
    count,
    floor,
    get,
    lit,
    md5,
    pmod,
    sort_array,
    substring,
    when,
    xxhash64,
)

from runsieve.operators.frames import top_rows

# Exact-size samples are capped because their keys are ranked in one task and broadcast.
MAX_EXACT_DRAW = 100_000


@dataclass(frozen=True)
class Uniform:
    """A uniform distribution from ``low`` to ``high`` inclusive, to ``decimals`` decimal places."""

    low: float
    high: float
    decimals: int = 0

    def draw(self, random_bits: Column) -> Column:
        scale = 10**self.decimals
        scaled_low = round(self.low * scale)
        scaled_high = round(self.high * scale)
        return (
            scaled_low + pmod(random_bits, lit(scaled_high - scaled_low + 1))
        ) / scale


AnomalyClasses = Mapping[str, Mapping[str, Uniform | float]]


def label_by_count(
    df: DataFrame, key: str, labels: Sequence[str], rows_per_class: int, seed: int
) -> DataFrame:
    """Add ``planted_class``, assigning each label in order to exactly ``rows_per_class`` rows."""
    sample_size = rows_per_class * len(labels)
    if not 0 < sample_size <= MAX_EXACT_DRAW:
        raise ValueError(
            f"an exact draw takes 1 to {MAX_EXACT_DRAW} rows; use label_by_percent"
        )
    sample_df = top_rows(
        df.select(key).distinct(), [xxhash64(lit(seed), key), key], sample_size
    )
    class_index = floor((col("row_no") - 1) / rows_per_class).cast("int")
    labels_df = sample_df.select(
        key, get(lit(list(labels)), class_index).alias("planted_class")
    )
    return df.join(broadcast(labels_df), key, "left").select(
        *df.columns, "planted_class"
    )


def label_by_percent(
    df: DataFrame, key: str, labels: Sequence[str], seed: int
) -> DataFrame:
    """Add ``planted_class``, assigning each label to about 1% of rows.

    Sampling uses MD5, so other tools can reproduce the selection.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    bucket = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    return df.withColumn("planted_class", get(lit(list(labels)), bucket))


def overwrite_labelled(
    df: DataFrame, key: str, classes: AnomalyClasses, seed: int
) -> DataFrame:
    """Overwrite the fields defined for each row's ``planted_class``, leaving the rest unchanged."""
    overrides: dict[str, Column] = {}
    for label, fields in classes.items():
        for name, spec in fields.items():
            random_bits = xxhash64(lit(seed), key, lit(name))
            value = spec.draw(random_bits) if isinstance(spec, Uniform) else lit(spec)
            override = when(
                col("planted_class") == label, value.cast(df.schema[name].dataType)
            )
            overrides[name] = override.otherwise(overrides.get(name, col(name)))
    return df.withColumns(overrides)


def inject_outliers(
    df: DataFrame,
    key: str,
    classes: AnomalyClasses,
    rows_per_class: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Inject exactly ``rows_per_class`` anomalies of each class. ``key`` must be unique."""
    labelled_df = label_by_count(df, key, list(classes), rows_per_class, seed)
    return overwrite_labelled(labelled_df, key, classes, seed)


def outlier_manifest(injected_df: DataFrame, key: str) -> DataFrame:
    """Return the ground truth for ``inject_outliers``: ``size`` and sorted ``keys`` per class."""
    keys = array_join(sort_array(collect_list(key)).cast("array<string>"), ", ")
    by_class = injected_df.filter(col("planted_class").isNotNull()).groupBy(
        "planted_class"
    )
    return by_class.agg(count("*").alias("size"), keys.alias("keys"))
