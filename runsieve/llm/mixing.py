"""Resample sources to target mixture weights, with a cap on the number of epochs per source."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from runsieve.functions.logic import is_true
from runsieve.llm.frames import with_exclusive_prefix_sum
from runsieve.llm.text import wrap_rows_in_struct, id_and_text, split_words
from runsieve.operators.joins import Lookup, null_safe_join
from runsieve.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters.

    ``volume`` is the target size as a multiple of the corpus word count, and ``max_epochs`` is the
    maximum number of passes over any source.
    """

    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are sorted by code point, with null last.
    """
    sources = documents.select(col(source_col).alias("source")).distinct()
    unit_counts = sources.withColumn("one", lit(1).cast("bigint"))
    ranked = with_exclusive_prefix_sum(unit_counts, [asc_nulls_last("source")], "one")
    weight = lit([float(weight) for weight in pattern])[col("before") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` size to a materialized DataFrame with ``source_size`` and ``weight``.

    Sources that exceed their cap are clamped and the remainder is redistributed by weight, until no
    more sources overflow. If the requested volume exceeds the total capacity, every source with a
    positive weight is set to its cap.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        exceeds_cap = weight * level > cap
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum("source_size"),
            F.sum(when(exceeds_cap, cap).otherwise(0)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (volume * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: ``doc_id, source, size, source_size, target, copies``.

    Sizes are in words, and ``weights`` has ``source`` and ``weight`` columns. Each document gets
    one copy per full epoch of its source. For the partial epoch, documents get an extra copy in
    seeded order until the next would exceed the target, as does the document that best fills the
    remaining gap. Each source ends within half a document of its target, regardless of
    partitioning or row order.

    A null or empty text has size 0, and long texts are not truncated. Null is treated as a separate
    source. A source with no words or no positive weight gets no copies; multiple weights for a
    source are summed. Rows are sampled by id, so duplicates are selected together; rows with a null
    id are sampled by text. Empty input returns an empty result; other columns are ignored.
    """
    hashed = _with_sampling_hash(documents, settings, id_col, text_col, source_col)
    word_counts = _materialize_word_counts(hashed)
    plan = _compute_quotas(word_counts, weights, settings).join(word_counts)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", _copy_count()
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving its id and other columns."""
    hashed = _with_sampling_hash(documents, settings, id_col, text_col, source_col)
    word_counts = _materialize_word_counts(hashed)
    plan = _compute_quotas(word_counts, weights, settings).join(
        hashed, keys=word_counts
    )
    return plan.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
        "row.*"
    )


def _with_sampling_hash(
    documents: DataFrame,
    settings: MixSettings,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    wrapped = wrap_rows_in_struct(
        documents, *id_and_text(id_col, text_col), col(source_col).alias("source")
    )
    sampling_key = coalesce(col("doc_id").cast("string"), "text")
    return wrapped.withColumn("draw", xxhash64(lit(settings.seed), sampling_key))


def _materialize_word_counts(df: DataFrame) -> DataFrame:
    word_count = size(split_words("text")).cast("bigint").alias("size")
    return materialize(df.select("doc_id", "source", "draw", word_count))


def _compute_quotas(
    word_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> Lookup:
    """Compute each source's target, full ``epochs`` and which sampling hashes get an extra copy."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )

    # Use one range-partitioned prefix sum for all sources, so a large source spans many tasks.
    hash_sizes = word_counts.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    prefix_sums = with_exclusive_prefix_sum(hash_sizes, ["source", "draw"], "size")
    source_aggs = F.sum("size").alias("source_size"), F.min("before").alias(
        "source_start"
    )
    sources = null_safe_join(
        prefix_sums.groupBy("source").agg(*source_aggs),
        source_weights,
        ["source"],
        "left",
    )
    sources = materialize(sources.fillna({"weight": 0.0}))

    epochs = expr("coalesce(int(floor(try_divide(target, source_size))), 0)")
    targets = water_fill(sources, settings.volume, settings.max_epochs).withColumn(
        "epochs", epochs
    )
    candidates = Lookup(
        targets.filter("target > epochs * source_size"), ["source"]
    ).join(prefix_sums)
    remaining = expr("target - (epochs * source_size + before - source_start)")
    crosses_target = (remaining >= 0) & (col("size") > remaining)
    cutoffs = candidates.filter(crosses_target).select("source", "draw", remaining)
    cutoffs = Lookup(cutoffs.toDF("source", "stop_draw", "gap"), ["source"])

    reduces_gap = "draw >= stop_draw AND size > 0 AND size < 2 * gap"
    best_fit = expr("min_by(draw, struct(abs(size - gap), draw)) AS filler_draw")
    fillers = (
        cutoffs.join(prefix_sums).filter(reduces_gap).groupBy("source").agg(best_fit)
    )
    partial_epochs = null_safe_join(
        cutoffs.rows.select("source", "stop_draw"), fillers, ["source"], "left"
    )
    return Lookup(
        null_safe_join(targets, partial_epochs, ["source"], "left"), ["source"]
    )


def _copy_count() -> Column:
    has_extra_copy = is_true(expr("draw < stop_draw OR draw = filler_draw"))
    return (col("epochs") + has_extra_copy.cast("int")).alias("copies")
