"""Near-duplicate detection using SimHash and an anchor-point similarity join.

The anchors are the codewords of a Hamming code, a covering code of radius 1. Each fingerprint is
XOR-folded to the code length, which never increases Hamming distance, and bucketed under the unique
anchor within that radius (its ``home``). Every fingerprint within ``d`` bits of it then lies within
``1 + d`` bits of that anchor.
See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

import operator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from runsieve.llm.batches import Batches
from runsieve.llm.components import connected_components
from runsieve.llm.text import wrap_rows_in_struct, id_and_text
from runsieve.operators.joins import Lookup
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import create_local_df

SHORT_CODE_BITS, LONG_CODE_BITS = 31, 63
COVERING_RADIUS = 1

# At distance 2, a fingerprint has 156 candidate anchors with the short code or 652 with the long
# code. These are the largest distances with a fan-out under 10,000; larger ones are impractical.
MAX_SUPPORTED_DISTANCE = {SHORT_CODE_BITS: 4, LONG_CODE_BITS: 3}

# At this many fingerprints, the short code's 2**26 buckets average 64 members each. Above it, the
# quadratic comparison cost outweighs the long code's extra probes.
SHORT_CODE_CAPACITY = 2**32

# Buckets with more fingerprints than this are salted across multiple tasks.
BUCKET_MEMBERS_PER_TASK = 512

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_ROW_KEY = ["doc_id", "text_hash"]


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and a
    text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def choose_code_length(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheaper code length for this many distinct values. Both find the same pairs."""
    if (
        num_fingerprints > SHORT_CODE_CAPACITY
        and max_distance <= MAX_SUPPORTED_DISTANCE[LONG_CODE_BITS]
    ):
        return LONG_CODE_BITS
    return SHORT_CODE_BITS


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    members_per_task: int = BUCKET_MEMBERS_PER_TASK,
    code_bits: int = SHORT_CODE_BITS,
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each fingerprint probes the bucket of every anchor in range and is compared with its members. A
    pair from different buckets would match in both, so only the larger anchor is probed. A pair
    from the same bucket is returned in both orders. Input fingerprints must be deduplicated.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE[code_bits]:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE[code_bits]}"
        )
    bucketed = (
        fingerprints.select(
            "fingerprint", _xor_fold(col("fingerprint"), code_bits).alias("word")
        )
        .withColumn("syndrome", _syndrome(col("word"), code_bits))
        .withColumn(
            "home", expr("word ^ shiftrightunsigned(shiftleft(1L, syndrome), 1)")
        )
    )
    flip_masks = _build_flip_masks(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance, code_bits
    )
    probes = (
        bucketed.join(broadcast(flip_masks), "syndrome")
        .filter("(word ^ step) >= home")
        .selectExpr("word ^ step AS anchor", "fingerprint AS visitor")
    )
    members = bucketed.selectExpr("home AS anchor", "fingerprint AS resident")

    required_salts = ceil(count("*") / members_per_task).alias("parts")
    skewed_buckets = Lookup(
        members.groupBy("anchor").agg(required_salts).filter("parts > 1"), ["anchor"]
    )
    num_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("resident"), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    members = skewed_buckets.join(members, "left").withColumn("part", salt)
    probes = skewed_buckets.join(probes, "left").withColumn("part", explode(all_salts))
    return (
        probes.join(members.hint("shuffle_hash"), ["anchor", "part"])
        .filter(expr("bit_count(visitor ^ resident)").between(1, max_distance))
        .select("visitor", "resident")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each input row.

    A component contains all documents transitively connected by close fingerprints, and is
    identified by its smallest id. Null and empty texts have fingerprint 0, so they share a
    component. Texts are never truncated. Duplicate rows and null ids are preserved, and a component
    id is null only if all its ids are. Empty input gives an empty result; other columns are ignored.
    """
    grouped = _assign_components(
        documents.select(*id_and_text(key, text)), shingle_words, max_distance
    )
    component_id = col("leader.doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id, "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and
    arbitrarily if the hashes also match.
    """
    rows = wrap_rows_in_struct(documents, *id_and_text(key, text))
    grouped = _assign_components(rows.drop("row"), shingle_words, max_distance)
    is_canonical = F.max(col("leader") == _dedup_sort_key()).alias("leads")
    members = grouped.filter("component_size > 1").groupBy(*_ROW_KEY)
    members = members.agg(is_canonical, count("*").alias("repeats"))
    duplicate_keys = Lookup(
        members.filter("NOT leads OR repeats > 1").drop("repeats"), _ROW_KEY
    )

    keyed = rows.select("row", "doc_id", xxhash64("text").alias("text_hash"))
    deduplicated = duplicate_keys.join(keyed, "left_anti", keys=grouped)
    if not (tied_keys := duplicate_keys.rows.filter("leads")).isEmpty():
        tied_rows = Lookup(tied_keys, _ROW_KEY).join(keyed, "left_semi", keys=grouped)
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(_ROW_KEY))
    return deduplicated.select("row.*")


def _assign_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with its component's size and canonical key (``leader``)."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            encoded = batch["text"].cast(pa.large_binary())
            values = [compute_simhash(text.as_py(), shingle_words) for text in encoded]
            yield batch.select(_ROW_KEY).append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    rows = materialize(hashed.mapInArrow(add_fingerprints, schema))

    # Duplicates are combined map-side, before the shuffle, so later steps see each fingerprint once.
    fingerprint_aggs = F.min(_dedup_sort_key()).alias("first"), count("*").alias(
        "copies"
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(*fingerprint_aggs)
    )
    code_bits = choose_code_length(distinct_fingerprints.count(), max_distance)
    edges = find_close_pairs(distinct_fingerprints, max_distance, code_bits=code_bits)
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )

    component_aggs = F.min("first").alias("leader"), F.sum("copies").alias(
        "component_size"
    )
    duplicate_groups = Lookup(
        with_roots.groupBy("root").agg(*component_aggs).filter("component_size > 1"),
        ["root"],
    )
    members = duplicate_groups.join(with_roots).select(
        "fingerprint", "leader", "component_size"
    )
    joined = (
        Lookup(members, ["fingerprint"])
        .join(rows, "left")
        .fillna({"component_size": 1})
    )
    return joined.withColumn("leader", coalesce("leader", _dedup_sort_key()))


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *_ROW_KEY)


def _xor_fold(value: Column, code_bits: int) -> Column:
    """XOR-fold a fingerprint to ``code_bits`` bits, so all 64 bits help balance the buckets."""
    chunks = (shiftrightunsigned(value, shift) for shift in range(0, 64, code_bits))
    return reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND(2**code_bits - 1)


def _syndrome(word: Column, code_bits: int) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based set bit positions, 0 for an anchor."""
    syndrome = lit(0)
    for parity_bit in range(code_bits.bit_length()):
        mask = sum(1 << bit for bit in range(code_bits) if (bit + 1) >> parity_bit & 1)
        syndrome += bit_count(word.bitwiseAND(mask)) % 2 * 2**parity_bit
    return syndrome


def _build_flip_masks(spark: SparkSession, max_flips: int, code_bits: int) -> DataFrame:
    """Build all XOR masks of up to ``max_flips`` bits, keyed by the syndrome each one corrects."""
    rows = [
        (
            reduce(operator.xor, positions, 0),
            sum(1 << (position - 1) for position in positions),
        )
        for num_flips in range(max_flips + 1)
        for positions in combinations(range(1, code_bits + 1), num_flips)
    ]
    return create_local_df(spark, rows, "syndrome int, step bigint")
