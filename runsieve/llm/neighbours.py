"""Approximate nearest neighbour search using random rotation and one-bit quantization.

Each vector is encoded as the sign bits of its rotated residual from a centre, plus the residual's
norm and its alignment with those signs. These give an unbiased inner product estimate with an error
bound, and exact distances are computed only for vectors the bound cannot prune. See Gao and Long,
"RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (2024).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from runsieve.llm.batches import Batches, from_binary, to_binary
from runsieve.llm.frames import bounded_sample
from runsieve.sources.scratch import materialize

# Queries are quantized to this many bits per coordinate, so inner products reduce to popcounts.
_QUERY_BITS = 4

# Minimum rows per shard when the index is split further to use idle cores.
_MIN_SHARD_SIZE = 1024

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Quantizer(NamedTuple):
    """One-bit quantizer. ``rotation`` has orthonormal rows and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated residuals from the centre as unit vectors, and their norms."""
        residuals = (vectors - self.centre) @ self.rotation
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(radii > 0, radii, 1)[:, None], radii

    def encode(self, vectors: np.ndarray) -> "Codes":
        directions, radii = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return Codes(
            _pack_bits(directions > 0),
            radii,
            np.where(radii > 0, alignments, 1).clip(max=1),
        )


class Codes:
    """Packed sign bits for a batch of vectors, with two correction factors per vector."""

    def __init__(self, words: np.ndarray, radii: np.ndarray, alignments: np.ndarray):
        self.words = words
        self.radii = radii
        self.alignments = alignments
        self._columns = words.T.copy()
        self._bits = 64 * words.shape[1]
        self._sign_sums = 2.0 * np.bitwise_count(words).sum(axis=1) - self._bits
        self._deviations = np.sqrt((1 - alignments**2) / (self._bits - 1)) / alignments

    def squared_distances(
        self, direction: np.ndarray, radius: float
    ) -> tuple[np.ndarray, ...]:
        """Return the estimated squared distances to a query and their standard errors."""
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((direction - min_value) / step).astype(np.int64)
        masked_sums = np.zeros(len(self.radii), np.int32)
        for bit in range(_QUERY_BITS):
            common_bits = self._columns & _pack_bits(levels >> bit & 1)[:, None]
            masked_sums += (
                np.bitwise_count(common_bits).sum(axis=0, dtype=np.int32) << bit
            )
        inner_products = (
            step * (2 * masked_sums - levels.sum()) + min_value * self._sign_sums
        )
        cosines = inner_products / (math.sqrt(self._bits) * self.alignments)
        scale = 2 * radius * self.radii
        return self.radii**2 + radius**2 - scale * cosines, scale * self._deviations


class VectorIndex(NamedTuple):
    """A materialized index of ``size`` rows: ``vec_id, vector, code, radius, alignment``."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame,
    min_code_bits: int = 256,
    sample_size: int = 2000,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors, centred on the median of a sample of up to ``sample_size``.

    Codes have one bit per dimension, with a minimum of ``min_code_bits``; longer codes give tighter
    error bounds. A row is dropped if its id is null, or if its vector is null, is zero, has a null
    or non-finite component, or does not have the most common length. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimension_counts = valid_vectors.groupBy(
        F.size("vector").alias("dimensions")
    ).count()
    dimensions, size = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)

    sample = _to_matrix(
        bounded_sample(valid_vectors, sample_size, seed, size)["vector"], dimensions
    )
    centre = np.median(sample, axis=0) if len(sample) else np.zeros(dimensions)
    code_bits = 64 * math.ceil(max(dimensions, min_code_bits) / 64)
    gaussian = np.random.default_rng(seed).standard_normal((code_bits, dimensions))
    quantizer = Quantizer(centre, np.linalg.qr(gaussian).Q.T)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            codes = quantizer.encode(_to_matrix(batch["vector"], dimensions))
            packed = to_binary(
                codes.words.ravel(), np.full(len(batch), code_bits // 64)
            )
            code_cols = {
                "code": packed,
                "radius": codes.radii,
                "alignment": codes.alignments,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **code_cols}
            )

    schema = (
        f"{valid_vectors.schema.toDDL()}, code binary, radius double, alignment double"
    )
    return VectorIndex(
        materialize(valid_vectors.mapInArrow(encode_batches, schema)), size, quantizer
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    num_std_errors: float = 2.5,
    tile_bytes: int = 32 * 1024**2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, excluding rows with the query's own id.

    Returns ``query_id, rank, vec_id, score``. The score is the exact Euclidean distance, and ties
    go to the smaller id. A true neighbour is missed only if its estimate is too high by more than
    ``num_std_errors`` standard errors. Query blocks and index shards of about ``tile_bytes`` each
    are cogrouped into tiles, so neither side has to fit in memory.

    Queries are validated as in ``build_index`` and deduplicated by id, keeping the
    lexicographically smallest vector. Duplicate index rows count as separate neighbours. If either
    side is empty, the result is empty.
    """
    quantizer = index.quantizer
    dimensions = len(index.quantizer.centre)
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == dimensions
    )
    valid_queries = materialize(
        valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks, num_shards = (
        1 + 8 * dimensions * n // tile_bytes
        for n in (valid_queries.count(), index.size)
    )
    cores_per_block = queries.sparkSession.sparkContext.defaultParallelism // num_blocks
    num_shards = max(num_shards, min(cores_per_block, index.size // _MIN_SHARD_SIZE))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(quantizer, block, shard, k, num_std_errors)

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(
            xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_buckets)
        )

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(num_buckets - 1)))

    tile_keys = ["block", "shard"]
    left = valid_queries.withColumn("block", hash_to_bucket(num_blocks)).withColumn(
        "shard", explode_buckets(num_shards)
    )
    right = index.rows.withColumn("shard", hash_to_bucket(num_shards)).withColumn(
        "block", explode_buckets(num_blocks)
    )
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def select_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can be in a query's top ``k``, excluding self-matches.

    Only the ``k + 1`` smallest ids in each group of identical vectors are kept. The error bound
    cannot separate duplicates, so every query near a large group would otherwise compute exact
    distances to all of them.
    """
    packed = to_binary(vectors.ravel(), np.full(len(ids), vectors.shape[1]))
    groups = packed.dictionary_encode().indices.to_numpy()
    order = np.lexsort([ids, groups])
    is_group_start = np.diff(groups[order], prepend=-1) != 0
    ranks = np.cumsum(is_group_start | (np.diff(ids[order], prepend=0) != 0))
    return order[ranks - np.maximum.accumulate(ranks * is_group_start) <= k]


def _search_tile(
    quantizer: Quantizer,
    block: pa.Table,
    shard: pa.Table,
    k: int,
    num_std_errors: float,
) -> pa.Table:
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    dimensions = len(quantizer.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dimensions)
    indices = select_candidates(ids, vectors, k)
    queries = _to_matrix(block["vector"], dimensions)
    shard = shard.take(indices)
    ids = ids[indices]
    vectors = vectors[indices]
    words = from_binary(shard["code"].combine_chunks(), "<u8")[0].reshape(
        len(shard), -1
    )
    codes = Codes(words, shard["radius"].to_numpy(), shard["alignment"].to_numpy())

    results = []
    for query_id, query in zip(block["vec_id"].to_numpy(), queries):
        (direction,), (radius,) = quantizer.directions(query[None])
        estimates, std_errors = codes.squared_distances(direction, radius)
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > k:
            # Prune using the largest exact distance among the k best estimates as an upper bound.
            in_top_k = (
                estimates[candidates]
                <= np.partition(estimates[candidates], k - 1)[k - 1]
            )
            threshold = (
                np.square(vectors[candidates[in_top_k]] - query).sum(axis=1).max()
            )
            candidates = candidates[
                in_top_k
                | ((estimates - num_std_errors * std_errors)[candidates] <= threshold)
            ]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        nearest = np.lexsort([ids[candidates], distances])[:k]
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                distances[nearest],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    projected = vectors.select(
        col(id_col).cast("bigint").alias("vec_id"), col(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return projected.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view("<u8")
