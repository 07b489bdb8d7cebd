"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

Each document is split into chunks according to the binary representation of its length. Chunks are
bucketed by length and grouped into batches with a fixed token count. See Pouransari et al.,
"Dataset Decomposition: Faster LLM Training with Variable Sequence Length Curriculum" (2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from runsieve.llm.batches import Batches, start_offsets, to_binary
from runsieve.llm.frames import add_partition_offsets, materialize_bulk
from runsieve.llm.text import id_and_text
from runsieve.llm.tokens import TextEncoder


def decompose(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, longest first within each document."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    counts = lengths[:, None] // chunk_sizes
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(chunk_sizes, len(lengths)), counts.ravel())


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths.

    Returns one row per sequence: ``sequence_id, length, batch, doc_id, start, doc_tokens, ids``.

    Each sequence holds ``length`` binary-encoded token ids from one document, beginning at
    ``start``. Sequences are numbered consecutively from 0, shortest bucket first. Within a bucket,
    every ``batch`` except the last has ``batch_tokens`` tokens. Token ids are never shuffled, so
    the numbering follows the storage order of the documents.

    A null or empty text produces one sequence containing only the end token id. Long texts are not
    truncated. Rows are packed independently, so duplicate rows produce duplicate sequences and null
    ids are preserved. Empty input returns an empty result; other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")

    def chunk_documents(batches: Batches) -> Batches:
        bucket_sizes: dict[int, int] = {}
        for doc_ids, token_ids, doc_tokens in encoder.encode(batches):
            doc_indices, lengths = decompose(doc_tokens, max_length)
            sequence_ids = np.empty(len(lengths), np.int64)
            for length, count in zip(*np.unique(lengths, return_counts=True)):
                first_id = bucket_sizes.get(length, 0)
                sequence_ids[lengths == length] = np.arange(first_id, first_id + count)
                bucket_sizes[length] = first_id + count
            yield pa.record_batch(
                {
                    "sequence_id": sequence_ids,
                    "length": lengths,
                    "doc_id": doc_ids.take(doc_indices),
                    "start": start_offsets(lengths)
                    - start_offsets(doc_tokens)[doc_indices],
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary(token_ids, lengths),
                }
            )

    schema = """
        sequence_id bigint, length bigint, doc_id bigint, start bigint, doc_tokens bigint,
        ids binary
    """
    chunks = documents.select(*id_and_text(id_col, text_col)).mapInArrow(
        chunk_documents, schema
    )
    materialized = materialize_bulk(chunks.withColumn("task", spark_partition_id()))
    sequences = add_partition_offsets(
        materialized, "sequence_id", lit(1), ["length", "task"]
    )

    # Small enough to broadcast: there is at most one bucket per bit of max_length.
    buckets = sequences.groupBy("length").agg(F.min("sequence_id").alias("first_id"))
    batch = expr(f"(sequence_id - first_id) * length DIV {batch_tokens:d} AS batch")
    return sequences.join(broadcast(buckets), "length").select(
        "sequence_id", "length", batch, "doc_id", "start", "doc_tokens", "ids"
    )
