"""Read and write a tokenized corpus as entropy-coded files that can be decoded in parallel.

Folder layout:

- ``frequencies.bin``: a CRC-32 followed by the token frequency table shared by all blocks.
- ``tokens-*.rans``: blocks of whole documents in ascending id order. Each block contains a CRC-32,
  a ``_Header``, the document ids and lengths, the rANS lane states and the encoded words.
- ``checkpoints``: a Parquet table with each block's file, byte range, first document and first
  token. Decoding can start at any checkpoint. Only files listed here belong to the corpus.

All numbers are little-endian.
"""

import math
import struct
import zlib
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, length
from pyspark.sql.pandas.types import from_arrow_schema

from runsieve.llm.batches import (
    Batches,
    from_binary,
    split_batches,
    start_offsets,
    to_binary,
)
from runsieve.llm.frames import (
    add_partition_offsets,
    sort_across_partitions,
    materialize_bulk,
)
from runsieve.llm.rans import RansCoder, scale_frequencies
from runsieve.llm.shared_files import task_attempt_file_name, create, open_file
from runsieve.llm.text import id_and_text
from runsieve.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from runsieve.sources import files
from runsieve.sources.scratch import materialize, scratch_scope, store

BLOCK_TOKENS = 2**20

_TOKENS_PER_READER = 2**24
_MAGIC = b"RANS"
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Each row is either a document with its token ids, or a token id with its per-task count.
_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "id": pa.int64(), "n": pa.int64()}
)

_CHECKPOINT_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "first_doc_id": pa.int64(),
        "first_token": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


class _Header(NamedTuple):
    magic: bytes
    table_checksum: int
    ids_checksum: int
    documents: int
    named_documents: int
    lanes: int


class BlockFormat:
    """Serializes documents to and from checksummed blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._coder = RansCoder(frequencies)
        self._table_checksum = zlib.crc32(frequencies)

    def pack(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> bytes:
        """Serialize documents into a block. Documents with a null id must come last."""
        states, words = self._coder.encode(token_ids)
        non_null_doc_ids = doc_ids.drop_null().to_numpy().astype("<i8")
        checksums = self._table_checksum, zlib.crc32(token_ids.astype(TOKEN_ID_DTYPE))
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            *checksums,
            len(doc_ids),
            len(non_null_doc_ids),
            len(states),
        )
        return _prepend_checksum(
            b"".join([header, non_null_doc_ids, lengths.astype("<u4"), states, words])
        )

    def unpack(self, block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Decode a block into ``(doc_ids, token_ids, lengths)``. Raise ``ValueError`` if corrupt."""
        body = _verify_and_strip_checksum(block)
        header = _Header(*struct.unpack_from(_HEADER_FORMAT, body))
        if (header.magic, header.table_checksum) != (_MAGIC, self._table_checksum):
            raise ValueError("the block was not written with this frequency table")
        section_sizes = [
            _HEADER_BYTES,
            8 * header.named_documents,
            4 * header.documents,
            8 * header.lanes,
        ]
        _, non_null_doc_ids, lengths, states, words = np.split(
            np.frombuffer(body, "u1"), np.cumsum(section_sizes)
        )
        lengths = lengths.view("<u4").astype(np.int64)
        token_ids = self._coder.decode(
            states.view("<u8"), words.view("<u4"), int(lengths.sum())
        )
        if zlib.crc32(token_ids) != header.ids_checksum:
            raise ValueError("the decoded ids do not match their checksum")
        null_doc_ids = [None] * (header.documents - header.named_documents)
        return (
            pa.array(non_null_doc_ids.view("<i8").tolist() + null_doc_ids, pa.int64()),
            token_ids,
            lengths,
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    block_tokens: int = BLOCK_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the documents, write them to a new folder in id order, and return the checkpoints.

    Null or empty text is encoded as a single end token. Texts are never truncated, so a long one
    can make its block exceed ``block_tokens``. Rows with duplicate ids are all written, shortest
    first, and null ids sort last. Empty input produces a folder with no blocks. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(*id_and_text(key, text))
    with scratch_scope(spark):
        return _write_folder(
            texts, files.qualify_path(spark, folder), encoder, block_tokens
        )


def _write_folder(
    texts: DataFrame, folder: str, encoder: TextEncoder, block_tokens: int
) -> DataFrame:
    storage_dtype = np.dtype("<u2" if encoder.id_count <= 2**16 else TOKEN_ID_DTYPE)
    tokenized, counts = _tokenize_and_count(texts, encoder, storage_dtype)
    frequencies = scale_frequencies(counts)
    with create(f"{folder}/frequencies.bin") as frequency_file:
        frequency_file.write(_prepend_checksum(frequencies.tobytes()))

    def write_partition(batches: Batches) -> Batches:
        blocks = split_batches(batches, "ids", block_tokens * storage_dtype.itemsize)
        if (first_block := next(blocks, None)) is not None:
            yield _write_file(
                folder,
                chain([first_block], blocks),
                BlockFormat(frequencies),
                storage_dtype,
            )

    sorted_docs = sort_across_partitions(
        tokenized, asc_nulls_last("doc_id"), length("ids"), crc32("ids")
    )
    task_checkpoints = materialize(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_CHECKPOINT_SCHEMA))
    )
    checkpoints = add_partition_offsets(
        task_checkpoints, "first_token", col("n_tokens")
    ).drop("task")
    return store(checkpoints, f"{folder}/checkpoints")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and verify all blocks into ``doc_id``, ``start`` (corpus offset) and binary ``ids``."""
    folder = files.qualify_path(spark, folder)
    with open_file(f"{folder}/frequencies.bin") as frequency_file:
        frequencies = np.frombuffer(
            _verify_and_strip_checksum(frequency_file.read()), "<u4"
        )

    def read_partition(batches: Batches) -> Batches:
        block_format = BlockFormat(frequencies)
        for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{checkpoint['file']}") as file:
                block = file.read_at(checkpoint["length"], checkpoint["offset"])
            doc_ids, token_ids, lengths = block_format.unpack(block)
            starts = checkpoint["first_token"] + start_offsets(lengths)
            packed_ids = to_binary(token_ids, lengths)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "ids": packed_ids}
            )

    checkpoints = spark.read.parquet(f"{folder}/checkpoints")
    total_tokens = checkpoints.agg(F.sum("n_tokens")).first()[0] or 1
    repartitioned = checkpoints.repartition(
        math.ceil(total_tokens / _TOKENS_PER_READER)
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _prepend_checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little") + data


def _verify_and_strip_checksum(checksummed: bytes) -> bytes:
    data = checksummed[4:]
    if checksummed != _prepend_checksum(data):
        raise ValueError("the stored bytes do not match their checksum")
    return data


def _tokenize_and_count(
    texts: DataFrame, encoder: TextEncoder, dtype: np.dtype
) -> tuple[DataFrame, np.ndarray]:
    """Return materialized ``doc_id, ids`` rows and per-token counts, computed in a single pass."""

    def build_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(max(map(len, columns.values())))
        return pa.record_batch(
            dict.fromkeys(_TOKENIZED_SCHEMA.names, nulls) | columns
        ).cast(_TOKENIZED_SCHEMA)

    def tokenize_partition(batches: Batches) -> Batches:
        counts = np.zeros(encoder.id_count, np.int64)
        for doc_ids, token_ids, lengths in encoder.encode(batches):
            counts += np.bincount(token_ids, minlength=len(counts))
            yield build_batch(
                doc_id=doc_ids, ids=to_binary(token_ids.astype(dtype), lengths)
            )
        yield build_batch(id=np.flatnonzero(counts), n=counts[counts > 0])

    materialized = materialize_bulk(
        texts.mapInArrow(tokenize_partition, from_arrow_schema(_TOKENIZED_SCHEMA))
    )
    token_counts = (
        materialized.where("n IS NOT NULL")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(encoder.id_count, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    return materialized.where("n IS NULL").select("doc_id", "ids"), totals


def _write_file(
    folder: str, blocks: Batches, block_format: BlockFormat, dtype: np.dtype
) -> pa.RecordBatch:
    """Write a task's blocks to one file and return checkpoints with file-relative token offsets."""
    file_name = task_attempt_file_name("tokens", "rans")
    checkpoints = []
    token_offset = 0
    with create(f"{folder}/{file_name}") as file:
        for block in blocks:
            token_ids, lengths = from_binary(block["ids"], dtype)
            checkpoints.append(
                {
                    "task": block["task"][0].as_py(),
                    "file": file_name,
                    "offset": file.tell(),
                    "length": file.write(
                        block_format.pack(block["doc_id"], token_ids, lengths)
                    ),
                    "first_doc_id": block["doc_id"][0].as_py(),
                    "first_token": token_offset,
                    "n_tokens": len(token_ids),
                }
            )
            token_offset += len(token_ids)
    return pa.RecordBatch.from_pylist(checkpoints, _CHECKPOINT_SCHEMA)
