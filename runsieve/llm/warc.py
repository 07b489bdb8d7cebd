"""Read and write web archives compressed per record with a shared Zstandard dictionary.

The files follow WARC 1.1 and its Zstandard profile: the dictionary is stored in a leading skippable
frame, and each record is a separate frame, so it can be fetched by offset.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from runsieve.llm.batches import Batches, split_batches
from runsieve.llm.frames import bounded_sample
from runsieve.llm.shared_files import task_attempt_file_name, create, open_file
from runsieve.operators.joins import Lookup
from runsieve.sources import files
from runsieve.sources.scratch import store

# Skippable frame header (magic number, size), and the magic number that marks a dictionary frame.
_SKIPPABLE_FRAME = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MAX_BATCH_BYTES = 4 * 1024**2

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    The dictionary is trained on at most ``sample_size`` records, with URL and HTML truncated to
    ``sample_chars`` characters. The writer rolls over to a new file on reaching ``file_bytes``.
    """

    min_revisit_bytes: int = 1000
    dictionary_bytes: int = 112_640
    sample_size: int = 1000
    sample_chars: int = 16_384
    level: int = 3
    file_bytes: int = 1024**3


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the archive index.

    The index is stored under ``index`` with columns ``page_id, file, offset, length``. Only files
    listed in it belong to the archive. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id gets the response record, and the others get revisit records.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Duplicate rows each get a record,
    and null ids sort lowest. If there are too few pages to train a dictionary, files are written
    without one. Empty input produces an empty index. Other columns are ignored.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized = pages.select(
        col(key).cast("bigint").alias("page_id"),
        coalesce(url, lit("about:blank")).alias("url"),
        coalesce(html, lit("")).alias("html"),
    )
    dictionary = _train_dictionary(normalized, settings, date)

    def write_partition(batches: Batches) -> Batches:
        bounded_batches = split_batches(batches, "html", _MAX_BATCH_BYTES)
        page_iter = chain.from_iterable(batch.to_pylist() for batch in bounded_batches)
        for first_page in page_iter:
            yield _write_file(
                folder, chain([first_page], page_iter), dictionary, settings, date
            )

    records = _with_revisit_references(normalized, settings.min_revisit_bytes)
    return store(
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
        f"{folder}/index",
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from an archive folder, verifying checksums and payload digests.

    Returns ``page_id, url, record_id, record_type, refers_to_record`` and ``payload``,
    which is null for revisit records.
    """
    folder = files.qualify_path(spark, folder)
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    file_names = index.select("file").distinct()

    def read_partition(batches: Batches) -> Batches:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_file(f"{folder}/{file_name}") as file:
                yield from _batch_records(read_records(file))

    return file_names.repartition(max(file_names.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield the records of a seekable archive file in order."""
    magic, size = struct.unpack(
        _SKIPPABLE_FRAME, file.read(struct.calcsize(_SKIPPABLE_FRAME))
    )
    dictionary = None
    if magic == _DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(file.read(size))
    else:
        file.seek(0)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("an archive record is malformed or cut off")
        payload = (
            block.partition(b"\r\n\r\n")[2]
            if fields["WARC-Type"] == "response"
            else None
        )
        if payload is not None and fields["WARC-Payload-Digest"] != _digest(payload):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields.get("WARC-Target-URI"),
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload": payload,
        }


def _record_id(*columns: str) -> Column:
    """Build a deterministic UUID so a revisit can reference a record written by another task."""
    hex_digest = md5(concat_ws(" ", *columns))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``record_id``, plus ``original_record`` and ``original_url`` for revisit records."""
    hashed = pages.withColumn("content", sha2("html", 256))
    eligible_by_hash = hashed.where(octet_length("html") >= min_bytes).groupBy(
        "content"
    )
    originals = eligible_by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    joined = Lookup(originals.where("n > 1").drop("n"), ["content"]).join(
        hashed, "left"
    )
    is_revisit = col("original") != F.struct("page_id", "url")
    original_record = _record_id("original.page_id", "original.url", "content")
    return joined.select(
        *pages.columns,
        _record_id("page_id", "url", "content").alias("record_id"),
        when(is_revisit, original_record).alias("original_record"),
        when(is_revisit, col("original.url")).alias("original_url"),
    )


def _train_dictionary(pages: DataFrame, settings: ArchiveSettings, date: str) -> bytes:
    truncated_columns = {
        name: left(name, lit(settings.sample_chars)) for name in ("url", "html")
    }
    truncated_pages = pages.withColumns(
        {**truncated_columns, "record_id": _record_id("page_id", "url")}
    )
    sample = bounded_sample(truncated_pages, settings.sample_size, 0, pages.count())
    records = [_serialize_record(page, date) for page in sample.to_pylist()]
    dict_size = min(settings.dictionary_bytes, sum(map(len, records)) // 10)
    try:
        zstd_dict = zstandard.train_dictionary(
            dict_size, records, k=1024, d=8, level=settings.level
        )
    except zstandard.ZstdError:
        # Too few records to train a dictionary.
        return b""
    return zstd_dict.as_bytes()


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    original_record = page.get("original_record")
    block = _HTTP_HEAD.format(len(payload)).encode() + (
        b"" if original_record else payload
    )
    fields = {
        "WARC-Type": "revisit" if original_record else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Profile": original_record and _REVISIT_PROFILE,
        "WARC-Refers-To": original_record,
        "WARC-Refers-To-Target-URI": _escape_url(page.get("original_url")),
        "WARC-Refers-To-Date": original_record and date,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _write_file(
    folder: str,
    pages: Iterator[dict],
    dictionary: bytes,
    settings: ArchiveSettings,
    date: str,
) -> pa.RecordBatch:
    """Write pages until the file reaches its size limit, and return their index entries."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        settings.level, zstd_dict, write_checksum=True
    )
    file_name = task_attempt_file_name("pages", "warc.zst")
    page_ids = []
    offsets = []
    lengths = []
    with create(f"{folder}/{file_name}") as file:
        if dictionary:
            file.write(
                struct.pack(_SKIPPABLE_FRAME, _DICTIONARY_MAGIC, len(dictionary))
            )
            file.write(dictionary)
        for page in pages:
            page_ids.append(page["page_id"])
            offsets.append(file.tell())
            lengths.append(
                file.write(compressor.compress(_serialize_record(page, date)))
            )
            if offsets[-1] + lengths[-1] >= settings.file_bytes:
                break
    return pa.record_batch(
        [page_ids, [file_name] * len(offsets), offsets, lengths], schema=_INDEX_SCHEMA
    )


def _batch_records(records: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"") + len(record["record_id"])
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
