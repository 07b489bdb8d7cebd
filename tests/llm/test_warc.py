import io
import struct

import pytest
import zstandard

from runsieve.llm.warc import (
    ArchiveSettings,
    read_archives,
    read_records,
    write_archives,
)
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages, one of which contains a fake WARC record boundary.
ROWS = [
    *(
        (n, f"https://example.org/{n}", f"<html><p>{generate_text(n)}</p></html>")
        for n in range(300)
    ),
    *((400 + n, f"https://example.org/copy{n}", LARGE) for n in range(150)),
    (549, "https://example.org/copy149", LARGE),
    (None, "https://example.org/unnamed", LARGE),
    (600, "https://example.org/small", SMALL),
    (601, "https://example.org/small", SMALL),
    (602, None, None),
    (603, "https://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (604, "", generate_text(1, 1000) * 1000),
]
WRITTEN_URLS = {
    602: "about:blank",
    603: "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages_df = with_clashing_columns(create_local_df(spark, ROWS, SCHEMA))
    return (
        archive_dir,
        write_archives(
            pages_df, str(archive_dir), ArchiveSettings(file_bytes=60_000)
        ).collect(),
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    archive_dir, _ = archive
    # Simulate a partial file left by a lost executor.
    (archive_dir / "pages-0000000-lost.warc.zst").write_bytes(b"half a file")
    records = read_archives(spark, str(archive_dir)).collect()
    page_id_by_record_id = {record.record_id: record.page_id for record in records}
    actual = [
        (
            r.page_id,
            r.url,
            r.record_type,
            r.payload,
            page_id_by_record_id.get(r.refers_to_record),
        )
        for r in records
    ]
    expected = [
        (
            (page_id, url, "revisit", None, 549)
            if html == LARGE and page_id != 549
            else (
                page_id,
                WRITTEN_URLS.get(page_id, url),
                "response",
                (html or "").encode(),
                None,
            )
        )
        for page_id, url, html in ROWS
    ]
    assert_same_rows(actual, expected)


def test_each_record_is_a_frame_decodable_with_only_the_header_dictionary(archive):
    archive_dir, index = archive
    assert len({entry.file for entry in index}) > 3
    size_without_dictionary = 0
    for entry in index:
        data = (archive_dir / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        frame = data[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.7 * size_without_dictionary


def test_corrupt_record_raises(archive):
    archive_dir, index = archive
    data = bytearray((archive_dir / index[0].file).read_bytes())
    # Flip one bit to corrupt the record.
    data[index[0].offset + index[0].length // 2] ^= 1
    with pytest.raises((zstandard.ZstdError, ValueError)):
        list(read_records(io.BytesIO(data)))


def test_single_page_round_trips_without_dictionary(spark, tmp_path):
    write_archives(create_local_df(spark, ROWS[:1], SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).first().payload.decode() == ROWS[0][2]
