from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from runsieve.llm.presets import load_word_encoder
from runsieve.llm.rans import RansCoder, scale_frequencies
from runsieve.llm.token_files import BlockFormat, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_clean_rows
from tests.support import assert_same_rows, settings


@hypothesis_settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**14), min_size=1, max_size=9), st.integers(1, 3000))
def test_rans_round_trips_with_any_frequency_table(counts, length):
    coder = RansCoder(scale_frequencies(np.array(counts)))
    symbols = np.random.default_rng(length).integers(0, len(counts), length)
    assert coder.decode(*coder.encode(symbols), length).tolist() == symbols.tolist()


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 400_000) % 50_000
    counts = np.bincount(symbols)
    states, words = RansCoder(scale_frequencies(counts)).encode(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert entropy < 8 * (states.nbytes + words.nbytes) < 1.03 * entropy


def test_rejects_corrupt_block_wrong_frequency_table_and_unknown_token_id():
    block_format, other_format = (
        BlockFormat(scale_frequencies(np.array([n, 5, 0]))) for n in (1, 2)
    )
    block = block_format.pack(pa.array([7]), np.array([0, 1, 1]), np.array([3]))
    for position in range(len(block)):
        # Flip one bit to corrupt the block.
        corrupted = (
            block[:position] + bytes([block[position] ^ 4]) + block[position + 1 :]
        )
        with pytest.raises(ValueError, match="checksum"):
            block_format.unpack(corrupted)
    with pytest.raises(ValueError, match="frequency table"):
        other_format.unpack(block)
    with pytest.raises(ValueError, match="missing"):
        block_format.pack(pa.array([7]), np.array([2]), np.array([1]))


def test_documents_round_trip_in_id_order_across_files_and_blocks(
    spark, tmp_path, plain_ids
):
    rows = [*EDGE_CASE_ROWS, *make_clean_rows(80)[::-1]]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = documents(spark, rows)
        encoder = load_word_encoder(spark, 2)
        checkpoints = write_token_files(
            df, str(tmp_path), encoder, block_tokens=1000
        ).collect()
    assert 1 < len({row.file for row in checkpoints}) < len(checkpoints)
    assert sorted(checkpoints) == sorted(checkpoints, key=lambda row: row.first_token)

    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "tokens-0000000-lost.rans").write_bytes(b"half a file")
    tokenized = [
        (row[0], np.array([*plain_ids(row[1]), 2], "<u4").tobytes()) for row in rows
    ]
    tokenized.sort(key=lambda row: (row[0] is None, row[0] or 0, len(row[1])))
    offsets = accumulate((len(ids) // 4 for _, ids in tokenized), initial=0)
    expected = [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(tokenized, offsets)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_token_counts_are_exact_without_an_extra_pass(spark, tmp_path, plain_ids):
    rows = [*EDGE_CASE_ROWS, *make_clean_rows(20)]
    df = documents(spark, rows)
    encoder = load_word_encoder(spark, 2)
    df_cls = type(df)
    with patch.object(
        df_cls, "mapInArrow", autospec=True, side_effect=df_cls.mapInArrow
    ) as map_spy:
        write_token_files(df, str(tmp_path), encoder)
    ids = np.concatenate([[*plain_ids(row[1]), 2] for row in rows])
    expected = scale_frequencies(np.bincount(ids, minlength=encoder.id_count))
    assert (tmp_path / "frequencies.bin").read_bytes()[4:] == expected.tobytes()
    # One pass tokenizes and one writes.
    assert map_spy.call_count == 2
