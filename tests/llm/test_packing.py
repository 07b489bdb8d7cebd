from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runsieve.llm.packing import decompose, pack_documents
from runsieve.llm.presets import load_word_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_clean_rows
from tests.support import assert_same_rows


def reference_splits(length: int, max_length: int) -> list[tuple[int, int]]:
    splits, start = [], 0
    while start < length:
        while max_length > length - start:
            max_length //= 2
        splits.append((start, max_length))
        start += max_length
    return splits


@given(st.lists(st.integers(1, 10_000), min_size=1), st.sampled_from([64, 2048]))
def test_decompose_splits_lengths_into_powers_of_two(lengths, max_length):
    splits = [reference_splits(length, max_length) for length in lengths]
    expected = [
        (i, size) for i, doc_splits in enumerate(splits) for _, size in doc_splits
    ]
    assert list(zip(*decompose(np.array(lengths), max_length))) == expected


def test_each_token_is_packed_exactly_once_and_batches_are_full(spark, plain_ids):
    rows = [*make_clean_rows(60), *EDGE_CASE_ROWS]
    packed = pack_documents(
        documents(spark, rows), load_word_encoder(spark, 1), 256, 1024
    ).collect()

    expected = [
        (size, doc_id, start, len(ids), ids[start : start + size].tobytes())
        for doc_id, ids in (
            (row[0], np.array([*plain_ids(row[1]), 1], "<u4")) for row in rows
        )
        for start, size in reference_splits(len(ids), 256)
    ]
    assert_same_rows([(row.length, *row[3:]) for row in packed], expected)
    packed.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    buckets = sorted(Counter(row.length for row in packed).items())
    batches = [
        (size, n * size // 1024) for size, count in buckets for n in range(count)
    ]
    assert [(row.length, row.batch) for row in packed] == batches


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), load_word_encoder(spark, 1), 1000)
