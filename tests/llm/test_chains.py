"""Tests that splitting long sequences into chunks does not change the results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runsieve.llm.batches import start_offsets
from runsieve.llm.chains import MAX_UNSPLIT_LENGTH, CHUNK_LENGTH, PackedSequences

LENGTHS = st.lists(st.integers(1, 25), min_size=1, max_size=5).map(np.array)
SPLIT_PARAMS = st.tuples(st.integers(0, 10), st.integers(1, 6))
GENERATORS = st.integers(0, 1000).map(np.random.default_rng)


def restore_original_order(packed: PackedSequences, values: np.ndarray) -> np.ndarray:
    return values[np.argsort(packed.order)]


@settings(deadline=None)
@given(LENGTHS, SPLIT_PARAMS, GENERATORS)
def test_chunking_preserves_expectations(lengths, split_params, rng):
    initial = rng.random(3)
    transition = rng.random((3, 3))
    initial[2] = transition[0, 2] = 0
    potentials = rng.lognormal(-9, 3, (lengths.sum(), 3))

    def infer(packed: PackedSequences) -> list[np.ndarray]:
        args = initial, transition, potentials[packed.order]
        posteriors, transition_counts, scales = packed.expectations(*args)
        by_position = posteriors, scales, *packed.forward(*args), packed.sequence
        return [
            transition_counts,
            posteriors[packed.first],
            *(restore_original_order(packed, x) for x in by_position),
        ]

    for chunked, unchunked in zip(
        infer(PackedSequences(lengths, *split_params)), infer(PackedSequences(lengths))
    ):
        assert chunked == pytest.approx(unchunked, rel=1e-9, abs=0)


@settings(deadline=None)
@given(LENGTHS, SPLIT_PARAMS, GENERATORS)
def test_chunked_viterbi_finds_optimal_path_despite_ties(lengths, split_params, rng):
    transition, scores = (
        rng.integers(0, 3, (rows, 3)) * 1.0 for rows in (3, lengths.sum())
    )
    transition[0, 2] = -np.inf

    def score_best_path(packed: PackedSequences) -> float:
        packed_path = packed.viterbi(transition[0], transition, scores[packed.order])
        path = restore_original_order(packed, packed_path)
        prev_states = np.roll(path, 1)
        prev_states[start_offsets(lengths)] = 0
        return (
            transition[prev_states, path].sum()
            + scores[np.arange(len(path)), path].sum()
        )

    assert score_best_path(PackedSequences(lengths, *split_params)) == score_best_path(
        PackedSequences(lengths)
    )


def test_only_sequences_over_max_unsplit_length_are_chunked():
    assert PackedSequences(np.array([MAX_UNSPLIT_LENGTH])).order[:2].tolist() == [0, 1]
    assert PackedSequences(np.array([MAX_UNSPLIT_LENGTH + 1])).order[:2].tolist() == [
        0,
        CHUNK_LENGTH,
    ]
