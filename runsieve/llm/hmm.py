"""Hidden Markov models over integer symbols, trained with Baum-Welch on a DataFrame."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsieve.llm.batches import Batches, byte_lengths, from_binary, slice_by_size
from runsieve.llm.chains import PackedSequences

# Each sequence is serialized as a binary array of symbols with this dtype.
SYMBOL_DTYPE = "<u2"

_MAX_BATCH_BYTES = 512 * 1024

# Additive smoothing for the expected counts, so that no sequence has zero probability.
_PSEUDO_COUNT = 0.05

# Start with sticky states so that they learn languages and topics within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.95


class HiddenMarkovModel(NamedTuple):
    """HMM parameters: ``initial[state], transition[state, next], emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm."""
        result = np.empty(len(sequences))
        for indices, packed, symbols in _batch_by_length(sequences):
            emission_probs = self.emission.take(symbols, 0)
            _, scales = packed.forward(self.initial, self.transition, emission_probs)
            result[indices] = np.bincount(packed.sequence, np.log10(scales))
        return result

    def expected_counts(self, sequences: pa.Array) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked in that order."""
        initial, transition, emission = (param.astype(np.float32) for param in self)
        initial_counts, transition_counts, emission_counts = (
            np.zeros(param.shape) for param in self
        )
        for _, packed, symbols in _batch_by_length(sequences):
            posteriors, batch_transitions, _ = packed.expectations(
                initial, transition, emission.take(symbols, 0)
            )
            initial_counts += posteriors[packed.first].sum(axis=0, dtype=np.float64)
            transition_counts += batch_transitions
            for state, weights in enumerate(posteriors.T):
                emission_counts[:, state] += np.bincount(
                    symbols, weights, len(emission_counts)
                )
        return np.vstack([initial_counts, transition_counts, emission_counts])


def _batch_by_length(
    sequences: pa.Array,
) -> Iterator[tuple[np.ndarray, PackedSequences, np.ndarray]]:
    """Batch sequences of similar length, so that a long one does not delay many short ones."""
    sizes = byte_lengths(sequences)
    order = np.argsort(sizes, kind="stable")
    for batch_slice in slice_by_size(sizes[order], _MAX_BATCH_BYTES):
        symbols, lengths = from_binary(sequences.take(order[batch_slice]), SYMBOL_DTYPE)
        packed = PackedSequences(lengths)
        yield order[batch_slice], packed, symbols[packed.order].astype(np.intp)


def initialize_hmm(
    symbol_counts: np.ndarray, num_states: int, seed: int
) -> HiddenMarkovModel:
    """Create a model whose emissions are random perturbations of the overall symbol frequencies."""
    noise = np.random.default_rng(seed).lognormal(
        0, 0.5, (len(symbol_counts), num_states)
    )
    emission = (symbol_counts[:, None] + 1) * noise
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(0)
    )


def baum_welch_step(
    model: HiddenMarkovModel, sequences: DataFrame
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration over the ``symbols`` column and return the updated model.

    Expected counts are pre-aggregated per partition and then summed in a shuffle. Only the totals,
    which are the same size as the model, are collected to the driver.
    """
    num_states = len(model.initial)
    state_cols = [f"state{state}" for state in range(num_states)]
    counts = np.zeros((1 + num_states + len(model.emission), num_states))
    shape = counts.shape

    def compute_partial_counts(batches: Batches) -> Batches:
        total = sum(
            (model.expected_counts(batch["symbols"]) for batch in batches),
            np.zeros(shape),
        )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["entry", *state_cols]
        )

    schema = ", ".join(["entry bigint", *(f"{name} double" for name in state_cols)])
    partial_counts = sequences.select("symbols").mapInArrow(
        compute_partial_counts, schema
    )
    totals = (
        partial_counts.groupBy("entry")
        .agg(*[F.sum(name).alias(name) for name in state_cols])
        .toArrow()
    )
    counts[totals["entry"].to_numpy()] = np.column_stack(
        [totals[name] for name in state_cols]
    )

    initial, transition, emission = np.split(
        counts + _PSEUDO_COUNT, [1, 1 + num_states]
    )
    return HiddenMarkovModel(
        initial[0] / initial.sum(),
        transition / transition.sum(1, keepdims=True),
        emission / emission.sum(0),
    )
