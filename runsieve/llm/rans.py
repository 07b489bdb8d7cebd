"""Static range asymmetric numeral system (rANS) coder with interleaved lanes.

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words, so each step is vectorised across lanes. See Duda,
"Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
"""

import math
from functools import cached_property

import numpy as np

from runsieve.llm.batches import start_offsets

# Scaled frequencies sum to 2**PRECISION.
PRECISION = 20

_STATE_LOWER_BOUND = 2**31
_WORD_BITS = 32

# Each lane adds one stored state of overhead, so the lane count scales with the block size.
_SYMBOLS_PER_LANE = 512


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2**PRECISION``, keeping every observed symbol at 1 or more."""
    is_observed = counts > 0
    free_slots = 2**PRECISION - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(f"at most {2**PRECISION} different symbols can be coded")
    frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """Encodes and decodes independent blocks using one table from ``scale_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = start_offsets(frequencies).astype(np.uint64)

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        # Decoding accesses this table randomly, so use the smallest dtype to reduce cache misses.
        count = len(self._frequencies)
        return np.arange(count, dtype=np.min_scalar_type(count)).repeat(
            self._frequencies.view(int)
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block into its final lane states (where decoding starts) and word stream."""
        num_lanes = math.ceil(len(symbols) / _SYMBOLS_PER_LANE)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        words = []
        for offset in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[offset : offset + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self._frequencies.take(batch)
            if np.count_nonzero(frequency) < len(batch):
                raise ValueError("a symbol is missing from the frequency table")
            (renorm_lanes,) = (state >> (63 - PRECISION) >= frequency).nonzero()
            renorm_states = state.take(renorm_lanes)
            words.append(renorm_states.astype("<u4"))
            state[renorm_lanes] = renorm_states >> _WORD_BITS
            # Equivalent to (quotient << PRECISION) + remainder + start, with a single division.
            state += state // frequency * (
                2**PRECISION - frequency
            ) + self._starts.take(batch)
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by ``encode``."""
        states = states.copy()
        symbols = np.empty(count, "<u4")
        cursor = 0
        words = words.astype(np.uint64)
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & (2**PRECISION - 1)
            symbols[offset : offset + len(state)] = batch = self._symbol_at.take(
                slot.view(np.int64)
            )
            batch = batch.astype(np.intp)
            state >>= PRECISION
            state *= self._frequencies.take(batch)
            state += slot - self._starts.take(batch)
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            state[renorm_lanes] = (
                state.take(renorm_lanes) << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        return symbols
