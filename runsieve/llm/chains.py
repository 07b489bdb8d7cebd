"""Forward-backward and Viterbi algorithms, vectorized over a task's batch of sequences.

Shared by hidden Markov models and linear-chain CRFs. The weight of a state path is the product of
``initial[first state]``, each ``transition[state, next state]`` and each position's
``potentials[position, state]``.

Long sequences are split into chunks that are processed in parallel. A transfer matrix summarizes
all paths through a chunk. These matrices give the exact messages at each chunk boundary, so
chunking does not change the results.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

from runsieve.llm.batches import start_offsets

# Each time step has a fixed overhead, and chunking doubles the cost per position, so it only pays
# off for sequences so long that just a few dozen fit in a batch.
MAX_UNSPLIT_LENGTH = 8192
CHUNK_LENGTH = 512


class PackedSequences:
    """Non-empty sequences in time-major order: every chunk's first position, then its second, etc.

    Methods take and return arrays in this packed order. ``order`` maps packed positions to
    original positions, ``sequence`` maps them to sequence indices, and ``first`` holds each
    sequence's packed start position. Each time step is then one array operation, in which a chunk
    always has the same index (its lane).
    """

    def __init__(
        self,
        lengths: np.ndarray,
        max_unsplit_length: int = MAX_UNSPLIT_LENGTH,
        chunk_length: int = CHUNK_LENGTH,
    ):
        max_sizes = np.where(lengths > max_unsplit_length, chunk_length, lengths)
        n_chunks = -(-lengths // max_sizes)
        seq_ids = np.repeat(np.arange(len(lengths)), n_chunks)
        offsets = (
            np.arange(len(seq_ids)) - start_offsets(n_chunks)[seq_ids]
        ) * max_sizes[seq_ids]
        sizes = np.minimum(lengths[seq_ids] - offsets, max_sizes[seq_ids])
        longest_first = np.argsort(-sizes, kind="stable")
        lanes = np.argsort(longest_first)

        batch_sizes = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        step_starts = start_offsets(batch_sizes)
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        chunk_ids = longest_first[np.arange(len(step)) - step_starts[step]]
        self.order = start_offsets(sizes)[chunk_ids] + step
        self.sequence = seq_ids[chunk_ids]
        self.first = lanes[offsets == 0]
        self._lanes = len(sizes)
        self._steps = np.stack([step_starts[:-1], step_starts[1:], batch_sizes[1:]])

        # For each chunk boundary: the lanes on either side, and the last position before it.
        right_ids = np.flatnonzero(offsets)
        self._cuts = np.column_stack([lanes[right_ids - 1], lanes[right_ids]])
        self._cut_ends = step_starts[sizes[right_ids - 1] - 1] + lanes[right_ids - 1]

    def forward(
        self, initial: np.ndarray, transition: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward weights, normalized at each position, and the scaling factors.

        The product of a sequence's scaling factors is the total weight of all its paths.
        """
        transfer = self._summed_paths(transition, potentials)
        return self._forward(initial, transition, potentials, transfer)

    def expectations(
        self, initial: np.ndarray, transition: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-position state marginals, expected transition counts and scaling factors."""
        transfer = self._summed_paths(transition, potentials)
        marginals, scales = self._forward(initial, transition, potentials, transfer)
        weighted_beta = potentials / scales[:, None]
        pair_weights = np.zeros(transition.shape)

        end_beta = np.ones((self._lanes, len(initial)))
        end_alpha = marginals[self._cut_ends]
        for (left, right), alpha in zip(self._cuts[::-1].tolist(), end_alpha[::-1]):
            beta = transition @ (transfer[right] @ end_beta[right])
            end_beta[left] = beta / (alpha @ beta)
        weighted_beta[self._cut_ends] *= end_beta[self._cuts[:, 0]]
        marginals[self._cut_ends] *= end_beta[self._cuts[:, 0]]

        for prev, curr in self._moves(backwards=True):
            pair_weights += marginals[prev].T @ weighted_beta[curr]
            beta = weighted_beta[curr] @ transition.T
            weighted_beta[prev] *= beta
            marginals[prev] *= beta
        pair_weights += end_alpha.T @ weighted_beta[self._cuts[:, 1]]
        return marginals, pair_weights * transition, scales

    def viterbi(
        self, initial: np.ndarray, transition: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's highest-scoring state path. All arguments are in log space."""
        start_scores, end_scores = self._best_crossings(initial, transition, scores)
        # In float32, a long sequence's cumulative score would lose the differences between paths.
        best = scores.T.astype(np.float64, order="C")
        best[:, : self._lanes] += start_scores.T
        best[:, self._cut_ends] += end_scores[self._cuts[:, 0]].T
        for prev, curr in self._moves():
            best[:, curr] += (best[:, None, prev] + transition[:, :, None]).max(axis=0)
        for prev, curr in self._moves(backwards=True):
            best[:, prev] += transition[:, best[:, curr].argmax(axis=0)]
        return best.argmax(axis=0)

    def _moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous, current) position slices for each time step after the first."""
        for prev, curr, batch_size in zip(
            *self._steps[:, :: -1 if backwards else 1].tolist()
        ):
            yield slice(prev, prev + batch_size), slice(curr, curr + batch_size)

    def _forward(
        self,
        initial: np.ndarray,
        transition: np.ndarray,
        potentials: np.ndarray,
        transfer: dict,
    ) -> tuple[np.ndarray, np.ndarray]:
        start_weights = np.tile(initial, (self._lanes, 1))
        for left, right in self._cuts.tolist():
            end_alpha = start_weights[left] @ transfer[left]
            start_weights[right] = end_alpha / end_alpha.sum() @ transition

        alpha = potentials.copy()
        scales = np.empty(len(potentials), potentials.dtype)
        ones = np.ones(len(initial), potentials.dtype)
        for prev, curr in chain([(None, slice(self._lanes))], self._moves()):
            weights = alpha[curr]
            weights *= start_weights if prev is None else alpha[prev] @ transition
            scales[curr] = total = weights @ ones
            weights /= total[:, None]
        return alpha, scales

    def _summed_paths(self, transition: np.ndarray, potentials: np.ndarray) -> dict:
        """Compute the sum-product transfer matrices, up to a scaling factor per chunk."""

        def apply_emission(paths: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return paths * (weights / paths.sum(axis=(0, 1)))

        def advance(paths: np.ndarray) -> np.ndarray:
            return transition.T @ paths

        return self._through_pieces(
            np.eye(len(transition)), advance, apply_emission, potentials
        )

    def _best_crossings(
        self, initial: np.ndarray, transition: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end state scores that constrain each lane to the Viterbi path."""

        def advance(paths: np.ndarray) -> np.ndarray:
            return (paths[:, :, None] + transition[:, :, None]).max(axis=1)

        log_identity = np.where(np.eye(len(initial)), 0, -np.inf)
        transfer = self._through_pieces(log_identity, advance, np.add, scores)
        end_scores = np.zeros((self._lanes, len(initial)))
        start_scores = end_scores + initial
        for left, right in self._cuts.tolist():
            boundary_scores = (start_scores[left, :, None] + transfer[left]).max(axis=0)
            start_scores[right] = (boundary_scores[:, None] + transition).max(axis=0)
        # Fix the state after each boundary so that adjacent chunks cannot break a tie differently.
        for left, right in self._cuts[::-1].tolist():
            state = (
                start_scores[right] + (transfer[right] + end_scores[right]).max(axis=1)
            ).argmax()
            start_scores[right], end_scores[left] = (
                log_identity[state],
                transition[:, state],
            )
        return start_scores, end_scores

    def _through_pieces(
        self,
        identity: np.ndarray,
        advance: Callable,
        apply_emission: Callable,
        values: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Return a ``[first state, last state]`` transfer matrix for each lane at a boundary."""
        lanes = np.unique(self._cuts)
        if not len(lanes):
            return {}
        paths = apply_emission(identity[:, :, None], values[lanes].T.copy())
        for _, curr in self._moves():
            n_active = lanes.searchsorted(curr.stop - curr.start)
            emissions = values.take(curr.start + lanes[:n_active], axis=0).T.copy()
            paths[:, :, :n_active] = apply_emission(
                advance(paths[:, :, :n_active]), emissions
            )
        return dict(zip(lanes.tolist(), paths.transpose(2, 0, 1)))
