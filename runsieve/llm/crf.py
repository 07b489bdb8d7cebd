"""A linear-chain conditional random field (CRF) for BIO tagging."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from runsieve.llm.batches import start_offsets
from runsieve.llm.chains import PackedSequences

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Feature values are integers below this bound; words are hashed into that range.
FEATURE_VALUES = 4096


class ConditionalRandomField(NamedTuple):
    """A CRF parameterized by ``weights[feature, value, tag]`` and ``transition[tag, next tag]``.

    Each sequence starts from an implicit ``OUTSIDE`` tag, and ``INSIDE`` cannot follow ``OUTSIDE``.
    """

    weights: np.ndarray
    transition: np.ndarray

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        total = np.zeros((len(features[0]), len(TAGS)), self.weights.dtype)
        for feature_weights, values in zip(self.weights, features, strict=True):
            total += feature_weights.take(values, axis=0)
        return total

    def decode(self, features: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely tags for concatenated sequences of ``lengths`` tokens."""
        packed = PackedSequences(lengths)
        tags = np.empty(len(features[0]), np.int8)
        scores = self.scores(features).take(packed.order, axis=0)
        tags[packed.order] = packed.viterbi(
            self.transition[OUTSIDE], self.transition, scores
        )
        return tags


class NegativeLogLikelihood:
    """The negative conditional log-likelihood of tagged sequences, with an L2 penalty.

    The parameter matrix has one row of weights per observed feature value, then the transitions.
    """

    def __init__(
        self,
        features: Sequence[np.ndarray],
        tags: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ):
        self._chains = PackedSequences(lengths)
        self._penalty = penalty
        feature_ids = np.stack(features)[:, self._chains.order].astype(np.intp)
        feature_ids += FEATURE_VALUES * np.arange(len(features))[:, None]
        self._slots, rows = np.unique(feature_ids, return_inverse=True)
        self._rows = rows.reshape(feature_ids.shape)
        self._truth = np.eye(len(TAGS))[tags[self._chains.order]]

        prev_tags = np.roll(tags, 1)
        prev_tags[start_offsets(lengths)] = OUTSIDE
        self._true_moves = np.zeros((len(TAGS), len(TAGS)))
        np.add.at(self._true_moves, (prev_tags, tags), 1)
        self.shape = (len(self._slots) + len(TAGS), len(TAGS))

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient: expected minus observed counts, plus the L2 term."""
        weights, transition = np.split(params, [len(self._slots)])
        scores = sum(weights.take(rows, axis=0) for rows in self._rows)
        scores -= np.maximum.reduce(list(scores.T))[:, None]
        trans = np.exp(transition)
        trans[OUTSIDE, INSIDE] = 0
        marginals, counts, scales = self._chains.expectations(
            trans[OUTSIDE], trans, np.exp(scores)
        )
        counts[OUTSIDE] += marginals[self._chains.first].sum(axis=0)

        gold_score = _dot(scores, self._truth) + _dot(transition, self._true_moves)
        loss = (
            np.log(scales).sum() - gold_score + self._penalty / 2 * _dot(params, params)
        )
        weight_grads = [
            np.bincount(self._rows.ravel(), np.tile(column, len(self._rows)))
            for column in (marginals - self._truth).T
        ]
        gradient = np.vstack([np.column_stack(weight_grads), counts - self._true_moves])
        return loss, gradient + self._penalty * params

    def field(self, params: np.ndarray) -> ConditionalRandomField:
        """Build a CRF from a parameter matrix. Unseen feature values get zero weight."""
        seen_weights, transition = np.split(
            params.astype(np.float32), [len(self._slots)]
        )
        weights = np.zeros((len(self._rows) * FEATURE_VALUES, len(TAGS)), np.float32)
        weights[self._slots], transition[OUTSIDE, INSIDE] = seen_weights, -np.inf
        return ConditionalRandomField(
            weights.reshape(-1, FEATURE_VALUES, len(TAGS)), transition
        )


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    lengths: np.ndarray,
    penalty: float = 0.3,
    max_iter: int = 60,
) -> ConditionalRandomField:
    """Fit a CRF by L2-regularized maximum likelihood. The training data must fit in memory."""
    objective = NegativeLogLikelihood(features, tags, lengths, penalty)
    return objective.field(
        _minimize_lbfgs(objective, np.zeros(objective.shape), max_iter)
    )


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / max(_dot(gradient, gradient) ** 0.5, 1)
    for _ in range(max_iter):
        if _dot(gradient, gradient) < 1e-6:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
            step -= alphas[-1] * grad_delta
        step *= scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
            ) * param_delta
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        history.append((step, grad_delta))
        scale = _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
        params, (loss, gradient) = params + step, trial
    return params


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute an inner product without BLAS to avoid thread contention on a busy machine."""
    return (left * right).sum()
