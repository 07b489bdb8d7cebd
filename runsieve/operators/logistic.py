"""Logistic regression on a small number of boolean signals."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

# Rows aggregate to at most 2 ** (signals + 1) pattern counts, which are fitted on the driver.
MAX_SIGNALS = 16

_MAX_STEPS = 100


def fit_signal_weights(
    df: DataFrame, signals: Sequence[str], target: str, l2_penalty: float
) -> dict[str, float] | None:
    """Fit a weight per signal and an ``intercept``; return ``None`` unless both classes occur.

    Minimises the mean log loss plus ``l2_penalty`` times the squared weights. The intercept is not
    regularised. The table is scanned once, regardless of the number of iterations.
    """
    if len(signals) > MAX_SIGNALS:
        raise ValueError(
            f"at most {MAX_SIGNALS} signals can be weighed, but got {len(signals)}"
        )
    patterns = np.array(df.groupBy(*signals, target).count().collect(), dtype=float)
    if len(patterns) < 2 or len(set(patterns[:, -2])) < 2:
        return None
    x = np.column_stack([patterns[:, :-2], np.ones(len(patterns))])
    y = patterns[:, -2]
    sample_weight = patterns[:, -1] / patterns[:, -1].sum()
    ridge = np.array([l2_penalty] * len(signals) + [0.0])

    def loss(weights: np.ndarray) -> float:
        margin = x @ weights
        return (
            sample_weight @ (np.logaddexp(0, margin) - y * margin) + ridge @ weights**2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(_MAX_STEPS):
        probability = np.exp(-np.logaddexp(0, -x @ weights))
        gradient = x.T @ (sample_weight * (probability - y)) + 2 * ridge * weights
        hessian = (
            x.T * (sample_weight * probability * (1 - probability))
        ) @ x + np.diag(2 * ridge)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) + 1e-14:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip([*signals, "intercept"], weights.tolist()))
