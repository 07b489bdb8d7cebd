"""Models fitted from means and covariances, which are computed in a single aggregation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_samp

from runsieve.functions.algebra import dot
from runsieve.functions.numeric import sample_stddev

# A variance fraction below this is rounding error: the columns are linearly dependent.
NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit and the sample standard deviation of its residuals."""

    prediction: Column
    residual_stddev: float


@dataclass(frozen=True)
class Covariance:
    """Means, sample standard deviations and correlations of non-null columns."""

    columns: Sequence[str]
    means: np.ndarray
    stddevs: np.ndarray
    correlation: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Covariance | None":
        """Estimate the covariance, or return ``None`` if the matrix is undefined or singular."""
        pairs = np.triu_indices(len(columns), 1)
        summary = df.agg(
            array(*map(avg, columns)),
            array(*map(sample_stddev, columns)),
            array(*[covar_samp(columns[i], columns[j]) for i, j in zip(*pairs)]),
        ).first()
        means, stddevs, covariances = (
            np.array(values, dtype=float) for values in summary
        )
        if not (np.isfinite([*stddevs, *covariances]).all() and stddevs.all()):
            return None
        correlation = np.eye(len(columns))
        correlation[pairs] = covariances / stddevs[pairs[0]] / stddevs[pairs[1]]
        correlation.T[pairs] = correlation[pairs]
        if np.linalg.eigvalsh(correlation)[0] < NEGLIGIBLE_VARIANCE:
            return None
        return cls(columns, means, stddevs, correlation)

    def _centred(self) -> list[Column]:
        return [
            col(name) - mean for name, mean in zip(self.columns, self.means.tolist())
        ]

    def distance_squared(self) -> Column:
        """Return each row's squared Mahalanobis distance from the means."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.correlation)) / self.stddevs
        centred = self._centred()
        whitened = [dot(centred, weights) for weights in whitening.tolist()]
        return dot(whitened, whitened)

    def regress_last(self) -> LinearFit:
        """Regress the last column on the others by ordinary least squares with an intercept."""
        target_correlations = self.correlation[:-1, -1]
        standardised_slopes = np.linalg.solve(
            self.correlation[:-1, :-1], target_correlations
        )
        slopes = standardised_slopes * self.stddevs[-1] / self.stddevs[:-1]
        return LinearFit(
            prediction=dot(self._centred()[:-1], slopes.tolist())
            + float(self.means[-1]),
            residual_stddev=float(self.stddevs[-1])
            * math.sqrt(1 - standardised_slopes @ target_correlations),
        )
