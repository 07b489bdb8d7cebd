"""A composite outlier score from several signals, since no single test detects every outlier."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from runsieve.functions.logic import count_true, first_match
from runsieve.operators.baseline import QUARTILES, Baseline, fit_baseline
from runsieve.operators.detectors import IQR_MULTIPLIER, Z_THRESHOLD, is_zscore_outlier
from runsieve.operators.frames import nullify_non_finite


@dataclass(frozen=True)
class Scorecard:
    """Named signals worth one point each, and conditions that assign each row a likely cause.

    ``zscore_signals`` and ``fence_signals`` map a signal name to the metric tested against the
    z-score threshold or the upper IQR fence, respectively. ``rules`` and ``causes`` map a name to a
    SQL condition; the first matching cause is reported. The conditions expect rows cleaned by
    ``nullify_non_finite``.
    """

    zscore_signals: Mapping[str, str]
    fence_signals: Mapping[str, str]
    rules: Mapping[str, str]
    causes: Mapping[str, str]
    min_score: int = 2
    z_threshold: float = Z_THRESHOLD
    fence_ranges: float = IQR_MULTIPLIER

    @property
    def metrics(self) -> list[str]:
        """The metrics that need a baseline."""
        return list(
            dict.fromkeys([*self.zscore_signals.values(), *self.fence_signals.values()])
        )

    def fit(self, df: DataFrame) -> Baseline:
        """Fit the baseline statistics used by the signals."""
        return fit_baseline(df, self.metrics, QUARTILES)

    def rule_signals(self) -> dict[str, Column]:
        """Return the row-level rule signals, which need no baseline."""
        return {name: expr(condition) for name, condition in self.rules.items()}

    def signals(self, baseline: Baseline) -> dict[str, Column]:
        """Return every signal's condition: z-scores, then IQR fences, then rules."""
        signals = {
            name: is_zscore_outlier(metric, baseline[metric], self.z_threshold)
            for name, metric in self.zscore_signals.items()
        }
        for name, metric in self.fence_signals.items():
            _, upper = baseline[metric].fences(self.fence_ranges)
            signals[name] = col(metric) > upper
        return signals | self.rule_signals()

    def likely_cause(self) -> Column:
        """Return the first cause whose condition matches, regardless of the score."""
        return first_match(
            {name: expr(condition) for name, condition in self.causes.items()}
        )

    def is_alert(self, score_column: str = "outlier_score") -> Column:
        return col(score_column) >= self.min_score

    def score(self, df: DataFrame, baseline: Baseline | None = None) -> DataFrame:
        """Add ``outlier_score`` and ``likely_cause``. Supports streaming if given a baseline."""
        score = count_true(self.signals(baseline or self.fit(df)).values())
        return nullify_non_finite(df).withColumns(
            {"outlier_score": score, "likely_cause": self.likely_cause()}
        )

    def alerts(self, df: DataFrame, baseline: Baseline | None = None) -> DataFrame:
        """Return the rows that score at least ``min_score``."""
        return self.score(df, baseline).filter(self.is_alert())
