"""Principal component analysis (PCA) computed from a table's linear summary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import non_finite_as_null
from tablewright.operators.linear_summary import RANK_TOLERANCE, LinearSummary
from tablewright.runtime import create_small_dataframe

_REPORT_SCHEMA = """
    component int, feature string, weight double, loading double, correlation double,
    variance_ratio double, cumulative_ratio double, components_needed int
"""


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components in descending order of variance.

    Each row of ``weights`` is a unit vector whose largest-magnitude entry is positive.
    """

    names: tuple[str, ...]
    weights: np.ndarray
    variances: np.ndarray

    @staticmethod
    def of(summary: LinearSummary) -> PrincipalComponents:
        """Compute the components of the sample covariance of the standardised columns."""
        _, singular_values, weights = np.linalg.svd(summary.standardised(summary.names))
        singular_values[singular_values <= RANK_TOLERANCE * singular_values[0]] = 0
        largest_weights = np.take_along_axis(
            weights, np.abs(weights).argmax(axis=1, keepdims=True), 1
        )
        variances = singular_values**2 / max(summary.count - 1, 1)
        return PrincipalComponents(
            summary.names, weights * np.sign(largest_weights), variances
        )

    def report(self, spark: SparkSession, share: float = 0.95) -> DataFrame:
        """Return a report with one row per component and feature.

        ``components_needed`` is the number of components that explain ``share`` of the variance.
        """
        loadings = self.weights * np.sqrt(self.variances)[:, None]
        stddevs = np.linalg.norm(loadings, axis=0)
        has_variance = np.outer(self.variances > 0, stddevs > RANK_TOLERANCE)
        correlations = loadings / np.where(has_variance, stddevs, np.nan)
        ratios = self.variances / (self.variances.sum() or np.nan)
        cumulative_ratios = ratios.cumsum()
        num_needed = (
            int(np.searchsorted(cumulative_ratios, share)) + 1
            if self.variances.any()
            else None
        )
        stats = np.stack([self.weights, loadings, correlations], axis=2).tolist()
        rows = [
            (i + 1, name, *stats[i][j], ratios[i], cumulative_ratios[i], num_needed)
            for i in range(len(self.names))
            for j, name in enumerate(self.names)
        ]
        return non_finite_as_null(create_small_dataframe(spark, rows, _REPORT_SCHEMA))
