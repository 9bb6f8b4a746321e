"""Feature clustering by linear or nonlinear redundancy with respect to a target.

Each feature's univariate model predicts the mean target of the row's bin. Another feature is
redundant with it to the extent that its bins explain those predictions. All models and comparisons
are derived from pairwise contingency tables, which are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.operators.batches import fold_batches
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.dependence import level_starts


def compute_explained_variance_matrix(
    df: DataFrame, features: Sequence[str], target: str, num_bins: int = 10
) -> np.ndarray | None:
    """Return a matrix of pairwise explained variance, or None if no row has a target.

    Entry ``[a, b]`` is the fraction of the variance of ``a``'s predictions that ``b`` explains, or
    0 if those predictions are constant. Values are binned by rank into ``num_bins`` bins, with one
    extra bin for missing values.
    """
    labelled_df = drop_incomplete_rows(df, [target])
    num_features = len(features)
    num_levels = num_bins + 1
    bin_edges = {
        name: np.array(edges)
        for name, edges in level_starts(labelled_df, features, num_bins).items()
    }

    def aggregate_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = batch[:, 1:].T
        ranks = [
            bin_edges[name].searchsorted(col, "right") - 1
            for name, col in zip(features, values)
        ]
        bin_ids = np.where(np.isfinite(values), ranks, num_bins)
        joint_counts = np.zeros(
            (num_features, num_features, num_levels * num_levels), np.int64
        )
        for a, b in zip(*np.triu_indices(num_features)):
            joint_counts[a, b] = np.bincount(
                bin_ids[a] * num_levels + bin_ids[b], minlength=num_levels * num_levels
            )
        return joint_counts, np.array(
            [np.bincount(ids, batch[:, 0], num_levels) for ids in bin_ids]
        )

    def merge_totals(left: tuple, right: tuple) -> tuple:
        return tuple(map(np.add, left, right))

    if (
        totals := fold_batches(
            labelled_df, [target, *features], aggregate_batch, merge_totals
        )
    ) is None:
        return None
    upper_triangle = totals[0].reshape(
        num_features, num_features, num_levels, num_levels
    )
    target_sums = totals[1]
    joint_counts = np.maximum(upper_triangle, upper_triangle.transpose(1, 0, 3, 2))
    bin_counts = joint_counts[:, 0].sum(axis=2)
    target_mean = target_sums[0].sum() / bin_counts[0].sum()
    deviations = np.where(
        bin_counts > 0, target_sums / np.maximum(bin_counts, 1) - target_mean, 0
    )
    deviations[np.abs(deviations) <= 1e-12 * abs(target_mean)] = 0
    explained_ss = np.square(
        np.einsum("ai,abij->abj", deviations, joint_counts)
    ) / np.maximum(bin_counts, 1)
    total_ss = (bin_counts * np.square(deviations)).sum(axis=1, keepdims=True)
    return np.minimum(
        explained_ss.sum(axis=2) / np.where(total_ss > 0, total_ss, np.inf), 1
    )


class ClusterMerge(NamedTuple):
    """Two clusters, given as sorted member indices, and the height at which they merge."""

    first: list[int]
    second: list[int]
    height: float


@dataclass(frozen=True)
class Dendrogram:
    """The merges of a hierarchical clustering, from singletons to one cluster, in height order."""

    merges: list[ClusterMerge]

    @staticmethod
    def single_linkage(distances: np.ndarray) -> Dendrogram:
        """Run single-linkage clustering, breaking ties by the lowest pair of member indices."""
        clusters = [[index] for index in range(len(distances))]
        merges = []
        for a, b in sorted(
            combinations(range(len(distances)), 2), key=distances.__getitem__
        ):
            if clusters[a] is not clusters[b]:
                merges.append(
                    ClusterMerge(
                        *sorted([clusters[a], clusters[b]]), float(distances[a, b])
                    )
                )
                merged_cluster = sorted(clusters[a] + clusters[b])
                for member in merged_cluster:
                    clusters[member] = merged_cluster
        return Dendrogram(merges)

    def heights(self) -> np.ndarray:
        """Return the cophenetic distance matrix: the merge height for each pair of members."""
        heights = np.zeros((len(self.merges) + 1,) * 2)
        for first, second, height in self.merges:
            heights[np.ix_(first, second)] = heights[np.ix_(second, first)] = height
        return heights

    def cut(self, height: float) -> list[int]:
        """Apply merges up to ``height`` and label each member with its cluster's lowest index."""
        return (self.heights() <= max(height, 0)).argmax(axis=1).tolist()
