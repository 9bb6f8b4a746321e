"""Compare folds boosted in shared data passes with independently boosted folds."""

import numpy as np
import pandas as pd
import pytest
from tablewright.ml.bin_totals import HistogramBuilder
from tablewright.ml.learners import Boosted
from tablewright.ml.preparation import FeatureRoles

ROLES = FeatureRoles(("x", "y", "noise"), categorical=("kind",))


@pytest.mark.parametrize(("count", "nodes"), [(0, 1), (50, 3), (9_000, 1), (9_000, 3)])
def test_shared_scan_builds_separate_histogram_per_feature(count, nodes):
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 1, 2, 13, 5, 2, 17, 3, 2, 32]
    bins = np.array(
        [rng.integers(num_bins, size=count) for num_bins in bins_per_feature], np.uint8
    )
    row_stats = rng.random((3, count))
    node_indices = rng.integers(nodes, size=count)
    features = [1, 0, 2, 3, 4, 5, 6, 7, 9]
    packed_gradients = row_stats[1] + 1j * row_stats[2]
    actual = HistogramBuilder(features, bins_per_feature).running(
        bins, packed_gradients, row_stats[0], node_indices, nodes
    )
    left_masks = np.array(
        [
            bins[feature] <= threshold
            for feature in features
            for threshold in range(bins_per_feature[feature])
        ]
    )
    expected = [
        (row_stats * (node_indices == node)) @ left_masks.T for node in range(nodes)
    ]
    np.testing.assert_allclose(actual, np.stack(expected, axis=1))
