"""Decision trees with different limits or samples, trained in shared passes over one binned dataset.

Each tree is a single boosting round with a learning rate of 1. For binary classification, the
squared error of the label ranks splits the same way as Gini impurity.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from contextlib import closing, suppress

import numpy as np
from pyspark.ml import Transformer

from tablewright.ml.boosting import (
    SQUARED_ERROR,
    BoostingDataset,
    HistogramBooster,
    TreeSettings,
)
from tablewright.ml.histograms import BinnedRows, HistogramQuery, grow_tree
from tablewright.ml.stages import Formula
from tablewright.ml.tasks import TrainingSet
from tablewright.ml.trees import AveragedTrees, BoostedTrees, Nodes

_CLIPPED_PROBABILITY_SQL = "least(greatest(predicted, 0D), 1D)"
# A forest's trees are trained in batches, so that a task returns about this many histogram bins.
_BINS_PER_PASS = 2**18


def _prune_redundant_splits(tree: Nodes, classes: np.ndarray) -> Nodes:
    """Prune splits whose leaves all predict the same class, as Spark ML's classifier does."""
    left = tree.left.copy()
    for node in reversed(range(len(left))):
        low, high = left[node], left[node] + 1
        if (
            low != node
            and (left[low], left[high]) == (low, high)
            and classes[low] == classes[high]
        ):
            left[node] = node
    return tree._replace(left=left)


def _prune_tree(
    tree: Nodes, below_min_split: np.ndarray, start: float, is_regression: bool
) -> Nodes:
    """Prune the splits of undersized nodes and, for classification, any redundant splits."""
    if not is_regression:
        tree = _prune_redundant_splits(tree, start + tree.value > 0.5)
    return tree._replace(
        left=np.where(below_min_split, np.arange(len(tree.left)), tree.left)
    )


def fit_decision_trees(
    training: TrainingSet, limits: Sequence[tuple[int, int, int]]
) -> list[list[Transformer]]:
    """Fit a tree for each ``(max_depth, min_leaf, min_split)`` and return its pipeline stages."""
    dataset = BoostingDataset(training.rows, SQUARED_ERROR, holdout=0)
    with closing(dataset.in_blocks(with_draws=False)) as blocks:
        configs = dict.fromkeys(limit[:2] for limit in limits)
        runs = {
            config: HistogramBooster(dataset, TreeSettings(1, *config, 1, 1), blocks)
            for config in configs
        }
        HistogramBooster.grow_together([(run, 1, 1) for run in runs.values()])
    probability_stage = Formula(
        {
            "probabilities": f"array(1 - {_CLIPPED_PROBABILITY_SQL}, {_CLIPPED_PROBABILITY_SQL})"
        },
        drop=("predicted",),
    )

    def build_stages(
        max_depth: int, min_leaf: int, min_split: int
    ) -> list[Transformer]:
        (round_,) = runs[max_depth, min_leaf].rounds
        tree = _prune_tree(
            round_.tree, round_.sizes < min_split, dataset.start, training.is_regression
        )
        model = BoostedTrees(
            start=dataset.start,
            trees=[tree.unbinned(dataset.edges)],
            gain_shares=[
                round_.gain_shares.get(feature, 0.0)
                for feature in range(len(dataset.edges))
            ],
            is_regression=True,
        )
        return [model] if training.is_regression else [model, probability_stage]

    return [build_stages(*limit) for limit in limits]


def fit_random_forest(
    training: TrainingSet,
    count: int,
    limits: tuple[int, int, int],
    feature_share: float,
) -> AveragedTrees:
    """Fit ``count`` bagged trees, with ``limits`` as in :func:`fit_decision_trees`.

    Spark ML stores a bootstrap count per row and tree, and traverses every tree for every row at
    each level. Here the counts are derived from a row's ``draw``, and rows that no tree can
    distinguish share a single traversal.
    """
    dataset = BoostingDataset(training.rows, SQUARED_ERROR, holdout=0)
    fitted_trees = {}
    (max_depth, min_leaf, min_split), features = limits, list(range(len(dataset.edges)))
    bin_counts = [len(edges) + 1 for edges in dataset.edges]

    def generate_queries(
        tree_id: int,
    ) -> Generator[HistogramQuery, list[np.ndarray], None]:
        root_query = HistogramQuery(
            dataset.start,
            [],
            features,
            1,
            tree_id,
            Nodes.single(0.0),
            [0],
            is_bootstrap=True,
        )
        histograms, _ = yield root_query
        fitted_trees[tree_id] = yield from grow_tree(
            root_query,
            histograms,
            bin_counts,
            max_depth,
            min_leaf,
            feature_share,
            foreseen={},
        )

    num_batches = min(
        count,
        math.ceil(count * sum(bin_counts) * 2 ** (max_depth - 2) / _BINS_PER_PASS),
    )
    num_classes = None if training.is_regression else 2
    with closing(BinnedRows([dataset], dataset.loss, classes=num_classes)) as blocks:
        for batch in range(num_batches):
            generators = {
                tree_id: generate_queries(tree_id)
                for tree_id in range(batch, count, num_batches)
            }
            queries = {
                tree_id: next(generator) for tree_id, generator in generators.items()
            }
            while queries:
                results, queries = blocks.totals(queries), {}
                for tree_id, result in results.items():
                    with suppress(StopIteration):
                        queries[tree_id] = generators[tree_id].send(result)

    trees, gains = [], np.zeros(len(features))
    for tree, node_sizes, importances in map(fitted_trees.get, range(count)):
        tree = _prune_tree(
            tree, node_sizes < min_split, dataset.start, training.is_regression
        )
        trees.append(tree._replace(value=tree.value / count).unbinned(dataset.edges))
        gains += [importances.get(feature, 0) for feature in features]
    return AveragedTrees(
        start=dataset.start,
        trees=trees,
        gain_shares=(gains / (gains.sum() or 1)).tolist(),
        is_regression=training.is_regression,
    )
