"""Inspect fitted Spark ML tree models and score boosted tree ensembles."""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.stages import Stage
from tablewright.operators.batches import stack_lists
from tablewright.runtime import new_temp_path

_BRANCH = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r"( +)Predict: (\S+)")
_TREE = re.compile(r" +Tree \d+ \(weight (\S+)\):")
# Up to this node count, evaluating every split on all rows is faster than per-row traversal.
_MOST_SWEPT_NODES = 127


class SplitCondition(NamedTuple):
    """A condition on a decision path: feature > threshold if ``above``, otherwise <= threshold."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class Leaf:
    """A leaf's decision path from the root, and its value multiplied by the tree weight."""

    path: tuple[SplitCondition, ...]
    value: float


def build_node_arrays(leaves: Sequence[Leaf]) -> dict[str, list]:
    """Convert a tree's leaves to parallel lists indexed by node ID, with the root first.

    A row is routed to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``cut``.
    A leaf holds a ``value`` and points to itself.
    """
    nodes, node_ids = {}, {(): 0}
    for leaf in leaves:
        for depth, split in enumerate(leaf.path):
            prefix = leaf.path[:depth]
            if node_ids[prefix] not in nodes:
                nodes[node_ids[prefix]] = (
                    split.feature,
                    split.threshold,
                    len(node_ids),
                    0.0,
                )
                for above in (False, True):
                    node_ids[*prefix, split._replace(above=above)] = len(node_ids)
        nodes[node_ids[leaf.path]] = (
            0,
            sys.float_info.max,
            node_ids[leaf.path],
            leaf.value,
        )
    columns = zip(*(nodes[node_id] for node_id in range(len(nodes))))
    return dict(zip(("feature", "cut", "left", "value"), map(list, columns)))


class Nodes(NamedTuple):
    """The output of :func:`build_node_arrays` as NumPy arrays, for use inside a Spark task."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @staticmethod
    def single(value: float) -> Nodes:
        """Create a tree with a single leaf."""
        return Nodes(*np.zeros((3, 1), int), np.array([value]))

    def split(
        self, leaves: np.ndarray, features, thresholds, values: np.ndarray
    ) -> Nodes:
        """Return a copy with ``leaves`` split; ``values`` lists child values in left/right pairs."""
        new_ids = len(self.left) + np.arange(len(values))
        zeros = np.zeros(len(values), int)
        tree = Nodes(*map(np.append, self, (zeros, zeros, new_ids, values)))
        tree.feature[leaves], tree.cut[leaves], tree.left[leaves] = (
            features,
            thresholds,
            new_ids[::2],
        )
        return tree

    def unbinned(self, bin_edges: Sequence[np.ndarray]) -> dict[str, list]:
        """Return the tree as lists, with bin indices mapped to thresholds using ``bin_edges``."""
        offsets = np.cumsum([0, *map(len, bin_edges)])
        is_internal = self.left != np.arange(len(self.left))
        edge_indices = np.where(is_internal, offsets[self.feature] + self.cut, -1)
        tree = self._replace(
            cut=np.concatenate([*bin_edges, [sys.float_info.max]])[edge_indices]
        )
        return {key: values.tolist() for key, values in tree._asdict().items()}

    def reached(
        self, columns: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the leaf node ID for each of ``rows``; ``columns`` has shape (features, rows)."""
        num_rows = columns.shape[1]
        if len(self.left) <= _MOST_SWEPT_NODES:
            nodes = np.zeros(num_rows, np.uint8)
            for node, (feature, threshold, left) in enumerate(
                zip(*(x.tolist() for x in self[:3]))
            ):
                if left != node:
                    child_offsets = (columns[feature] > threshold).view(np.uint8) + (
                        left - node
                    )
                    nodes += (nodes == node).view(np.uint8) * child_offsets
            return nodes[rows]
        rows = np.arange(num_rows)[rows]
        is_internal = self.left != np.arange(len(self.left))
        nodes = np.zeros(len(rows), int)
        level = np.zeros(1, int)
        offsets = self.feature * num_rows
        # No value can exceed a leaf's threshold, so rows that reach a leaf stay there.
        thresholds = np.where(is_internal, self.cut, np.inf)
        if columns.dtype == np.uint8:
            thresholds = thresholds.clip(max=255).astype(np.uint8)
        while len(level := self.left[level[is_internal[level]]]):
            is_above = columns.take(offsets.take(nodes) + rows) > thresholds.take(nodes)
            nodes = self.left.take(nodes) + is_above
            level = np.append(level, level + 1)
        return nodes


class BoostedTrees(Stage):
    """Sums ``start`` and the outputs of ``trees`` to get the prediction or class 1's log-odds.

    Trees use the :func:`build_node_arrays` format.
    """

    def leaves(self) -> list[Leaf]:
        """Return the base score as an unconditional leaf, followed by the leaves of all trees."""
        leaves = [Leaf((), self["start"])]
        for tree in self["trees"]:
            queue = [(0, ())]
            for node, path in queue:
                if tree["left"][node] == node:
                    leaves.append(Leaf(path, tree["value"][node]))
                    continue
                for above in (False, True):
                    split = SplitCondition(
                        tree["feature"][node], above, tree["cut"][node]
                    )
                    queue.append((tree["left"][node] + above, (*path, split)))
        return leaves

    def _chance(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin))

    def _transform(self, rows: DataFrame) -> DataFrame:
        base_score = self["start"]
        trees = [
            Nodes(*(np.array(tree[key]) for key in Nodes._fields))
            for tree in self["trees"]
        ]

        def compute_margins(batch: pa.Array) -> pa.Array:
            columns = stack_lists(batch).T.copy()
            margins = np.full(len(batch), base_score)
            for tree in trees:
                margins += tree.value.take(tree.reached(columns))
            return pa.array(margins)

        margin = F.arrow_udf(compute_margins, "double")("feature_values")
        if self["is_regression"]:
            return rows.withColumn("predicted", margin)
        scored_df = rows.withColumn("_chance", self._chance(margin))
        probabilities = F.array(1 - F.col("_chance"), "_chance")
        return scored_df.withColumn("probabilities", probabilities).drop("_chance")


class AveragedTrees(BoostedTrees):
    """A forest whose pre-scaled leaf values sum to the mean prediction or class 1's probability."""

    def _chance(self, margin: Column) -> Column:
        return F.least(F.greatest(margin, F.lit(0.0)), F.lit(1.0))


def leaves_of(trees: Transformer) -> list[Leaf]:
    """Return all leaves of a tree or ensemble, in ``leafCol`` index order."""
    if isinstance(trees, BoostedTrees):
        return trees.leaves()
    leaves, open_branches, weight = [], {}, 1.0
    for line in trees.toDebugString.splitlines():
        if match := _TREE.fullmatch(line):
            weight = float(match[1])
        elif match := _BRANCH.fullmatch(line):
            indent, feature, operator, threshold = match.groups()
            open_branches[len(indent)] = SplitCondition(
                int(feature), operator == ">", float(threshold)
            )
        elif match := _LEAF.fullmatch(line):
            path = [
                split
                for depth, split in sorted(open_branches.items())
                if depth < len(match[1])
            ]
            leaves.append(Leaf(tuple(path), weight * float(match[2])))
    return leaves


class NodeTotals:
    """Row count, total weight and weighted outcome sums per tree node, computed in one pass."""

    def __init__(self, tree: Transformer, rows: DataFrame, outcomes: Sequence[str]):
        sums = ", ".join(f"sum(weight * {outcome})" for outcome in outcomes)
        by_leaf = tree.transform(rows).groupBy(tree.getLeafCol())
        self._routes = [
            [leaf.path[:depth] for depth in range(len(leaf.path) + 1)]
            for leaf in leaves_of(tree)
        ]
        self._totals = defaultdict(lambda: np.zeros(2 + len(outcomes)))
        for leaf, totals in by_leaf.agg(
            F.expr(f"array(count(*), sum(weight), {sums})")
        ).collect():
            for node in self._routes[int(leaf)]:
                self._totals[node] += totals

    def answers(self, min_split: int) -> list[list[float]]:
        """Return weighted mean outcomes per leaf, pruning at nodes below ``min_split`` rows."""
        predictions = []
        for path in self._routes:
            terminal = next(
                (node for node in path if self._totals[node][0] < min_split), path[-1]
            )
            _, weight, *sums = self._totals[terminal].tolist()
            predictions.append([total / weight for total in sums])
        return predictions


def compute_leaf_predictions(
    trees: Transformer, min_split: int = 0
) -> list[list[list[float]]]:
    """Return the class probabilities or mean label for each leaf of each tree.

    Nodes with fewer than ``min_split`` rows are treated as unsplit. Spark ML only exposes node
    statistics in a persisted model, so the model is saved and read back.
    """
    spark = SparkSession.active()
    temp_path = new_temp_path(spark, "trees")
    trees.save(temp_path)
    nodes_df = spark.read.parquet(f"{temp_path}/data")
    exprs = (
        ("treeID", "nodeData.*")
        if "treeID" in nodes_df.columns
        else ("0 AS treeID", "*")
    )
    nodes = nodes_df.selectExpr(*exprs).drop("split").toArrow().to_pylist()
    predictions = defaultdict(list)
    inherited = {}
    is_classifier = hasattr(type(trees), "numClasses")
    for node in sorted(nodes, key=lambda row: (row["treeID"], row["id"])):
        tree_id, stats = node["treeID"], node["impurityStats"]
        node_value = (
            [x / (sum(stats) or 1) for x in stats]
            if is_classifier
            else [node["prediction"]]
        )
        value = inherited.get((tree_id, node["id"]), node_value)
        if node["leftChild"] < 0:
            predictions[tree_id].append(value)
        elif node["rawCount"] < min_split:
            inherited[tree_id, node["leftChild"]] = inherited[
                tree_id, node["rightChild"]
            ] = value
    return list(predictions.values())


def get_tree_stage(model: PipelineModel) -> Transformer | None:
    """Return the pipeline's tree model, or None if the training data allowed no splits."""
    for stage in model.stages:
        if isinstance(stage, BoostedTrees) or hasattr(type(stage), "toDebugString"):
            return stage
    return None


def compute_split_shares(model: PipelineModel) -> dict[str, float]:
    """Return each encoded feature's fraction of all splits in an encoder-plus-trees pipeline."""
    trees = get_tree_stage(model)
    names = model.stages[0].names
    paths = [leaf.path for leaf in leaves_of(trees)] if trees else []
    # Each split is the last right branch on the path to exactly one leaf, so it is counted once.
    right_branches = (
        [split.feature for split in path if split.above] for path in paths
    )
    counts = Counter(features[-1] for features in right_branches if features)
    return {
        name: counts[index] / (counts.total() or 1) for index, name in enumerate(names)
    }


def gain_shares(model: PipelineModel, width: int) -> list[float]:
    """Return the normalised impurity-based importance of each of the ``width`` input features."""
    trees = get_tree_stage(model)
    if isinstance(trees, BoostedTrees):
        return trees["gain_shares"]
    return trees.featureImportances.toArray().tolist() if trees else [0.0] * width
