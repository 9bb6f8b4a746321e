"""Resumable gradient boosting, which Spark ML's own booster does not support.

The training rows are materialized with their ``margin``, the sum of the trees so far. Each round
fits one regression tree to the Newton step from that margin. A run can therefore stop early, or
roll back to an earlier tree and resume with fewer features, without fitting any tree twice.

A single run on a small table fits each tree with Spark ML. Large tables, and runs that share a
dataset, find the same splits from histograms, using one pass per tree level for all runs together.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import (
    Callable,
    Collection,
    Generator,
    Iterable,
    Iterator,
    Sequence,
)
from contextlib import suppress
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.random import seeded_uniform
from tablewright.ml.bin_totals import BINS
from tablewright.ml.histograms import (
    BinnedRows,
    RootSplitPredictor,
    HistogramQuery,
    grow_tree,
    build_sample_block,
)
from tablewright.ml.trees import BoostedTrees, Leaf, Nodes, leaves_of, build_node_arrays
from tablewright.operators.batches import matrix_to_list_array, stack_lists
from tablewright.runtime import materialize

_SAMPLE_ROWS, _SAMPLE_VALUES = 10_000, 2**21
# Materialize the margin again once the trees added since the last time total this many levels.
_LEVELS_PER_STORE = 24
# At this many training values or more, preparing the rows for every tree dominates the runtime.
_LEAST_TOTALLED_VALUES = 300_000
# Below this row count, planning a code-generated tree traversal costs more than it saves.
_MIN_CODEGEN_ROWS = 2_000
_MAX_UNCACHED_WIDTH = 40
# Keeps the Newton step finite for confidently misclassified rows.
_MIN_HESSIAN = 0.01
_TREES_SCHEMA = "array<struct<feature:array<int>,cut:array<double>,left:array<int>,value:array<double>>>"


@dataclass(frozen=True)
class Loss:
    """SQL expressions for a loss over ``label`` and ``margin``, its negative gradient and Hessian.

    For NumPy arrays of labels and margins, ``values`` computes the loss and ``slopes`` computes the
    negative gradient and Hessian.
    """

    value: str
    descent: str
    curvature: str
    values: Callable[[np.ndarray, np.ndarray], np.ndarray]
    slopes: Callable[[np.ndarray, np.ndarray], tuple]


def _squared_errors(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return (label - margin) ** 2


def _squared_error_derivatives(label: np.ndarray, margin: np.ndarray) -> tuple:
    return label - margin, 1.0


def _log_losses(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return np.maximum(margin, 0) - label * margin + np.log1p(np.exp(-np.abs(margin)))


def _log_loss_derivatives(label: np.ndarray, margin: np.ndarray) -> tuple:
    with np.errstate(over="ignore"):
        probability = 1 / (1 + np.exp(-margin))
    return label - probability, np.maximum(
        probability * (1 - probability), _MIN_HESSIAN
    )


SQUARED_ERROR = Loss(
    "pow(label - margin, 2)",
    "label - margin",
    "1D",
    _squared_errors,
    _squared_error_derivatives,
)
LOG_LOSS = Loss(
    "greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))",
    "label - 1 / (1 + exp(-margin))",
    f"greatest(1 / (2 + 2 * cosh(margin)), {_MIN_HESSIAN}D)",
    _log_losses,
    _log_loss_derivatives,
)


@dataclass(frozen=True)
class BoostingRound:
    """One tree over binned features, with its normalized feature gains and the resulting losses."""

    leaves: list[Leaf]
    gain_shares: dict[int, float]
    training_loss: float = math.nan
    held_out_loss: float = math.nan

    @property
    def depth(self) -> int:
        """The length of the longest root-to-leaf path, with a minimum of 1."""
        return max(1, *(len(leaf.path) for leaf in self.leaves))

    @property
    def features(self) -> set[int]:
        """The features that the tree splits on."""
        return {split.feature for leaf in self.leaves for split in leaf.path}

    def unbinned(self, edges: Sequence[np.ndarray]) -> dict[str, list]:
        """Return the tree as node arrays, with bin thresholds mapped back to feature values."""

        def unbin_leaf(leaf: Leaf) -> Leaf:
            thresholds = (
                float(edges[split.feature][int(split.threshold)]) for split in leaf.path
            )
            path = (
                split._replace(threshold=value)
                for split, value in zip(leaf.path, thresholds)
            )
            return Leaf(tuple(path), leaf.value)

        return build_node_arrays(list(map(unbin_leaf, self.leaves)))


@dataclass(frozen=True)
class HistogramRound:
    """Like :class:`BoostingRound`, for a histogram-based tree, with its node ``sizes``."""

    tree: Nodes
    sizes: np.ndarray
    gain_shares: dict[int, float]
    training_loss: float = math.nan
    held_out_loss: float = math.nan

    @property
    def features(self) -> set[int]:
        """The features that the tree splits on."""
        return set(self.gain_shares)

    def unbinned(self, edges: Sequence[np.ndarray]) -> dict[str, list]:
        """Return the tree as node arrays, with bin thresholds mapped back to feature values."""
        return self.tree.unbinned(edges)


def _fit_base_margin(
    loss: Loss, mean: float, mean_square: float
) -> tuple[float, float]:
    """Return the base margin and its mean loss, given the label's weighted moments."""
    if loss is SQUARED_ERROR:
        return mean, mean_square - mean**2
    prior = min(max(mean, _MIN_HESSIAN), 1 - _MIN_HESSIAN)
    return math.log(prior / (1 - prior)), -mean * math.log(prior) - (
        1 - mean
    ) * math.log1p(-prior)


def _round_loss(loss: float) -> float:
    """Round off floating-point noise from summation order, so that equal losses compare equal."""
    return float(f"{loss:.12g}")


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, or only those nearest the quantiles if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
        )
        lower_indices = np.unique(np.minimum(quantile_indices, len(distinct) - 2))
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


def _array_lookup_sql(table: Iterable[float], kind: str, place: str) -> str:
    return f"CAST(split('{' '.join(map(str, table))}', ' ') AS array<{kind}>)[{place}]"


def _tree_traversal_sql(leaves: Sequence[Leaf], depth: int, name: str) -> Iterator[str]:
    """Yield SQL that sets ``name`` to a row's node index at each level, then to its leaf value.

    The tree is embedded as data, so all trees of the same depth share their generated code.
    """
    tree, nodes, index_col = build_node_arrays(leaves), [0], "root"
    for _ in range(depth):
        child_offsets, next_nodes = [], []
        for node in nodes:
            left = tree["left"][node]
            child_offsets.append(len(next_nodes))
            next_nodes += [node] if left == node else [left, left + 1]
        feature = _array_lookup_sql(
            (tree["feature"][node] for node in nodes), "int", index_col
        )
        threshold = _array_lookup_sql(
            (int(min(tree["cut"][node], BINS)) for node in nodes), "int", index_col
        )
        yield f"{_array_lookup_sql(child_offsets, 'int', index_col)} + int(bins[{feature}] > {threshold}) AS {name}"
        nodes, index_col = next_nodes, name
    yield f"{_array_lookup_sql((tree['value'][node] for node in nodes), 'double', index_col)} AS {name}"


def compiled_outputs(
    rows: DataFrame, rounds: Sequence[BoostingRound]
) -> tuple[DataFrame, list[str]]:
    """Evaluate each tree on ``bins``, returning the DataFrame and the SQL that reads each output.

    Traversal starts from the ``root`` column, which is always 0. A literal 0 would be
    constant-folded into the generated code together with each tree's first split.
    """
    input_cols = rows.columns
    output_cols = [f"tree{i}" for i in range(len(rounds))]
    depth = max(round_.depth for round_ in rounds)
    for level_exprs in zip(
        *(
            _tree_traversal_sql(round_.leaves, depth, name)
            for round_, name in zip(rounds, output_cols)
        )
    ):
        rows = rows.selectExpr(*input_cols, *level_exprs)
    return rows, output_cols


def interpreted_outputs(
    rows: DataFrame, rounds: Sequence[BoostingRound]
) -> tuple[DataFrame, list[str]]:
    """Like :func:`compiled_outputs`, but as a single expression: fast to plan, slow per row."""
    trees_json = json.dumps([build_node_arrays(round_.leaves) for round_ in rounds])
    step_sql = "(node, level) -> tree.left[node] + int(bins[tree.feature[node]] > tree.cut[node])"
    traversal_sql = f"aggregate(sequence(1, {max(round_.depth for round_ in rounds)}), 0, {step_sql})"
    outputs = f"transform(from_json('{trees_json}', '{_TREES_SCHEMA}'), tree -> tree.value[{traversal_sql}]) AS outputs"
    return rows.selectExpr("*", outputs), [f"outputs[{i}]" for i in range(len(rounds))]


def _updated_margin_sql(outputs: Sequence[str]) -> str:
    return " + ".join(["margin", *outputs])


def should_use_histograms(count: float, width: int) -> bool:
    """Return whether the training set is large enough to use histograms even for a single run."""
    return count * width >= _LEAST_TOTALLED_VALUES


class BoostingDataset:
    """Encoded rows with a ``label``, a ``weight`` and a uniform ``draw``, plus their bin edges.

    Rows with ``draw`` below ``holdout`` are used only for validation, unless either split would be
    empty. Features are binned once, using edges from a bounded sample of the training rows.
    """

    def __init__(self, rows: DataFrame, loss: Loss, holdout: float):
        self.rows, self.loss = rows, loss
        is_holdout = F.col("draw") < holdout
        size_aggs = [F.count("*"), F.max(F.size("feature_values"))]
        moments = [
            F.expr(f"sum(weight * pow(label, {power})) / sum(weight)")
            for power in (1, 2)
        ]
        split_stats = sorted(
            rows.groupBy(is_holdout).agg(*size_aggs, *moments).collect()
        )
        self.has_holdout, (_, self.count, width, *moments) = (
            len(split_stats) == 2,
            split_stats[0],
        )
        self.start, self.start_loss = _fit_base_margin(loss, *moments)
        self.held = is_holdout & F.lit(self.has_holdout)
        sample_fraction = min(_SAMPLE_ROWS, _SAMPLE_VALUES / width) / self.count
        sample_df = rows.filter(
            ~self.held & (seeded_uniform(["draw"], "bins") < sample_fraction)
        )
        values, *label_and_weight = (
            sample_df.select("feature_values", "label", "weight").toArrow().columns
        )
        columns = stack_lists(values).T
        self.edges = list(map(bin_edges, columns))
        bins = np.array(list(map(np.searchsorted, self.edges, columns)), np.uint8)
        self.sample = build_sample_block(
            bins, *(column.to_numpy() for column in label_and_weight)
        )

    @property
    def is_large(self) -> bool:
        """Whether the dataset is large enough to use histograms even for a single run."""
        return should_use_histograms(self.count, len(self.edges))

    def in_blocks(
        self, with_draws: bool = True, others: Sequence[BoostingDataset] = ()
    ) -> BinnedRows:
        """Pack this dataset and ``others`` into binned blocks; subsampling needs ``with_draws``."""
        can_merge_rows = self.loss is LOG_LOSS and not with_draws
        return BinnedRows(
            [self, *others],
            self.loss,
            with_draws,
            classes=2 if can_merge_rows else None,
        )


@dataclass(frozen=True)
class TreeSettings:
    """A tree's learning rate (``step``), size limits, and row and feature sampling fractions."""

    step: float
    max_depth: int
    min_leaf: int
    row_share: float
    feature_share: float


class Run(ABC):
    """A boosting run, whose earliest rounds are included in a materialized margin."""

    def __init__(self, rows: BoostingDataset, settings: TreeSettings):
        self.loss = rows.loss
        self.settings = settings
        self.has_holdout = rows.has_holdout
        self.start = rows.start
        self._start_loss = rows.start_loss
        self._edges = rows.edges
        self.rounds: list[BoostingRound | HistogramRound] = []
        self.trees_grown = 0
        self._offered = list(range(len(rows.edges)))
        self._stored_count = 0

    @abstractmethod
    def grow(self, max_trees: int, patience: int) -> None:
        """Fit up to ``max_trees``, stopping if the holdout loss stalls for ``patience`` rounds."""

    def _rewind(self) -> None:
        self._stored_count = 0

    @property
    def best_count(self) -> int:
        """The smallest tree count that minimizes holdout loss, or all trees without a holdout."""
        if not self.has_holdout or not self.rounds:
            return len(self.rounds)
        return int(np.argmin([round_.held_out_loss for round_ in self.rounds])) + 1

    def _goal(self, max_trees: int, patience: int) -> int:
        """Return the tree count at which the run stops unless the holdout loss improves first."""
        return (
            min(max_trees, self.best_count + patience)
            if self.has_holdout
            else max_trees
        )

    def restrict(self, features: Collection[int]) -> None:
        """Restrict future splits to ``features`` and roll back the affected trees.

        The first tree that uses an excluded feature is dropped, along with all later ones. Earlier
        trees chose their splits from a superset of these features, so they would not change.
        """
        self._offered, allowed = sorted(features), set(features)
        invalid_indices = (
            i for i, round_ in enumerate(self.rounds) if not round_.features <= allowed
        )
        del self.rounds[next(invalid_indices, len(self.rounds)) :]
        if len(self.rounds) < self._stored_count:
            self._rewind()

    def best_model(self) -> BoostedTrees:
        """Return a model of the first ``best_count`` trees, with thresholds as feature values."""
        rounds = self.rounds[: self.best_count]
        gains = np.zeros(len(self._edges))
        for round_, previous_loss in zip(
            rounds, [self._start_loss, *(round_.training_loss for round_ in rounds)]
        ):
            for feature, importance in round_.gain_shares.items():
                gains[feature] += importance * max(
                    previous_loss - round_.training_loss, 0
                )
        return BoostedTrees(
            start=self.start,
            trees=[round_.unbinned(self._edges) for round_ in rounds],
            gain_shares=(gains / (gains.sum() or 1)).tolist(),
            is_regression=self.loss is SQUARED_ERROR,
        )


class Booster(Run):
    """A boosting run that fits a single-tree Spark ML random forest in each round."""

    def __init__(self, rows: BoostingDataset, settings: TreeSettings):
        super().__init__(rows, settings)
        self._is_large = rows.count >= _MIN_CODEGEN_ROWS
        edges = rows.edges
        self._outputs = compiled_outputs if self._is_large else interpreted_outputs

        def to_bins(values: pa.Array) -> pa.Array:
            bins = map(np.searchsorted, edges, stack_lists(values).T)
            return matrix_to_list_array(np.column_stack(list(bins)).astype(np.int8))

        bins = F.arrow_udf(to_bins, "array<tinyint>")("feature_values").alias("bins")
        initial_cols = F.lit(0).alias("root"), F.lit(self.start).alias("margin")
        binned_df = rows.rows.select(
            bins, "label", "weight", rows.held.alias("held"), *initial_cols
        )
        self._binned = materialize(binned_df)
        self._training = None
        self._rewind()

    def _rewind(self) -> None:
        self._stored, self._stored_count = self._binned, 0

    def _unstored_levels(self) -> int:
        return sum(round_.depth for round_ in self.rounds[self._stored_count :])

    def _with_margin(self, rows: DataFrame) -> DataFrame:
        """Add the unmaterialized trees to the margin, in batches to limit expression depth."""
        other_cols = [name for name in rows.columns if name != "margin"]
        for batch_start in range(
            self._stored_count, len(self.rounds), _LEVELS_PER_STORE
        ):
            rows, outputs = self._outputs(
                rows, self.rounds[batch_start : batch_start + _LEVELS_PER_STORE]
            )
            rows = rows.selectExpr(
                *other_cols, f"{_updated_margin_sql(outputs)} AS margin"
            )
        return rows

    def _training_rows(self) -> DataFrame:
        """Return the training rows with the candidate features assembled into a vector.

        Every tree reads the result, so it is materialized if it has many rows or features.
        """
        if self._training is None:
            subset_sql = f"array({', '.join(f'bins[{i}]' for i in self._offered)})"
            candidate_bins = F.expr(
                "bins" if len(self._offered) == len(self._edges) else subset_sql
            )
            vector = array_to_vector(candidate_bins.cast("array<double>"))
            training_df = self._stored.filter("NOT held").withColumn("features", vector)
            should_materialize = (
                self._is_large or len(self._offered) > _MAX_UNCACHED_WIDTH
            )
            self._training = (
                materialize(training_df) if should_materialize else training_df
            )
        return self._training

    def _fit_tree(self, training_df: DataFrame) -> BoostingRound:
        target = f"({self.loss.descent}) / {self.loss.curvature} AS label"
        weight = f"weight * {self.loss.curvature} AS weight"
        tree = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            weightCol="weight",
            maxBins=BINS,
            seed=len(self.rounds),
            maxDepth=self.settings.max_depth,
            minInstancesPerNode=self.settings.min_leaf,
            subsamplingRate=self.settings.row_share,
            featureSubsetStrategy=str(float(self.settings.feature_share)),
        ).fit(self._with_margin(training_df).selectExpr("features", target, weight))
        self.trees_grown += 1

        def remap_and_scale(leaf: Leaf) -> Leaf:
            path = (
                split._replace(feature=self._offered[split.feature])
                for split in leaf.path
            )
            return Leaf(tuple(path), self.settings.step * leaf.value)

        importances = zip(self._offered, tree.featureImportances.toArray().tolist())
        return BoostingRound(
            list(map(remap_and_scale, leaves_of(tree))),
            {i: gain for i, gain in importances if gain},
        )

    def _judge(self, start_round: int) -> None:
        """Record the mean training and holdout losses from ``start_round`` onward, in one pass."""
        scored_df, outputs = self._outputs(
            self._stored, self.rounds[self._stored_count :]
        )
        ends = range(start_round + 1 - self._stored_count, len(outputs) + 1)
        margins = (
            f"array({', '.join(_updated_margin_sql(outputs[:end]) for end in ends)})"
        )
        losses_df = (
            scored_df.selectExpr(
                "held", "label", "weight", f"posexplode({margins}) AS (number, margin)"
            )
            .groupBy("number", "held")
            .agg(F.expr(f"sum(weight * ({self.loss.value})) / sum(weight)"))
        )
        for offset, is_holdout, loss in losses_df.collect():
            index = start_round + offset
            field = "held_out_loss" if is_holdout else "training_loss"
            self.rounds[index] = replace(
                self.rounds[index], **{field: _round_loss(loss)}
            )

    def grow(self, max_trees: int, patience: int) -> None:
        """Fit up to ``max_trees``, stopping if the holdout loss stalls for ``patience`` rounds.

        Early stopping cannot trigger until ``patience`` trees after the best one, so those trees
        are fitted first and evaluated together.
        """
        while (start_round := len(self.rounds)) < (
            stop_round := self._goal(max_trees, patience)
        ):
            if self._unstored_levels() >= _LEVELS_PER_STORE:
                self._stored = materialize(self._with_margin(self._stored))
                self._stored_count, self._training = start_round, None
            training_df = self._training_rows()
            while (
                len(self.rounds) < stop_round
                and self._unstored_levels() < _LEVELS_PER_STORE
            ):
                self.rounds.append(self._fit_tree(training_df))
            self._judge(start_round)

    def restrict(self, features: Collection[int]) -> None:
        self._training = None
        super().restrict(features)


class HistogramBooster(Run):
    """A boosting run that grows trees from histograms of ``blocks``, which other runs may share."""

    def __init__(
        self, rows: BoostingDataset, settings: TreeSettings, blocks: BinnedRows
    ):
        super().__init__(rows, settings)
        self._blocks, self._sample = blocks, rows.sample
        self._table, self._offered_per_table = 0, [self._offered]

    @staticmethod
    def one_per_table(
        datasets: Sequence[BoostingDataset], settings: TreeSettings, blocks: BinnedRows
    ) -> list[HistogramBooster]:
        """Create one run for each dataset in ``blocks``."""
        runs = [HistogramBooster(dataset, settings, blocks) for dataset in datasets]
        features_per_table = [run._offered for run in runs]
        for table_index, run in enumerate(runs):
            run._table, run._offered_per_table = table_index, features_per_table
        return runs

    def _margin(self) -> dict:
        """Return the query fields that describe the margin after all rounds so far."""
        pending_trees = [round_.tree for round_ in self.rounds[self._stored_count :]]
        return {
            "start": None if self._stored_count else self.start,
            "newer": pending_trees,
        }

    def queries(
        self, max_trees: int, patience: int
    ) -> Generator[HistogramQuery, list[np.ndarray], None]:
        """Yield the queries for :meth:`grow`. Each root query also evaluates the previous tree."""
        learning_rate, max_depth, min_leaf, row_fraction, feature_fraction = astuple(
            self.settings
        )
        all_bin_counts = [len(edges) + 1 for edges in self._edges]
        bin_counts = [all_bin_counts[feature] for feature in self._offered]
        trees = [round_.tree for round_ in self.rounds]
        root_query = HistogramQuery(
            self.start, trees, self._offered, row_fraction, 0, Nodes.single(0.0), [0]
        )
        predictor = RootSplitPredictor(
            self._sample, self.loss, all_bin_counts, root_query
        )
        predicted_split = None
        can_prefetch = max_depth > 1 and min(row_fraction, feature_fraction) >= 1
        while True:
            query = root_query._replace(
                **self._margin(), seed=len(self.rounds), table=self._table
            )
            histograms, loss_totals, *extra_histograms = yield query._replace(
                likely=predicted_split
            )
            if self.rounds:
                training_loss, holdout_loss = (
                    _round_loss(loss / (weight or math.nan))
                    for loss, weight in loss_totals
                )
                self.rounds[-1] = replace(
                    self.rounds[-1],
                    training_loss=training_loss,
                    held_out_loss=holdout_loss,
                )
            if len(self.rounds) >= self._goal(max_trees, patience):
                return
            prefetched = dict(zip([predicted_split], extra_histograms))
            tree, *tree_stats = yield from grow_tree(
                query,
                histograms,
                bin_counts,
                max_depth,
                min_leaf,
                feature_fraction,
                prefetched,
            )
            self.rounds.append(
                HistogramRound(
                    tree._replace(value=learning_rate * tree.value), *tree_stats
                )
            )
            self.trees_grown += 1
            if can_prefetch:
                predicted_split = predictor.after(
                    self.rounds[-1].tree, histograms, min_leaf
                )

    def grow(self, max_trees: int, patience: int) -> None:
        self.grow_together([(self, max_trees, patience)])

    def restrict(self, features: Collection[int]) -> None:
        """Restrict both the run and its blocks to ``features``. The run's table must not be shared."""
        super().restrict(features)
        self._offered_per_table[self._table] = self._offered
        if not self._blocks.narrow_to(*self._offered_per_table):
            self._rewind()

    @staticmethod
    def grow_together(goals: Sequence[tuple[HistogramBooster, int, int]]) -> None:
        """Train each ``(run, max_trees, patience)`` over the same blocks in shared passes."""
        generators = [
            run.queries(max_trees, patience) for run, max_trees, patience in goals
        ]
        HistogramBooster.serve([run for run, _, _ in goals], generators)

    @staticmethod
    def serve(
        runs: Sequence[HistogramBooster], generators: Sequence[Generator]
    ) -> None:
        """Execute the :meth:`queries` from each run's generator, one query per run in each pass."""
        blocks, queries = runs[0]._blocks, dict(enumerate(map(next, generators)))
        while queries:
            pending_levels = (
                len(query.newer) * runs[i].settings.max_depth
                for i, query in queries.items()
            )
            if sum(pending_levels) >= _LEVELS_PER_STORE * len(queries):
                blocks.store_margins(queries)
                for i, run in enumerate(runs):
                    run._stored_count = len(run.rounds) if i in queries else 0
                queries = {
                    i: query._replace(**runs[i]._margin())
                    for i, query in queries.items()
                }
            results, queries = blocks.totals(queries), {}
            for i, result in results.items():
                with suppress(StopIteration):
                    queries[i] = (
                        generators[i].send(result)._replace(**runs[i]._margin())
                    )
