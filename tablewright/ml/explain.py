"""Model explainability: permutation importance and exact Shapley contributions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, as_column, quoted
from tablewright.functions.random import Seed, seeded_hash
from tablewright.ml.ensembles import AveragedLogits
from tablewright.ml.evaluation import evaluate, greater_is_better
from tablewright.ml.preparation import FeatureEncoder
from tablewright.ml.stages import LeafAverage
from tablewright.ml.tasks import Task
from tablewright.ml.trees import (
    BoostedTrees,
    SplitCondition,
    Leaf,
    compute_leaf_predictions,
    leaves_of,
    get_tree_stage,
)
from tablewright.operators.batches import fold_batches, stack_lists
from tablewright.operators.gap_search import to_row_keys
from tablewright.operators.sampling import DEFAULT_SEED, repeated
from tablewright.runtime import materialize, collect_single_row

_PERMUTATION_GROUP_ROWS = 256
# Limits on the cells per grid, and on the total values sent to a task across all grids.
_MOST_GRID_CELLS, _MOST_GRID_VALUES = 2**15, 2**22
_MIN_REGIONS_PER_GRID = 8


def permutation_importance(
    table: DataFrame,
    task: Task,
    model: Transformer,
    metric: str = "balanced_accuracy",
    repeats: int = 5,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Compute how much the model's score degrades when each input column is permuted.

    Each repeat assigns the rows to small random groups and cyclically shifts the values within each
    group. Every other row is equally likely to supply a row's value, and no global sort is needed.
    Only rows whose value changes are scored again.
    """
    labeled_df = task.labelled(table)
    names = [*task.features.numbers, *task.features.texts]
    scored_df = model.transform(labeled_df.withColumn("label", task.label()))
    prediction_cols = [
        name for name in ("probabilities", "predicted") if name in scored_df.columns
    ]
    scored_df = materialize(
        scored_df.select(*map(quoted, task.columns), "label", *prediction_cols)
    )
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = seeded_hash([*task.key, "repeat_no"], seed)
    feature_struct = F.struct(*map(quoted, names))
    window = Window.partitionBy("repeat_no", "_circle").orderBy(row_hash)
    paired_df = (
        repeated(scored_df, repeats)
        .withColumn(
            "_circle",
            F.pmod(
                row_hash, F.lit(max(1, scored_df.count() // _PERMUTATION_GROUP_ROWS))
            ),
        )
        .repartition(num_partitions, "repeat_no", "_circle")
        .withColumn(
            "_donor",
            F.coalesce(
                F.lead(feature_struct).over(window),
                F.first(feature_struct).over(window),
            ),
        )
    )
    eval_cols = ["feature", "repeat_no", "label", *prediction_cols]
    donor = F.col("_donor")

    def explode_features(unchanged: bool) -> DataFrame:
        matches_donor = {
            name: as_column(name).eqNullSafe(donor[name]) for name in names
        }
        selected = [
            F.when(matches == unchanged, name)
            for name, matches in matches_donor.items()
        ]
        return paired_df.withColumn(
            "feature", F.explode(F.array_compact(F.array(*selected)))
        )

    permuted_cols = {
        name: F.when(F.col("feature") == name, donor[name]).otherwise(as_column(name))
        for name in names
    }
    rescored_df = model.transform(
        explode_features(unchanged=False)
        .drop(*prediction_cols)
        .withColumns(permuted_cols)
    )
    permuted_df = rescored_df.select(*eval_cols).union(
        explode_features(unchanged=True).select(*eval_cols)
    )
    baseline_df = scored_df.withColumn("feature", F.lit("none"))
    baseline_rows = evaluate(baseline_df, ["feature"], task, [metric]).collect()
    baseline = F.lit(baseline_rows[0].score if baseline_rows else None).cast("double")
    importance = (baseline - F.col("score")) * (1 if greater_is_better(metric) else -1)
    return (
        evaluate(permuted_df, ["feature", "repeat_no"], task, [metric])
        .groupBy("feature")
        .agg(
            baseline.alias("baseline_score"),
            F.avg(importance).alias("importance_mean"),
            F.stddev_pop(importance).alias("importance_std"),
        )
    )


def _explode_contributions(
    contributions_df: DataFrame,
    key: Sequence[str],
    names: Sequence[str],
    feature_stats: Mapping[str, Sequence[float]],
    summary_filter: str = "true",
) -> DataFrame:
    """Explode the ``feature_value`` and ``contribution`` arrays to one row per key and feature."""
    mean_abs_sql = ", ".join(f"avg(abs(contribution[{i}]))" for i in range(len(names)))
    (mean_abs,) = collect_single_row(
        contributions_df.filter(summary_filter).selectExpr(f"array({mean_abs_sql})")
    )
    all_stats = {**feature_stats, "mean_abs_contribution": mean_abs}
    feature_structs = F.arrays_zip(
        array_literal(names, "string").alias("feature"),
        "feature_value",
        "contribution",
        *[
            array_literal(values, "double").alias(name)
            for name, values in all_stats.items()
        ],
    )
    return contributions_df.select(*key, F.inline(feature_structs))


def linear_contributions(
    table: DataFrame,
    background: DataFrame,
    key: Sequence[str],
    intercept: float,
    weights: Mapping[str, float],
    summary_filter: str = "true",
) -> DataFrame:
    """Decompose each row's linear score into a base value and one contribution per feature.

    The base value is the score at the background means. Features must have no missing values, and
    the result is empty if there are no background rows. Each feature's mean absolute contribution
    is computed over the rows that match ``summary_filter``.
    """
    means = collect_single_row(
        background.agg(*[F.avg(quoted(name)) for name in weights])
    )
    if means[0] is None:
        table = table.filter(F.lit(False))
        means = [0.0] * len(weights)
    terms = list(zip(map(as_column, weights), weights.values(), means))
    contributions_df = table.select(
        *key,
        F.array(*[value.cast("double") for value, _, _ in terms]).alias(
            "feature_value"
        ),
        F.array(*[weight * (value - mean) for value, weight, mean in terms]).alias(
            "contribution"
        ),
    )
    base_value = intercept + sum(weight * mean for _, weight, mean in terms)
    feature_stats = {
        "coefficient": list(weights.values()),
        "background_mean": means,
        "base_value": [base_value] * len(weights),
    }
    return _explode_contributions(
        contributions_df, key, list(weights), feature_stats, summary_filter
    )


def mean_logit_coefficients(model: PipelineModel) -> tuple[float, dict[str, float]]:
    """Return the intercept and raw-input weights of the bagged logistic models' mean log-odds."""
    stages = {type(stage): stage for stage in model.stages}
    terms = [output["terms"][0] for output in stages[FeatureEncoder]["outputs"]]
    coefficients = stages.get(AveragedLogits, {"weights": [[0] * (len(terms) + 1)]})[
        "weights"
    ]
    intercept, *slopes = np.mean(coefficients, axis=0).tolist()
    weights = {
        name: slope * factor for (name, _, _, factor), slope in zip(terms, slopes)
    }
    return intercept - sum(weights[name] * mean for name, _, mean, _ in terms), weights


@dataclass(frozen=True)
class _LeafRegion:
    """A leaf's value and split conditions, grouped by Shapley player (a feature or feature group)."""

    value: float
    players: list[int]
    conditions: list[list[SplitCondition]]

    @staticmethod
    def of(leaf: Leaf, feature_to_player: Sequence[int]) -> _LeafRegion:
        players = sorted({feature_to_player[split.feature] for split in leaf.path})
        conditions = [
            [split for split in leaf.path if feature_to_player[split.feature] == player]
            for player in players
        ]
        return _LeafRegion(leaf.value, players, conditions)

    def patterns(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmask per row, with a bit set for each player whose conditions all hold."""
        masks = np.zeros(len(rows), np.int32)
        for bit, splits in enumerate(self.conditions):
            matches = [
                (rows[:, split.feature] > split.threshold) == split.above
                for split in splits
            ]
            masks |= np.logical_and.reduce(matches) * np.int32(1 << bit)
        return masks


@dataclass(frozen=True)
class _RegionGrid:
    """A grid formed by the thresholds of leaf regions (``boxes``) that test the same few features.

    All rows in a cell meet the same conditions, so one lookup per row covers all of the regions.
    """

    cuts: dict[int, np.ndarray]
    boxes: list[_LeafRegion]

    @property
    def shape(self) -> list[int]:
        return [len(thresholds) + 1 for thresholds in self.cuts.values()]

    def cells(
        self, bins: np.ndarray, all_thresholds: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each row's cell index, given feature-major bin indices into ``all_thresholds``."""
        cells = 0
        for feature, thresholds in self.cuts.items():
            grid_bins = thresholds.searchsorted(
                np.append(all_thresholds[feature], np.inf)
            )
            cells = cells * (len(thresholds) + 1) + grid_bins.take(bins[feature])
        return cells

    def patterns(self, region: _LeafRegion) -> np.ndarray:
        """Return the :meth:`_LeafRegion.patterns` bitmask for each cell."""
        values = dict(
            zip(
                self.cuts,
                np.ix_(*(np.append(edges, np.inf) for edges in self.cuts.values())),
            )
        )
        masks = 0
        for bit, splits in enumerate(region.conditions):
            matches = (
                (values[split.feature] > split.threshold) == split.above
                for split in splits
            )
            masks = masks + math.prod(matches, start=1 << bit)
        return masks.ravel()


def _get_split_thresholds(
    boxes: Sequence[_LeafRegion], features: Iterable[int]
) -> list[np.ndarray]:
    splits = {
        split
        for region in boxes
        for conditions in region.conditions
        for split in conditions
    }
    return [
        np.unique([split.threshold for split in splits if split.feature == feature])
        for feature in features
    ]


def _in_grids(
    boxes: Sequence[_LeafRegion],
) -> tuple[list[_RegionGrid], list[_LeafRegion]]:
    """Return grids for the largest groups of regions with the same features, and the remainder."""
    groups = defaultdict(list)
    grids = []
    standalone = []
    budget = _MOST_GRID_VALUES
    for region in boxes:
        groups[
            tuple(
                sorted(
                    {split.feature for splits in region.conditions for split in splits}
                )
            )
        ].append(region)
    for features, group in sorted(groups.items(), key=lambda entry: -len(entry[1])):
        grid = _RegionGrid(
            dict(zip(features, _get_split_thresholds(group, features))), group
        )
        num_cells = math.prod(grid.shape)
        num_players = len(group[0].players)
        if len(group) >= _MIN_REGIONS_PER_GRID and num_cells <= min(
            _MOST_GRID_CELLS, budget / num_players
        ):
            grids.append(grid)
            budget -= num_cells * num_players
        else:
            standalone += group
    return grids, standalone


def _shapley_table(shares: np.ndarray) -> np.ndarray:
    """Return each player's Shapley value for every possible row bitmask, for a leaf of value 1.

    A coalition reaches the leaf if the row meets the conditions on its members and a background
    row meets all the others; ``shares`` is the background distribution of bitmasks.
    """
    masks = np.arange(len(shares))
    num_players = int(math.log2(len(shares)))
    is_superset = (masks[:, None] & masks) == masks
    coalition_values = is_superset * (shares @ is_superset)[masks[-1] - masks]
    table = np.zeros((len(shares), num_players))
    for player in range(num_players):
        for coalition in masks[masks >> player & 1 == 0].tolist():
            marginal = (
                coalition_values[:, coalition | 1 << player]
                - coalition_values[:, coalition]
            )
            table[:, player] += marginal / (
                num_players * math.comb(num_players - 1, coalition.bit_count())
            )
    return table


def _extract_score_leaves(model: PipelineModel) -> list[Leaf]:
    """Return leaves whose values sum to the model's score.

    For regression, the score is the prediction. For classification, it is the class 1 log-odds for
    boosted trees and the class 1 probability for other tree models.
    """
    tree_stage = get_tree_stage(model)
    if tree_stage is None:
        return []
    leaves = leaves_of(tree_stage)
    if isinstance(tree_stage, BoostedTrees):
        return leaves
    pruned = [
        stage["answers"] for stage in model.stages if isinstance(stage, LeafAverage)
    ]
    predictions = pruned[0] if pruned else compute_leaf_predictions(tree_stage)
    values = [
        prediction[:2][-1] / len(predictions)
        for tree in predictions
        for prediction in tree
    ]
    return [Leaf(leaf.path, value) for leaf, value in zip(leaves, values, strict=True)]


def merge_leaves(leaves: Sequence[Leaf]) -> list[Leaf]:
    """Merge leaves that cover the same region, keeping the tightest bounds and summing values."""
    regions = defaultdict(float)
    for leaf in leaves:
        loosest_first = sorted(
            leaf.path, key=lambda split: split.threshold * (1 if split.above else -1)
        )
        bounds = {(split.feature, split.above): split for split in loosest_first}
        regions[tuple(sorted(bounds.values()))] += leaf.value
    return [Leaf(path, value) for path, value in regions.items()]


def _deduplicate_rows_by_bin(
    rows: np.ndarray, thresholds: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per distinct combination of bins, and each input row's index into them."""
    bins = np.column_stack(list(map(np.searchsorted, thresholds, rows.T)))
    _, first_indices, inverse = np.unique(
        to_row_keys(bins), return_index=True, return_inverse=True
    )
    return np.asfortranarray(rows[first_indices]), inverse


def _shapley_values(
    background: DataFrame, model: PipelineModel, feature_to_player: Sequence[int]
) -> tuple[Column, float | None]:
    """Return a column of per-player contributions for encoded rows, and the base value.

    The base value is the mean background score, or None if it is unavailable.

    A leaf's contribution depends only on which of its conditions a row meets. One pass counts the
    background rows per leaf and bitmask to build a small lookup table per leaf, and a second pass
    looks up each row, avoiding a cross join. Large groups of leaves that test the same features
    share one table, so additional trees add little work per row.
    """
    encoder = model.stages[0]
    num_players = max(feature_to_player) + 1
    regions = [
        _LeafRegion.of(leaf, feature_to_player)
        for leaf in merge_leaves(_extract_score_leaves(model))
    ]
    thresholds, (grids, standalone) = _get_split_thresholds(
        regions, range(len(feature_to_player))
    ), _in_grids(regions)

    def iter_lookup_indices(rows: np.ndarray) -> Iterable[np.ndarray]:
        """Yield the rows' lookup table indices for each standalone region, then for each grid."""
        yield from (region.patterns(rows).astype(np.intp) for region in standalone)
        bins = np.where(
            np.isnan(rows.T), 0, list(map(np.searchsorted, thresholds, rows.T))
        )
        yield from (grid.cells(bins, thresholds) for grid in grids)

    sizes = [2 ** len(region.players) for region in standalone] + [
        math.prod(grid.shape) for grid in grids
    ]
    players_per_table = [region.players for region in standalone] + [
        grid.boxes[0].players for grid in grids
    ]

    def count_lookup_indices(rows: np.ndarray) -> list[np.ndarray]:
        rows, inverse = _deduplicate_rows_by_bin(rows, thresholds)
        row_counts = np.bincount(inverse).astype(float)
        return [
            np.bincount(indices, row_counts, size)
            for indices, size in zip(iter_lookup_indices(rows), sizes)
        ]

    def merge_counts(
        left: list[np.ndarray], right: list[np.ndarray]
    ) -> list[np.ndarray]:
        return list(map(np.add, left, right))

    encoded_df = encoder.as_columns(background)
    counts = fold_batches(
        encoded_df,
        encoder.names,
        count_lookup_indices,
        merge_counts,
        8 * sum(sizes) + 1,
    )
    distributions = [count / count.sum() for count in counts or ()]
    tables = [
        region.value * _shapley_table(mask_probs).T
        for region, mask_probs in zip(standalone, distributions)
    ]
    base_value = float(
        sum(
            region.value * mask_probs[-1]
            for region, mask_probs in zip(standalone, distributions)
        )
    )
    for grid, cell_probs in zip(grids, distributions[len(standalone) :]):
        tables.append(np.zeros((len(grid.boxes[0].players), len(cell_probs))))
        for region in grid.boxes:
            masks = grid.patterns(region)
            mask_probs = np.bincount(masks, cell_probs, 2 ** len(region.players))
            tables[-1] += (region.value * _shapley_table(mask_probs).T).take(
                masks, axis=1
            )
            base_value += float(region.value * mask_probs[-1])

    def compute_contributions(values: pa.Array) -> pa.Array:
        rows, inverse = _deduplicate_rows_by_bin(stack_lists(values), thresholds)
        totals = np.zeros((len(rows), num_players), order="F")
        for indices, players, table in zip(
            iter_lookup_indices(rows), players_per_table, tables
        ):
            for player, player_values in zip(players, table):
                totals[:, player] += player_values.take(indices)
        totals = totals[inverse]
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), num_players).cast(
            pa.list_(pa.float64())
        )

    column = F.arrow_udf(compute_contributions, "array<double>")("feature_values")
    return column, base_value if distributions else None


def tree_contributions(
    table: DataFrame, background: DataFrame, key: Sequence[str], model: PipelineModel
) -> DataFrame:
    """Compute exact Shapley contributions of the encoded features against all background rows."""
    encoder = model.stages[0]
    contribution, base_value = _shapley_values(
        background, model, range(len(encoder.names))
    )
    contributions_df = encoder.transform(
        table.filter(F.lit(base_value is not None))
    ).select(
        *key,
        F.col("feature_values").alias("feature_value"),
        contribution.alias("contribution"),
    )
    feature_stats = {"base_value": [base_value] * len(encoder.names)}
    return _explode_contributions(
        materialize(contributions_df), key, encoder.names, feature_stats
    )


def with_input_contributions(
    scored_df: DataFrame, background: DataFrame, model: PipelineModel
) -> DataFrame:
    """Add ``base_value`` and ``contributions`` columns to rows with a forest's ``probabilities``.

    Each encoder input column gets one exact Shapley value, regardless of its number of categories.
    """
    encoder = model.stages[0]
    feature_to_player = [encoder.inputs.index(name) for (name,) in encoder.sources]
    contributions, base_value = _shapley_values(background, model, feature_to_player)
    base_col = F.get("probabilities", 1) if base_value is None else F.lit(base_value)
    new_cols = [base_col.alias("base_value"), contributions.alias("contributions")]
    return encoder.transform(scored_df).select(*scored_df.columns, *new_cols)
