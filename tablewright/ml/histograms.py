"""Histogram-based regression trees, for tables where one Spark ML fit per tree is too expensive.

Every Spark ML fit converts, samples and bins all its rows again. Here rows are binned once and
cached on the executors in blocks, along with the margins of each boosting run. A single aggregation
over the blocks then computes the histograms for a whole tree level, for any number of runs at once.
Runs may read different tables, such as the folds of a cross-validation.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.random import (
    weighted_bootstrap_counts,
    bootstrap_counts,
    derive_uniform_draws,
)
from tablewright.ml.bin_totals import HistogramBuilder
from tablewright.ml.trees import Nodes
from tablewright.operators.batches import MERGE_FAN_IN, stack_lists
from tablewright.operators.reshaping import union_all
from tablewright.runtime import get_shared_dir

_BLOCK_ROWS, _BLOCK_VALUES = 2**16, 2**23
_BYTES_PER_TASK = 2**21
_MOST_BYTES_PER_TASK = 2**26
# Approximate size of a row, excluding its bins.
_ROW_OVERHEAD_BYTES = 16
# Gains within this relative tolerance are tied, so summation order does not affect the split.
_TIE_TOLERANCE = 1e-10
_GC_FREEZE_THRESHOLD = 10_000
# With PySpark's usual storage levels, the JVM compresses blocks and decompresses them on every pass.
_BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

EncodedColumn = tuple[np.ndarray, np.ndarray | int | None]
RowSelector = np.ndarray | slice


class RowLoss(Protocol):
    """Computes the per-row loss, negative gradient and Hessian from labels and margins."""

    values: Callable[[np.ndarray, np.ndarray], np.ndarray]
    slopes: Callable[[np.ndarray, np.ndarray], tuple]


class EncodedRows(Protocol):
    """Rows with a holdout flag (``held``), bin ``edges`` and approximate training row ``count``."""

    rows: DataFrame
    held: Column
    edges: Sequence[np.ndarray]
    count: int


class Block(NamedTuple):
    """A block of binned rows: ``training`` training rows, followed by the holdout rows.

    ``bins`` has shape (features, rows). Every pass scans the whole block, so numeric columns are
    compressed with :func:`_encode_column`. Blocks are stored as plain tuples, which executors can
    deserialize without this package.
    """

    bins: np.ndarray
    label: EncodedColumn
    weight: EncodedColumn
    draw: EncodedColumn
    copies: EncodedColumn
    training: int
    margins: dict[int, np.ndarray]
    table: int = 0


class SplitSide(NamedTuple):
    """One side of a split: the rows whose ``feature`` bin is above ``cut``, or their complement."""

    feature: int
    cut: int
    is_above: bool


class HistogramQuery(NamedTuple):
    """A run's request for the histograms of the given ``nodes`` of the ``tree`` it is growing.

    The margin is ``start`` (or the cached margin if None) plus the output of the ``newer`` trees.
    A root query may also request one side of the ``likely`` split, saving a pass if it is chosen.
    ``seed`` seeds subsampling at rate ``row_share``, or identifies the bootstrap sample.
    """

    start: float | None
    newer: Sequence[Nodes]
    features: Sequence[int]
    row_share: float
    seed: int
    tree: Nodes
    nodes: Sequence[int]
    likely: SplitSide | None = None
    is_bootstrap: bool = False
    table: int = 0

    def with_trees(self, convert: Callable[[tuple], tuple]) -> HistogramQuery:
        """Return a copy with all trees converted; they are also serialized as plain tuples."""
        return self._replace(
            tree=convert(self.tree), newer=list(map(convert, self.newer))
        )


def _encode_column(values: np.ndarray) -> EncodedColumn:
    """Encode as (constant, row count), (dictionary, codes) if smaller, or else (values, None)."""
    distinct, codes = np.unique(values, return_inverse=True)
    if len(distinct) == 1:
        return distinct, len(values)
    codes = codes.astype(np.min_scalar_type(len(distinct) - 1))
    return (
        (distinct, codes)
        if distinct.nbytes + codes.nbytes < values.nbytes
        else (values, None)
    )


def _decode_column(column: EncodedColumn, rows: RowSelector) -> np.ndarray:
    values, codes = column
    if isinstance(codes, int):
        return np.broadcast_to(values, codes)[rows]
    return values[rows] if codes is None else values.take(codes[rows])


def _select_bins(block: Block, rows: RowSelector) -> np.ndarray:
    return (
        block.bins[:, rows]
        if isinstance(rows, slice)
        else block.bins.take(rows, axis=1)
    )


def _get_row_multiplicities(block: Block, rows: RowSelector) -> np.ndarray | None:
    return _decode_column(block.copies, rows) if block.copies[0].max() > 1 else None


def _margin(
    block: Block,
    run_id: int,
    query: HistogramQuery,
    rows: RowSelector,
    bins: np.ndarray,
) -> np.ndarray:
    """Compute the margins of ``rows``, evaluating the newer trees only on their ``bins``."""
    if query.start is None:
        margin = block.margins[run_id][rows].copy()
    else:
        margin = np.full(bins.shape[1], query.start)
    for tree in query.newer:
        margin += tree.value.take(tree.reached(bins))
    return margin


def _find_rows_in_nodes(
    block: Block, query: HistogramQuery
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training rows in the queried nodes and each row's index into ``query.nodes``."""
    node_to_slot = np.full(len(query.tree.left), -1, np.int32)
    node_to_slot[query.nodes] = np.arange(len(query.nodes))
    slots = node_to_slot.take(query.tree.reached(block.bins, slice(block.training)))
    rows = np.flatnonzero(slots >= 0)
    return rows, slots.take(rows)


def _get_subsample_indices(
    block: Block, query: HistogramQuery, rows: RowSelector
) -> np.ndarray:
    """Return the positions within ``rows`` that belong to the query's subsample."""
    return np.flatnonzero(
        derive_uniform_draws(_decode_column(block.draw, rows), query.seed)
        < query.row_share
    )


def _slopes(
    loss: RowLoss, label: np.ndarray, margin: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    grad_hess = np.empty(len(margin), complex)
    for component, derivative in zip(
        (grad_hess.real, grad_hess.imag), loss.slopes(label, margin)
    ):
        np.multiply(weight, derivative, out=component)
    return grad_hess


def _compute_root_histograms(
    block: Block,
    run_id: int,
    query: HistogramQuery,
    loss: RowLoss,
    builder: HistogramBuilder,
) -> list[np.ndarray]:
    """Return root histograms, training and holdout losses, and any predicted side's histograms."""
    all_rows = slice(None)
    rows = slice(block.training)
    label = _decode_column(block.label, all_rows)
    weight = _decode_column(block.weight, all_rows)
    margin = _margin(block, run_id, query, all_rows, block.bins)
    metrics = (weight * loss.values(label, margin), weight)
    subsets = (rows, slice(block.training, None))
    losses = np.array(
        [[metric[subset].sum() for metric in metrics] for subset in subsets]
    )
    if query.row_share < 1:
        rows = _get_subsample_indices(block, query, rows)
    bins = _select_bins(block, rows)
    grad_hess = _slopes(loss, label[rows], margin[rows], weight[rows])
    result = [
        builder.running(bins, grad_hess, _get_row_multiplicities(block, rows)),
        losses,
    ]
    if query.likely:
        feature, threshold, is_above = query.likely
        side_indices = np.flatnonzero((bins[feature] > threshold) == is_above)
        rows = side_indices if isinstance(rows, slice) else rows[side_indices]
        result.append(
            builder.running(
                _select_bins(block, rows),
                grad_hess[side_indices],
                _get_row_multiplicities(block, rows),
            )
        )
    return result


def _totals(
    block: Block,
    run_id: int,
    query: HistogramQuery,
    loss: RowLoss,
    builder: HistogramBuilder,
) -> list[np.ndarray]:
    """Return the nodes' cumulative histograms and the losses (zero except for a boosting root)."""
    if len(query.tree.left) == 1 and not query.is_bootstrap:
        return _compute_root_histograms(block, run_id, query, loss, builder)
    rows, slots = _find_rows_in_nodes(block, query)
    if query.is_bootstrap:
        counts = _get_bootstrap_counts(block, query, rows)
        sampled = np.flatnonzero(counts > 0)
        rows = rows[sampled]
        slots = slots[sampled]
        counts = counts[sampled].astype(float)
        weight = (
            _decode_column(block.weight, rows)
            * counts
            / _decode_column(block.copies, rows)
        )
    else:
        if query.row_share < 1:
            sampled = _get_subsample_indices(block, query, rows)
            rows, slots = rows[sampled], slots[sampled]
        weight = _decode_column(block.weight, rows)
        counts = _get_row_multiplicities(block, rows)
    bins = _select_bins(block, rows)
    label = _decode_column(block.label, rows)
    grad_hess = _slopes(loss, label, _margin(block, run_id, query, rows, bins), weight)
    return [
        builder.running(bins, grad_hess, counts, slots, len(query.nodes)),
        np.zeros((2, 2)),
    ]


def _get_bootstrap_counts(
    block: Block, query: HistogramQuery, rows: np.ndarray
) -> np.ndarray:
    """Return how many times each row appears in the query's bootstrap sample."""
    draws = _decode_column(block.draw, rows)
    multiplicities = _get_row_multiplicities(block, rows)
    counts = bootstrap_counts(draws, query.seed)
    if multiplicities is not None:
        merged = np.flatnonzero(multiplicities > 1)
        counts[merged] = weighted_bootstrap_counts(
            draws[merged], multiplicities[merged], query.seed
        )
    return counts


def _added(left: Mapping[int, list], right: Mapping[int, list]) -> Mapping[int, list]:
    sums = {
        run_id: list(map(np.add, left[run_id], right[run_id]))
        for run_id in left
        if run_id in right
    }
    return {**left, **right, **sums}


def _freeze_gc_objects() -> None:
    """Exclude a worker's loaded libraries from the garbage collection that follows every task.

    Rescanning them each time takes as long as the short tasks of a pass themselves.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _compute_partition_histograms(
    loss: RowLoss,
    sizes: Sequence[Sequence[int]],
    asked: Mapping[int, tuple],
    blocks: Iterable[tuple],
) -> Mapping[int, list]:
    _freeze_gc_objects()
    queries = {
        run_id: HistogramQuery(*fields).with_trees(Nodes._make)
        for run_id, fields in asked.items()
    }
    totals = {}
    get_builder = cache(
        lambda table_id, features: HistogramBuilder(features, sizes[table_id])
    )
    for block in map(Block._make, blocks):
        block_totals = {
            run_id: _totals(
                block,
                run_id,
                query,
                loss,
                get_builder(query.table, tuple(query.features)),
            )
            for run_id, query in queries.items()
            if query.table == block.table
        }
        totals = _added(totals, block_totals)
    return totals


class _PrePickledFunction:
    """Pickles ``function`` once to avoid that cost on every pass; unpickles as the function."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _bin_features(edges: Sequence[np.ndarray]) -> Column:
    """Bin ``feature_values`` into a binary column with one byte per feature."""

    def to_bins(values: pa.Array) -> pa.Array:
        bins = np.array(
            list(map(np.searchsorted, edges, stack_lists(values).T)), np.uint8
        )
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(pa.binary(len(edges)), len(values), buffers).cast(
            pa.binary()
        )

    return F.arrow_udf(to_bins, "binary")("feature_values").alias("bins")


def _merged(binned_df: DataFrame) -> DataFrame:
    """Deduplicate rows that are identical after binning, keeping their count and total weight."""
    grouped = binned_df.groupBy("bins", "label", "weight", "held")
    deduped_df = grouped.agg(
        F.min("draw").alias("draw"), F.sum("copies").alias("copies")
    )
    return deduped_df.withColumn("weight", F.col("weight") * F.col("copies")).select(
        binned_df.columns
    )


def _split_batches_by_table(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        table_ids = batch["table"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(table_ids)) + 1), len(batch)]
        ):
            yield int(table_ids[start]), batch.drop_columns("table")[start:end]


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_block(
        chunks: list[list[np.ndarray]], table_id: int
    ) -> pa.RecordBatch:
        bins, *numeric_cols, is_holdout = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        order = np.argsort(is_holdout, kind="stable")
        numeric_cols = (_encode_column(column[order]) for column in numeric_cols)
        block = Block(
            bins.take(order, axis=1),
            *numeric_cols,
            int((~is_holdout).sum()),
            {},
            table_id,
        )
        return pa.record_batch(
            [pa.array([pickle.dumps(tuple(block))])], names=["block"]
        )

    for table_id, table_batches in groupby(
        _split_batches_by_table(batches), itemgetter(0)
    ):
        chunks, num_rows = [], 0
        for _, batch in table_batches:
            bin_bytes, *other_cols = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = (
                np.frombuffer(b"".join(bin_bytes), np.uint8).reshape(len(batch), -1).T
            )
            chunks.append([bins, *other_cols])
            num_rows += len(batch)
            if num_rows >= min(_BLOCK_ROWS, _BLOCK_VALUES / len(bins)):
                yield serialize_block(chunks, table_id)
                chunks, num_rows = [], 0
        if chunks:
            yield serialize_block(chunks, table_id)


def choose_task_count(size_bytes: int, cores: int) -> int:
    """Choose a task count for the data size. Waves are full, as a pass waits for its last task."""
    waves = math.ceil(size_bytes / _MOST_BYTES_PER_TASK / cores)
    target_tasks = math.ceil(
        max(math.sqrt(size_bytes / _BYTES_PER_TASK), size_bytes / _MOST_BYTES_PER_TASK)
    )
    return waves * cores if waves > 1 else max(2, min(target_tasks, cores))


class BinnedRows:
    """Rows of ``tables``, binned by each table's edges and partitioned evenly across executors.

    Runs that sample rows require ``with_draws``. If a table has more rows than there are
    combinations of ``classes`` and bins, identical rows are deduplicated. This supports bootstrap
    sampling, but not row subsampling.
    """

    # Checkpoint once per this many margin updates to truncate the lineage.
    _UPDATES_PER_CHECKPOINT = 16

    def __init__(
        self,
        tables: Sequence[EncodedRows],
        loss: RowLoss,
        with_draws: bool = True,
        classes: int | None = None,
    ):
        spark = tables[0].rows.sparkSession
        binned_dfs = []
        size_bytes = 0
        get_shared_dir(spark)
        bin_counts = [[len(edges) + 1 for edges in table.edges] for table in tables]
        numeric_cols = ("label", "weight", "draw", F.lit(1.0).alias("copies"))
        for table_id, table in enumerate(tables):
            num_rows = table.count
            binned_df = table.rows.select(
                _bin_features(table.edges), *numeric_cols, table.held.alias("held")
            )
            if (
                classes
                and (num_combinations := classes * math.prod(bin_counts[table_id]))
                < num_rows
            ):
                binned_df = _merged(binned_df)
                num_rows = num_combinations
            binned_dfs.append(binned_df.withColumn("table", F.lit(table_id)))
            size_bytes += num_rows * (len(table.edges) + _ROW_OVERHEAD_BYTES)
        num_tasks = choose_task_count(size_bytes, spark.sparkContext.defaultParallelism)
        partitioned_df = (
            union_all(binned_dfs)
            .repartition(num_tasks, "draw")
            .sortWithinPartitions("table", "draw")
        )
        prepared_df = (
            partitioned_df
            if with_draws
            else partitioned_df.withColumn("draw", F.lit(0.0))
        )
        packed_df = prepared_df.mapInArrow(_pack_blocks, "block binary")
        blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
        self._whole = self._blocks = blocks.persist(_BLOCK_STORAGE_LEVEL)
        self._tasks = num_tasks
        self._updates = 0
        self._outdated = []
        self._loss, self._sizes = loss, bin_counts
        self._hold([range(len(counts)) for counts in bin_counts])

    def _hold(self, features_per_table: Sequence[Sequence[int]]) -> None:
        self._features, self._line_of, selected_bin_counts = (
            list(map(set, features_per_table)),
            [],
            [],
        )
        for features, bin_counts in zip(features_per_table, self._sizes, strict=True):
            self._line_of.append(np.zeros(len(bin_counts), int))
            self._line_of[-1][features] = np.arange(len(features))
            selected_bin_counts.append([bin_counts[feature] for feature in features])
        self._add_up = _PrePickledFunction(
            partial(_compute_partition_histograms, self._loss, selected_bin_counts)
        )

    def _by_lines(self, query: HistogramQuery) -> HistogramQuery:
        """Remap the query's feature indices to their positions in the cached bin matrix."""
        positions = self._line_of[query.table]
        remapped = query.with_trees(
            lambda tree: tree._replace(feature=positions[tree.feature])
        )
        predicted_side = query.likely and (
            int(positions[query.likely.feature]),
            *query.likely[1:],
        )
        return remapped._replace(
            features=positions[query.features].tolist(), likely=predicted_side
        )

    def narrow_to(self, *features_per_table: Sequence[int]) -> bool:
        """Prune to these features if that halves block size; return whether margins were kept."""
        requested_bytes, current_bytes = (
            sum(len(features) + _ROW_OVERHEAD_BYTES for features in selection)
            for selection in (features_per_table, self._features)
        )
        if not (
            is_subset := all(map(set.issuperset, self._features, features_per_table))
        ):
            self._outdated.append(self._blocks)
            self._blocks = self._whole
            self._hold([range(len(counts)) for counts in self._sizes])
        elif 2 * requested_bytes > current_bytes:
            return True
        selected_positions = [
            positions[features]
            for positions, features in zip(self._line_of, features_per_table)
        ]
        self._outdated.append(self._blocks)
        pruned_blocks = self._blocks.map(
            lambda block: (block[0][selected_positions[block[-1]]], *block[1:])
        )
        self._blocks = pruned_blocks.persist(_BLOCK_STORAGE_LEVEL)
        self._hold(features_per_table)
        return is_subset

    def store_margins(self, queries: Mapping[int, HistogramQuery]) -> None:
        """Cache only these runs' tables and margins, taking effect on the next pass."""
        queries = {run_id: self._by_lines(query) for run_id, query in queries.items()}

        def update_margins(block_fields: tuple) -> list[tuple]:
            block = Block(*block_fields)
            margins = {
                run_id: _margin(block, run_id, query, slice(None), block.bins)
                for run_id, query in queries.items()
                if query.table == block.table
            }
            return [tuple(block._replace(margins=margins))] if margins else []

        self._outdated.append(self._blocks)
        self._blocks = self._blocks.flatMap(update_margins).persist(
            _BLOCK_STORAGE_LEVEL
        )
        if self._updates % self._UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        self._updates += 1

    def totals(
        self, queries: Mapping[int, HistogramQuery]
    ) -> Mapping[int, list[np.ndarray]]:
        """Compute each run's histograms and losses in one pass; size is independent of row count."""
        aggregate = self._add_up
        query_tuples = {
            run_id: tuple(self._by_lines(query).with_trees(tuple))
            for run_id, query in queries.items()
        }
        partition_totals = self._blocks.mapPartitions(
            lambda blocks: [aggregate(query_tuples, blocks)]
        )
        if self._tasks > MERGE_FAN_IN:
            totals = partition_totals.treeReduce(_added)
        else:
            totals = reduce(_added, partition_totals.collect())
        while self._outdated:
            self._outdated.pop().unpersist()
        return totals

    def close(self) -> None:
        """Unpersist the blocks to free executor memory."""
        self._blocks.unpersist()


def _compute_split_gains(
    left_sums: np.ndarray, node_sums: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Compute the squared error reduction of a split after each bin, from cumulative histograms."""
    right_sums = node_sums - left_sums
    is_valid = (
        (np.minimum(left_sums[0], right_sums[0]) >= min_leaf)
        & (left_sums[2] > 0)
        & (right_sums[2] > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        left_value = left_sums[1] / left_sums[2]
        right_value = right_sums[1] / right_sums[2]
        is_valid &= np.abs(left_value - right_value) > _TIE_TOLERANCE * np.abs(
            left_value
        )
        return np.where(
            is_valid,
            left_sums[2]
            * right_sums[2]
            / node_sums[2]
            * (left_value - right_value) ** 2,
            0,
        )


class RootSplitPredictor:
    """Predicts a run's next root split from the last root's histograms and a bounded row sample.

    The sample only estimates how the latest tree changes those exact histograms. Splits are still
    chosen from all rows, so a misprediction costs an extra pass but never changes a tree.
    """

    def __init__(
        self, sample: Block, loss: RowLoss, sizes: Sequence[int], query: HistogramQuery
    ):
        self._sample = sample
        self._loss = loss
        self._sizes = sizes
        self._query = query
        self._adder = HistogramBuilder(query.features, sizes)
        self._margin = _margin(sample, 0, query, slice(None), sample.bins)
        self._slopes = self._current_slopes()

    def _current_slopes(self) -> np.ndarray:
        return _slopes(
            self._loss, self._sample.label[0], self._margin, self._sample.weight[0]
        )

    def after(self, tree: Nodes, histograms: np.ndarray, min_leaf: int) -> SplitSide:
        """Add the tree grown from these root histograms; predict the next split's smaller side."""
        self._margin += tree.value.take(tree.reached(self._sample.bins))
        prev_grad_hess, self._slopes = self._slopes, self._current_slopes()
        delta_histograms = self._adder.running(
            self._sample.bins, self._slopes - prev_grad_hess
        )
        bin_counts = [self._sizes[feature] for feature in self._query.features]
        bin_ends = np.cumsum(bin_counts)
        side_sums, side_deltas = (
            np.array(
                [
                    hist[:, 0],
                    hist[:, 0, bin_ends - 1].repeat(bin_counts, axis=1) - hist[:, 0],
                ]
            )
            for hist in (histograms, delta_histograms)
        )
        side_sums[:, 1:] += (
            side_deltas[:, 1:] * side_sums[:, :1] / np.maximum(side_deltas[:, :1], 1)
        )
        left_sums, right_sums = side_sums
        best_bin = _compute_split_gains(
            left_sums, left_sums + right_sums, min_leaf
        ).argmax()
        feature_idx = bin_ends.searchsorted(best_bin, side="right")
        threshold = int(best_bin - bin_ends[feature_idx] + bin_counts[feature_idx])
        return SplitSide(
            self._query.features[feature_idx],
            threshold,
            bool(right_sums[0, best_bin] < left_sums[0, best_bin]),
        )


def build_sample_block(
    bins: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> Block:
    """Build a block of sampled training rows for a :class:`RootSplitPredictor`."""
    ones = (np.ones(1), len(label))
    return Block(bins, (label, None), (weight, None), ones, ones, len(label), {})


def grow_tree(
    query: HistogramQuery,
    histograms: np.ndarray,
    bin_counts: Sequence[int],
    max_depth: int,
    min_leaf: int,
    feature_fraction: float,
    foreseen: Mapping[SplitSide, np.ndarray],
) -> Generator[
    HistogramQuery, list[np.ndarray], tuple[Nodes, np.ndarray, dict[int, float]]
]:
    """Grow a tree from root histograms; return it with node row counts and feature gain shares.

    Yields one query per additional level and receives the result through ``send``. Only the smaller
    sibling is aggregated; the other is derived by histogram subtraction from their parent. No query
    is needed for a child of the root whose histograms are precomputed in ``foreseen``.
    """
    rng = np.random.default_rng(query.seed)
    features = np.array(query.features)
    bin_ends = np.cumsum(bin_counts)
    bin_to_feature = np.repeat(np.arange(len(features)), bin_counts)
    node_sizes, (neg_gradient,), (hessian,) = histograms[:, :, -1]
    tree = Nodes.single(neg_gradient / (hessian or 1))
    level_nodes = np.zeros(1, int)
    feature_gains = np.zeros(len(features))
    for depth in range(1, max_depth + 1):
        node_sums = histograms[:, :, bin_ends - 1].repeat(bin_counts, axis=2)
        gains = _compute_split_gains(histograms, node_sums, min_leaf)
        if feature_fraction < 1:
            ranks = rng.random((len(level_nodes), len(features))).argsort(axis=1)
            gains[
                ranks[:, bin_to_feature] >= math.ceil(feature_fraction * len(features))
            ] = 0
        best_gains = gains.max(axis=1)
        if not len(split_slots := np.flatnonzero(best_gains > 0)):
            break
        best_bins = (
            gains[split_slots] >= best_gains[split_slots, None] * (1 - _TIE_TOLERANCE)
        ).argmax(axis=1)
        feature_indices = bin_to_feature[best_bins]
        left_sums = histograms[:, split_slots, best_bins]
        thresholds = best_bins - (bin_ends - bin_counts)[feature_indices]
        np.add.at(feature_gains, feature_indices, best_gains[split_slots])
        child_sizes, neg_gradient, hessian = np.stack(
            [left_sums, node_sums[:, split_slots, best_bins] - left_sums], axis=2
        )
        left_children = len(tree.left) + 2 * np.arange(len(split_slots))
        tree = tree.split(
            level_nodes[split_slots],
            features[feature_indices],
            thresholds,
            (neg_gradient / hessian).ravel(),
        )
        node_sizes = np.append(node_sizes, child_sizes)
        is_splittable = child_sizes.max(axis=1) >= 2 * min_leaf
        if depth == max_depth or not is_splittable.any():
            break
        smaller_side = child_sizes.argmin(axis=1)[is_splittable]
        left_children = left_children[is_splittable]
        root_side = SplitSide(tree.feature[0], tree.cut[0], bool(smaller_side[0]))
        if depth == 1 and root_side in foreseen:
            child_histograms = foreseen[root_side]
        else:
            child_histograms, _ = yield query._replace(
                tree=tree, nodes=left_children + smaller_side
            )
        histograms = np.concatenate(
            [
                child_histograms,
                histograms[:, split_slots[is_splittable]] - child_histograms,
            ],
            axis=1,
        )
        level_nodes = np.append(
            left_children + smaller_side, left_children + 1 - smaller_side
        )
    importances = zip(
        query.features, (feature_gains / (feature_gains.sum() or 1)).tolist()
    )
    return (
        tree,
        node_sizes,
        {feature: importance for feature, importance in importances if importance},
    )
