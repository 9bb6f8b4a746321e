"""Spatial partitioning of points into blocks, so that neighbour searches become equi-joins.

As in Spark's range partitioning, split thresholds come from a bounded sample. Sampling only affects
which rows are co-located: every row is assigned to a block. Block size grows with the square root
of the row count, up to a per-task limit, which keeps the sample small. Each task then partitions
its block into cells in the same way, so the number of comparisons per point stays low.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import array_literal
from tablewright.operators.batches import stack_lists
from tablewright.runtime import broadcast_if_small, collect_single_row

CELL_ROWS = 512
MOST_BLOCK_ROWS = 2**20
VISITS_PER_TASK = 20_000

_MIN_BLOCK_ROWS = 1_024
_PROBES_PER_CHUNK = 256
_SAMPLE_ROWS_PER_BLOCK = 64
_MAX_SAMPLE_VALUES = 2**23

# An internal node routes points above ``cut`` on ``axis`` to node ``child + 1`` and the rest to
# ``child``; its own region spans ``low`` to ``high`` on that axis. A leaf has no child and owns
# ``blocks`` blocks starting at ``first_block``, more than one only in dense regions.
NODE_DTYPE = np.dtype(
    [
        ("axis", "i8"),
        ("cut", "f8"),
        ("low", "f8"),
        ("high", "f8"),
        ("child", "i8"),
        ("first_block", "i8"),
        ("blocks", "i8"),
    ]
)


def choose_block_size(rows: int) -> int:
    """Return the target rows per block for a table with the given row count."""
    return min(max(16 * math.isqrt(rows), _MIN_BLOCK_ROWS), MOST_BLOCK_ROWS)


def find_split_threshold(
    values: np.ndarray, min_child_size: int, share: float = 0.5
) -> float | None:
    """Return a threshold near quantile ``share``, or None if no split meets ``min_child_size``."""
    values = np.sort(values)
    left_sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
    left_sizes = left_sizes[
        np.minimum(left_sizes, len(values) - left_sizes) >= min_child_size
    ]
    if not len(left_sizes):
        return None
    split_index = left_sizes[np.abs(left_sizes - share * len(values)).argmin()]
    below = values[split_index - 1]
    above = values[split_index]
    return min((below + above) / 2, np.nextafter(above, below))


def _find_best_split(
    points: np.ndarray, min_child_size: int
) -> tuple[int, float] | None:
    """Return the splittable axis with the largest spread and its threshold, or None."""
    for axis in np.argsort(
        -np.abs(points - points.mean(axis=0)).sum(axis=0), kind="stable"
    ):
        if (
            threshold := find_split_threshold(points[:, axis], min_child_size)
        ) is not None:
            return int(axis), threshold
    return None


def expand_block_ranges(
    rows: np.ndarray, first_blocks: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each row's block range, given as first block and count, into (row, block) pairs."""
    offsets = np.repeat(first_blocks - (counts.cumsum() - counts), counts)
    return np.repeat(rows, counts), offsets + np.arange(counts.sum())


class Layout(ABC):
    """A partitioning of several spaces into blocks of about ``block_rows`` points."""

    block_rows: int

    @staticmethod
    @abstractmethod
    def from_samples(
        samples: Sequence[tuple[np.ndarray, float]], block_rows: int
    ) -> Layout:
        """Build a layout from each space's sampled points and sampling rate."""

    @abstractmethod
    def locate(self, space: int, points: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return the block ID of each point."""

    @abstractmethod
    def blocks_within(
        self, space: int, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (row, block) pairs for each point's search radius, in row order."""

    @classmethod
    def plan(cls, points_df: DataFrame) -> Self:
        """Build a layout from rows with a 0-based ``space``, a ``point`` and a uniform ``draw``."""
        space_sizes = (
            points_df.groupBy("space")
            .agg(F.count("*"), F.sum(F.size("point")))
            .collect()
        )
        block_rows = choose_block_size(sum(num_rows for _, num_rows, _ in space_sizes))
        rates = [1.0] * (max((row.space for row in space_sizes), default=0) + 1)
        for space, _, num_values in space_sizes:
            max_rate = _MAX_SAMPLE_VALUES / len(space_sizes) / max(num_values, 1)
            rates[space] = min(1.0, _SAMPLE_ROWS_PER_BLOCK / block_rows, max_rate)
        sample_df = points_df.filter(
            F.col("draw") < F.get(array_literal(rates, "double"), "space")
        )
        sample = sample_df.select("space", "draw", "point").toArrow().sort_by("draw")
        samples = []
        for space, rate in enumerate(rates):
            points = sample.filter(pc.field("space") == space)["point"]
            samples.append(
                (stack_lists(points) if len(points) else np.empty((0, 0)), rate)
            )
        return cls.from_samples(samples, block_rows)

    def block(self, space: Column, point: Column, draw: Column) -> Column:
        """Return a block ID column by applying :meth:`locate` as an Arrow UDF."""

        def locate(spaces: pa.Array, points: pa.Array, draws: pa.Array) -> pa.Array:
            space_ids = spaces.to_numpy()
            draw_values = draws.to_numpy()
            blocks = np.zeros(len(space_ids), np.int64)
            for space_id in np.unique(space_ids):
                mask = space_ids == space_id
                blocks[mask] = self.locate(
                    space_id, stack_lists(points.filter(mask)), draw_values[mask]
                )
            return pa.array(blocks)

        return F.arrow_udf(locate, "bigint")(space, point, draw)


@dataclass(frozen=True)
class BlockLayout(Layout):
    """A layout with one k-d tree per space; node ``s`` is the root of space ``s``."""

    nodes: np.ndarray
    block_rows: int

    @staticmethod
    def from_samples(
        samples: Sequence[tuple[np.ndarray, float]], block_rows: int
    ) -> BlockLayout:
        """Build a layout from each space's sampled points and sampling rate."""
        queue = []
        for points, rate in samples:
            unbounded = np.full(points.shape[1], np.inf)
            queue.append((points, -unbounded, unbounded, rate))
        nodes, next_block_id = [], 0
        for points, low, high, rate in queue:
            leaf_size = min(block_rows, _SAMPLE_ROWS_PER_BLOCK)
            split = (
                _find_best_split(points, math.ceil(leaf_size / 4))
                if len(points) > leaf_size
                else None
            )
            if split is None:
                num_blocks = max(1, math.ceil(len(points) / rate / block_rows))
                nodes.append((0, 0, 0, 0, 0, next_block_id, num_blocks))
                next_block_id += num_blocks
                continue
            axis, threshold = split
            nodes.append((axis, threshold, low[axis], high[axis], len(queue), 0, 0))
            is_above = points[:, axis] > threshold
            on_axis = np.arange(len(low)) == axis
            queue.append(
                (points[~is_above], low, np.where(on_axis, threshold, high), rate)
            )
            queue.append(
                (points[is_above], np.where(on_axis, threshold, low), high, rate)
            )
        return BlockLayout(np.array(nodes, NODE_DTYPE), block_rows)

    @staticmethod
    def from_arrow(nodes: pa.Table, block_rows: int) -> BlockLayout:
        """Restore a layout from the node table produced by :meth:`to_arrow`."""
        sorted_nodes = nodes.sort_by("node")
        columns = [sorted_nodes[name].to_numpy() for name in NODE_DTYPE.names]
        return BlockLayout(
            np.asarray(np.rec.fromarrays(columns, dtype=NODE_DTYPE)), block_rows
        )

    def to_arrow(self) -> pa.Table:
        """Convert the layout to an Arrow table with one row per node."""
        columns = {name: self.nodes[name].copy() for name in NODE_DTYPE.names}
        return pa.table({"node": np.arange(len(self.nodes)), **columns})

    def locate(self, space: int, points: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return each point's block ID; its uniform draw picks the block in a multi-block leaf."""
        node_ids = np.full(len(points), space)
        while (active_rows := np.flatnonzero(self.nodes["child"][node_ids])).size:
            node = self.nodes[node_ids[active_rows]]
            node_ids[active_rows] = node["child"] + (
                points[active_rows, node["axis"]] > node["cut"]
            )
        leaves = self.nodes[node_ids]
        return leaves["first_block"] + (draws * leaves["blocks"]).astype(int)

    def blocks_within(
        self, space: int, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, block) pairs where the block intersects the point's Euclidean ball."""
        rows = np.arange(len(points))
        node_ids = np.full(len(points), space)
        sq_dists = np.zeros(len(points))
        leaf_rows, leaf_nodes = [], []
        while len(rows):
            node = self.nodes[node_ids]
            is_internal = node["child"] > 0
            leaf_rows.append(rows[~is_internal])
            leaf_nodes.append(node[~is_internal])
            rows = rows[is_internal]
            node = node[is_internal]
            sq_dists = sq_dists[is_internal]
            coords = points[rows, node["axis"]]
            is_above = coords > node["cut"]
            axis_offsets = coords - np.clip(coords, node["low"], node["high"])
            far_sq_dists = sq_dists - axis_offsets**2 + (coords - node["cut"]) ** 2
            crosses = far_sq_dists <= radii[rows] ** 2
            node_ids = np.append(
                node["child"] + is_above, (node["child"] + ~is_above)[crosses]
            )
            rows = np.append(rows, rows[crosses])
            sq_dists = np.append(sq_dists, far_sq_dists[crosses])
        rows = np.concatenate(leaf_rows)
        leaves = np.concatenate(leaf_nodes)
        order = np.argsort(rows, kind="stable")
        return expand_block_ranges(
            rows[order], leaves["first_block"][order], leaves["blocks"][order]
        )


def _group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return zip(cell_ids.tolist(), np.split(rows[order], starts[1:]))


class CellIndex:
    """A task-local spatial index that partitions one block's reference points into cells."""

    def __init__(self, points: np.ndarray, kind: type[Layout]):
        step = max(1, CELL_ROWS // _SAMPLE_ROWS_PER_BLOCK)
        self.layout = kind.from_samples([(points[::step], 1 / step)], CELL_ROWS)
        indices = np.arange(len(points))
        self._residents = dict(
            _group_by_cell(
                indices, self.layout.locate(0, points, indices / len(points))
            )
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        return self.layout.locate(0, points, np.zeros(len(points)))

    def meetings(
        self, rows: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of probe ``rows`` per cell, with the indices of its reference points."""
        for cell, probe_rows in _group_by_cell(rows, cells):
            if cell in self._residents:
                for start in range(0, len(probe_rows), _PROBES_PER_CHUNK):
                    yield probe_rows[
                        start : start + _PROBES_PER_CHUNK
                    ], self._residents[cell]


def cogroup_by_block(
    probe_df: DataFrame,
    reference_df: DataFrame,
    layout: BlockLayout,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup probe and reference rows by ``block`` and apply ``compare`` to each group.

    Blocks with many probes are salted across several tasks, each with a copy of the reference rows.
    This limits each call to roughly ``max(VISITS_PER_TASK, layout.block_rows)`` probes.
    ``probe_df`` is read twice.
    """
    spark = probe_df.sparkSession
    probes_per_salt = max(VISITS_PER_TASK, layout.block_rows)
    salt_counts_df = broadcast_if_small(
        probe_df.groupBy("block").agg(
            F.count("*").alias("_visits"),
            F.ceil(F.count("*") / probes_per_salt).alias("_lanes"),
        )
    )
    (num_probes,) = collect_single_row(
        salt_counts_df.agg(F.coalesce(F.sum("_visits"), F.lit(0)))
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, num_probes // (4 * probes_per_salt)
    )

    def salt_and_group(rows: DataFrame, salt: Column):
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        salted_df = (
            rows.join(salt_counts_df, "block")
            .select(*rows.columns, salt)
            .toDF(*rows.columns, "_lane")
        )
        return salted_df.repartition(num_tasks, "block", "_lane").groupBy(
            "block", "_lane"
        )

    hash_salt = F.pmod(F.xxhash64(*probe_df.columns), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    cogrouped = salt_and_group(probe_df, hash_salt).cogroup(
        salt_and_group(reference_df, all_salts)
    )
    return cogrouped.applyInArrow(compare, schema)
