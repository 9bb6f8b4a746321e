"""Exact nearest-neighbour donor search for rows with missing values in any number of columns.

The distance between two rows is their mean squared difference over the columns present in both.
Donors are partitioned into regions by missingness and by value. Each region stores the min, max and
non-missing count of every column. These give a lower bound on the distance whichever columns a row
is missing, so a single index serves every missingness pattern. The same regions describe the blocks
of a table and, inside a task, the cells of a block. Within a cell, a matrix product prunes most
donors before any exact distance is computed. Missing values are represented as NaN.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablewright.operators.blocks import NODE_DTYPE, BlockLayout, find_split_threshold

SIGNIFICANT_DIGITS = 10
CELL_DONORS = 768
# Distance limit for non-missing values. It is negative, so no donor can match.
SKIP_SEARCH = -1.0

_MAX_DISTANCE = 1e300
_MAX_VALUE = 1e149
_DIFFERENCES_PER_CHUNK = 2**22
# Candidates used to tighten a loose distance limit, as a multiple of the required donor count.
_INITIAL_SEARCH_SIZE = 6

Candidates = tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]


def gap_distances(rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return row-wise distances, rounded so near ties are equal; inf if no column is shared."""
    with np.errstate(over="ignore", divide="ignore"):
        squares = np.square(rows - donors)
        shared_counts = (~(np.isnan(rows) | np.isnan(donors))).sum(
            axis=-1, dtype=np.int32
        )
        totals = np.fmax(squares, 0, out=squares).sum(axis=-1)
        means = np.minimum(totals / np.maximum(shared_counts, 1), _MAX_DISTANCE)
        unit = 10.0 ** (
            np.maximum(np.floor(np.log10(means)), -290) + 1 - SIGNIFICANT_DIGITS
        )
    return np.where(shared_counts > 0, np.rint(means / unit) * unit, np.inf)


def _compute_distance_terms(
    values: np.ndarray, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the presence mask, centred values and their squares, shrunk to cover rounding."""
    present = ~np.isnan(values)
    offsets = np.where(present, values.clip(-_MAX_VALUE, _MAX_VALUE) - centre, 0)
    return present.astype(float), offsets, np.square(offsets) * (1 - 1e-11)


class _DistancePrefilter:
    """Lower-bounds the sum of squared row-donor differences with a single matrix product."""

    def __init__(self, donors: np.ndarray):
        self._centre = np.nan_to_num(np.fmin.reduce(donors)).clip(
            -_MAX_VALUE, _MAX_VALUE
        )
        self._present, offsets, squares = _compute_distance_terms(donors, self._centre)
        self._factors = np.hstack([self._present, -2 * offsets, squares]).T
        self._able = self._present.any(axis=0)

    def within(
        self, rows: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and donor indices of pairs that may be within a missing value's limit."""
        radius = limits[:, self._able].max(axis=1, initial=SKIP_SEARCH)
        present, offsets, squares = _compute_distance_terms(rows, self._centre)
        padded_radius = radius.clip(1e-280, _MAX_DISTANCE) * (
            1 + 10.0 ** (2 - SIGNIFICANT_DIGITS)
        )
        squares -= padded_radius[:, None] * present
        excess = np.hstack([squares, offsets, present]) @ self._factors
        return np.divmod(np.flatnonzero(excess < 0), excess.shape[1])

    def promising(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each row's ``count`` nearest donors by approximate distance."""
        present, offsets, squares = _compute_distance_terms(rows, self._centre)
        count = min(count, len(self._present))
        means = np.hstack([squares, offsets, present]) @ self._factors
        with np.errstate(invalid="ignore"):
            means /= present @ self._present.T
        return means.argpartition(count - 1, axis=1)[:, :count]


def _find_next_split(
    donors: np.ndarray, split_axes: frozenset[int], is_full_data: bool
) -> tuple[int, float] | None:
    """Choose a split at the mean of the column with the largest spread.

    A column that may have missing values is first split at -inf to separate them out. Unlike the
    median, the mean isolates outliers such as sentinel values in a single split.
    """
    present = ~np.isnan(donors)
    means = np.nansum(donors, axis=0) / np.maximum(present.sum(axis=0), 1)
    for axis in np.argsort(
        -np.nansum(np.abs(donors - means), axis=0), kind="stable"
    ).tolist():
        values = donors[present[:, axis], axis]
        quantile = (values <= means[axis]).sum() / max(len(values), 1)
        threshold = find_split_threshold(values, max(1, len(values) // 16), quantile)
        if threshold is not None:
            is_complete = axis in split_axes or (
                is_full_data and present[:, axis].all()
            )
            return axis, threshold if is_complete else -math.inf
    return None


def build_donor_layout(
    sample: np.ndarray, sample_rate: float, block_rows: int
) -> BlockLayout:
    """Lay out blocks of about ``block_rows`` donors from a sample drawn at ``sample_rate``."""
    queue = [(sample, frozenset())]
    nodes = []
    used_blocks = 0
    for donors, split_axes in queue:
        is_large = len(donors) > max(sample_rate * block_rows, 8)
        split = (
            _find_next_split(donors, split_axes, sample_rate >= 1) if is_large else None
        )
        if split is None:
            num_blocks = max(1, math.ceil(len(donors) / sample_rate / block_rows))
            nodes.append((0, 0, 0, 0, 0, used_blocks, num_blocks))
            used_blocks += num_blocks
        else:
            axis, threshold = split
            nodes.append((axis, threshold, 0, 0, len(queue), 0, 0))
            above = donors[:, axis] > threshold
            queue += [
                (donors[~above], split_axes | {axis}),
                (donors[above], split_axes | {axis}),
            ]
    return BlockLayout(np.array(nodes, NODE_DTYPE), block_rows)


@dataclass(frozen=True)
class RegionStats:
    """Donor count and per-column non-missing count, min and max for each node of a layout.

    Block statistics are stored after the node statistics.
    """

    layout: BlockLayout
    sizes: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @staticmethod
    def of(
        layout: BlockLayout, blocks: np.ndarray, sizes, counts, lows, highs
    ) -> RegionStats:
        """Aggregate the given blocks' statistics up the tree; all other blocks are empty."""
        num_nodes = len(layout.nodes)
        shape = (num_nodes + layout.nodes["blocks"].sum(), counts.shape[1])
        arrays = (np.zeros(shape[0]), np.zeros(shape), *np.full((2, *shape), np.nan))
        regions = RegionStats(layout, *arrays)
        reducers = (np.add, np.add, np.fmin, np.fmax)
        for stats, block_stats, reducer in zip(
            arrays, (sizes, counts, lows, highs), reducers
        ):
            stats[num_nodes + blocks] = block_stats
            for node in reversed(range(num_nodes)):
                stats[node] = reducer.reduce(stats[regions.parts(node)])
        return regions

    def parts(self, region: int) -> range:
        """Return a region's children: two nodes, a leaf's blocks, or nothing for a block."""
        nodes = self.layout.nodes
        if region >= len(nodes):
            return range(0)
        *_, child, first_block, num_blocks = nodes[region].item()
        first = child or len(nodes) + first_block
        return range(first, first + (num_blocks or 2))

    def blocks_in(self, region: int) -> list[int]:
        """Return the IDs of the blocks in a region's subtree."""
        block_ids = [
            block for child in self.parts(region) for block in self.blocks_in(child)
        ]
        return block_ids or [region - len(self.layout.nodes)]

    def least_distances(self, region: int, rows: np.ndarray) -> np.ndarray:
        """Return a lower bound on each row's distance to any donor in the region.

        Of a row's columns, a donor always shares those that are complete in the region and may
        share those that are partially present. The mean is smallest with either none of the partial
        columns, or all of them at their minimum squared difference.
        """
        counts = self.counts[region]
        missing = np.isnan(rows)
        deltas = np.fmax(self.lows[region] - rows, rows - self.highs[region])
        squares = np.square(
            np.fmax(deltas, 0, out=deltas).clip(max=_MAX_VALUE), out=deltas
        )
        present = counts > 0
        complete = (counts > 0) & (counts == self.sizes[region])
        masks = np.column_stack([complete, partial := present & ~complete]).astype(
            float
        )
        total, (num_complete, num_partial) = (
            squares @ masks[:, 0].copy(),
            ((~missing).astype(float) @ masks).T,
        )
        partial_squares = np.where(
            missing.T[partial], _MAX_DISTANCE, squares.T[partial]
        )
        min_square = partial_squares.min(axis=0, initial=_MAX_DISTANCE)
        with np.errstate(invalid="ignore"):
            bounds = np.fmin(
                total / num_complete,
                (total + min_square * num_partial) / (num_complete + num_partial),
            )
        return np.fmin(bounds * (1 - 10.0 ** (2 - SIGNIFICANT_DIGITS)), np.inf)

    def visits(
        self, rows: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block with the indices of the rows for which it may hold a donor in range.

        ``limits`` holds a maximum distance per value of ``rows`` and may shrink during iteration.
        """
        stack = [(0, np.flatnonzero((limits > SKIP_SEARCH).any(axis=1)))]
        while stack:
            region, row_ids = stack.pop()
            radius = (
                limits[row_ids]
                .T[self.counts[region] > 0]
                .max(axis=0, initial=SKIP_SEARCH)
            )
            bounds = self.least_distances(region, rows[row_ids])
            if len(row_ids := row_ids[(bounds <= radius) & (bounds < np.inf)]):
                stack += [(child, row_ids) for child in reversed(self.parts(region))]
                if not self.parts(region):
                    yield region - len(self.layout.nodes), row_ids


def to_row_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row, including its NaNs, as a single sortable, comparable binary key."""
    return np.ascontiguousarray(rows).view(f"V{8 * rows.shape[1]}").ravel()


def _drop_excess_duplicates(donors: np.ndarray, count: int) -> np.ndarray:
    """Keep the first ``count`` copies of each donor, since later duplicates are never selected."""
    keys = to_row_keys(donors)
    order = np.argsort(keys, kind="stable")
    return np.delete(
        donors, order[count:][keys[order[count:]] == keys[order[:-count]]], 0
    )


class DonorIndex:
    """In-memory index of one task's donors, split into cells. Ties go to the earlier donor."""

    def __init__(self, donors: np.ndarray, count: int):
        self.donors = donors = _drop_excess_duplicates(donors, count)
        self.count = count
        self._present = ~np.isnan(donors)
        layout = build_donor_layout(donors, 1.0, CELL_DONORS)
        cell_ids = layout.locate(0, donors, np.arange(len(donors)) / len(donors))
        order = np.argsort(cell_ids, kind="stable")
        cells, starts, sizes = np.unique(
            cell_ids[order], return_index=True, return_counts=True
        )
        self._residents = dict(zip(cells.tolist(), np.split(order, starts[1:])))
        counts = np.add.reduceat(self._present[order], starts, dtype=int)
        ranges = (
            reducer.reduceat(donors[order], starts) for reducer in (np.fmin, np.fmax)
        )
        self._regions = RegionStats.of(layout, cells, sizes, counts, *ranges)

    def _offers(
        self,
        rows: np.ndarray,
        limits: np.ndarray,
        row_ids: np.ndarray,
        places: np.ndarray,
    ) -> Candidates:
        """Rank row-donor pairs; return matched missing positions, nearest donors and distances."""
        donors, width = self.donors[places], rows.shape[1]
        distances = gap_distances(rows[row_ids], donors)
        is_eligible = (distances[:, None] <= limits[row_ids]) & self._present[places]
        valid_pairs = np.flatnonzero(is_eligible.any(axis=1) & (distances < np.inf))
        order = valid_pairs[np.lexsort((distances[valid_pairs], row_ids[valid_pairs]))]
        column, pair = np.nonzero(is_eligible[order].T)
        pair = order[pair]
        bounds = np.flatnonzero(
            np.diff(row_ids[pair] * width + column, prepend=-1, append=-1)
        )
        starts = bounds[:-1]
        positions = starts[:, None] + np.arange(self.count)
        top_pairs = pair.take(positions, mode="clip")
        top_distances = np.where(
            positions < bounds[1:, None], distances[top_pairs], np.inf
        )
        return (row_ids[pair[starts]], column[starts]), places[top_pairs], top_distances

    def _lower_limits(
        self,
        rows: np.ndarray,
        limits: np.ndarray,
        row_ids: np.ndarray,
        places: np.ndarray,
        prefilter: _DistancePrefilter,
    ) -> None:
        """Tighten each limit to the distance of the k-th nearest candidate that has its column."""
        queries = rows[row_ids]
        query_ids = np.arange(len(row_ids))[:, None]
        candidate_ids = places[
            prefilter.promising(queries, _INITIAL_SEARCH_SIZE * self.count)
        ]
        distances = gap_distances(queries, self.donors.take(candidate_ids.T, axis=0)).T
        order = distances.argsort(axis=1)
        match_counts, kth_positions = np.zeros(
            (2, *queries.shape), np.min_scalar_type(_INITIAL_SEARCH_SIZE * self.count)
        )
        for donor_ids in candidate_ids[query_ids, order].T:
            match_counts += self._present.take(donor_ids, axis=0)
            kth_positions += match_counts < self.count
        sorted_distances = np.column_stack(
            [distances[query_ids, order], np.full(len(queries), np.inf)]
        )
        limits[row_ids] = np.minimum(
            limits[row_ids], sorted_distances[query_ids, kth_positions]
        )

    def _chunks(self, row_ids: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        chunk_size = max(
            1, _DIFFERENCES_PER_CHUNK // (len(places) * self.donors.shape[1])
        )
        return np.split(row_ids, range(chunk_size, len(row_ids), chunk_size))

    def _meet(
        self,
        rows: np.ndarray,
        limits: np.ndarray,
        row_ids: np.ndarray,
        cell_donor_ids: np.ndarray,
    ) -> Iterator[Candidates]:
        """Yield candidate matches for the given rows from one cell's donors.

        Sparse columns have loose limits, so the few donors that have one are searched separately.
        """
        present = self._present[cell_donor_ids]
        has_sparse_column = present[:, present.mean(axis=0) < 1 / 16].any(axis=1)
        for mask in filter(np.any, (~has_sparse_column, has_sparse_column)):
            donor_ids = cell_donor_ids[mask]
            prefilter = _DistancePrefilter(self.donors[donor_ids])
            for chunk in self._chunks(row_ids, donor_ids):
                row, donor = prefilter.within(rows[chunk], limits[chunk])
                has_loose_limit = (
                    np.bincount(row, None, len(chunk))
                    > 3 * _INITIAL_SEARCH_SIZE * self.count
                )
                if has_loose_limit.any():
                    self._lower_limits(
                        rows, limits, chunk[has_loose_limit], donor_ids, prefilter
                    )
                    row, donor = prefilter.within(rows[chunk], limits[chunk])
                yield self._offers(rows, limits, chunk[row], donor_ids[donor])

    def _set_home_limits(self, rows: np.ndarray, limits: np.ndarray) -> None:
        """Initialise unbounded limits for all columns at once from the cell containing each row."""
        unbounded_ids = np.flatnonzero((limits == np.inf).any(axis=1))
        cell_ids = self._regions.layout.locate(
            0, rows[unbounded_ids], np.zeros(len(unbounded_ids))
        )
        for cell in self._residents.keys() & set(cell_ids.tolist()):
            donor_ids = self._residents[cell]
            prefilter = _DistancePrefilter(self.donors[donor_ids])
            for chunk in self._chunks(unbounded_ids[cell_ids == cell], donor_ids):
                self._lower_limits(rows, limits, chunk, donor_ids, prefilter)

    def _set_first_limits(
        self, rows: np.ndarray, limits: np.ndarray, column: int
    ) -> None:
        """Initialise a column's unbounded limits from the closest region with enough donors."""
        regions = self._regions
        queue = [(0, np.flatnonzero(limits[:, column] == np.inf))]
        for region, row_ids in queue:
            if not len(row_ids) or regions.counts[region, column] < self.count:
                continue
            eligible = [
                child
                for child in regions.parts(region)
                if regions.counts[child, column] >= self.count
            ]
            if eligible:
                bounds = [
                    regions.least_distances(child, rows[row_ids]) for child in eligible
                ]
                closest = np.argmin(bounds, axis=0)
                queue += [
                    (child, row_ids[closest == i]) for i, child in enumerate(eligible)
                ]
                continue
            cells = [
                cell for cell in regions.blocks_in(region) if cell in self._residents
            ]
            donor_ids = np.concatenate([self._residents[cell] for cell in cells])
            donor_ids = donor_ids[~np.isnan(self.donors[donor_ids, column])]
            prefilter = _DistancePrefilter(self.donors[donor_ids])
            for chunk in self._chunks(row_ids, donor_ids):
                self._lower_limits(rows, limits, chunk, donor_ids, prefilter)

    def nearest(
        self, rows: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of the nearest donors within the limit, per row and column.

        If too few donors qualify, the distances are padded with infinity.
        """
        original_limits, limits = limits, limits.copy()
        self._set_home_limits(rows, limits)
        for column in np.argsort(-self._regions.counts[0], kind="stable"):
            self._set_first_limits(rows, limits, column)
        donor_ids = np.zeros((*rows.shape, self.count), np.int32)
        distances = np.full(donor_ids.shape, np.inf)
        for cell, row_ids in self._regions.visits(rows, limits):
            for missing, new_ids, new_distances in self._meet(
                rows, limits, row_ids, self._residents[cell]
            ):
                merged = (
                    np.hstack([donor_ids[missing], new_ids]),
                    np.hstack([distances[missing], new_distances]),
                )
                top_k = np.lexsort(merged)[:, : self.count]
                donor_ids[missing], distances[missing] = (
                    np.take_along_axis(array, top_k, 1) for array in merged
                )
                limits[missing] = np.minimum(limits[missing], distances[missing][:, -1])
        return donor_ids, np.where(
            distances <= original_limits[..., None], distances, np.inf
        )
