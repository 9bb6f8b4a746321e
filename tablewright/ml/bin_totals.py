"""Build histograms for many features in a few passes over one block of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BINS = 32

# Aggregating two codes in one pass only pays off with this many rows per joint histogram cell.
_MIN_ROWS_PER_CELL = 2


class HistogramBuilder:
    """Aggregates rows by bin for the given ``features``; ``sizes`` holds each feature's bin count.

    Features with few bins are packed into bundles that share one code with ``BINS`` values. All
    codes then have the same range, so the totals can be unpacked for all features at once.
    """

    def __init__(self, features: Sequence[int], sizes: Sequence[int]):
        self._teams: list[list[tuple[int, int]]] = []
        open_bundles, layout = {}, []
        for feature in features:
            size = sizes[feature]
            candidates = (
                i for i, (stride, _) in open_bundles.items() if stride * size <= BINS
            )
            if (bundle := next(candidates, len(self._teams))) == len(self._teams):
                self._teams.append([])
            stride, offset = open_bundles.pop(bundle, (1, 0))
            self._teams[bundle].append((feature, stride))
            layout.append((bundle, offset, stride, size))
            if 2 * stride * size <= BINS:
                open_bundles[bundle] = (stride * size, offset + size)

        bin_counts = [sizes[feature] for feature in features]
        self._team_of, offset, *encoding = np.repeat(
            np.array(layout).T, bin_counts, axis=1
        )
        splits = np.arange(len(offset)) - np.repeat(
            np.cumsum(bin_counts) - bin_counts, bin_counts
        )
        self._seat_of, (stride, size) = (
            offset + splits,
            np.array(encoding, np.uint8)[:, :, None],
        )
        code_to_bin = np.arange(BINS, dtype=np.uint8) // stride % size
        self._is_below = np.zeros((len(self._teams), self._seat_of.max() + 1, BINS))
        self._is_below[self._team_of, self._seat_of] = code_to_bin <= splits[:, None]

    def _codes(self, bins: np.ndarray, bundle: int) -> np.ndarray:
        (feature, _), *others = self._teams[bundle]
        return sum(
            (bins[other] * np.uint8(stride) for other, stride in others), bins[feature]
        )

    def running(
        self,
        bins: np.ndarray,
        grad_hess: np.ndarray,
        weights: np.ndarray | None = None,
        node_indices: np.ndarray | None = None,
        n_nodes: int = 1,
    ) -> np.ndarray:
        """Return per-node cumulative histograms of row count, negative gradient and Hessian.

        The features' bins are concatenated along the last axis. ``grad_hess`` packs the negative
        gradient and Hessian into complex numbers so that one pass sums both. Each row counts once
        unless ``weights`` is given, and ``node_indices`` assigns each row to a node.
        """
        n_bundles = len(self._teams)
        is_paired = len(grad_hess) >= _MIN_ROWS_PER_CELL * n_nodes * BINS**2
        n_passes, n_cells = (
            (-(-n_bundles // 2), BINS**2) if is_paired else (n_bundles, BINS)
        )
        node_offsets = node_indices * np.intp(n_cells) if n_nodes > 1 else None
        is_unit_hessian = (grad_hess.imag == (1 if weights is None else weights)).all()
        sums = np.zeros((n_passes, n_nodes * n_cells), complex)
        counts = None if is_unit_hessian else np.empty(sums.shape)
        for pass_index in range(n_passes):
            cells = self._codes(bins, pass_index)
            if n_passes + pass_index < n_bundles:
                cells = (
                    self._codes(bins, n_passes + pass_index) * np.uint16(BINS) + cells
                )
            cells = (
                cells.astype(np.intp) if node_offsets is None else node_offsets + cells
            )
            np.add.at(sums[pass_index], cells, grad_hess)
            if not is_unit_hessian:
                counts[pass_index] = np.bincount(cells, weights, n_nodes * n_cells)

        def marginalize(joint: np.ndarray) -> np.ndarray:
            if not is_paired:
                return joint.reshape(n_bundles, n_nodes, BINS)
            pairs = joint.reshape(n_passes, n_nodes, BINS, BINS)
            return np.concatenate([pairs.sum(axis=2), pairs.sum(axis=3)])[:n_bundles]

        sums = marginalize(sums)
        stats = np.hstack(
            [
                sums.imag if is_unit_hessian else marginalize(counts),
                sums.real,
                sums.imag,
            ]
        )
        totals = self._is_below @ stats.transpose(0, 2, 1)
        return np.ascontiguousarray(totals[self._team_of, self._seat_of].T).reshape(
            3, n_nodes, -1
        )
