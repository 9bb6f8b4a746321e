"""Ridge regression on a few dense features and many sparse binary features.

The normal equations are solved by preconditioned conjugate gradient, with one pass over the data
per iteration. Frequent levels are collinear with each other and with the intercept, which makes the
system ill-conditioned. To keep the iteration count low, the preconditioner uses an exact inverse
for the dense features and most frequent levels, and diagonal scaling for the remaining levels.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tablewright.operators.batches import fold_batches
from tablewright.runtime import cached, materialize

log = logging.getLogger(__name__)

EXACT_LEVELS = 1_024
# Every pass sends all coefficients to the tasks, which takes 256 MiB at this limit.
MAX_LEVELS = 2**25

_MAX_ITERATIONS = 1_000
_ROUNDING_TOLERANCE = 1e-14


def _multiply_design_transpose(
    dense: np.ndarray, indices: np.ndarray, values: np.ndarray, levels: int
) -> np.ndarray:
    """Compute ``X.T @ values`` for a batch of the design matrix ``X``."""
    level_sums = np.bincount(
        indices.ravel(), np.repeat(values, indices.shape[1]), levels + 1
    )
    return np.append(values @ dense, level_sums[:levels])


class SparseDesign:
    """A materialized design matrix built from ``label``, dense ``feature_values`` and ``ones``.

    ``ones`` holds the indices of a row's active binary features. It has ``slots`` entries, each
    null or less than ``levels``. Frequent levels should have the lowest indices.
    """

    def __init__(self, rows: DataFrame, dense_width: int, slots: int, levels: int):
        if levels > MAX_LEVELS:
            raise ValueError(
                f"{levels} levels are more than the {MAX_LEVELS} that tasks can take"
            )
        dense_exprs = [f"feature_values[{i}] AS x{i}" for i in range(dense_width)]
        index_exprs = [f"coalesce(ones[{i}], {levels}) AS one{i}" for i in range(slots)]
        self.rows = materialize(
            rows.selectExpr("label", "1 AS intercept", *dense_exprs, *index_exprs)
        )
        self.dense_width = 1 + dense_width
        self.levels = levels
        self.passes = 0

    def _sum(self, term: Callable[..., np.ndarray], size: int) -> np.ndarray:
        """Sum ``term(labels, dense, indices)`` over all batches."""
        sparse_start = 1 + self.dense_width

        def aggregate_batch(batch: np.ndarray) -> np.ndarray:
            return term(
                batch[:, 0],
                batch[:, 1:sparse_start],
                batch[:, sparse_start:].astype(np.int64),
            )

        self.passes += 1
        return fold_batches(
            self.rows, self.rows.columns, aggregate_batch, np.add, 8 * size
        )

    def _leading_products(self) -> np.ndarray:
        """Compute the Gram matrix of the dense columns and the first ``EXACT_LEVELS`` levels."""
        size = min(self.levels, EXACT_LEVELS) + 1

        def compute_batch_gram(
            labels: np.ndarray, dense: np.ndarray, indices: np.ndarray
        ) -> np.ndarray:
            indices = np.minimum(indices, size - 1)
            pairs = np.concatenate(
                [a * size + b for a, b in product(indices.T, repeat=2)]
            )
            cooccurrences = np.bincount(pairs, minlength=size * size).reshape(
                size, size
            )[:-1, :-1]
            top_block = np.array(
                [
                    _multiply_design_transpose(dense, indices, values, size - 1)
                    for values in dense.T
                ]
            )
            return np.vstack(
                [
                    top_block,
                    np.hstack([top_block[:, len(top_block) :].T, cooccurrences]),
                ]
            )

        return self._sum(compute_batch_gram, (self.dense_width + size) ** 2)

    def _times(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ X @ vector`` for the design matrix ``X``."""
        (dense_coefs, level_coefs), levels = (
            np.split(np.append(vector, 0), [self.dense_width]),
            self.levels,
        )

        def multiply_batch(
            labels: np.ndarray, dense: np.ndarray, indices: np.ndarray
        ) -> np.ndarray:
            return _multiply_design_transpose(
                dense,
                indices,
                dense @ dense_coefs + level_coefs[indices].sum(axis=1),
                levels,
            )

        return self._sum(multiply_batch, len(vector))

    def ridge(self, penalty: float, tolerance: float = 1e-4) -> np.ndarray:
        """Fit and return the unpenalised intercept, dense coefficients and level coefficients.

        The penalty is a lower bound on the curvature in any direction, so a residual norm below
        ``tolerance * penalty`` guarantees coefficients within ``tolerance`` of the exact solution.
        """
        if penalty <= 0:
            raise ValueError(
                "The penalty has to be positive, or rare levels have no solution"
            )
        levels = self.levels
        width = self.dense_width + self.levels
        penalties = penalty * (np.arange(width) > 0)
        solution = np.zeros(width)

        def compute_batch_sums(
            labels: np.ndarray, dense: np.ndarray, indices: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [
                    _multiply_design_transpose(dense, indices, labels**power, levels)
                    for power in (0, 1)
                ]
            )

        with cached(self.rows):
            if (sums := self._sum(compute_batch_sums, 2 * width)) is None:
                return solution
            (counts, residual), gram_block = sums, self._leading_products()
            block_size, direction, prev_rho = len(gram_block), np.zeros(width), 1.0
            block_inverse = np.linalg.inv(gram_block + np.diag(penalties[:block_size]))
            threshold = max(
                tolerance * penalty, _ROUNDING_TOLERANCE * np.linalg.norm(residual)
            )
            for _ in range(_MAX_ITERATIONS):
                if np.linalg.norm(residual) <= threshold:
                    return solution
                scaled_tail = residual[block_size:] / (counts[block_size:] + penalty)
                preconditioned = np.append(
                    block_inverse @ residual[:block_size], scaled_tail
                )
                direction = (
                    preconditioned + (residual @ preconditioned) / prev_rho * direction
                )
                matvec, prev_rho = (
                    self._times(direction) + penalties * direction,
                    residual @ preconditioned,
                )
                step_size = prev_rho / (direction @ matvec)
                solution, residual = (
                    solution + step_size * direction,
                    residual - step_size * matvec,
                )
        log.warning("The ridge fit did not converge in %d steps", _MAX_ITERATIONS)
        return solution
