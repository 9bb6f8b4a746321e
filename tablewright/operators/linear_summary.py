"""Single-pass table summaries that reduce least-squares problems to small matrix computations.

The summary is the triangular factor R of the matrix [1, columns], merged across tasks as in
tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012). R has the same inner products as
the data, but unlike the Gram matrix it keeps full precision for collinear columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column
from tablewright.functions.random import bootstrap_counts, derive_uniform_draws
from tablewright.operators.batches import fold_batches
from tablewright.operators.cleaning import drop_incomplete_rows

# Unit-norm columns with a singular value below this are treated as linearly dependent.
RANK_TOLERANCE = 1e-9
# Singular values below this are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13
# A sample's Gram matrix is accurate if it retains this fraction of every direction's squared norm.
_MIN_RETAINED_SHARE = 1e-3

_PartialSummary = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def solve_least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the minimum-norm least-squares coefficients and the rank of the design matrix."""
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    u, singular, vt = np.linalg.svd(design / norms, full_matrices=False)
    is_nonzero = singular > RANK_TOLERANCE
    coefficients = (
        vt[is_nonzero].T @ (u[:, is_nonzero].T @ target / singular[is_nonzero]) / norms
    )
    if not is_nonzero.all():
        null_basis, _ = np.linalg.qr((vt[~is_nonzero] / norms).T)
        coefficients -= null_basis @ (null_basis.T @ coefficients)
    return coefficients, int(is_nonzero.sum())


@dataclass(frozen=True)
class LinearFit:
    """Fitted model ``target = intercept + coefficients . features`` on unscaled features."""

    features: tuple[str, ...]
    target: str
    intercept: float
    coefficients: np.ndarray
    is_unique: bool

    def prediction(self) -> Column:
        """Return a column expression for each row's fitted value."""
        terms = zip(self.features, self.coefficients.tolist())
        return sum(
            (as_column(name) * weight for name, weight in terms), F.lit(self.intercept)
        )


def _summarise_rows(rows: np.ndarray) -> _PartialSummary:
    count, width = rows.shape
    padded = np.zeros((max(count, width + 1), width + 1), order="F")
    padded[:count, 0], padded[:count, 1:] = 1, rows
    minima = rows.min(axis=0, initial=np.inf)
    maxima = rows.max(axis=0, initial=-np.inf)
    return count, np.linalg.qr(padded, mode="r"), minima, maxima


def _summarise_samples(
    rows: np.ndarray, sample_weights: Iterable[np.ndarray]
) -> Iterator[_PartialSummary]:
    """Summarise each sample, given as per-row frequency weights, from one shared factorisation.

    In an orthonormal basis of all rows, a sample's Gram matrix is close to the identity, so it
    loses no precision. A sample that loses rank, e.g. by missing a rare level, is refactorised.
    """
    count, width = rows.shape
    if count <= width:
        yield from (
            _summarise_rows(rows.repeat(weights, axis=0)) for weights in sample_weights
        )
        return
    basis, factor = np.linalg.qr(np.column_stack([np.ones(count), rows]))
    scales = np.abs(factor).max(axis=0)
    directions, singular, _ = np.linalg.svd(factor / np.where(scales > 0, scales, 1))
    directions = directions[:, singular > _ROUNDING_TOLERANCE]
    basis = basis @ directions
    factor = directions.T @ factor
    ascending = rows.T.argsort(axis=1)
    columns = np.arange(width)

    def find_first_sampled(order: np.ndarray, weights: np.ndarray) -> np.ndarray:
        prefix_length = 1
        while (
            not (is_sampled := weights[order[:, :prefix_length]] > 0).any(axis=1).all()
        ):
            prefix_length *= 16
        return rows[order[columns, is_sampled.argmax(axis=1)], columns]

    for weights in sample_weights:
        sampled_ids = np.flatnonzero(weights > 0)
        weighted = basis.take(sampled_ids, axis=0)
        weighted *= np.sqrt(weights[sampled_ids])[:, None]
        gram = weighted.T @ weighted
        if np.linalg.eigvalsh(gram)[0] < _MIN_RETAINED_SHARE:
            yield _summarise_rows(rows.repeat(weights, axis=0))
            continue
        padded = np.zeros((width + 1, width + 1))
        padded[: len(factor)] = np.linalg.cholesky(gram).T @ factor
        extrema = (
            find_first_sampled(order, weights)
            for order in (ascending, ascending[:, ::-1])
        )
        yield int(weights.sum()), np.linalg.qr(padded, mode="r"), *extrema


def _merge_summaries(*parts: _PartialSummary) -> _PartialSummary:
    counts, factors, minima, maxima = zip(*parts)
    factor = np.linalg.qr(np.vstack(factors), mode="r")
    return sum(counts), factor, np.min(minima, axis=0), np.max(maxima, axis=0)


@dataclass(frozen=True)
class LinearSummary:
    """Row count, triangular factor and per-column min and max of complete numeric rows."""

    names: tuple[str, ...]
    count: int
    factor: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @staticmethod
    def pooled(summaries: Sequence[LinearSummary]) -> LinearSummary:
        """Merge several summaries into one that covers all their rows."""
        parts = [(s.count, s.factor, s.least, s.greatest) for s in summaries]
        return LinearSummary(summaries[0].names, *_merge_summaries(*parts))

    @cached_property
    def _centred(self) -> np.ndarray:
        return self.factor[1:, 1:] * (self.least < self.greatest)

    @cached_property
    def _means(self) -> np.ndarray:
        if not self.count:
            return np.zeros(len(self.names))
        return np.clip(
            self.factor[0, 1:] / self.factor[0, 0], self.least, self.greatest
        )

    def _places(self, names: Sequence[str]) -> list[int]:
        return [self.names.index(name) for name in names]

    def uncentred(self, names: Sequence[str]) -> np.ndarray:
        """Return a compact matrix with the same inner products as the given columns."""
        return self.factor[:, 1:][:, self._places(names)]

    def centred(self, names: Sequence[str]) -> np.ndarray:
        """Return a compact matrix with the same inner products as the mean-centred columns."""
        return self._centred[:, self._places(names)]

    def standardised(self, names: Sequence[str]) -> np.ndarray:
        """Return :meth:`centred` divided by :meth:`scales`."""
        return self.centred(names) / self.scales(names)

    def means(self, names: Sequence[str]) -> np.ndarray:
        """Return the column means."""
        return self._means[self._places(names)]

    def scales(self, names: Sequence[str]) -> np.ndarray:
        """Return each column's population standard deviation, or 1 for a constant column."""
        stddevs = np.linalg.norm(self.centred(names), axis=0) / np.sqrt(
            max(self.count, 1)
        )
        return np.where(stddevs > 0, stddevs, 1.0)

    def total_squares(self, name: str) -> float:
        """Return a column's sum of squared deviations from its mean."""
        return float(np.square(self.centred([name])).sum())

    def independent(self, names: Sequence[str]) -> list[str]:
        """Return the columns that are linearly independent of earlier columns and the intercept."""
        selected: list[str] = []
        for name in names:
            design = self.centred([*selected, name])
            if solve_least_squares(design, design[:, 0])[1] > len(selected):
                selected.append(name)
        return selected

    def _fit(
        self,
        features: Sequence[str],
        target: str,
        coefficients: np.ndarray,
        is_unique: bool,
    ) -> LinearFit:
        intercept = self.means([target])[0] - self.means(features) @ coefficients
        return LinearFit(
            tuple(features), target, float(intercept), coefficients, is_unique
        )

    def ordinary_fit(self, features: Sequence[str], target: str) -> LinearFit:
        """Fit ordinary least squares with an intercept."""
        coefficients, rank = solve_least_squares(
            self.centred(features), self.centred([target])[:, 0]
        )
        return self._fit(features, target, coefficients, rank == len(features))

    def ridge_fits(
        self, features: Sequence[str], target: str, penalties: Sequence[float]
    ) -> list[LinearFit]:
        """Fit one ridge regression per L2 penalty, applied to the standardised feature weights."""
        u, singular, vt = np.linalg.svd(
            self.standardised(features), full_matrices=False
        )
        scaled_projection = singular * (u.T @ self.centred([target])[:, 0])
        weights = [
            vt.T @ (scaled_projection / (singular**2 + penalty))
            for penalty in penalties
        ]
        return [
            self._fit(features, target, w / self.scales(features), True)
            for w in weights
        ]

    def squared_error(self, fit: LinearFit) -> float:
        """Return a fit's residual sum of squares on these rows, which may be held-out data."""
        fitted = (
            self.factor[:, 0] * fit.intercept
            + self.uncentred(fit.features) @ fit.coefficients
        )
        return float(np.square(self.uncentred([fit.target])[:, 0] - fitted).sum())


def summarise(table: DataFrame, names: Sequence[str]) -> LinearSummary:
    """Summarise the rows that have no missing values in ``names``."""
    parts = fold_batches(
        drop_incomplete_rows(table, names), names, _summarise_rows, _merge_summaries
    )
    return LinearSummary(
        tuple(names), *(parts or _summarise_rows(np.empty((0, len(names)))))
    )


def assign_folds(draws: np.ndarray, folds: int, repeat: int) -> np.ndarray:
    """Assign each row a fold for one cross-validation repeat, based on its uniform draw."""
    return (derive_uniform_draws(draws, repeat) * folds).astype(int)


def _summarise_subsets(
    table: DataFrame,
    names: Sequence[str],
    draw: str,
    summarise_fn: Callable[[np.ndarray, np.ndarray], Iterable[_PartialSummary]],
) -> list[LinearSummary]:
    """Summarise subsets of the complete rows, calling ``summarise_fn(rows, draws)`` per batch."""

    def summarise_batch(batch: np.ndarray) -> list[_PartialSummary]:
        return list(summarise_fn(np.ascontiguousarray(batch[:, 1:]), batch[:, 0]))

    def merge(
        left: list[_PartialSummary], right: list[_PartialSummary]
    ) -> list[_PartialSummary]:
        return list(map(_merge_summaries, left, right))

    parts = fold_batches(
        drop_incomplete_rows(table, names), [draw, *names], summarise_batch, merge
    )
    parts = parts or summarise_batch(np.empty((0, len(names) + 1)))
    return [LinearSummary(tuple(names), *part) for part in parts]


def summarise_folds(
    table: DataFrame, names: Sequence[str], draw: str, folds: int, repeats: int
) -> list[list[LinearSummary]]:
    """Summarise the complete rows for each repeat and random fold in a single pass."""

    def summarise_batch(
        rows: np.ndarray, draws: np.ndarray
    ) -> Iterable[_PartialSummary]:
        assignments = (assign_folds(draws, folds, repeat) for repeat in range(repeats))
        return (
            _summarise_rows(rows[fold_ids == fold])
            for fold_ids in assignments
            for fold in range(folds)
        )

    summaries = _summarise_subsets(table, names, draw, summarise_batch)
    return [
        summaries[start : start + folds] for start in range(0, len(summaries), folds)
    ]


def summarise_bootstraps(
    table: DataFrame, names: Sequence[str], draw: str, num_samples: int
) -> list[LinearSummary]:
    """Summarise every bootstrap sample of the complete rows in a single pass."""

    def summarise_batch(
        rows: np.ndarray, draws: np.ndarray
    ) -> Iterable[_PartialSummary]:
        return _summarise_samples(
            rows, (bootstrap_counts(draws, i) for i in range(num_samples))
        )

    return _summarise_subsets(table, names, draw, summarise_batch)


def build_training_summaries(folds: Sequence[LinearSummary]) -> list[LinearSummary]:
    """For each held-out fold of one repeat, merge the summaries of all the other folds."""
    return [
        LinearSummary.pooled([fold for fold in folds if fold is not held_out])
        for held_out in folds
    ]
