"""Recursive feature elimination for linear binary classifiers, in two passes for any step count.

The first pass sums each fold's weighted Gram matrix, which is sufficient to solve every ridge fit
for every fold. The second pass scores all those fits on their held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tablewright.ml.selection import Elimination, elimination_sizes
from tablewright.ml.validation import CrossValidation
from tablewright.operators.batches import fold_batches
from tablewright.runtime import cached

# A variance below this fraction of the mean square is rounding error in a constant feature.
_ROUNDING_TOLERANCE = 1e-10


class _RidgeClassifier:
    """Ridge classifier solved from the Gram matrix of the columns [1, features, class sign]."""

    def __init__(self, gram: np.ndarray, shrinkage: float):
        moments = gram / (gram[0, 0] or 1)
        self._means = moments[0, 1:]
        covariances = moments[1:, 1:] - np.outer(self._means, self._means)
        variances = covariances.diagonal()[:-1]
        self.varies = variances > _ROUNDING_TOLERANCE * moments.diagonal()[1:-1]
        self._scales = np.sqrt(np.where(self.varies, variances, np.inf))
        self._pull = covariances[:-1, -1] / self._scales
        self._system = covariances[:-1, :-1] / np.outer(self._scales, self._scales)
        self._system += shrinkage * np.eye(len(variances))

    def path(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the selected feature indices and [intercept, all coefficients] per subset size.

        The matrix is inverted once. Each feature is then removed by a rank-one downdate of the
        inverse, which is quadratic in the number of features, whereas solving again is cubic.
        """
        ranked = np.arange(len(self._pull))
        inverse = np.linalg.inv(self._system)
        weights = inverse @ self._pull
        for size in sizes:
            for dropped in ranked[size:]:
                influence = inverse[:, dropped] / inverse[dropped, dropped]
                weights -= influence * weights[dropped]
                inverse -= np.outer(influence, inverse[dropped])
            selected = np.sort(ranked[:size])
            coefs = weights / self._scales
            yield selected, np.append(self._means[-1] - self._means[:-1] @ coefs, coefs)
            ranked = selected[
                np.argsort(-np.abs(weights[selected]).round(10), kind="stable")
            ]


def eliminate_with_ridge(
    validation: CrossValidation, step: float = 0.0, shrinkage: float = 1.0
) -> Elimination:
    """Run cross-validated elimination by smallest absolute ridge weight, down to one feature.

    Classes are weighted equally, and the metric is balanced accuracy. Each iteration drops one
    feature or, if ``step`` is set, that fraction of the features and all constant ones.
    ``shrinkage`` is the per-row penalty on the standardised weights, so it is comparable across
    datasets. Imputation values and category levels do not depend on the labels and are shared
    across folds; scales and weights are fitted per fold.

    The best size is the smallest within one standard error of the top score (Breiman et al., 1984),
    since a larger model's advantage within that margin is attributable to fold sampling noise.
    """
    if len(validation.task.classes or ()) != 2 or shrinkage <= 0:
        raise ValueError("Expected two classes and a positive shrinkage")
    full_set = validation.all_rows
    folds = range(len(validation.folds))
    names = full_set.encoder().names
    weight = full_set.labels.balancing_weight().alias("weight")
    encoded_df = full_set.encoder().transform(full_set.statistics.rows)
    encoded_df = encoded_df.select("fold", weight, "feature_values", "label")
    exprs = [f"feature_values[{index}] AS x{index}" for index in range(len(names))]
    design_df = encoded_df.selectExpr(
        "fold", "weight", "1 AS one", *exprs, "2 * label - 1 AS sign"
    )

    def compute_gram_matrices(batch: np.ndarray) -> np.ndarray:
        weighted = batch[:, 2:] * np.sqrt(batch[:, [1]])
        fold_rows = (weighted[batch[:, 0] == fold] for fold in folds)
        return np.array([rows.T @ rows for rows in fold_rows])

    def count_correct_predictions(batch: np.ndarray) -> np.ndarray:
        """Count correct predictions at each size, followed by total rows, per fold and class."""
        counts = np.zeros((len(folds), 2, len(sizes) + 1))
        for fold, label in np.ndindex(len(folds), 2):
            rows = batch[(batch[:, 0] == fold) & ((batch[:, -1] > 0) == label), 2:-1]
            counts[fold, label] = [
                *((rows @ coefs[fold].T > 0) == label).sum(axis=0),
                len(rows),
            ]
        return counts

    with cached(encoded_df):
        gram_matrices = fold_batches(
            design_df, design_df.columns, compute_gram_matrices, np.add
        )
        if gram_matrices is None:
            raise ValueError("There are no labelled rows to choose features by")
        full_model = _RidgeClassifier(gram_matrices.sum(axis=0), shrinkage)
        num_candidates = int(full_model.varies.sum()) if step else len(names)
        sizes = elimination_sizes(len(names), num_candidates, step)
        train_grams = (
            np.delete(gram_matrices, fold, axis=0).sum(axis=0) for fold in folds
        )
        paths = (_RidgeClassifier(gram, shrinkage).path(sizes) for gram in train_grams)
        coefs = np.array([[coef for _, coef in path] for path in paths])
        counts = fold_batches(
            design_df, design_df.columns, count_correct_predictions, np.add
        )

    non_empty_counts = [fold[fold[:, -1] > 0] for fold in counts if fold[:, -1].any()]
    scores = np.array(
        [(fold[:, :-1] / fold[:, -1:]).mean(axis=0) for fold in non_empty_counts]
    )
    selected = {
        len(indices): [names[i] for i in indices]
        for indices, _ in full_model.path(sizes)
    }
    scores_by_size = dict(zip(sizes, scores.T.tolist()))
    return Elimination(
        full_set.labels.rows, selected, scores_by_size, standard_errors=1.0
    )
