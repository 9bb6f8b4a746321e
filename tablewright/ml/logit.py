"""Fit many logistic regression models to full precision in shared passes, using Newton's method.

Spark ML fits one model per job and reports no information matrix. Here each pass sums the loss,
gradient and Hessian of every unfinished model, so a hundred bootstrap models need the same few
passes as one, and the final Hessian gives the standard errors.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column
from tablewright.functions.random import bootstrap_counts
from tablewright.functions.tails import chi_squared_p_value, z_test_p_value
from tablewright.operators.batches import fold_batches
from tablewright.operators.linear_summary import summarise
from tablewright.operators.regression import CONSTANT_TERM
from tablewright.runtime import create_small_dataframe

_MAX_PASSES = 60
_MIN_CURVATURE = 1e-10
# Wide models are fitted in groups to limit each task's result to about this many values.
_SUMS_PER_PASS = 2**20

_INFERENCE_SCHEMA = """
    outcome string, term string, coefficient double, std_error double, row_count bigint,
    log_likelihood double, null_log_likelihood double
"""


@dataclass(frozen=True)
class LogitSpec:
    """A model that minimises the summed log loss plus ``penalty``/2 times its squared weights.

    Each class has its own weights and an unpenalised intercept. The penalty applies to the weights
    of the standardised features, or of the raw features if ``standardised`` is false.
    ``bootstrap`` is the index of the bootstrap sample to fit.
    """

    features: tuple[str, ...]
    penalty: float = 0.0
    standardised: bool = True
    bootstrap: int | None = None


def _compute_loss_and_derivatives(
    design: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian, concatenated into a flat array."""
    logits = np.hstack([np.zeros((len(design), 1)), design @ weights.T])
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    probs = np.exp(log_probs[:, 1:])
    class_indices = np.arange(len(weights))
    loss = -row_weights @ log_probs[np.arange(len(design)), labels]
    gradient = (
        (probs - (labels[:, None] == class_indices + 1)).T * row_weights
    ) @ design

    def compute_hessian_block(a: int, b: int) -> np.ndarray:
        return (
            design.T * (row_weights * probs[:, a] * ((a == b) - probs[:, b]))
        ) @ design

    hessian = [
        [compute_hessian_block(a, b) for b in class_indices] for a in class_indices
    ]
    return np.concatenate([[loss], gradient.ravel(), np.block(hessian).ravel()])


def _is_positive_definite(hessian: np.ndarray, min_eigenvalue: float) -> bool:
    """Check that all eigenvalues exceed ``min_eigenvalue``; Cholesky avoids computing them."""
    try:
        np.linalg.cholesky(hessian - min_eigenvalue * np.eye(len(hessian)))
    except np.linalg.LinAlgError:
        return False
    return True


class LogitFit:
    """The solver state and final result of one model.

    ``weights`` has a row for each class except the first, which is the reference class. Each row
    holds the intercept and the weights of the standardised features.
    """

    def __init__(
        self, spec: LogitSpec, classes: int, means: np.ndarray, scales: np.ndarray
    ):
        self.spec = spec
        self.means = means
        self.scales = scales
        self.weights = np.zeros((classes - 1, len(scales) + 1))
        self.finished, self.converged = classes < 2, False
        self.log_likelihood = 0.0
        self.information = np.empty((0, 0))
        self._objective, self._step = math.inf, np.zeros_like(self.weights)
        # An equal penalty on all classes, expressed in their differences from the reference class.
        per_term = np.append(
            0, np.ones_like(scales) if spec.standardised else scales**-2.0
        )
        self._penalty = spec.penalty * np.kron(
            np.eye(classes - 1) - 1 / classes, np.diag(per_term)
        )

    def advance(self, sums: np.ndarray, row_count: int, tolerance: float) -> None:
        """Take a Newton step from the current sums, or halve the last step if it overshot."""
        flat_weights = self.weights.ravel()
        size = self.weights.size
        objective = sums[0] + flat_weights @ self._penalty @ flat_weights / 2
        if objective > self._objective * (1 + 1e-10):
            self._step /= 2
            self.weights = self.weights - self._step
            return
        self._objective, self.log_likelihood = objective, float(-sums[0])
        self.information = sums[1 + size :].reshape(size, size) + self._penalty
        # With separable classes, the loss flattens out and has no finite minimum.
        min_curvature = _MIN_CURVATURE * (1 if self.spec.penalty else row_count)
        if not _is_positive_definite(self.information, min_curvature):
            self.finished = True
            return
        gradient = sums[1 : 1 + size] + self._penalty @ flat_weights
        self._step = -np.linalg.solve(self.information, gradient).reshape(
            self.weights.shape
        )
        self.weights = self.weights + self._step
        self.finished = self.converged = bool(np.abs(self._step).max() < tolerance)

    def class_weights(self) -> np.ndarray:
        """Return each class's intercept and raw feature weights, centred to sum to 0 per term."""
        weights = np.vstack([np.zeros(self.weights.shape[1]), self.weights])
        slopes = weights[:, 1:] / self.scales
        raw_weights = np.column_stack([weights[:, 0] - slopes @ self.means, slopes])
        return raw_weights - raw_weights.mean(axis=0)

    def probabilities(self) -> Column:
        """Return an array column of class probabilities."""
        inputs = [F.lit(1.0), *map(as_column, self.spec.features)]
        logits = [
            sum(map(operator.mul, inputs, row)) for row in self.class_weights().tolist()
        ]
        exp_logits = [F.exp(logit - F.array_max(F.array(*logits))) for logit in logits]
        return F.array(*[exp_logit / sum(exp_logits) for exp_logit in exp_logits])


class LogitTable:
    """Training data with no missing values. It is scanned once per pass, so materialize it first.

    ``label`` is the zero-based class index. A ``weight`` column is used if present, and bootstrap
    sampling requires a uniform random ``draw`` column.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], classes: int):
        defaults = {
            name: F.lit(1.0) for name in ("weight", "draw") if name not in rows.columns
        }
        self.rows = rows.withColumns(defaults)
        self.features = list(features)
        self.classes = classes
        self.summary = summarise(rows, features)

    def _one_pass(self, fits: Sequence[LogitFit]) -> list[np.ndarray]:
        means = self.summary.means(self.features)
        scales = self.summary.scales(self.features)
        models = [
            (
                [0, *[1 + self.features.index(name) for name in fit.spec.features]],
                fit.spec.bootstrap,
                fit.weights,
            )
            for fit in fits
        ]

        def aggregate_batch(batch: np.ndarray) -> list[np.ndarray]:
            labels = batch[:, 0].astype(int)
            row_weights = batch[:, 1]
            draws = batch[:, 2]
            design = np.column_stack(
                [np.ones(len(batch)), (batch[:, 3:] - means) / scales]
            )
            sums = []
            for column_indices, bootstrap, weights in models:
                sample_weights = row_weights
                if bootstrap is not None:
                    sample_weights = row_weights * bootstrap_counts(draws, bootstrap)
                row_indices = np.flatnonzero(sample_weights)
                model_design = design[np.ix_(row_indices, column_indices)]
                sums.append(
                    _compute_loss_and_derivatives(
                        model_design,
                        labels[row_indices],
                        sample_weights[row_indices],
                        weights,
                    )
                )
            return sums

        columns = ["label", "weight", "draw", *self.features]
        return fold_batches(
            self.rows, columns, aggregate_batch, lambda a, b: list(map(np.add, a, b))
        )

    def fit(
        self, specs: Sequence[LogitSpec], tolerance: float = 1e-8
    ) -> list[LogitFit]:
        """Fit all models. Those without a unique finite optimum are not marked ``converged``."""
        summary, classes = self.summary, self.classes
        fits = [
            LogitFit(
                spec,
                classes,
                summary.means(spec.features),
                summary.scales(spec.features),
            )
            for spec in specs
        ]
        for _ in range(_MAX_PASSES if summary.count else 0):
            active_fits = [fit for fit in fits if not fit.finished]
            if not active_fits:
                break
            group_size = max(
                1, _SUMS_PER_PASS // max(fit.weights.size for fit in active_fits) ** 2
            )
            for start in range(0, len(active_fits), group_size):
                group = active_fits[start : start + group_size]
                for fit, sums in zip(group, self._one_pass(group)):
                    fit.advance(sums, summary.count, tolerance)
        return fits

    def class_sizes(self) -> list[int]:
        """Return the number of rows in each class."""
        counts = dict(self.rows.groupBy("label").count().collect())
        return [counts.get(label, 0) for label in range(self.classes)]


def null_log_likelihood(class_sizes: Sequence[int]) -> float:
    """Return the maximum log-likelihood of the intercept-only model."""
    return sum(size * math.log(size / sum(class_sizes)) for size in class_sizes if size)


def compute_logit_inference(table: LogitTable, outcomes: Sequence[str]) -> DataFrame:
    """Return unpenalised coefficients for each outcome after the first, with model fit statistics.

    The result is empty if an outcome is absent or no unique finite maximum exists.
    """
    class_sizes, rows = table.class_sizes(), []
    terms = [
        (outcome, term)
        for outcome in outcomes[1:]
        for term in (CONSTANT_TERM, *table.features)
    ]
    if (
        all(class_sizes)
        and (fit := table.fit([LogitSpec(tuple(table.features))])[0]).converged
    ):
        std_errors = np.sqrt(np.diag(np.linalg.inv(fit.information)))
        fit_stats = (
            sum(class_sizes),
            fit.log_likelihood,
            null_log_likelihood(class_sizes),
        )
        estimates = zip(fit.weights.ravel(), std_errors)
        rows = [
            (*term, *estimate, *fit_stats) for term, estimate in zip(terms, estimates)
        ]
    model_ll = F.col("log_likelihood")
    null_ll = F.col("null_log_likelihood")
    lr_statistic = 2 * (model_ll - null_ll)
    dof = F.lit(len(terms) - len(outcomes) + 1)
    return create_small_dataframe(
        table.rows.sparkSession, rows, _INFERENCE_SCHEMA
    ).select(
        "outcome",
        "term",
        "coefficient",
        "std_error",
        z_test_p_value(F.col("coefficient") / F.col("std_error")).alias("p_value"),
        "row_count",
        model_ll,
        null_ll,
        lr_statistic.alias("lr_statistic"),
        chi_squared_p_value(lr_statistic, dof).alias("lr_p_value"),
        (1 - model_ll / null_ll).alias("pseudo_r2"),
        (2 * len(terms) - 2 * model_ll).alias("aic"),
    )
