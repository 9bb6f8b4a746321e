"""Model families, defined as hyperparameter sets that can be compared, tuned and fitted.

Classifiers use balanced class weights. Tree depth is limited so that model size does not grow with
the training set.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import sql_double
from tablewright.ml.boosting import (
    LOG_LOSS,
    SQUARED_ERROR,
    Booster,
    BoostingDataset,
    Run,
    HistogramBooster,
    TreeSettings,
    should_use_histograms,
)
from tablewright.ml.decision_trees import fit_decision_trees, fit_random_forest
from tablewright.ml.logit import LogitSpec, LogitTable
from tablewright.ml.stages import Formula, LeafAverage, ProbabilityArray, TableStage
from tablewright.ml.tasks import LabelCounts, TrainingSet
from tablewright.ml.trees import NodeTotals, compute_leaf_predictions
from tablewright.operators.blocks import BlockLayout
from tablewright.operators.centroids import CentroidLayout
from tablewright.operators.linear_summary import (
    LinearSummary,
    summarise,
    summarise_bootstraps,
)
from tablewright.operators.lookups import join_lookup
from tablewright.operators.neighbours import Distance, NeighbourIndex, as_points
from tablewright.operators.sampling import DEFAULT_SEED
from tablewright.runtime import fitting_slots, materialize, parallel_map

log = logging.getLogger(__name__)

# Tolerance on logistic regression coefficients, for both solvers. The error of Newton's method is
# roughly the square of its last step; L-BFGS monitors the loss, which is off by the squared error.
LOGISTIC_TOLERANCE = 1e-5
# The cost of a Newton pass is quadratic in the number of features.
_MAX_NEWTON_WIDTH = 400
# Above this many dimensions, neighbour search uses centroids instead of a k-d tree.
_MAX_KD_TREE_DIMENSIONS = 12
# Minimum row count at which two trees with different limits share one binning of the data.
_LEAST_ROWS_BINNED_ONCE = 500_000


def build_constant_model(label_counts: LabelCounts) -> Formula:
    """Build a model that always predicts the mean label or the most frequent class."""
    if label_counts.per_class is None:
        return Formula({"predicted": sql_double(label_counts.mean)})
    class_counts = label_counts.per_class or (0,)
    one_hot_sql = ", ".join(
        map(sql_double, np.eye(len(class_counts))[np.argmax(class_counts)])
    )
    return Formula({"probabilities": f"array({one_hot_sql})"})


@dataclass(frozen=True)
class Learner:
    """Base class for model families. ``values_per_task`` is the target cell count per task."""

    values_per_task: ClassVar[int] = 200_000

    def fit(self, training: TrainingSet) -> list[Transformer]:
        """Fit the model and return the stages that turn encoded features into predictions."""
        if not training.labels.can_be_learned:
            return [build_constant_model(training.labels)]
        return self._fit(training)

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        raise NotImplementedError

    def shared_work(self) -> Learner:
        """Return a grouping key; learners with equal keys can share a :meth:`fit_variants` call."""
        return self

    def fit_variants(
        self, variants: Sequence[Learner], training: TrainingSet
    ) -> list[list[Transformer]]:
        """Return the fitted stages of each variant, using as few passes as the family allows."""
        if len(variants) == 1 or not training.labels.can_be_learned:
            return [variant.fit(training) for variant in variants]
        return self._fit_variants(variants, training)

    def _fit_variants(
        self, variants: Sequence[Learner], training: TrainingSet
    ) -> list[list[Transformer]]:
        return [variant.fit(training) for variant in variants]


def _fit_iteratively(
    estimator: LogisticRegression | LinearSVC, rows: DataFrame
) -> Transformer:
    model = estimator.fit(rows)
    summary = model.summary() if callable(model.summary) else model.summary
    if summary.totalIterations >= estimator.getMaxIter():
        estimator_name = type(estimator).__name__
        log.warning(
            "%s did not converge in %d iterations",
            estimator_name,
            estimator.getMaxIter(),
        )
    return model


def build_prediction_stages(
    model: Transformer, is_regression: bool
) -> list[Transformer]:
    """Return stages that add only a Spark ML model's prediction or class probabilities."""
    if is_regression:
        return [model.setPredictionCol("predicted")]
    return [model.setPredictionCol("").setRawPredictionCol(""), ProbabilityArray()]


def build_linear_sql(coefficients: Sequence[float]) -> str:
    """Build linear predictor SQL from an intercept followed by one weight per encoded feature."""
    intercept, *weights = map(sql_double, coefficients)
    terms = [intercept, *[f"feature_values[{i}] * {w}" for i, w in enumerate(weights)]]
    # Parentheses keep a wide model's expression tree shallow enough for the analyser's stack.
    groups = (terms[start : start + 20] for start in range(0, len(terms), 20))
    return " + ".join(f"({' + '.join(group)})" for group in groups)


def fit_binary_logistic_coefficients(
    training: TrainingSet, model_params: Sequence[tuple[float, int | None]]
) -> list[list[float]]:
    """Return a logistic model's intercept and weights for each ``(c, bootstrap)`` pair."""
    feature_names = tuple(training.value_names)
    # One weight vector is the difference of two per-class ones, which doubles the penalty.
    specs = [
        LogitSpec(feature_names, 2 / c, False, bootstrap)
        for c, bootstrap in model_params
    ]
    table = LogitTable(training.as_columns(), feature_names, classes=2)
    fits = table.fit(specs, math.sqrt(LOGISTIC_TOLERANCE))
    if num_unconverged := sum(not fit.converged for fit in fits):
        log.warning(
            "%d of %d logistic models did not converge", num_unconverged, len(fits)
        )
    return [(2 * fit.class_weights()[1]).tolist() for fit in fits]


@dataclass(frozen=True)
class Baseline(Learner):
    """A baseline that always predicts the most frequent class or the mean label."""

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        return [build_constant_model(training.labels)]


@dataclass(frozen=True)
class Logistic(Learner):
    """Binary or multinomial logistic regression; ``c`` is the inverse of its L2 penalty."""

    c: float = 1.0
    iterations: int = 300

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.c * training.labels.rows),
            standardization=False,
            maxIter=self.iterations,
            tol=LOGISTIC_TOLERANCE**2,
        )
        return build_prediction_stages(
            _fit_iteratively(estimator, training.rows), is_regression=False
        )

    def shared_work(self) -> Learner:
        return Logistic()

    def _fit_variants(
        self, variants: Sequence[Logistic], training: TrainingSet
    ) -> list[list[Transformer]]:
        if len(training.labels.per_class) > 2 or training.width > _MAX_NEWTON_WIDTH:
            return super()._fit_variants(variants, training)
        variant_coefs = fit_binary_logistic_coefficients(
            training, [(variant.c, None) for variant in variants]
        )
        prob_exprs = [
            f"1 / (1 + exp(-({build_linear_sql(coefs)})))" for coefs in variant_coefs
        ]
        return [
            [Formula({"probabilities": f"array(1 - {prob}, {prob})"})]
            for prob in prob_exprs
        ]


@dataclass(frozen=True)
class LinearSvm(Learner):
    """A linear SVM classifier, with probabilities calibrated by a logistic fit to its margin."""

    c: float = 1.0
    iterations: int = 100

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        estimator = LinearSVC(
            weightCol="weight",
            regParam=1 / (self.c * training.labels.rows),
            standardization=False,
            maxIter=self.iterations,
            rawPredictionCol="margin",
        )
        svm_model = _fit_iteratively(estimator, training.rows)
        margins_df = svm_model.setPredictionCol("").transform(training.rows)
        calibrator = LogisticRegression(featuresCol="margin", weightCol="weight").fit(
            margins_df
        )
        return [svm_model, *build_prediction_stages(calibrator, is_regression=False)]


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Single-pass linear regression, or ridge regression if ``penalty`` is set.

    Setting ``bags`` averages the fits to that many bootstrap samples, still in a single pass.
    """

    penalty: float = 0.0
    bags: int = 0

    def _line(self, summary: LinearSummary) -> list[float]:
        *feature_names, target = summary.names
        if self.penalty:
            (fit,) = summary.ridge_fits(feature_names, target, [self.penalty])
        else:
            fit = summary.ordinary_fit(feature_names, target)
        return [fit.intercept, *fit.coefficients]

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        return self._fit_variants([self], training)[0]

    def shared_work(self) -> Learner:
        return replace(self, penalty=0.0)

    def _fit_variants(
        self, variants: Sequence[LeastSquares], training: TrainingSet
    ) -> list[list[Transformer]]:
        df = training.as_columns()
        columns = [*training.value_names, "label"]
        if self.bags:
            summaries = summarise_bootstraps(df, columns, "draw", self.bags)
        else:
            summaries = [summarise(df, columns)]
        variant_coefs = (
            [v._line(summary) for summary in summaries if summary.count]
            for v in variants
        )
        return [
            [Formula({"predicted": build_linear_sql(np.mean(coefs, axis=0))})]
            for coefs in variant_coefs
        ]


@dataclass(frozen=True)
class Tree(Learner):
    """A decision tree with minimum row counts for a leaf and for splitting a node."""

    min_leaf: int = 1
    min_split: int = 2
    max_depth: int = 10

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        return self._fit_pruned([self], training)[0]

    def shared_work(self) -> Learner:
        return Tree()

    def _fit_variants(
        self, variants: Sequence[Tree], training: TrainingSet
    ) -> list[list[Transformer]]:
        groups = defaultdict(list)
        for variant in variants:
            groups[replace(variant, min_split=2)].append(variant)
        # Spark ML re-bins the data for every tree, so more trees lower the shared binning threshold.
        is_large = training.labels.rows * len(groups) >= 2 * _LEAST_ROWS_BINNED_ONCE
        if is_large and len(groups) > 1 and len(training.labels.per_class or ()) <= 2:
            limits = [(v.max_depth, v.min_leaf, v.min_split) for v in variants]
            with fitting_slots:
                return fit_decision_trees(training, limits)

        def fit_group(unpruned: Tree) -> dict[Tree, list[Transformer]]:
            with fitting_slots:
                return dict(
                    zip(
                        groups[unpruned],
                        unpruned._fit_pruned(groups[unpruned], training),
                    )
                )

        stages_by_variant = ChainMap(*parallel_map(fit_group, groups))
        return [stages_by_variant[variant] for variant in variants]

    def _fit_pruned(
        self, variants: Sequence[Tree], training: TrainingSet
    ) -> list[list[Transformer]]:
        """Fit one tree, then prune it to each variant's ``min_split``.

        Spark ML has no ``min_split``, but no split depends on its descendants, so pruning gives the
        same tree as enforcing the limit during training.
        """
        estimator_cls = (
            DecisionTreeRegressor if training.is_regression else DecisionTreeClassifier
        )
        tree = estimator_cls(
            weightCol="weight",
            minInstancesPerNode=self.min_leaf,
            maxDepth=self.max_depth,
            seed=DEFAULT_SEED,
        ).fit(training.rows)
        stages = build_prediction_stages(tree, training.is_regression)
        if all(variant.min_split <= 2 * self.min_leaf for variant in variants):
            return [stages] * len(variants)

        classes = range(len(training.labels.per_class or ()))
        targets = [f"double(label = {class_index})" for class_index in classes] or [
            "label"
        ]
        nodes = NodeTotals(
            tree.setLeafCol("leaf").setPredictionCol(""), training.rows, targets
        )
        return [
            [tree, LeafAverage(answers=[nodes.answers(v.min_split)])] for v in variants
        ]


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest trained in shared passes; ``features_per_split="all"`` gives bagging."""

    values_per_task: ClassVar[int] = 10_000

    trees: int = 100
    min_leaf: int = 5
    max_depth: int = 7
    features_per_split: str = "auto"
    min_split: int = 2

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        default_fraction = (
            1 / 3 if training.is_regression else 1 / math.sqrt(training.width)
        )
        feature_fractions = {
            "all": 1.0,
            "auto": default_fraction if self.trees > 1 else 1.0,
        }
        # Every tree reads every feature, so wider tables lower the shared binning threshold.
        is_large = training.labels.rows * training.width >= _LEAST_ROWS_BINNED_ONCE
        is_single_output = len(training.labels.per_class or ()) <= 2
        if (
            is_large
            and is_single_output
            and self.features_per_split in feature_fractions
        ):
            limits = (self.max_depth, self.min_leaf, self.min_split)
            return [
                fit_random_forest(
                    training,
                    self.trees,
                    limits,
                    feature_fractions[self.features_per_split],
                )
            ]

        estimator_cls = (
            RandomForestRegressor if training.is_regression else RandomForestClassifier
        )
        estimator = estimator_cls(
            weightCol="weight",
            numTrees=self.trees,
            minInstancesPerNode=self.min_leaf,
            maxDepth=self.max_depth,
            featureSubsetStrategy=self.features_per_split,
            seed=DEFAULT_SEED,
        )
        forest = estimator.fit(training.rows)
        stages = build_prediction_stages(forest, training.is_regression)
        if self.min_split <= 2 * self.min_leaf:
            return stages
        predictions = compute_leaf_predictions(forest, self.min_split)
        return [
            forest.setLeafCol("leaf").setPredictionCol(""),
            LeafAverage(answers=predictions),
        ]


@dataclass(frozen=True)
class Boosted(Learner):
    """Up to ``trees`` gradient-boosted trees, truncated to the best iteration on a holdout set.

    Training stops early after ``patience`` consecutive trees without a lower holdout loss, and
    warns if it reaches the tree limit first. ``step`` is the learning rate for each Newton step.
    Each tree samples ``row_share`` of the rows, and each split ``feature_share`` of the features.
    """

    trees: int = 1_000
    max_depth: int = 3
    step: float = 0.3
    min_leaf: int = 20
    holdout: float = 0.1
    patience: int = 5
    row_share: float = 1.0
    feature_share: float = 1.0

    @property
    def _settings(self) -> TreeSettings:
        sampling_fractions = (self.row_share, self.feature_share)
        return TreeSettings(
            self.step, self.max_depth, self.min_leaf, *sampling_fractions
        )

    def _rows(self, training: TrainingSet) -> BoostingDataset:
        if not training.is_regression and len(training.labels.per_class) > 2:
            raise ValueError(
                "Boosted trees tell two classes apart; wrap them in OneAgainstRest"
            )
        loss = SQUARED_ERROR if training.is_regression else LOG_LOSS
        return BoostingDataset(training.rows, loss, self.holdout)

    def booster(self, training: TrainingSet) -> Run:
        """Create an untrained booster with these settings."""
        dataset = self._rows(training)
        if dataset.is_large:
            return HistogramBooster(
                dataset, self._settings, dataset.in_blocks(self.row_share < 1)
            )
        return Booster(dataset, self._settings)

    def shares_passes(self, folds: Sequence[TrainingSet]) -> bool:
        """Return whether the boosters for these folds can be trained in shared passes."""
        train_fraction = 1 - self.holdout
        return all(
            fold.labels.can_be_learned
            and should_use_histograms(train_fraction * fold.labels.rows, fold.width)
            for fold in folds
        )

    @contextmanager
    def boosters(
        self, folds: Sequence[TrainingSet]
    ) -> Iterator[list[HistogramBooster]]:
        """Yield one booster per fold; they can share passes over the data within the context."""
        first, *others = datasets = parallel_map(self._rows, folds)
        with fitting_slots, closing(
            first.in_blocks(self.row_share < 1, others)
        ) as blocks:
            yield HistogramBooster.one_per_table(datasets, self._settings, blocks)

    def best_stages(self, booster: Run) -> list[Transformer]:
        """Return the stages for a trained booster's best iteration."""
        if (
            booster.has_holdout
            and len(booster.rounds) - booster.best_count < self.patience
        ):
            log.warning(
                "Boosting was still improving at its limit of %d trees", self.trees
            )
        return [booster.best_model()]

    def finish(self, booster: Run) -> list[Transformer]:
        """Train a booster to completion and return the stages for its best iteration."""
        booster.grow(self.trees, self.patience)
        return self.best_stages(booster)

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        return self._fit_variants([self], training)[0]

    def fit_folds(self, folds: Sequence[TrainingSet]) -> list[list[Transformer]]:
        """Return each fold's fitted stages, using only as many passes as the longest run needs."""
        with self.boosters(folds) as runs:
            HistogramBooster.grow_together(
                [(run, self.trees, self.patience) for run in runs]
            )
        return list(map(self.best_stages, runs))

    def shared_work(self) -> Learner:
        return Boosted(holdout=self.holdout)

    def fit_side_by_side(
        self,
        variants: Sequence[Boosted],
        training: TrainingSet,
        force_shared_passes: bool = False,
    ) -> list[tuple[Run, list[Transformer]]]:
        """Fit each variant with this learner's ``holdout`` and return its run and best stages.

        Variants share passes over the data if the table is large or ``force_shared_passes`` is set.
        """
        dataset = self._rows(training)

        def fit_independently(variant: Boosted) -> tuple[Run, list[Transformer]]:
            with fitting_slots:
                run = Booster(dataset, variant._settings)
                return run, variant.finish(run)

        if not (dataset.is_large or force_shared_passes):
            return parallel_map(fit_independently, variants)
        subsamples_rows = any(v.row_share < 1 for v in variants)
        with fitting_slots, closing(dataset.in_blocks(subsamples_rows)) as blocks:
            runs = [
                (HistogramBooster(dataset, v._settings, blocks), v) for v in variants
            ]
            HistogramBooster.grow_together(
                [(run, v.trees, v.patience) for run, v in runs]
            )
        return [(run, v.best_stages(run)) for run, v in runs]

    def _fit_variants(
        self, variants: Sequence[Boosted], training: TrainingSet
    ) -> list[list[Transformer]]:
        """Train all variants in shared passes; on small tables, subsampling uses Spark ML."""
        subsamples = any(min(v.row_share, v.feature_share) < 1 for v in variants)
        results = self.fit_side_by_side(
            variants, training, len(variants) > 1 and not subsamples
        )
        return [stages for _, stages in results]


@dataclass(frozen=True)
class SparkGbt(Learner):
    """Spark ML's built-in gradient boosting with a fixed number of ``trees``.

    It does not support patience-based early stopping or resuming, but it preprocesses the data
    once instead of once per tree, which dominates the cost on wide tables.
    """

    trees: int = 30
    max_depth: int = 3
    step: float = 0.15
    min_leaf: int = 20

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        estimator = (GBTRegressor if training.is_regression else GBTClassifier)(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.step,
            minInstancesPerNode=self.min_leaf,
            seed=DEFAULT_SEED,
        )
        return build_prediction_stages(
            estimator.fit(training.rows), training.is_regression
        )


class NeighbourFinder(TableStage):
    """Adds a ``column`` that lists the label and distance of each row's nearest training rows.

    Input that already has the column is returned unchanged, so several models can share one search.
    """

    def _transform(self, rows: DataFrame) -> DataFrame:
        if self["column"] in rows.columns:
            return rows
        rows = materialize(rows.withColumn("_spot", F.xxhash64("feature_values")))
        queries_df = as_points(rows, "_spot", F.col("feature_values")).dropDuplicates(
            ["id"]
        )
        layout_cls = (
            CentroidLayout if self["width"] > _MAX_KD_TREE_DIMENSIONS else BlockLayout
        )
        index = NeighbourIndex(self.tables["donors"], self["count"], layout_cls)
        neighbours_df = index.nearest(
            queries_df, Distance(self["distance"]), reach=self["reach"]
        )
        sorted_neighbours = F.sort_array(
            F.collect_list(F.struct("rank", "distance", "value"))
        )
        lookup_df = neighbours_df.groupBy(F.col("id").alias("_spot")).agg(
            sorted_neighbours.alias(self["column"])
        )
        return join_lookup(rows, lookup_df, ["_spot"]).drop("_spot")


@dataclass(frozen=True)
class KNearestNeighbours(Learner):
    """The vote or mean of the ``count`` nearest neighbours, with uniform or inverse-distance weights.

    ``balanced`` weights all classes equally. A ``reach`` below 1 makes the search approximate;
    at 0, only the block containing the query point is searched.
    """

    count: int = 5
    by_distance: bool = False
    distance: str = "euclidean"
    balanced: bool = False
    reach: float = 1.0

    def vote(self, column: str, label_counts: LabelCounts) -> Formula:
        """Build the prediction formula for a ``column`` added by :class:`NeighbourFinder`.

        With distance weighting, if any neighbours are at distance 0, only those contribute.
        """
        distance_weight = (
            f"IF({column}[0].distance = 0, double(one.distance = 0), 1 / one.distance)"
        )
        neighbours = f"slice({column}, 1, {self.count})"
        weight = distance_weight if self.by_distance else "1"

        def weighted_sum(value: str) -> str:
            return (
                f"aggregate({neighbours}, 0D, (sum, one) -> sum + {weight} * {value})"
            )

        if label_counts.per_class is None:
            return Formula(
                {"predicted": f"{weighted_sum('one.value')} / {weighted_sum('1')}"}
            )
        sizes = [
            max(size, 1) if self.balanced else 1 for size in label_counts.per_class
        ]
        votes = [
            f"{weighted_sum(f'int(one.value = {label})')} / {size}"
            for label, size in enumerate(sizes)
        ]
        probabilities_sql = ", ".join(
            f"{vote} / ({' + '.join(votes)})" for vote in votes
        )
        return Formula({"probabilities": f"array({probabilities_sql})"})

    def _fit(self, training: TrainingSet) -> list[Transformer]:
        finder, vote = self._fit_variants([self], training)[0]
        return [finder, vote, Formula({}, drop=(finder["column"],))]

    def shared_work(self) -> Learner:
        return KNearestNeighbours(distance=self.distance, reach=self.reach)

    def _fit_variants(
        self, variants: Sequence[KNearestNeighbours], training: TrainingSet
    ) -> list[list[Transformer]]:
        finder = NeighbourFinder(
            {
                "donors": as_points(
                    training.rows, "draw", F.col("feature_values"), "label"
                )
            },
            column=f"_neighbours_{uuid.uuid4().hex}",
            count=max(variant.count for variant in variants),
            width=training.width,
            distance=self.distance,
            reach=self.reach,
        )
        return [
            [finder, variant.vote(finder["column"], training.labels)]
            for variant in variants
        ]
