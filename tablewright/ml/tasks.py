"""Prediction task definitions and the training sets that learners are fitted on."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, as_column, quoted
from tablewright.functions.random import seeded_uniform
from tablewright.ml.preparation import FeatureEncoder, FeatureRoles
from tablewright.runtime import materialize, collect_single_row

_MAX_VALUES_PER_TASK = 8_000_000


@dataclass(frozen=True)
class LabelCounts:
    """A training set's row count, mean label and, for classification, class counts."""

    rows: int
    mean: float
    per_class: tuple[int, ...] | None

    @property
    def can_be_learned(self) -> bool:
        """Whether there are at least two rows and, for classification, at least two classes."""
        return self.rows > 1 and (
            self.per_class is None or max(self.per_class) < self.rows
        )

    def balancing_weight(self) -> Column:
        """Return a sample weight that balances the classes and has a mean of 1."""
        if self.per_class is None:
            return F.lit(1.0)
        num_classes = sum(count > 0 for count in self.per_class)
        weights = [
            self.rows / (num_classes * count) if count else 0.0
            for count in self.per_class
        ]
        return F.get(array_literal(weights, "double"), F.col("label").cast("int"))


@dataclass(frozen=True)
class Task:
    """Predict ``target`` from ``features``: classification with ``classes``, else regression."""

    key: tuple[str, ...]
    target: str
    features: FeatureRoles
    classes: tuple[object, ...] | None = None

    @property
    def strata(self) -> list[str]:
        """The columns used to stratify splits and folds."""
        return [] if self.classes is None else [self.target]

    @property
    def answer(self) -> str:
        """The name of a fitted model's output column."""
        return "predicted" if self.classes is None else "probabilities"

    @property
    def columns(self) -> list[str]:
        """The key, target and input columns, deduplicated."""
        input_cols = [*self.features.numbers, *self.features.texts]
        return list(dict.fromkeys([*self.key, self.target, *input_cols]))

    def label(self) -> Column:
        """Return the target as a double: its value for regression, otherwise its class index."""
        target = as_column(self.target)
        if self.classes is None:
            return target.cast("double")
        return (
            F.nullif(F.array_position(F.lit(list(self.classes)), target), F.lit(0))
            - 1.0
        )

    def draw(self) -> Column:
        """Return the seeded uniform value used for all per-row sampling during training."""
        return seeded_uniform(self.key, "fit")

    def class_at(self, index: Column) -> Column:
        """Return the class at the given index."""
        return F.get(F.lit(list(self.classes)), index)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a non-null label and select the task's columns."""
        return df.filter(self.label().isNotNull()).select(*map(quoted, self.columns))

    def arrange(self, df: DataFrame, values_per_task: int) -> DataFrame:
        """Add ``label`` and a uniform ``draw``, then repartition and materialize for reuse.

        Ordering and partitioning depend only on the keys and row count, so a seeded fit is
        reproducible regardless of file layout. Every training pass incurs per-task overhead, so
        the partition count grows with the square root of the data size, then linearly once
        partitions reach their size limit.
        """
        num_values = df.count() * len(df.columns)
        min_partitions = num_values / _MAX_VALUES_PER_TASK
        num_partitions = math.ceil(
            max(1, math.sqrt(num_values / values_per_task), min_partitions)
        )
        labelled_df = df.withColumns({"label": self.label(), "draw": self.draw()})
        return materialize(
            labelled_df.repartition(num_partitions, "draw").sortWithinPartitions("draw")
        )

    def count_labels(
        self, df: DataFrame, train_filters: Sequence[Column]
    ) -> list[LabelCounts]:
        """Compute label counts for each filter in one pass. Requires a ``label`` column."""
        label = F.col("label")
        class_indices = range(len(self.classes or ()))
        agg_exprs = [
            F.struct(
                F.count_if(condition),
                F.avg(F.when(condition, label)),
                *[F.count_if(condition & (label == index)) for index in class_indices],
            )
            for condition in train_filters
        ]
        return [
            LabelCounts(
                count,
                mean or 0.0,
                None if self.classes is None else tuple(class_counts),
            )
            for count, mean, *class_counts in collect_single_row(df.agg(*agg_exprs))
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows with a ``label``, a class-balancing ``weight`` and a uniform ``draw``."""

    rows: DataFrame
    width: int
    labels: LabelCounts

    @staticmethod
    def encode(
        df: DataFrame, encoder: FeatureEncoder, label_counts: LabelCounts
    ) -> TrainingSet:
        """Encode the output of :meth:`Task.arrange` and add class-balancing weights."""
        weight = label_counts.balancing_weight().alias("weight")
        label = F.col("label")
        if label_counts.per_class:
            # Keep a probability entry for every declared class, even if a fold is missing one.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(label_counts.per_class)}
            }
            label = label.alias("label", metadata=metadata)
        cols = ["features", "feature_values", label, weight, "draw"]
        return TrainingSet(
            encoder.transform(df).select(*cols), len(encoder.names), label_counts
        )

    @property
    def is_regression(self) -> bool:
        """Whether the label is continuous rather than categorical."""
        return self.labels.per_class is None

    @property
    def value_names(self) -> list[str]:
        """The feature column names used by :meth:`as_columns`."""
        return [f"x{index}" for index in range(self.width)]

    def as_columns(self) -> DataFrame:
        """Return the training data with one column per feature."""
        exprs = [
            f"feature_values[{i}] AS {name}" for i, name in enumerate(self.value_names)
        ]
        return self.rows.selectExpr(*exprs, "label", "weight", "draw")
