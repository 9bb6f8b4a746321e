"""Custom pipeline stages compatible with Spark ML persistence."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage with small, JSON-serialisable state, accessed as ``stage["name"]``."""

    state = Param(Params._dummy(), "state", "what the stage has learned or was given")

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(self.state)[name]


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, df in self.instance.tables.items():
            df.write.parquet(f"{path}/{name}")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        stage = super().load(path)
        read_parquet = self.sparkSession.read.parquet
        stage.tables = {
            name: read_parquet(f"{path}/{name}") for name in stage["table_names"]
        }
        return stage


class TableStage(Stage):
    """A stage that also holds DataFrames of any size, saved as Parquet alongside its metadata."""

    def __init__(self, tables: dict[str, DataFrame] | None = None, **state: Any):
        super().__init__(table_names=list(tables or {}), **state)
        self.tables = tables or {}

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class Formula(Stage):
    """Adds ``columns`` given as SQL expressions, then drops the helper columns in ``drop``."""

    def __init__(
        self, columns: dict[str, str] | None = None, drop: tuple[str, ...] = ()
    ):
        super().__init__(columns=columns, drop=list(drop))

    def _transform(self, df: DataFrame) -> DataFrame:
        new_cols = {name: F.expr(sql) for name, sql in self["columns"].items()}
        return df.withColumns(new_cols).drop(*self["drop"])


class ProbabilityArray(Stage):
    """Replaces the vector outputs of a Spark ML classifier with the array ``probabilities``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        converted_df = df.withColumn("probabilities", vector_to_array("probability"))
        return converted_df.drop("probability", "margin")


class FeatureSubset(Stage):
    """Selects the encoded features at the indices in ``places``; see :meth:`undoing` to revert."""

    def _transform(self, df: DataFrame) -> DataFrame:
        indices = array_literal(self["places"], "int")
        values = F.col("feature_values")
        cols = {
            "_all_values": values,
            "feature_values": F.transform(indices, lambda i: values[i]),
        }
        metadata = {"ml_attr": {"num_attrs": len(self["places"])}}
        vector = array_to_vector("feature_values").alias("features", metadata=metadata)
        return df.drop("features").withColumns(cols).select("*", vector)

    def undoing(self) -> Formula:
        """Return a stage that restores the full ``feature_values`` array."""
        return Formula(
            {"feature_values": "_all_values"}, drop=("_all_values", "features")
        )


class LeafAverage(Stage):
    """Replaces ``leaf`` with the mean over trees of the leaf predictions stored in ``answers``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        def average_output(index: int) -> Column:
            lookup = [
                [prediction[index] for prediction in tree] for tree in self["answers"]
            ]
            leaf_values = F.zip_with(
                array_literal(lookup, "array<double>"),
                "leaf",
                lambda tree, leaf: tree[leaf.cast("int")],
            )
            return F.aggregate(leaf_values, F.lit(0.0), lambda acc, x: acc + x) / len(
                lookup
            )

        means = [average_output(index) for index in range(len(self["answers"][0][0]))]
        outputs = (
            {"predicted": means[0]}
            if len(means) == 1
            else {"probabilities": F.array(*means)}
        )
        is_single_tree = dict(df.dtypes)["leaf"] == "double"
        leaves = F.array("leaf") if is_single_tree else vector_to_array("leaf")
        return (
            df.withColumn("leaf", leaves)
            .withColumns(outputs)
            .drop("leaf", "probability")
        )


class Threshold(Stage):
    """Sets ``predicted`` to 1 if class 1's probability is strictly above ``threshold``, else 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        is_positive = F.get("probabilities", 1) > self["threshold"]
        return df.withColumn("predicted", is_positive.cast("int"))
