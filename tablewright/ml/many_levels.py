"""One-hot encoding for string columns whose cardinality is too high for a query plan or the driver.

Levels are kept in a lookup table and joined to the data, with skewed levels spread across tasks.
Each row is encoded as its non-zero indices, and the coefficients are stored in the lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted, sql_string_literal
from tablewright.ml.learners import build_linear_sql
from tablewright.ml.preparation import fit_encoder
from tablewright.ml.stages import Formula, TableStage
from tablewright.ml.tasks import Task
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.reshaping import melt
from tablewright.operators.sparse_ridge import SparseDesign
from tablewright.runtime import run_in_parallel, materialize


class LevelLookup(TableStage):
    """Adds ``level_values``, an array of the ``field`` looked up for each input column's level.

    The ``levels`` table maps each ``feature`` and ``level`` to its ``column`` index and
    ``training_count``. Nulls are imputed with the most frequent level; unseen levels map to null.
    """

    @staticmethod
    def learn(df: DataFrame, columns: Sequence[str]) -> LevelLookup:
        """Assign each level a zero-based column index in descending order of frequency."""
        counts_df = materialize(
            melt(df, columns, kind="string").groupBy("feature", "value").count()
        )
        mode = F.expr("min_by(value, struct(-count, value))")
        fill_values = dict.fromkeys(columns) | dict(
            counts_df.dropna().groupBy("feature").agg(mode).collect()
        )
        fill_map_sql = f"map({', '.join(sql_string_literal(text) for pair in fill_values.items() for text in pair)})"
        imputed_df = counts_df.selectExpr(
            "feature", f"coalesce(value, {fill_map_sql}[feature]) AS level", "count"
        )
        totals_df = (
            imputed_df.dropna()
            .groupBy("feature", "level")
            .agg(F.sum("count").alias("count"))
        )
        levels_df = with_row_numbers(
            totals_df, [], [-F.col("count"), "feature", "level"]
        ).selectExpr(
            "feature", "level", "row_number - 1 AS column", "count AS training_count"
        )
        return LevelLookup(
            {"levels": levels_df}, fills=list(fill_values.items()), field="column"
        )

    def with_coefficients(self, coefficients: np.ndarray) -> LevelLookup:
        """Return a copy that looks up each level's ``coefficient``, matched by column index."""
        arrow_table = pa.table(
            {"column": np.arange(len(coefficients)), "coefficient": coefficients}
        )
        levels_df = self.tables["levels"]
        coefficients_df = levels_df.sparkSession.createDataFrame(arrow_table).hint(
            "merge"
        )
        tables = {"levels": materialize(levels_df.join(coefficients_df, "column"))}
        return LevelLookup(tables, fills=self["fills"], field="coefficient")

    def _transform(self, df: DataFrame) -> DataFrame:
        value_cols = [f"_value{i}" for i in range(len(self["fills"]))]
        for (name, fill_value), value_col in zip(self["fills"], value_cols):
            levels_df = self.tables["levels"].filter(F.col("feature") == name)
            lookup_df = levels_df.selectExpr(
                "level AS _level", f"{self['field']} AS {value_col}"
            )
            join_key = F.expr(
                f"coalesce(string({quoted(name)}), {sql_string_literal(fill_value)})"
            )
            df = join_lookup(df.withColumn("_level", join_key), lookup_df, ["_level"])
        return df.withColumn("level_values", F.array(*value_cols)).drop(
            "_level", *value_cols
        )


def fit_ridge_with_levels(
    df: DataFrame,
    task: Task,
    high_cardinality_cols: Sequence[str],
    penalty: float = 1.0,
) -> PipelineModel:
    """Fit ridge regression on the task's features and one-hot encoded ``high_cardinality_cols``.

    Minimises the squared errors plus ``penalty`` times the squared coefficients, with an unpenalised
    intercept. The model adds ``predicted`` and ``unseen_count``, the number of unseen levels.
    """
    df = df.withColumn("label", task.label()).filter("label IS NOT NULL")
    encoder, level_lookup = run_in_parallel(
        lambda: fit_encoder(df, task.features),
        lambda: LevelLookup.learn(df, high_cardinality_cols),
    )
    encoded_df = encoder.transform(level_lookup.transform(df))
    shape = (
        len(encoder.names),
        len(high_cardinality_cols),
        level_lookup.tables["levels"].count(),
    )
    design = SparseDesign(encoded_df.withColumn("ones", F.col("level_values")), *shape)
    dense_coefs, level_coefs = np.split(design.ridge(penalty), [1 + len(encoder.names)])
    effects_sql = (
        "aggregate(array_compact(level_values), 0D, (total, effect) -> total + effect)"
    )
    output_exprs = {
        "predicted": f"{build_linear_sql(dense_coefs)} + {effects_sql}",
        "unseen_count": "size(level_values) - size(array_compact(level_values))",
    }
    coef_lookup = level_lookup.with_coefficients(level_coefs)
    return PipelineModel(
        [coef_lookup, encoder, Formula(output_exprs, drop=("level_values",))]
    )
