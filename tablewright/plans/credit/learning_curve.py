"""Per-iteration learning curves for a boosted default-risk model, with and without subsampling."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.learners import Boosted
from tablewright.ml.preparation import fit_encoder
from tablewright.ml.tasks import TrainingSet
from tablewright.ml.training import save_model
from tablewright.plans import job
from tablewright.plans.credit.applications import read_labelled
from tablewright.plans.credit.screening import numeric_task
from tablewright.runtime import collect_single_row, parallel_map, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

_CURVE_SCHEMA = """
    row_pct int, feature_pct int, tree_count int, train_loss double, holdout_loss double,
    best boolean
"""


@job
def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: int = 10,
    trees: int = 1_000,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    row_pct: int = 40,
    feature_pct: int = 40,
) -> DataFrame:
    """Return class-balanced training and holdout log loss per boosting round for four runs.

    Runs use all rows or ``row_pct`` percent per tree, and all features or ``feature_pct`` percent
    per split. A run stops early after ``patience`` rounds without improving its best holdout loss,
    and its model is saved with the ``best`` number of trees. All runs share the same 10% holdout.
    """
    output = OutputFolder(spark, output_dir)
    applications_df = read_labelled(spark, data_dir)
    task = numeric_task(applications_df)
    labelled_df = task.arrange(task.labelled(applications_df), Boosted.values_per_task)
    min_draw, max_draw = collect_single_row(
        labelled_df.agg(F.min("draw"), F.max("draw"))
    )
    if min_draw == max_draw:
        return create_small_dataframe(spark, [], _CURVE_SCHEMA)
    holdout_fraction = min(max(Boosted.holdout, math.nextafter(min_draw, 1)), max_draw)
    learner = Boosted(
        trees, max_depth, learning_rate, holdout=holdout_fraction, patience=patience
    )
    is_holdout = F.col("draw") < holdout_fraction
    encoder = fit_encoder(labelled_df.filter(~is_holdout), task.features, scaled=False)
    train_counts, holdout_counts = task.count_labels(
        labelled_df, [~is_holdout, is_holdout]
    )
    encoded_set = TrainingSet.encode(labelled_df, encoder, train_counts)
    weight = F.when(is_holdout, holdout_counts.balancing_weight()).otherwise(
        F.col("weight")
    )
    training_set = replace(
        encoded_set, rows=encoded_set.rows.withColumn("weight", weight)
    )

    sampling_grid = list(dict.fromkeys(product((100, row_pct), (100, feature_pct))))
    variants = [
        replace(learner, row_share=a / 100, feature_share=b / 100)
        for a, b in sampling_grid
    ]
    fit_results = dict(
        zip(sampling_grid, learner.fit_side_by_side(variants, training_set))
    )

    def save_model_and_build_curve(sampling_pcts: tuple[int, int]) -> list[tuple]:
        run, stages = fit_results[sampling_pcts]
        model = PipelineModel([encoder, *stages])
        save_model(model, output, "boosted_rows_{}_features_{}".format(*sampling_pcts))
        return [
            (
                *sampling_pcts,
                tree_count,
                metrics.training_loss,
                metrics.held_out_loss,
                tree_count == run.best_count,
            )
            for tree_count, metrics in enumerate(run.rounds, start=1)
        ]

    curves = parallel_map(save_model_and_build_curve, sampling_grid)
    return create_small_dataframe(
        spark, [row for points in curves for row in points], _CURVE_SCHEMA
    )
