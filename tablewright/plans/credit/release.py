"""Release default-risk models with features, regularisation and threshold tuned per cohort."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.ensembles import BaggedLogistic
from tablewright.ml.learners import Logistic
from tablewright.ml.ridge_elimination import eliminate_with_ridge
from tablewright.ml.search import grid
from tablewright.ml.training import release_model, filter_split
from tablewright.ml.tuned import Recipe, tune_classifier
from tablewright.operators.reshaping import union_all
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, TARGET
from tablewright.plans.credit.coverage import FULL_HISTORY, NO_HISTORY
from tablewright.plans.credit.decisions import Decision
from tablewright.plans.credit.feature_selection import split_cohort, wide_task
from tablewright.plans.credit.wide_table import stored_wide_table
from tablewright.runtime import parallel_map, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

_SCORES_SCHEMA = """
    sk_id_curr bigint, cohort string, target int, split string, feature_count int, c double,
    threshold double, probability double, predicted int
"""


@job
def default_model_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    step: float = 0.0,
    folds: int = 5,
    trial_count: int = 20,
) -> DataFrame:
    """Select features, tune, set the threshold and save a default-risk model per history cohort.

    Training reads only the wide table, which is built first unless it exists in ``prepared_dir``.
    Recursive feature elimination drops one feature per iteration, or the fraction ``step`` if
    given. Features are ranked by ridge coefficient because the released model is also linear.
    The reloaded model then scores every applicant in both cohorts, labelled or not. A cohort
    whose training data is missing a class produces no model and no rows.
    """
    output = OutputFolder(spark, output_dir)
    wide_df = stored_wide_table(spark, data_dir, output, prepared_dir)
    param_grid = grid(c=np.geomspace(0.01, 1000, trial_count).tolist())
    task = wide_task(wide_df)
    eliminate_features = partial(eliminate_with_ridge, step=step)
    recipe = Recipe(eliminate_features, param_grid, Logistic, BaggedLogistic, folds)

    def release_cohort_model(cohort: str) -> DataFrame:
        model_name = f"tuned_{cohort}"
        cohort_df = split_cohort(wide_df, cohort)
        tuned = tune_classifier(
            filter_split(cohort_df, "train"), task, recipe, output, model_name
        )
        if tuned is None:
            return create_small_dataframe(spark, [], _SCORES_SCHEMA)
        model = PipelineModel(
            [*tuned.model.stages, Decision(threshold=tuned.threshold)]
        )
        reduced_task = replace(
            task, features=task.features.within(model.stages[0].inputs)
        )
        return release_model(
            model,
            cohort_df.select(*reduced_task.columns, "split"),
            reduced_task,
            output,
            model_name,
        ).select(
            KEY,
            F.lit(cohort).alias("cohort"),
            TARGET,
            "split",
            F.lit(len(tuned.features)).alias("feature_count"),
            F.lit(tuned.settings["c"]).alias("c"),
            F.lit(tuned.threshold).alias("threshold"),
            F.get("probabilities", 1).alias("probability"),
            "predicted",
        )

    return union_all(parallel_map(release_cohort_model, [FULL_HISTORY, NO_HISTORY]))
