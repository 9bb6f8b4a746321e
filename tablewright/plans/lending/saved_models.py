"""Use the saved lending models to score open loans, explain predictions and compare challengers.

In all these jobs, ``prepared_dir`` is the output folder of the cleaning jobs and ``trained_dir``
is that of the training jobs. If either is omitted, the corresponding jobs are run first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.ml import explain
from tablewright.ml.ensembles import Voting
from tablewright.ml.evaluation import evaluate
from tablewright.ml.learners import Boosted, Logistic, KNearestNeighbours, Tree
from tablewright.ml.training import (
    HEADLINE_METRICS,
    fit_model,
    load_model,
    filter_split,
)
from tablewright.operators.cleaning import split_by_known_levels
from tablewright.operators.metrics import threshold_outcomes
from tablewright.operators.reshaping import union_tagged
from tablewright.plans import job
from tablewright.plans.lending.acceptance import (
    ACCEPTANCE_TASK,
    acceptance_model,
    split_decisions,
)
from tablewright.plans.lending.cleaning import load_accepted_loans, prepare_loans
from tablewright.plans.lending.columns import ORDERED_LEVELS
from tablewright.plans.lending.models import (
    RATE_MODEL,
    RATE_TASK,
    STATUS_MODEL,
    STATUS_TASK,
    finished_loans,
    interest_rate_model,
    loan_status_model,
    split_for_training,
)
from tablewright.plans.services import ACCEPTANCE
from tablewright.runtime import (
    run_in_parallel,
    materialize,
    parallel_map,
    create_small_dataframe,
)
from tablewright.sources.outputs import OutputFolder

OPEN_STATUSES = ("Current", "Delayed")
CLASSIFIER_TASKS = {ACCEPTANCE: ACCEPTANCE_TASK, STATUS_MODEL: STATUS_TASK}
CLASSIFIER_JOBS = (acceptance_model, loan_status_model)
_SHARED_VOTING_LEARNERS = {
    "neighbours": KNearestNeighbours(count=25),
    "tree": Tree(min_leaf=20, max_depth=5),
}
VOTING_LEARNERS = {
    ACCEPTANCE: _SHARED_VOTING_LEARNERS,
    STATUS_MODEL: {**_SHARED_VOTING_LEARNERS, "logistic": Logistic()},
}


def _train(
    jobs: Sequence[Callable],
    data_dir: str,
    output: OutputFolder,
    prepared_dir: str | None = None,
) -> str:
    job_args = (output.spark, data_dir, output.root)
    parallel_map(
        lambda train_job: train_job(*job_args, prepared_dir=prepared_dir), jobs
    )
    return output.root


@job
def score_open_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Score each open loan's charge-off risk and compare its actual and predicted interest rates.

    Loans with an unknown ordinal level are quarantined. Features dropped by cleaning are set to null.
    """
    output = OutputFolder(spark, output_dir)
    prepared_dir = prepared_dir or prepare_loans(
        spark, data_dir, output, refusals=False
    )
    train_jobs = (loan_status_model, interest_rate_model)
    artifacts = OutputFolder(
        spark, trained_dir or _train(train_jobs, data_dir, output, prepared_dir)
    )
    status_model, rate_model = parallel_map(
        lambda name: load_model(artifacts, name), [STATUS_MODEL, RATE_MODEL]
    )

    loans = load_accepted_loans(spark, data_dir, prepared_dir)
    missing_columns = {
        name: F.lit(None) for name in RATE_TASK.columns if name not in loans.columns
    }
    open_loans = loans.filter(F.col("loan_status_simple").isin(*OPEN_STATUSES))
    valid_loans, invalid_loans = split_by_known_levels(open_loans, ORDERED_LEVELS)
    output.set_aside("open_loans_unknown_levels", invalid_loans)
    predictions = status_model.transform(
        rate_model.transform(valid_loans.withColumns(missing_columns))
    )
    charge_off_prob = F.get("probabilities", 1)
    scores = predictions.select(
        "id",
        "loan_status_simple",
        "int_rate",
        charge_off_prob.alias("charged_off_probability"),
        STATUS_TASK.class_at((charge_off_prob > 0.5).cast("int")).alias("predicted"),
        F.col("predicted").alias("predicted_rate"),
        (F.col("int_rate") - F.col("predicted")).alias("rate_gap"),
    )
    return output.table("open_loan_scores", scores)


@job
def explain_lending_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Decompose the two saved forests' probabilities into a base value and exact Shapley values.

    The full training set is the background dataset. Reports give each feature's mean absolute
    contribution and permutation importance (drop in accuracy) on the test set.
    """
    output = OutputFolder(spark, output_dir)
    artifacts = OutputFolder(
        spark, trained_dir or _train(CLASSIFIER_JOBS, data_dir, output)
    )

    def explain_model(name: str) -> DataFrame:
        model = load_model(artifacts, name)
        predictions = artifacts.read(f"{name}_predictions")
        task, input_columns = CLASSIFIER_TASKS[name], model.stages[0].inputs
        task = replace(task, features=task.features.within(input_columns))
        feature_structs = [
            f"""struct('{feature}' AS feature,
                double({feature if feature in task.features.numbers else "NULL"}) AS number_value,
                string({feature if feature in task.features.texts else "NULL"}) AS text_value,
                contributions[{i}] AS contribution)"""
            for i, feature in enumerate(input_columns)
        ]

        def compute_contributions() -> DataFrame:
            explained = explain.with_input_contributions(
                predictions, filter_split(predictions, "train"), model
            )
            inline_expr = f"inline(array({', '.join(feature_structs)}))"
            contributions = materialize(explained).selectExpr("*", inline_expr)
            mean_abs = F.avg(F.abs("contribution")).alias("mean_abs_contribution")
            summary = (
                filter_split(contributions, "test").groupBy("feature").agg(mean_abs)
            )
            output.report(f"{name}_contributions", summary)
            return contributions.selectExpr(
                f"coalesce(id, 'refused ' || {task.key[0]}) AS row_id",
                *(
                    "feature",
                    "split",
                    "number_value",
                    "text_value",
                    "contribution",
                    "base_value",
                ),
                "probabilities[1] AS probability",
            )

        def report_permutation_importance() -> None:
            importance = explain.permutation_importance(
                filter_split(predictions, "test"), task, model, "accuracy"
            )
            output.report(f"{name}_permutation_importance", importance)

        return run_in_parallel(compute_contributions, report_permutation_importance)[0]

    explanations = parallel_map(explain_model, CLASSIFIER_TASKS)
    return union_tagged(dict(zip(CLASSIFIER_TASKS, explanations)), "task")


@job
def lending_vote_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    trained_dir: str | None = None,
    boosted_trees: int = Boosted.trees,
    tree_depth: int = _SHARED_VOTING_LEARNERS["tree"].max_depth,
    reach: float = 1.0,
) -> DataFrame:
    """Sweep thresholds on the test set for each saved forest and a voting ensemble of other models.

    ``best`` flags each model's highest F1. A report gives the ensemble members' test metrics.
    The k-NN search is exact unless ``reach`` is below 1; ``approx_similar_borrowers`` measures
    the recall and cost at each reach.
    """
    output = OutputFolder(spark, output_dir)
    prepared_dir = prepared_dir or prepare_loans(spark, data_dir, output)
    trained_dir = trained_dir or _train(CLASSIFIER_JOBS, data_dir, output, prepared_dir)

    def predict_test_set(name: str) -> DataFrame:
        task = CLASSIFIER_TASKS[name]
        learners = {**VOTING_LEARNERS[name], "boosted": Boosted(boosted_trees)}
        learners["tree"] = replace(learners["tree"], max_depth=tree_depth)
        learners["neighbours"] = replace(learners["neighbours"], reach=reach)
        if name == ACCEPTANCE:
            df = split_decisions(spark, data_dir, output, prepared_dir)
        else:
            loans = finished_loans(spark, data_dir, prepared_dir=prepared_dir)
            task = replace(task, features=task.features.within(loans.columns))
            df = split_for_training(loans, task, output)
        ensemble = fit_model(
            filter_split(df, "train"), task, Voting(tuple(learners.items()))
        )
        forest_predictions = load_model(
            OutputFolder(spark, trained_dir), name
        ).transform(filter_split(df, "test"))
        scored = ensemble.transform(
            forest_predictions.withColumnRenamed(
                "probabilities", "probabilities_bagged"
            )
        )
        map_entries = ", ".join(
            f"'{model}', probabilities_{model}" for model in ("bagged", *learners)
        )
        exploded = F.explode(F.expr(f"map('vote', probabilities, {map_entries})"))
        return scored.select(
            task.label().alias("label"), exploded.alias("model", "probabilities")
        )

    predictions = parallel_map(predict_test_set, CLASSIFIER_TASKS)
    predictions = materialize(
        union_tagged(dict(zip(CLASSIFIER_TASKS, predictions)), "task")
    )
    group_columns = ["task", "model"]
    compared_models = ("bagged", "vote")
    output.report(
        "lending_vote_members",
        evaluate(predictions, group_columns, STATUS_TASK, HEADLINE_METRICS),
    )
    scores = predictions.filter(F.col("model").isin(*compared_models)).selectExpr(
        "*", "probabilities[1] score"
    )
    groups = [(name, model) for name in CLASSIFIER_TASKS for model in compared_models]
    sweeps = threshold_outcomes(
        scores,
        group_columns,
        create_small_dataframe(spark, groups, "task string, model string"),
    )
    f1_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("f1_score"), "threshold_pct"
    )
    return sweeps.withColumn("best", F.row_number().over(f1_window) == 1)
