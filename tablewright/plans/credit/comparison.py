"""Model comparison and ensembling on the eight core application features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.ensembles import Voting
from tablewright.ml.learners import Baseline, Boosted, Forest, LinearSvm, Logistic, Tree
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_model, filter_split
from tablewright.ml.validation import Candidate, CrossValidation, answers_of
from tablewright.operators.reshaping import union_all
from tablewright.operators.sampling import repeated, with_folds, with_split
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, OUTCOMES, TARGET, read_labelled
from tablewright.runtime import run_in_parallel, materialize
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import EXTERNAL_SCORES
from tablewright.sources.tables import read_table


def build_default_risk_task(features: FeatureRoles) -> Task:
    """Build a task that predicts payment issues from the given features."""
    return Task((KEY,), TARGET, features, OUTCOMES)


CORE_FEATURES = (
    *EXTERNAL_SCORES,
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
)
CORE_TASK = build_default_risk_task(FeatureRoles(CORE_FEATURES))
CLASSIFIERS = {
    "majority": Baseline(),
    "logistic": Logistic(),
    "linear_svm": LinearSvm(),
    "tree": Tree(min_leaf=20, max_depth=5),
    "forest": Forest(min_leaf=20, max_depth=6),
    "boosted": Boosted(),
}
COMPARED_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "f1",
    "f1_macro",
    "f1_weighted",
    "average_precision",
    "roc_auc",
)
ENSEMBLE_MEMBERS = ("logistic", "tree", "boosted")


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 10
) -> DataFrame:
    """Assign labelled applicants to a stratified holdout set or to repeated stratified folds."""
    applicants_df = read_labelled(spark, data_dir).select(KEY, TARGET)
    repeated_df = repeated(
        materialize(with_split(applicants_df, [KEY], [TARGET])), repeats
    )
    train_df = filter_split(repeated_df, "train")
    folds_df = with_folds(train_df, [KEY, "repeat_no"], ["repeat_no", TARGET], folds)
    assignments_df = union_all([folds_df, filter_split(repeated_df, "test")])
    return assignments_df.select(KEY, "repeat_no", TARGET, "split", "fold")


@job
def classifier_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    repeats: int = 1,
) -> DataFrame:
    """Return each classifier's validation scores per fold, with their mean and standard deviation.

    Writes all out-of-fold predictions, plus predictions for the unlabelled applications after
    refitting each model on all labelled data. Fold numbering continues across repeats.
    """
    output = OutputFolder(spark, output_dir)
    applications_df = read_table(spark, data_dir, "applications")
    cv = CrossValidation(applications_df, CORE_TASK, folds, repeats)
    candidates = {name: Candidate(learner) for name, learner in CLASSIFIERS.items()}

    def predict_unlabelled() -> None:
        unlabelled_df = applications_df.filter(F.col(TARGET).isNull()).select(
            *CORE_TASK.columns
        )
        predictions_df = answers_of(
            cv.refit(candidates), unlabelled_df, CORE_TASK, [KEY]
        )
        output.table("unlabelled_predictions", predictions_df)

    out_of_fold_df, _ = run_in_parallel(
        lambda: output.table("held_out_predictions", cv.predictions(candidates)),
        predict_unlabelled,
    )
    return cv.score_table(out_of_fold_df, COMPARED_METRICS)


def fit_voting_ensemble(
    spark: SparkSession, data_dir: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit a three-model voting ensemble. Return it with the labelled rows and their ``split``."""
    labelled_df = CORE_TASK.labelled(read_labelled(spark, data_dir))
    split_df = materialize(with_split(labelled_df, [KEY], [TARGET]))
    ensemble = Voting(tuple((name, CLASSIFIERS[name]) for name in ENSEMBLE_MEMBERS))
    return fit_model(filter_split(split_df, "train"), CORE_TASK, ensemble), split_df


@job
def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three models' default probabilities, their mean and the soft-voting prediction."""
    model, split_df = fit_voting_ensemble(spark, data_dir)
    mean_probability = F.get("probabilities", 1)
    return model.transform(split_df).select(
        KEY,
        TARGET,
        "split",
        *[
            F.get(f"probabilities_{name}", 1).alias(f"p_{name}")
            for name in ENSEMBLE_MEMBERS
        ],
        mean_probability.alias("p_vote"),
        (mean_probability > 0.5).cast("int").alias("predicted"),
    )
