"""Default-risk models for the full-history and no-history scoring services."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.ensembles import BaggedLogistic
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_model, release_model, filter_split
from tablewright.operators.sampling import with_split
from tablewright.plans import job, services
from tablewright.plans.credit import coverage
from tablewright.plans.credit.applications import (
    KEY,
    TARGET,
    read_labelled,
    with_application_features,
)
from tablewright.plans.credit.comparison import build_default_risk_task
from tablewright.plans.credit.decisions import THRESHOLDS, Decision
from tablewright.plans.credit.wide_table import (
    WIDE_TABLE,
    applicant_view,
    cohort_members,
)
from tablewright.runtime import materialize
from tablewright.sources.outputs import OutputFolder

SERVICE_COHORTS = {
    services.FULL_HISTORY: coverage.FULL_HISTORY,
    services.NO_HISTORY: coverage.NO_HISTORY,
}
DEFAULT_LEARNER = BaggedLogistic(members=100, c=0.1)


def build_service_task(service: str) -> Task:
    """Build a task that predicts payment issues from a service's request fields."""
    return build_default_risk_task(FeatureRoles(services.request_columns(service)))


def _load_cohort_rows(
    spark: SparkSession, data_dir: str, service: str, prepared_dir: str | None
) -> DataFrame:
    """Load the cohort's labelled rows, materializing them unless read from ``prepared_dir``."""
    task = build_service_task(service)
    cohort = SERVICE_COHORTS[service]
    if prepared_dir is not None:
        wide_df = OutputFolder(spark, prepared_dir).read(WIDE_TABLE)
        return task.labelled(cohort_members(wide_df, cohort))
    if cohort == coverage.FULL_HISTORY:
        return materialize(
            task.labelled(cohort_members(applicant_view(spark, data_dir), cohort))
        )
    applications_df = with_application_features(read_labelled(spark, data_dir))
    applicants_df = coverage.with_history_cohort(applications_df, data_dir)
    return materialize(task.labelled(applicants_df.filter(F.col("cohort") == cohort)))


def fit_default_model(
    spark: SparkSession, data_dir: str, service: str, prepared_dir: str | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit a service's model and return it with the cohort's train/test split.

    The pipeline imputes missing values from neighbouring training rows, standardises features,
    averages 100 logistic models fitted on bootstrap samples and applies the cohort's threshold.
    """
    task = build_service_task(service)
    threshold = THRESHOLDS[SERVICE_COHORTS[service]]
    split_df = with_split(
        _load_cohort_rows(spark, data_dir, service, prepared_dir), task.key, task.strata
    )
    model = fit_model(
        filter_split(split_df, "train"), task, DEFAULT_LEARNER, fill="neighbours"
    )
    return PipelineModel([*model.stages, Decision(threshold=threshold)]), split_df


def train_service(
    spark: SparkSession,
    data_dir: str,
    output: OutputFolder,
    service: str,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Fit and release a service's model, and return its predictions for the cohort's applicants."""
    model, split_df = fit_default_model(spark, data_dir, service, prepared_dir)
    predictions_df = release_model(
        model, split_df, build_service_task(service), output, service
    )
    probability = F.get("probabilities", 1).alias("probability")
    return predictions_df.select(KEY, TARGET, "split", probability, "predicted")


@job
def default_model_full_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the model for applicants with bureau, loan and card history.

    Set ``prepared_dir`` to the output of ``applicant_features`` to skip reading the raw tables.
    """
    output = OutputFolder(spark, output_dir)
    return train_service(spark, data_dir, output, services.FULL_HISTORY, prepared_dir)


@job
def default_model_no_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the model for applicants with application data only.

    Set ``prepared_dir`` to the output of ``applicant_features`` to skip reading the raw tables.
    """
    output = OutputFolder(spark, output_dir)
    return train_service(spark, data_dir, output, services.NO_HISTORY, prepared_dir)
