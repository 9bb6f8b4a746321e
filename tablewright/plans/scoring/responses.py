"""Score validated requests with saved models. Nothing is fitted on the request data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.training import load_model, save_model
from tablewright.operators.metrics import argmax_probability
from tablewright.operators.reshaping import union_all
from tablewright.plans import job
from tablewright.plans.credit.decisions import DECISION_COLUMNS
from tablewright.plans.credit.default_models import SERVICE_COHORTS, fit_default_model
from tablewright.plans.lending.acceptance import ACCEPTANCE_TASK, fit_acceptance_model
from tablewright.plans.lending.columns import EMPLOYMENT_LEVELS
from tablewright.plans.scoring.validation import (
    judge_requests,
    read_requests,
    get_invalid_requests,
    get_valid_requests,
)
from tablewright.plans.services import ACCEPTANCE, request_columns
from tablewright.runtime import run_in_parallel, materialize, parallel_map
from tablewright.sources.outputs import OutputFolder


def default_responses(
    validated: DataFrame, models: Mapping[str, Transformer]
) -> DataFrame:
    """Score each service's valid requests with its model and return the decisions."""

    def score_service(service: str) -> DataFrame:
        decisions = models[service].transform(get_valid_requests(validated, service))
        return decisions.select("request_id", "service", *DECISION_COLUMNS)

    return union_all(parallel_map(score_service, models))


@job
def score_acceptance_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Accept or reject each valid acceptance request, and quarantine invalid ones with a reason.

    ``trained_dir`` is the output folder of the training job. If omitted, the model is first
    trained from ``data_dir`` and saved.
    """
    output = OutputFolder(spark, output_dir)

    def load_or_train_model() -> Transformer:
        if trained_dir is None:
            save_model(
                fit_acceptance_model(spark, data_dir, output)[0], output, ACCEPTANCE
            )
        return load_model(OutputFolder(spark, trained_dir or output.root), ACCEPTANCE)

    def load_valid_requests() -> DataFrame:
        is_unknown_level = ~F.col("employment_length").isin(*EMPLOYMENT_LEVELS)
        verdict = F.when(is_unknown_level, "unknown_employment_length").otherwise(
            F.col("verdict")
        )
        validated = judge_requests(read_requests(spark, data_dir), [ACCEPTANCE])
        validated = materialize(validated.withColumn("verdict", verdict))
        output.set_aside("acceptance_requests", get_invalid_requests(validated))
        return get_valid_requests(validated, ACCEPTANCE)

    model, requests = run_in_parallel(load_or_train_model, load_valid_requests)
    prediction = ACCEPTANCE_TASK.class_at(argmax_probability()).alias("loan_acceptance")
    responses = model.transform(requests).select(
        "request_id", *request_columns(ACCEPTANCE), prediction
    )
    return output.table("acceptance_responses", responses)


@job
def score_default_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Score each valid default-risk request with its service's model, and quarantine invalid ones.

    ``trained_dir`` is the output folder of the two training jobs. If omitted, the models are
    first trained from ``data_dir`` and saved.
    """
    output = OutputFolder(spark, output_dir)

    def load_or_train_model(service: str) -> Transformer:
        if trained_dir is None:
            save_model(fit_default_model(spark, data_dir, service)[0], output, service)
        return load_model(OutputFolder(spark, trained_dir or output.root), service)

    def load_and_validate_requests() -> DataFrame:
        validated = materialize(
            judge_requests(read_requests(spark, data_dir), SERVICE_COHORTS)
        )
        output.set_aside("default_requests", get_invalid_requests(validated))
        return validated

    models, validated = run_in_parallel(
        lambda: parallel_map(load_or_train_model, SERVICE_COHORTS),
        load_and_validate_requests,
    )
    responses = default_responses(validated, dict(zip(SERVICE_COHORTS, models)))
    return output.table("default_responses", responses)
