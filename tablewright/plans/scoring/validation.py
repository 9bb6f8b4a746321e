"""Validate raw requests against the request schema of their target service."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.requests import parse_requests
from tablewright.operators.reshaping import union_all
from tablewright.plans import job
from tablewright.plans.services import ACCEPTANCE, SERVICE_FIELDS, request_columns
from tablewright.runtime import (
    run_in_parallel,
    materialize,
    parallel_map,
    repartition_if_underutilized,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests, deduplicated by request id and service."""
    raw_requests = read_raw(spark, data_dir, "scoring_requests")
    requests = raw_requests.dropDuplicates(["request_id", "service"])
    return repartition_if_underutilized(requests, "request_id", raw_requests)


def judge_requests(requests: DataFrame, services: Collection[str]) -> DataFrame:
    """Parse and validate requests to ``services``, and flag requests to unknown services."""
    service = F.col("service")
    parsed = [
        parse_requests(requests.filter(service == name), SERVICE_FIELDS[name])
        for name in services
    ]
    unmatched = requests.filter(~service.isin(*SERVICE_FIELDS))
    return union_all(
        [*parsed, unmatched.withColumn("verdict", F.lit("unknown_service"))]
    )


def get_valid_requests(validated: DataFrame, service: str) -> DataFrame:
    """Return a service's valid requests with typed columns."""
    valid_requests = validated.filter(
        (F.col("service") == service) & (F.col("verdict") == "ok")
    )
    return valid_requests.select("request_id", "service", *request_columns(service))


def get_invalid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and failure reason."""
    invalid_requests = validated.filter(F.col("verdict") != "ok")
    return invalid_requests.selectExpr(
        "request_id", "received_at", "service", "body", "verdict AS reason"
    )


@job
def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every request, writing valid ones per service and quarantining the rest."""
    output = OutputFolder(spark, output_dir)
    validated = materialize(
        judge_requests(read_requests(spark, data_dir), SERVICE_FIELDS)
    )

    def write_valid_requests(service: str) -> None:
        output.table(f"requests/{service}", get_valid_requests(validated, service))

    run_in_parallel(
        lambda: parallel_map(write_valid_requests, SERVICE_FIELDS),
        lambda: output.set_aside("requests", get_invalid_requests(validated)),
    )
    is_acceptance = F.col("service") == ACCEPTANCE
    acceptance_columns = [
        F.when(is_acceptance, F.col(name)).alias(name)
        for name in request_columns(ACCEPTANCE)
    ]
    return validated.select(
        "request_id", "service", "verdict", "filled_fields", *acceptance_columns
    )
