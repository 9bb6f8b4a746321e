"""Score a stream of default-risk requests with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.ml.training import load_model
from tablewright.plans import job
from tablewright.plans.credit.decisions import build_scorecard_model
from tablewright.plans.credit.default_models import SERVICE_COHORTS
from tablewright.plans.scoring.responses import default_responses
from tablewright.plans.scoring.validation import judge_requests, get_invalid_requests
from tablewright.plans.services import SERVICE_FIELDS
from tablewright.runtime import cached
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.batches import (
    TriggerConfig,
    deduplicate_stream,
    read_file_stream,
    read_batches,
    start_foreach_batch,
    write_batch,
)

_OUTPUT_NAME = "streamed_responses"
_SCHEMA = """
    request_id bigint, service string, payment_issue_probability double, best_threshold double,
    result_for_threshold string
"""


def start_scoring(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    models: Mapping[str, Transformer],
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score requests for each service that has a model, and quarantine invalid requests.

    Redelivered requests are deduplicated by ``request_id``, however late they arrive.
    """
    output = OutputFolder(spark, output_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once, because every action on it would update the state again.
        validated_df = judge_requests(
            write_batch(output, "streamed_requests", batch_df, batch_id), models
        )
        with cached(validated_df):
            write_batch(
                output, _OUTPUT_NAME, default_responses(validated_df, models), batch_id
            )
            write_batch(
                output,
                "quarantine/streamed_requests",
                get_invalid_requests(validated_df),
                batch_id,
            )

    stream_df = read_file_stream(spark, arrivals_dir, "scoring_requests", trigger)
    is_other_service = stream_df["service"].isin(*(set(SERVICE_FIELDS) - set(models)))
    requests_df = deduplicate_stream(stream_df.filter(~is_other_service), "request_id")
    return start_foreach_batch(requests_df, score_batch, output, _OUTPUT_NAME, trigger)


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses written so far."""
    return read_batches(OutputFolder(spark, output_dir), _OUTPUT_NAME, _SCHEMA).drop(
        "batch"
    )


@job
def answer_new_requests(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    trained_dir: str | None = None,
) -> DataFrame:
    """Score the requests received since the last run and return all responses so far.

    Models are loaded from ``trained_dir``, the output directory of the two training jobs. If it
    is omitted, the fixed scorecard is used.
    """
    if trained_dir is None:
        models = {
            service: build_scorecard_model(cohort)
            for service, cohort in SERVICE_COHORTS.items()
        }
    else:
        training_output = OutputFolder(spark, trained_dir)
        models = {
            service: load_model(training_output, service) for service in SERVICE_COHORTS
        }
    start_scoring(spark, arrivals_dir, output_dir, models).awaitTermination()
    return read_responses(spark, output_dir)
