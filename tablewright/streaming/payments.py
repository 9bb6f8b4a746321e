"""Incrementally update each contract's payment summary without rereading earlier payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.plans import job
from tablewright.plans.credit.payments import payment_figures
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.batches import (
    ChangeLog,
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)

_OUTPUT_NAME = "payment_summary"
_SCHEMA = """
    sk_id_prev bigint, sk_id_curr bigint, payment_count bigint, num_instalment_number_max int,
    days_instalment_diff_mean double, amt_instalment_diff_mean double,
    days_instalment_diff_pos_sum bigint, amt_instalment_diff_pos_sum bigint
"""


def _get_summary_changelog(output: OutputFolder) -> ChangeLog:
    return ChangeLog(output, _OUTPUT_NAME, _SCHEMA, ["sk_id_prev"])


def start_payment_summary(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a streaming aggregation of payments per contract that writes the updated rows.

    There is no watermark, because late payments must always be counted. The state is a few values
    per contract, and each task partially aggregates its rows before the state is updated.
    """
    output = OutputFolder(spark, output_dir)
    summary_df = (
        read_file_stream(spark, arrivals_dir, "installments_payments", trigger)
        .groupBy("sk_id_prev")
        .agg(F.count("*").alias("payment_count"), *payment_figures())
        .select(*StructType.fromDDL(_SCHEMA).names)
    )
    return start_foreach_batch(
        summary_df, _get_summary_changelog(output).record, output, _OUTPUT_NAME, trigger
    )


def read_payment_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest summary row for each contract."""
    return _get_summary_changelog(OutputFolder(spark, output_dir)).current()


@job
def update_payment_summary(
    spark: SparkSession, arrivals_dir: str, output_dir: str
) -> DataFrame:
    """Process the payments received since the last run and return the updated summary."""
    start_payment_summary(spark, arrivals_dir, output_dir).awaitTermination()
    return read_payment_summary(spark, output_dir)
