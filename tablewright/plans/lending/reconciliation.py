"""Ingest and clean both loan exports, and reconcile source records with the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column
from tablewright.functions.text import date_parts
from tablewright.operators.cleaning import text_columns
from tablewright.operators.reshaping import count_row_occurrences, union_tagged
from tablewright.plans import job
from tablewright.plans.lending.cleaning import prepare_loans
from tablewright.plans.lending.columns import DAY_PATTERN, MONTH_PATTERN
from tablewright.plans.lending.ingest import ingest_loan_export
from tablewright.runtime import run_in_parallel, parallel_map
from tablewright.sources.outputs import OutputFolder


def _totals(df: DataFrame, year: Column, amount_column: str) -> DataFrame:
    """Compute control totals per year and ``outcome``, weighting each row by ``records``."""
    text = F.concat_ws("", *map(as_column, text_columns(df, ["outcome"])))
    measures = {
        "record_count": F.lit(1),
        "amount_total": F.coalesce(amount_column, F.lit(0.0)),
        "text_length": F.length(text),
        "line_feeds": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("\n"))),
    }
    sums = [
        F.sum(measure * F.col("records")).alias(name)
        for name, measure in measures.items()
    ]
    return df.groupBy(F.coalesce(year, F.lit(0)).alias("record_year"), "outcome").agg(
        *sums
    )


def reconcile_records(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Compute record, amount and text control totals per source, year and cleaning outcome."""
    accepted_outcome_expr = """CASE WHEN loan_amnt IS NULL THEN 'no_amount'
        WHEN application_type = 'Individual' THEN 'kept' ELSE 'not_individual' END AS outcome"""
    accepted_outcomes = accepted.selectExpr("*", accepted_outcome_expr, "1L AS records")
    rejected_outcome_expr = (
        "stack(2, 'kept', 1L, 'repeat', copies - 1) AS (outcome, records)"
    )
    rejected_outcomes = (
        count_row_occurrences(rejected)
        .selectExpr("*", rejected_outcome_expr)
        .filter("records > 0")
    )
    issue_year = date_parts("issue_d", MONTH_PATTERN)["year"]
    application_year = date_parts("application_date", DAY_PATTERN)["year"]
    totals = {
        "accepted": _totals(accepted_outcomes, issue_year, "loan_amnt"),
        "rejected": _totals(rejected_outcomes, application_year, "amount_requested"),
    }
    return union_tagged(totals, "source")


@job
def reconcile_loan_exports(
    spark: SparkSession,
    accepted_file: str,
    rejected_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and clean both loan exports, regardless of file size, and reconcile record counts.

    Malformed records are quarantined and counted. All others are aggregated by cleaning outcome.
    Raises ``ValueError`` if a cleaned table's row count differs from its ``kept`` record count.
    """
    output = OutputFolder(spark, output_dir)
    export_paths = (accepted_file, rejected_file)
    paths_by_source = dict(zip(("accepted", "rejected"), export_paths))

    def ingest_source(source: str) -> DataFrame:
        args = (spark, paths_by_source[source], output.root, f"{source}_loans")
        return ingest_loan_export(*args, multiline=True, only_finite=True)

    reconciliation = reconcile_records(*parallel_map(ingest_source, paths_by_source))
    reconciliation, _ = run_in_parallel(
        lambda: output.table("loan_export_reconciliation", reconciliation),
        lambda: prepare_loans(spark, output.root, output),
    )
    kept_counts = dict(
        reconciliation.filter("outcome = 'kept'")
        .groupBy("source")
        .sum("record_count")
        .collect()
    )
    for source in paths_by_source:
        actual_count = output.read(f"clean_{source}_loans").count()
        expected_count = kept_counts.get(source, 0)
        if actual_count != expected_count:
            raise ValueError(
                f"{expected_count} {source} records were kept, but {actual_count} are stored"
            )
    return reconciliation
