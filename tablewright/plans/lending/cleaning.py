"""Clean accepted and rejected loan applications and union them into one labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite
from tablewright.functions.random import seeded_hash
from tablewright.functions.text import date_parts, parse_percent, recode
from tablewright.operators.cleaning import (
    drop_incomplete_rows,
    nan_as_null,
    non_finite_as_null,
)
from tablewright.operators.profiling import (
    PruningRules,
    profile_input_quality,
    build_pruning_report,
)
from tablewright.operators.reshaping import union_tagged
from tablewright.operators.sampling import compute_sampling_rate, sample_rows
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    DAY_PATTERN,
    MONTH_PATTERN,
    POST_DECISION_COLUMNS,
)
from tablewright.runtime import run_in_parallel, materialize, parallel_map
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw, read_table

SAMPLE_SIZE = 10_000
# Hash-based surrogate key for seeded sampling, since rejected applications have no id.
ROW_KEY = "row_key"
ACCEPTED_RULES = PruningRules()
REJECTED_RULES = PruningRules(max_missing_pct=None, max_levels=1_010)

# Maps each simplified status to the raw loan statuses it replaces.
STATUS_GROUPS = {
    "Fully Paid": ["Does not meet the credit policy. Status:Fully Paid"],
    "Charged Off": ["Does not meet the credit policy. Status:Charged Off", "Default"],
    "Delayed": ["In Grace Period", "Late (16-30 days)", "Late (31-120 days)"],
}
MONTH_STRING_COLUMNS = ("issue_d", "earliest_cr_line")
UNINFORMATIVE_COLUMNS = ("fico_range_low", "initial_list_status", "application_type")

# Downstream jobs depend on these columns, so they are never pruned.
ACCEPTED_CORE_COLUMNS = """
    id loan_amnt int_rate annual_inc dti fico_range_high term grade sub_grade emp_length
    home_ownership verification_status purpose zip_code addr_state loan_status loan_status_simple
    issue_d_year earliest_cr_line_year
""".split()
# Maps each rejected application column to its counterpart in the accepted loans.
SHARED_COLUMNS = {
    "amount_requested": "loan_amnt",
    "risk_score": "fico_range_high",
    "zip_code": "zip_code",
    "state_code": "addr_state",
    "employment_length": "emp_length",
    "applied_year": "issue_d_year",
    "dti": "dti",
}


def clean_accepted(loans: DataFrame) -> DataFrame:
    """Keep individual loans, add years and a simplified status, and drop post-decision columns."""
    individual_loans = drop_incomplete_rows(loans, ["loan_amnt"]).filter(
        "application_type = 'Individual'"
    )
    year_columns = {
        f"{name}_year": date_parts(name, MONTH_PATTERN)["year"]
        for name in MONTH_STRING_COLUMNS
    }
    derived_columns = {
        "loan_status_simple": recode("loan_status", STATUS_GROUPS),
        **year_columns,
    }
    return individual_loans.withColumns(derived_columns).drop(
        *POST_DECISION_COLUMNS, *UNINFORMATIVE_COLUMNS, *MONTH_STRING_COLUMNS
    )


def clean_rejected(distinct_applications: DataFrame) -> DataFrame:
    """Add a surrogate key to rejected applications and parse their date and percentage strings."""
    derived_columns = {
        ROW_KEY: seeded_hash(distinct_applications.columns, "rejected"),
        "applied_year": date_parts("application_date", DAY_PATTERN)["year"],
        "dti": finite(parse_percent("debt_to_income_ratio")),
    }
    parsed = distinct_applications.withColumns(derived_columns)
    return parsed.drop("application_date", "debt_to_income_ratio")


def label_decisions(
    accepted: DataFrame, rejected: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both cleaned tables using shared column names, labelling rows with ``app_status``.

    ``keep`` lists additional columns to retain, which must exist in both tables.
    """
    renamed_columns = [
        F.col(source).alias(name) for name, source in SHARED_COLUMNS.items()
    ]
    dfs_by_status = {
        "accepted": accepted.select("id", *renamed_columns, *keep),
        "rejected": rejected.select(*SHARED_COLUMNS, *keep),
    }
    return union_tagged(dfs_by_status, "app_status")


def load_accepted_loans(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Read the cleaned loans from ``prepared_dir``, or lazily clean the raw loans if it is None."""
    if prepared_dir is None:
        return clean_accepted(read_table(spark, data_dir, "accepted_loans"))
    return OutputFolder(spark, prepared_dir).read("clean_accepted_loans")


def load_labelled_decisions(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Return the labelled decisions with their ``row_key`` as a single lazy plan.

    Reads the cleaned tables from ``prepared_dir`` if given, otherwise cleans the raw tables.
    """
    accepted = load_accepted_loans(spark, data_dir, prepared_dir)
    if prepared_dir is None:
        rejected = clean_rejected(
            read_table(spark, data_dir, "rejected_loans").distinct()
        )
    else:
        rejected = OutputFolder(spark, prepared_dir).read("clean_rejected_loans")
    accepted_with_key = accepted.withColumn(ROW_KEY, seeded_hash(["id"], "accepted"))
    return label_decisions(accepted_with_key, rejected, keep=[ROW_KEY])


def _build_accepted_pruning_report(raw: DataFrame) -> DataFrame:
    return build_pruning_report(
        raw, drop_incomplete_rows(nan_as_null(raw), ["loan_amnt"]), ACCEPTED_RULES
    )


def _prune_and_write(
    output: OutputFolder,
    name: str,
    cleaned: DataFrame,
    pruning_report: DataFrame,
    protected_columns: Sequence[str],
    sampling_key: str,
) -> DataFrame:
    """Write the pruned table, a report of the dropped columns and a CSV sample."""
    dropped = materialize(
        pruning_report.filter(
            F.col("dropped") & ~F.col("column_name").isin(*protected_columns)
        )
    )
    pruned = cleaned.drop(*[row.column_name for row in dropped.collect()])
    saved_df = output.table(name, pruned)

    def write_sample() -> None:
        sample = sample_rows(
            saved_df,
            compute_sampling_rate(SAMPLE_SIZE, saved_df.count()),
            [sampling_key],
        )
        output.csv(f"{name}_sample", sample.drop(ROW_KEY), single_file=True)

    run_in_parallel(
        write_sample, lambda: output.report(f"{name}_dropped_columns", dropped)
    )
    return saved_df.select(*protected_columns)


@job
def clean_accepted_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the accepted loans for the lending models, and return the core columns."""
    output = OutputFolder(spark, output_dir)
    raw = read_raw(spark, data_dir, "accepted_loans")
    name = "clean_accepted_loans"
    cleaned = clean_accepted(non_finite_as_null(raw))
    pruning_report = _build_accepted_pruning_report(raw)
    return run_in_parallel(
        lambda: _prune_and_write(
            output, name, cleaned, pruning_report, ACCEPTED_CORE_COLUMNS, "id"
        ),
        lambda: output.report(f"{name}_input_quality", profile_input_quality(raw)),
    )[0]


@job
def clean_rejected_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate rejected applications across the whole table and parse dates and percentages."""
    output = OutputFolder(spark, output_dir)
    raw = read_table(spark, data_dir, "rejected_loans")
    name = "clean_rejected_loans"
    deduplicated = materialize(raw.distinct())
    cleaned = clean_rejected(deduplicated)
    pruning_report = build_pruning_report(raw, deduplicated, REJECTED_RULES)

    def report_duplicate_counts() -> None:
        raw_count, deduplicated_stats = run_in_parallel(
            raw.count, profile_input_quality(deduplicated).first
        )
        counts = {
            "rows": raw_count,
            "repeats_before": raw_count - deduplicated_stats.row_count,
            "repeats_after": deduplicated_stats.repeated_rows,
        }
        output.report_counts(f"{name}_repeats", counts)

    return run_in_parallel(
        lambda: _prune_and_write(
            output, name, cleaned, pruning_report, list(SHARED_COLUMNS), ROW_KEY
        ),
        report_duplicate_counts,
    )[0]


def prepare_loans(
    spark: SparkSession, data_dir: str, output: OutputFolder, refusals: bool = True
) -> str:
    """Clean accepted loans, plus rejected ones if ``refusals`` is set; return the output path."""
    jobs = (
        [clean_accepted_loans, clean_rejected_loans]
        if refusals
        else [clean_accepted_loans]
    )
    parallel_map(lambda cleaning_job: cleaning_job(spark, data_dir, output.root), jobs)
    return output.root


@job
def loan_decision_union(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Export the two cleaned Parquet tables as one labelled CSV table.

    ``cleaned_dir`` is the output directory of the two cleaning jobs. If omitted, they run first.
    """
    output = OutputFolder(spark, output_dir)
    cleaned_dir = cleaned_dir or prepare_loans(spark, data_dir, output)
    decisions = load_labelled_decisions(spark, data_dir, cleaned_dir).drop(ROW_KEY)
    output.csv("loan_decisions", decisions)
    return decisions


@job
def proportional_loan_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample about ``size`` rejections, and accepted loans at the same rate to keep their ratio."""
    decisions = materialize(load_labelled_decisions(spark, data_dir))
    sampling_rate = compute_sampling_rate(
        size, decisions.filter("app_status = 'rejected'").count()
    )
    sampled_decisions = sample_rows(decisions, sampling_rate, [ROW_KEY]).drop(ROW_KEY)
    sample = materialize(
        sampled_decisions.withColumn("sample_rate", F.lit(sampling_rate))
    )
    OutputFolder(spark, output_dir).csv(
        "loan_decision_sample", sample, single_file=True
    )
    return sample


@job
def column_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loan columns to drop as sparse, near-constant or high-cardinality."""
    rejected = nan_as_null(read_raw(spark, data_dir, "rejected_loans"))
    pruning_reports = {
        "accepted_loans": _build_accepted_pruning_report(
            read_raw(spark, data_dir, "accepted_loans")
        ),
        "rejected_loans": build_pruning_report(
            rejected, rejected.distinct(), REJECTED_RULES
        ),
    }
    return union_tagged(pruning_reports, "table_name")
