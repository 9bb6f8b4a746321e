"""Ingest the loan CSV exports, which contain multiline free-text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import non_finite_as_null
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    BORROWER_NUMERIC_COLUMNS,
    CREDIT_FILE_COLUMNS,
)
from tablewright.sources.csv import read_csv, read_header
from tablewright.sources.outputs import OutputFolder

_OTHER_LOAN_NUMERIC_COLUMNS = """
    int_rate annual_inc_joint fico_range_low delinq_2yrs inq_last_12m mo_sin_old_il_acct
    pub_rec_bankruptcies mths_since_last_delinq mths_since_last_record installment funded_amnt
    funded_amnt_inv out_prncp total_pymnt recoveries last_fico_range_low last_fico_range_high
""".split()
# The numeric columns of each export.
NUMERIC_COLUMNS = {
    "accepted_loans": (
        *BORROWER_NUMERIC_COLUMNS,
        *CREDIT_FILE_COLUMNS,
        *_OTHER_LOAN_NUMERIC_COLUMNS,
    ),
    "rejected_loans": ("amount_requested", "risk_score"),
}


@job
def ingest_loan_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    table: str = "accepted_loans",
    overrides: str = "",
    multiline: bool | None = None,
    only_finite: bool = False,
) -> DataFrame:
    """Load a UTF-8 loan CSV file, or a directory of them, into the Parquet table ``table``.

    Column names come from the header. Columns are strings unless known to be numeric or typed in
    ``overrides``, e.g. ``tax_liens:int,dti:string``. This avoids a schema inference pass, and
    unknown columns never cause rows to be dropped. Malformed records are quarantined and counted.

    ``multiline`` allows line breaks inside quotes but requires a second pass. By default it is only
    enabled for accepted loans, which have free text. ``only_finite`` loads NaN and infinity as null.
    """
    header = read_header(spark, export_dir)
    type_overrides = dict(entry.split(":") for entry in overrides.split(",") if entry)
    if unknown_columns := sorted(set(type_overrides) - set(header)):
        raise ValueError(
            f"The files in {export_dir} have no column named {', '.join(unknown_columns)}"
        )
    known_types = {**dict.fromkeys(NUMERIC_COLUMNS[table], "double"), **type_overrides}
    column_types = {name: known_types.get(name, "string") for name in header}
    multiline = table == "accepted_loans" if multiline is None else multiline
    records = read_csv(spark, export_dir, column_types, multiline=multiline)
    records = non_finite_as_null(records) if only_finite else records
    return OutputFolder(spark, output_dir).load_records(f"{table}.parquet", records)
