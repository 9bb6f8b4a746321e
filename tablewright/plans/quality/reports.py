"""Reports on table sizes, nulls in wide tables and duplicates in tables without a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profiling
from tablewright.operators.cleaning import numeric_columns, text_columns
from tablewright.operators.reshaping import union_tagged
from tablewright.plans import job
from tablewright.runtime import parallel_map
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import CREDIT_TABLES
from tablewright.sources.tables import read_raw, read_tables

ALL_TABLES = (
    *CREDIT_TABLES,
    "accepted_loans",
    "rejected_loans",
    "football_matches",
    "player_seasons",
    "scoring_requests",
)
WIDE_TABLES = (
    "applications",
    "previous_application",
    "accepted_loans",
    "rejected_loans",
)
KEYLESS_TABLES = (
    "bureau_balance",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
    "rejected_loans",
)


@job
def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows and its total, numeric and string columns to verify a load."""
    shapes = {
        name: df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"{len(numeric_columns(df))} AS numeric_columns",
            f"{len(text_columns(df))} AS text_columns",
        )
        for name, df in read_tables(spark, data_dir, ALL_TABLES).items()
    }
    return union_tagged(shapes, "table_name")


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of every column in the wide raw tables."""
    tables = read_tables(spark, data_dir, WIDE_TABLES)
    profiles = {name: profiling.profile_nulls(df) for name, df in tables.items()}
    return union_tagged(profiles, "table_name")


@job
def duplicate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the duplicate rows in each keyless table and write them out for inspection."""
    output = OutputFolder(spark, output_dir)

    def report_duplicates(name: str) -> DataFrame:
        df = read_raw(spark, data_dir, name)
        duplicates = output.table(f"repeated_rows/{name}", profiling.repeated_rows(df))
        return profiling.summarise_duplicates(duplicates, df.count())

    summaries = parallel_map(report_duplicates, KEYLESS_TABLES)
    return union_tagged(dict(zip(KEYLESS_TABLES, summaries)), "table_name")
