"""Applicant and contract coverage and referential integrity across the credit tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshaping import union_all, union_tagged
from tablewright.operators.rollups import find_orphan_keys
from tablewright.plans import job
from tablewright.sources.schemas import CREDIT_TABLES
from tablewright.sources.tables import read_raw, read_tables

FULL_HISTORY = "full_history"
NO_HISTORY = "no_history"
PARTIAL_HISTORY = "partial"
COHORTS = (FULL_HISTORY, PARTIAL_HISTORY, NO_HISTORY)
HISTORY_FLAGS = ("has_bureau", "has_pos", "has_card")

# Maps each child table to its parent table and join key.
FOREIGN_KEYS = {
    "bureau": ("applications", "sk_id_curr"),
    "previous_application": ("applications", "sk_id_curr"),
    "bureau_balance": ("bureau", "sk_id_bureau"),
    "pos_cash_balance": ("previous_application", "sk_id_prev"),
    "credit_card_balance": ("previous_application", "sk_id_prev"),
    "installments_payments": ("previous_application", "sk_id_prev"),
}
STATEMENT_TABLES = {"pos": "pos_cash_balance", "card": "credit_card_balance"}


def cohort() -> Column:
    """Return ``full_history`` if all flags are set, ``no_history`` if none, else ``partial``."""
    partial_or_none = F.when(F.greatest(*HISTORY_FLAGS), PARTIAL_HISTORY).otherwise(
        NO_HISTORY
    )
    return F.when(F.least(*HISTORY_FLAGS), FULL_HISTORY).otherwise(partial_or_none)


def with_history_cohort(applications_df: DataFrame, data_dir: str) -> DataFrame:
    """Add the history flags and ``cohort``, reading only the history tables' key columns.

    Statements are linked to applicants through the previous application, not their own
    ``sk_id_curr``.
    """
    table_names = ["bureau", "previous_application", *STATEMENT_TABLES.values()]
    tables = read_tables(applications_df.sparkSession, data_dir, table_names)
    statements = {
        kind: tables[name].select("sk_id_prev")
        for kind, name in STATEMENT_TABLES.items()
    }
    contract_flags_df = (
        union_tagged(statements, "kind")
        .groupBy("sk_id_prev")
        .agg(
            *[
                F.bool_or(F.col("kind") == kind).alias(f"has_{kind}")
                for kind in statements
            ]
        )
    )
    contracts_df = tables["previous_application"].select("sk_id_prev", "sk_id_curr")
    bureau_df = (
        tables["bureau"].select("sk_id_curr").withColumn("has_bureau", F.lit(True))
    )
    applicant_flags_df = (
        union_all([bureau_df, contracts_df.join(contract_flags_df, "sk_id_prev")])
        .groupBy("sk_id_curr")
        .agg(*[F.bool_or(flag).alias(flag) for flag in HISTORY_FLAGS])
    )
    flagged_df = applications_df.join(applicant_flags_df, "sk_id_curr", "left").fillna(
        False, HISTORY_FLAGS
    )
    return flagged_df.withColumn("cohort", cohort())


@job
def history_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's history flags and cohort, which selects the default-risk model."""
    applicants_df = read_raw(spark, data_dir, "applications").select("sk_id_curr")
    return with_history_cohort(applicants_df, data_dir)


@job
def contract_history_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each contract's coverage by table and count its applicants to expose mismatches."""
    table_names = {
        "application": "previous_application",
        **STATEMENT_TABLES,
        "payment": "installments_payments",
    }
    tables = read_tables(spark, data_dir, table_names.values())
    history_df = union_tagged(
        {kind: tables[name] for kind, name in table_names.items()}, "kind"
    )
    per_applicant_df = history_df.groupBy("sk_id_prev", "sk_id_curr").agg(
        *[
            F.sum(F.when(F.col("kind") == kind, 1)).alias(f"{kind}_rows")
            for kind in table_names
        ],
        F.max("months_balance").alias("latest_month"),
    )
    return per_applicant_df.groupBy("sk_id_prev").agg(
        F.sum("application_rows").isNotNull().alias("has_application"),
        *[
            F.sum(name).alias(name)
            for name in ("pos_rows", "card_rows", "payment_rows")
        ],
        F.max("latest_month").alias("latest_month"),
        F.count("*").alias("applicant_count"),
    )


@job
def orphan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys of orphaned history rows, which are excluded from the rollups."""
    tables = read_tables(spark, data_dir, CREDIT_TABLES)
    orphans = {
        child: find_orphan_keys(tables[child], tables[parent], join_key).select(
            F.col(join_key).alias("missing_id"),
            F.lit(parent).alias("parent_table"),
            "row_count",
        )
        for child, (parent, join_key) in FOREIGN_KEYS.items()
    }
    return union_tagged(orphans, "child_table")
