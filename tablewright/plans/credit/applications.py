"""Application features: encoded flags, employer groups, combined scores and row-wise aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import combine_columns, row_mean, row_sum, safe_ratio
from tablewright.functions.text import map_values, recode
from tablewright.plans import job
from tablewright.plans.credit.publishing import publish
from tablewright.sources import schemas
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_table

KEY = "sk_id_curr"
TARGET = "target"
# 0 = no payment issues, 1 = payment issues.
OUTCOMES = (0, 1)

FLAG_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
FLAG_CODES = {"Y": 1, "N": 0, "F": 1, "M": 0}
HIGH_NULL_CATEGORICAL_COLUMNS = (
    "name_type_suite",
    "occupation_type",
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)
# Employer types are grouped by these prefixes or by the explicit mapping below.
ORGANIZATION_PREFIXES = ("Business", "Trade", "Industry", "Transport")
ORGANIZATION_GROUPS = {
    "Medicine": ["Emergency"],
    "Government": ["Security Ministries", "Police", "Military"],
    "Education": ["University", "School", "Kindergarten", "Culture"],
    "Housing": ["Construction", "Realtor"],
    "Hotel_Restaurant": ["Restaurant", "Hotel"],
    "Services_Cleaning": ["Services", "Cleaning"],
    "Insurance_Legal_Services_Security": ["Insurance", "Legal Services", "Security"],
    "Mobile": ["Telecom"],
    "Other": ["Advertising", "Religion"],
}


def is_labelled() -> Column:
    """Return a predicate matching applications with a known outcome."""
    return F.col(TARGET).isin(*OUTCOMES)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications with a known outcome."""
    return read_table(spark, data_dir, "applications").filter(is_labelled())


def _organization_group() -> Column:
    return recode("organization_type", ORGANIZATION_GROUPS, ORGANIZATION_PREFIXES)


def _build_feature_expressions() -> dict[str, Column]:
    score_cols = schemas.EXTERNAL_SCORES
    return {
        **{name: map_values(name, FLAG_CODES) for name in FLAG_COLUMNS},
        **{
            name: F.coalesce(name, F.lit("NA"))
            for name in HIGH_NULL_CATEGORICAL_COLUMNS
        },
        "ext_sum": combine_columns(score_cols, "sum"),
        "ext_sum2": combine_columns(score_cols, "sum_of_squares"),
        "ext_prod": combine_columns(score_cols, "product"),
        "ext_ratio": safe_ratio(
            combine_columns(score_cols[:2], "product"), score_cols[2]
        ),
        "amt_annuity_credit_ratio": safe_ratio("amt_annuity", "amt_credit"),
        "amt_goods_price_credit_ratio": safe_ratio("amt_goods_price", "amt_credit"),
        "dti": safe_ratio("amt_annuity", "amt_income_total"),
        "amt_req_credit_bureau_total": combine_columns(schemas.BUREAU_ENQUIRIES, "sum"),
        "flag_document_sum": row_sum(schemas.DOCUMENT_FLAGS),
        **{
            f"building_{suffix}": row_mean(
                [f"{name}_{suffix}" for name in schemas.BUILDING_MEASURES]
            )
            for suffix in schemas.BUILDING_FORMS
        },
    }


def with_application_features(applications_df: DataFrame) -> DataFrame:
    """Clean application columns and add derived features in a single projection."""
    return applications_df.withColumns(
        {**_build_feature_expressions(), "organization_type": _organization_group()}
    )


@job
def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned and derived application features. The written table includes all columns."""
    applications_df = read_table(spark, data_dir, "applications")
    output = OutputFolder(spark, output_dir)
    features_df = with_application_features(applications_df)
    published_df = publish(
        output, "application_features", features_df, {"applications": applications_df}
    )
    return published_df.select(KEY, TARGET, *_build_feature_expressions())


@job
def organization_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's employer type and the group it maps to."""
    group = _organization_group().alias("organization_type_red")
    return read_table(spark, data_dir, "applications").select(
        KEY, "organization_type", group
    )
