"""Imputed and standardised feature matrices for each history cohort, usable by any learner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, quoted
from tablewright.ml.imputation import KnnImputer
from tablewright.ml.preparation import FeatureRoles, fit_encoder
from tablewright.ml.training import save_model
from tablewright.operators.cleaning import non_finite_as_null, numeric_columns
from tablewright.operators.reshaping import union_all
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, TARGET, is_labelled
from tablewright.plans.credit.default_models import SERVICE_COHORTS
from tablewright.plans.credit.wide_table import cohort_members, stored_wide_table
from tablewright.plans.services import request_columns
from tablewright.runtime import run_in_parallel, materialize, parallel_map
from tablewright.sources.outputs import OutputFolder


def build_cohort_matrix(
    wide_df: DataFrame, cohort: str, feature_cols: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Fit, save and apply a cohort's preprocessing. Return one row per applicant and feature."""
    cohort_df = cohort_members(wide_df, cohort).select(
        KEY, TARGET, *map(quoted, feature_cols)
    )
    cohort_df = non_finite_as_null(cohort_df)
    imputer = KnnImputer.learn(cohort_df.filter(is_labelled()), feature_cols, key=KEY)
    imputed_df = materialize(imputer.transform(cohort_df))
    roles = FeatureRoles(tuple(imputer.filled_names))
    scaler = fit_encoder(imputed_df.filter(is_labelled()), roles, fill="mean")
    unscaled_df = imputed_df.select(KEY, *map(quoted, imputer.filled_names))
    scaled_df = scaler.as_columns(imputed_df, [KEY])
    run_in_parallel(
        lambda: save_model(
            PipelineModel([imputer, scaler]), output, f"{cohort}_preparation"
        ),
        lambda: output.table(f"{cohort}_matrix", unscaled_df.toDF(KEY, *feature_cols)),
        lambda: output.table(
            f"{cohort}_matrix_scaled", scaled_df.toDF(KEY, *feature_cols)
        ),
    )
    null_checks_sql = ", ".join(f"{quoted(name)} IS NULL" for name in feature_cols)
    feature_structs = F.arrays_zip(
        array_literal(feature_cols, "string").alias("feature"),
        array_literal([cohort] * len(feature_cols), "string").alias("cohort"),
        F.expr(f"array({null_checks_sql})").alias("was_missing"),
        F.array(*map(quoted, imputer.filled_names)).alias("value"),
        F.col("feature_values").alias("scaled_value"),
    )
    return scaler.transform(imputed_df).select(KEY, F.inline(feature_structs))


@job
def applicant_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    features: str = "",
) -> DataFrame:
    """Build both cohorts' feature matrices, imputing by exact KNN (k=3) over labelled applicants.

    Features are standardised using statistics from the imputed labelled rows. Each cohort's matrix
    is written scaled and unscaled, and its preprocessing pipeline is saved as
    ``<cohort>_preparation``. ``features`` is a comma-separated list of numeric columns or ``all``;
    if omitted, each cohort uses the features of its default-risk model. The wide table is built
    first unless it is available in ``prepared_dir``.
    """
    output = OutputFolder(spark, output_dir)
    wide_df = stored_wide_table(spark, data_dir, output, prepared_dir)
    selected_cols = (
        numeric_columns(wide_df, [KEY, TARGET])
        if features == "all"
        else features.split(",")
    )

    def build_service_matrix(service: str) -> DataFrame:
        feature_cols = selected_cols if features else request_columns(service)
        return build_cohort_matrix(
            wide_df, SERVICE_COHORTS[service], feature_cols, output
        )

    return union_all(parallel_map(build_service_matrix, SERVICE_COHORTS))
