"""Loan preprocessing for models: feature encoding, PCA and class rebalancing."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal
from tablewright.ml.preparation import (
    FeatureRoles,
    fit_encoder,
    compute_training_statistics,
)
from tablewright.ml.training import save_model
from tablewright.operators.categories import label_encode
from tablewright.operators.cleaning import (
    drop_incomplete_rows,
    exclude_rows,
    split_by_known_levels,
)
from tablewright.operators.reshaping import melt, repeat_rows
from tablewright.operators.sampling import with_balanced_sample_counts
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    BORROWER_NUMERIC_COLUMNS,
    CREDIT_FILE_COLUMNS,
    ORDERED_LEVELS,
)
from tablewright.runtime import run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw, read_table

MATRIX_ROLES = FeatureRoles(
    numeric=(*BORROWER_NUMERIC_COLUMNS, "inq_last_12m"),
    ordered=ORDERED_LEVELS,
    categorical=("home_ownership", "purpose"),
)
CREDIT_FILE_ROLES = FeatureRoles(compressed=CREDIT_FILE_COLUMNS, components=5)
HIGH_CARDINALITY_COLUMNS = ("sub_grade", "addr_state", "zip_code", "emp_title")


def _read_loans_without_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted loans, dropping the export's summary rows, which have no loan amount."""
    return drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"), ["loan_amnt"]
    )


@job
def loan_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scaled: bool = True,
    unseen_year: str = "2023",
) -> DataFrame:
    """Encode each loan's features using an encoder fitted with ``unseen_year`` held out.

    The encoder is saved as the model ``loan_encoder``. Tree models can use ``scaled=False``.
    """
    output = OutputFolder(spark, output_dir)
    loans, unknown_level_loans = split_by_known_levels(
        _read_loans_without_summary_rows(spark, data_dir), ORDERED_LEVELS
    )
    train_df = exclude_rows(loans, F.col("issue_d").endswith(unseen_year))
    encoder, _ = run_in_parallel(
        lambda: fit_encoder(train_df, MATRIX_ROLES, scaled=scaled),
        lambda: output.set_aside("loan_encoder_unknown_levels", unknown_level_loans),
    )
    save_model(PipelineModel([encoder]), output, "loan_encoder")
    feature_names = array_literal(encoder.qualified_names, "string").alias("feature")
    name_value_pairs = F.arrays_zip(
        feature_names, F.col("feature_values").alias("value")
    )
    return encoder.transform(loans).select("id", F.inline(name_value_pairs))


@job
def loan_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode, in sorted order, the columns with too many levels for one-hot encoding."""
    loans = read_raw(spark, data_dir, "accepted_loans")
    long_df = melt(loans, HIGH_CARDINALITY_COLUMNS, ["id"], kind="string").dropna()
    encoded = label_encode(long_df, "value", "code", by=["feature"])
    return encoded.select("id", "feature", F.col("value").alias("level"), "code")


@job
def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each loan's credit file features onto the first five principal components."""
    loans = _read_loans_without_summary_rows(spark, data_dir)
    return fit_encoder(loans, CREDIT_FILE_ROLES).as_columns(loans, keep=["id"])


@job
def pca_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report explained variance and loadings for each principal component of the credit file."""
    (statistics,) = compute_training_statistics(
        _read_loans_without_summary_rows(spark, data_dir),
        CREDIT_FILE_ROLES,
        [F.lit(True)],
    )
    report = statistics.components().report(spark, share=0.95)
    return report.withColumnRenamed("components_needed", "components_for_95")


@job
def balanced_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a resample balanced by grade and return each loan's weights and number of copies."""
    loans = read_raw(spark, data_dir, "accepted_loans")
    weighted_loans = with_balanced_sample_counts(loans, ["id"], "grade")
    resample = repeat_rows(weighted_loans, "copies", "balanced_weight").select(
        *loans.columns, "copy_no"
    )
    OutputFolder(spark, output_dir).table("balanced_resample", resample)
    return weighted_loans.select(
        "id", "grade", "balanced_weight", "draw_weight", "copies"
    )
