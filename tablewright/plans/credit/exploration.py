"""Exploratory analysis of applications: profiles, distributions and correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.categories import compute_crosstab_shares
from tablewright.operators.cleaning import numeric_columns, text_columns
from tablewright.operators.correlation import (
    find_correlated_clusters,
    spearman_pairs,
    with_significance,
)
from tablewright.operators.distributions import kernel_density, qq_points
from tablewright.operators.profiling import compare_profiles
from tablewright.operators.reshaping import melt
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, TARGET, read_labelled
from tablewright.sources.schemas import EXTERNAL_SCORES
from tablewright.sources.tables import read_raw, read_table

AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity")
CLUSTER_CORRELATION = 0.5


@job
def compare_train_test_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labelled and unlabelled application profiles to check for distribution shift."""
    applications_df = read_raw(spark, data_dir, "applications")
    has_label = F.col(TARGET).isNotNull()
    train_df, test_df = (
        applications_df.filter(condition).drop(KEY, TARGET)
        for condition in (has_label, ~has_label)
    )
    return compare_profiles(train_df, test_df)


@job
def default_shares_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome proportions for each category of every string column."""
    applications_df = read_raw(spark, data_dir, "applications")
    return compute_crosstab_shares(
        applications_df, text_columns(applications_df), TARGET
    )


@job
def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate over [0, 1] for each external score and outcome."""
    scores_df = melt(read_labelled(spark, data_dir), EXTERNAL_SCORES, [TARGET])
    return kernel_density(
        scores_df, ["feature", TARGET], [step / 100 for step in range(101)]
    )


@job
def income_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for income and loan amounts."""
    amounts_df = melt(read_table(spark, data_dir, "applications"), AMOUNTS)
    return qq_points(amounts_df, ["feature"]).withColumnRenamed(
        "point_no", "percent_no"
    )


@job
def spearman_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-correlate the target, scores, amounts and age, with p-values and significance stars."""
    pairs = list(
        combinations(sorted([TARGET, *EXTERNAL_SCORES, *AMOUNTS, "days_birth"]), 2)
    )
    applications_df = read_table(spark, data_dir, "applications")
    return with_significance(spearman_pairs(applications_df, pairs), "rho")


@job
def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of correlated numeric features."""
    applications_df = read_raw(spark, data_dir, "applications")
    feature_cols = numeric_columns(applications_df, exclude=[KEY, TARGET])
    return find_correlated_clusters(applications_df, feature_cols, CLUSTER_CORRELATION)
