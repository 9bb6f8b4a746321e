"""Screen loan features for correlation with the interest rate and for multicollinearity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even
from tablewright.ml.selection import by_falling_weight, ridge_path
from tablewright.operators import correlation
from tablewright.operators.cleaning import nan_as_null, numeric_columns
from tablewright.operators.correlation import SimilarFeatures
from tablewright.operators.dependence import coded_regression_tests
from tablewright.operators.regression import prune_by_vif
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    BORROWER_NUMERIC_COLUMNS,
    CREDIT_FILE_COLUMNS,
)
from tablewright.runtime import create_small_dataframe
from tablewright.sources.tables import read_table

WEAK_CORRELATION_THRESHOLD = 0.1
SIMILAR_FEATURES = {
    "enquiries": SimilarFeatures(
        ("inq_last_6mths", "inq_last_12m", "acc_open_past_24mths")
    ),
    "burden": SimilarFeatures(("dti", "revol_util", "loan_amnt")),
    "limits": SimilarFeatures(
        ("total_rev_hi_lim", "total_bc_limit", "bc_open_to_buy"), rising=False
    ),
}
ENCODED_FEATURES = (
    "term",
    "home_ownership",
    "verification_status",
    "purpose",
    *BORROWER_NUMERIC_COLUMNS,
    "mo_sin_old_il_acct",
)
RIDGE_EXPONENTS = (-6, -3, 0, 3, 6)

_RIDGE_SCHEMA = """
    alpha_exponent int, feature string, coefficient double, importance_rank int, cv_mae double,
    chosen boolean
"""


@job
def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson's r for numeric loan columns; ``r_shown`` zeroes out weak values."""
    loans = read_table(spark, data_dir, "accepted_loans")
    correlations = correlation.pearson_pairs(loans, numeric_columns(loans))
    return correlations.withColumn(
        "r_shown", correlation.zero_weak_correlation("r", WEAK_CORRELATION_THRESHOLD)
    )


@job
def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by Spearman correlation with the interest rate, excluding weak ones."""
    loans = read_table(spark, data_dir, "accepted_loans")
    rho = F.col("rho")
    target_pairs = [("int_rate", name) for name in numeric_columns(loans)]
    correlations = correlation.spearman_pairs(loans, target_pairs)
    strong_correlations = correlations.filter(
        F.abs(rho) > WEAK_CORRELATION_THRESHOLD
    ).select(
        F.col("feature_b").alias("feature"),
        F.when(rho > 0, "positive").otherwise("negative").alias("direction"),
        "pair_count",
        round_half_even(rho, 2).alias("rho"),
    )
    rank_window = Window.partitionBy("direction").orderBy(F.abs(rho).desc(), "feature")
    return strong_correlations.withColumn(
        "strength_rank", F.row_number().over(rank_window)
    )


@job
def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each group's feature most correlated with the rate, and those it makes redundant."""
    loans = read_table(spark, data_dir, "accepted_loans")
    return correlation.prune_correlated_features(loans, "int_rate", SIMILAR_FEATURES)


@job
def vif_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit file variance inflation factors before and after dropping high-VIF columns."""
    loans = read_table(spark, data_dir, "accepted_loans")
    return prune_by_vif(loans, CREDIT_FILE_COLUMNS, protected=["open_acc"])


@job
def regression_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a regression F-test of nine label-encoded features against the interest rate."""
    loans = read_table(spark, data_dir, "accepted_loans")
    return coded_regression_tests(loans, ENCODED_FEATURES, "int_rate")


@job
def ridge_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by absolute ridge weight at five penalties, selecting one by repeated k-fold CV."""
    loans = read_table(spark, data_dir, "accepted_loans")
    features = [*BORROWER_NUMERIC_COLUMNS, *CREDIT_FILE_COLUMNS]
    penalties = [10.0**e for e in RIDGE_EXPONENTS]
    path = ridge_path(
        loans, ["id"], features, "int_rate", penalties, folds=5, repeats=10
    )
    rows = []
    for i, (exponent, weights) in enumerate(zip(RIDGE_EXPONENTS, path.weights)):
        ranked_features = by_falling_weight(
            {name: abs(weight) for name, weight in weights.items()}
        )
        rows += [
            (exponent, name, weights[name], rank, path.losses[i], i == path.chosen)
            for rank, name in enumerate(ranked_features, start=1)
        ]
    return nan_as_null(create_small_dataframe(spark, rows, _RIDGE_SCHEMA))
