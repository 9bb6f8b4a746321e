"""Evaluation of interest rate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.learners import Baseline, Boosted, Forest, LeastSquares
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.validation import Candidate, CrossValidation
from tablewright.operators import metrics
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.distributions import qq_points
from tablewright.operators.linear_summary import summarise
from tablewright.operators.regression import profile_residuals
from tablewright.operators.reshaping import melt, fill_missing_keys
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    BORROWER_NUMERIC_COLUMNS,
    CREDIT_FILE_COLUMNS,
)
from tablewright.runtime import broadcast_if_small, run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_table

NUMERIC_RATE_TASK = Task(
    ("id",), "int_rate", FeatureRoles((*BORROWER_NUMERIC_COLUMNS, *CREDIT_FILE_COLUMNS))
)
REGRESSORS = {
    "mean": Baseline(),
    "linear": LeastSquares(),
    "ridge": LeastSquares(penalty=1.0),
    "forest": Forest(max_depth=6),
    "boosted": Boosted(),
}
GRADE_COLUMNS = ("grade", "sub_grade")
DIAGNOSTIC_FEATURES = ("fico_range_high", "revol_util")


@job
def regressor_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    repeats: int = 1,
) -> DataFrame:
    """Cross-validate each regressor, write out-of-fold predictions and return per-fold scores."""
    loans = read_table(spark, data_dir, "accepted_loans")
    cv = CrossValidation(loans, NUMERIC_RATE_TASK, folds, repeats)
    predictions = cv.predictions(
        {name: Candidate(regressor) for name, regressor in REGRESSORS.items()}
    )
    saved_predictions = OutputFolder(spark, output_dir).table(
        "held_out_predictions", predictions
    )
    return cv.score_table(saved_predictions)


@job
def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mean rate per grade and per sub-grade as predictors of each loan's rate."""
    loans = read_table(spark, data_dir, "accepted_loans").withColumnRenamed(
        "int_rate", "label"
    )
    rates = melt(
        loans, GRADE_COLUMNS, ["label"], kind="string", name_column="model"
    ).dropna()
    mean_rates = rates.groupBy("model", "value").agg(F.avg("label").alias("predicted"))
    predictions = rates.join(broadcast_if_small(mean_rates), ["model", "value"])
    scores = metrics.regression_scores(predictions, ["model"])
    return fill_missing_keys(scores, "model", GRADE_COLUMNS, zeros=["row_count"])


@job
def residual_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile residuals against fitted values for a two-feature linear interest rate model.

    Also writes each loan's prediction and residual, and the Q-Q points of the residuals.
    """
    output = OutputFolder(spark, output_dir)
    model_columns = ["int_rate", *DIAGNOSTIC_FEATURES]
    loans = drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"), model_columns
    )
    fit = summarise(loans, model_columns).ordinary_fit(DIAGNOSTIC_FEATURES, "int_rate")
    actual = F.col("int_rate")
    predicted = fit.prediction()
    residuals = loans.filter(F.lit(fit.is_unique)).select(
        "id",
        actual.alias("actual"),
        predicted.alias("predicted"),
        (actual - predicted).alias("residual"),
    )
    saved_residuals = output.table("rate_residuals", residuals)

    def write_quantiles() -> None:
        output.report(
            "rate_residual_quantiles",
            qq_points(melt(saved_residuals, ["residual"]), ["feature"]),
        )

    return run_in_parallel(lambda: profile_residuals(saved_residuals), write_quantiles)[
        0
    ]
