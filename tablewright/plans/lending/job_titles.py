"""An interest rate model with a coefficient for every job title, zip code and state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.many_levels import fit_ridge_with_levels
from tablewright.ml.tasks import Task
from tablewright.ml.training import release_model, filter_split
from tablewright.operators.cleaning import drop_incomplete_rows, split_by_known_levels
from tablewright.plans import job
from tablewright.plans.lending.preparation import MATRIX_ROLES
from tablewright.runtime import create_small_dataframe
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_table

TITLE_MODEL = "job_title_rate"
WEIGHTED_TEXT_COLUMNS = ("emp_title", "zip_code", "addr_state")

_PREDICTION_SCHEMA = (
    "id string, int_rate double, split string, unseen_count int, predicted_rate double"
)


@job
def job_title_rate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unseen_year: str = "2023",
    penalty: float = 1.0,
) -> DataFrame:
    """Train, evaluate and save a ridge rate model with a coefficient per level, however rare.

    Loans issued in ``unseen_year`` form the test set. Levels not seen in training contribute zero
    and are counted in ``unseen_count``. Level coefficients are written to ``job_title_rate_levels``.
    """
    output = OutputFolder(spark, output_dir)
    task = Task(("id",), "int_rate", MATRIX_ROLES)
    all_roles = replace(
        MATRIX_ROLES, categorical=(*MATRIX_ROLES.categorical, *WEIGHTED_TEXT_COLUMNS)
    )
    full_task = replace(task, features=all_roles)
    loans = drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"), ["loan_amnt", "int_rate"]
    )
    valid_loans, unknown_level_loans = split_by_known_levels(
        loans, MATRIX_ROLES.ordered
    )
    output.set_aside(f"{TITLE_MODEL}_unknown_levels", unknown_level_loans)
    split = F.when(F.col("issue_d").endswith(unseen_year), "test").otherwise("train")
    split_df = valid_loans.select(*full_task.columns, split.alias("split"))
    if filter_split(split_df, "train").isEmpty():
        return create_small_dataframe(spark, [], _PREDICTION_SCHEMA)
    model = fit_ridge_with_levels(
        filter_split(split_df, "train"), task, WEIGHTED_TEXT_COLUMNS, penalty
    )
    output.table(f"{TITLE_MODEL}_levels", model.stages[0].tables["levels"])
    predictions = release_model(
        model, split_df, full_task, output, TITLE_MODEL, also=["unseen_count"]
    )
    output_columns = (
        "id",
        "int_rate",
        "split",
        "unseen_count",
        "predicted AS predicted_rate",
    )
    return predictions.selectExpr(*output_columns)
