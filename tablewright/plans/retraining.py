"""Retrain all five production models from the stored, prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.tasks import Task
from tablewright.operators.metrics import ranking_scores
from tablewright.plans import job, services
from tablewright.plans.credit import default_models
from tablewright.plans.credit.comparison import CORE_TASK
from tablewright.plans.credit.wide_table import build_wide_table
from tablewright.plans.lending import models
from tablewright.plans.lending.acceptance import ACCEPTANCE_TASK, acceptance_model
from tablewright.plans.lending.cleaning import prepare_loans
from tablewright.runtime import run_in_parallel, parallel_map, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

# Each entry is (training job, saved model name, a task with the same target).
PRODUCTION_MODELS = (
    (acceptance_model, services.ACCEPTANCE, ACCEPTANCE_TASK),
    (models.loan_status_model, models.STATUS_MODEL, models.STATUS_TASK),
    (models.interest_rate_model, models.RATE_MODEL, models.RATE_TASK),
    (default_models.default_model_full_history, services.FULL_HISTORY, CORE_TASK),
    (default_models.default_model_no_history, services.NO_HISTORY, CORE_TASK),
)

_REPORT_SCHEMA = """
    model string, row_count bigint, target_mean double, train_count bigint, test_count bigint,
    metric string, train_score double, test_score double, baseline_score double
"""


def _compute_report_metrics(predictions: DataFrame, task: Task) -> tuple:
    df = predictions.withColumn("label", task.label())
    label = F.col("label")
    split_filters = [F.lit(True), F.col("split") == "train", F.col("split") == "test"]
    overall_stats, train_stats, test_stats = task.count_labels(df, split_filters)
    if task.classes is None:
        prediction_columns = (F.col("predicted"), F.lit(train_stats.mean))
        mae_by_split = df.groupBy("split").agg(
            *[F.avg(F.abs(label - col)) for col in prediction_columns]
        )
        metric = "mae"
        scores = {split: maes for split, *maes in mae_by_split.collect()}
    else:
        auc_by_split = ranking_scores(
            df.withColumn("score", F.get("probabilities", 1)), ["split"]
        )
        metric = "roc_auc"
        scores = {
            row.split: (row.roc_auc, 0.5) for row in auc_by_split.dropna().collect()
        }
    summary = (
        overall_stats.rows,
        overall_stats.mean if overall_stats.rows else None,
        train_stats.rows,
        test_stats.rows,
    )
    return (
        *summary,
        metric,
        scores.get("train", [None])[0],
        *scores.get("test", (None, None)),
    )


@job
def retrain_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Retrain and save the five production models, comparing each to a mean-prediction baseline.

    Training reads only the two cleaned loan tables and the wide applicant table. These are built
    first unless ``prepared_dir`` provides them, in which case the raw tables are not required.
    """
    output = OutputFolder(spark, output_dir)
    if prepared_dir is None:
        prepared_dir, _ = run_in_parallel(
            lambda: prepare_loans(spark, data_dir, output),
            lambda: build_wide_table(spark, data_dir, output),
        )

    def retrain(model_spec: tuple) -> tuple:
        train_job, name, task = model_spec
        train_job(spark, data_dir, output.root, prepared_dir=prepared_dir)
        return (
            train_job.__name__,
            *_compute_report_metrics(output.read(f"{name}_predictions"), task),
        )

    report = create_small_dataframe(
        spark, parallel_map(retrain, PRODUCTION_MODELS), _REPORT_SCHEMA
    )
    return output.table("retraining_report", report)
