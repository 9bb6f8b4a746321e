"""Evaluate a task's predictions by metric name, computing only the requested metric families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.tasks import Task
from tablewright.operators import metrics
from tablewright.operators.reshaping import melt, union_all

_AVERAGED_METRICS = tuple(
    f"{measure}_{average}"
    for measure in metrics.CLASS_MEASURES
    for average in metrics.AVERAGES
)
_CONFUSION_MATRIX_METRICS = (
    "accuracy",
    "balanced_accuracy",
    *_AVERAGED_METRICS,
    *metrics.CLASS_MEASURES,
)

MULTICLASS_METRICS = (
    "accuracy",
    "balanced_accuracy",
    *_AVERAGED_METRICS,
    *metrics.PAIRWISE_AUC_METRICS,
)
BINARY_METRICS = (
    *MULTICLASS_METRICS,
    *metrics.CLASS_MEASURES,
    *metrics.RANKING_METRICS,
)


def get_task_metrics(task: Task) -> tuple[str, ...]:
    """Return all metrics that apply to the task. In binary tasks, the second class is positive."""
    if task.classes is None:
        return metrics.REGRESSION_METRICS
    return BINARY_METRICS if len(task.classes) == 2 else MULTICLASS_METRICS


def greater_is_better(metric: str) -> bool:
    """Return whether higher values are better, which holds for all but the error metrics."""
    return metric not in ("mae", "median_ae", "mse", "rmse")


def evaluate(
    predictions: DataFrame,
    by: Sequence[str],
    task: Task,
    metric_names: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate labeled predictions, returning one ``score`` row per group and ``metric``."""
    metric_names = get_task_metrics(task) if metric_names is None else metric_names
    if unknown := set(metric_names) - set(get_task_metrics(task)):
        raise ValueError(f"No such metric for this task: {', '.join(sorted(unknown))}")
    if "predicted" not in predictions.columns:
        predictions = predictions.withColumn("predicted", metrics.argmax_probability())

    def compute_confusion_metrics() -> DataFrame:
        counts_df = metrics.confusion_counts(predictions, by)
        return metrics.overall_scores(metrics.class_scores(counts_df, by), by)

    def compute_ranking_metrics() -> DataFrame:
        scored_df = predictions.withColumn("score", F.get("probabilities", 1))
        return metrics.ranking_scores(scored_df, by).fillna(
            0.0, metrics.RANKING_METRICS
        )

    def compute_pairwise_auc() -> DataFrame:
        return metrics.multiclass_auc(predictions, by, len(task.classes))

    def compute_regression_metrics() -> DataFrame:
        score_fn = (
            metrics.regression_scores
            if "median_ae" in metric_names
            else metrics.error_moments
        )
        return score_fn(predictions, by)

    families = {
        compute_confusion_metrics: _CONFUSION_MATRIX_METRICS,
        compute_ranking_metrics: metrics.RANKING_METRICS,
        compute_pairwise_auc: metrics.PAIRWISE_AUC_METRICS,
        compute_regression_metrics: metrics.REGRESSION_METRICS,
    }
    score_dfs = [
        melt(compute(), requested, by, name_column="metric")
        for compute, family in families.items()
        if (requested := [name for name in metric_names if name in family])
    ]
    return union_all(score_dfs).withColumnRenamed("value", "score")
