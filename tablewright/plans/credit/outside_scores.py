"""Evaluate the three external scores as standalone models and impute their missing values.

A high score indicates a low-risk applicant, so risk is defined as one minus the score.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even, row_non_null_count
from tablewright.functions.random import seeded_uniform
from tablewright.operators import metrics, neighbours
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.reshaping import melt, union_tagged
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, OUTCOMES, TARGET, read_labelled
from tablewright.runtime import (
    materialize,
    collect_single_row,
    parallel_map,
    create_small_dataframe,
)
from tablewright.sources.schemas import EXTERNAL_SCORES
from tablewright.sources.tables import read_table

COMPARED_THRESHOLDS_PCT = (47, 50, 53)
RISK_DECIMALS = 9
SWEPT_SCORE = "ext_source_2"
# Randomly split the rows into ten subsamples and repeat five times, giving fifty trials.
SWEEP_DEALS, SWEEP_PARTS = 5, 10
VOTING_SCORES = ("ext_source_2", "ext_source_3")
VOTING_NEIGHBOURS = 5

_ALL_ROWS = -1


def _load_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = read_labelled(spark, data_dir).withColumnRenamed(TARGET, "label")
    return melt(labelled_df, EXTERNAL_SCORES, ["label"], name_column="model").dropna()


@job
def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, balanced accuracy, ROC AUC and average precision per score."""
    risk = 1 - F.col("value")
    predictions = _load_scores_by_model(spark, data_dir).withColumns(
        {"score": risk, "predicted": (risk > 0.5).cast("int")}
    )
    matrix_cells = create_small_dataframe(
        spark,
        product(EXTERNAL_SCORES, OUTCOMES, OUTCOMES),
        "model string, label int, predicted int",
    )
    group_columns = ["model"]
    class_scores = metrics.class_scores(
        metrics.confusion_counts(predictions, group_columns, matrix_cells),
        group_columns,
    )
    ranking_scores = metrics.ranking_scores(predictions, group_columns)
    scores = metrics.overall_scores(class_scores, group_columns).join(
        ranking_scores, group_columns, "left"
    )
    has_both_classes = F.col("classes_present") == len(OUTCOMES)
    return scores.select(
        "model",
        "row_count",
        *[F.col(name).alias(f"{name}_score") for name in metrics.CLASS_MEASURES],
        F.when(has_both_classes, F.col("balanced_accuracy")).alias("balanced_accuracy"),
        "roc_auc",
        "average_precision",
    )


@job
def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves, flagging scores at or below each threshold."""
    scored_df = _load_scores_by_model(spark, data_dir).withColumn(
        "score", -F.col("value")
    )
    curve = metrics.ranking_curve(scored_df, ["model"])
    return curve.withColumn("score", 0 - F.col("score")).drop("positives", "negatives")


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each score and threshold, as counts and proportions."""
    risk = round_half_even(1 - F.col("value"), RISK_DECIMALS)
    predictions = (
        _load_scores_by_model(spark, data_dir)
        .withColumn("threshold_pct", F.explode(F.lit(list(COMPARED_THRESHOLDS_PCT))))
        .withColumn("predicted", (risk > F.col("threshold_pct") / 100).cast("int"))
    )
    matrix_cells = create_small_dataframe(
        spark,
        product(EXTERNAL_SCORES, COMPARED_THRESHOLDS_PCT, OUTCOMES, OUTCOMES),
        "model string, threshold_pct int, label int, predicted int",
    )
    group_columns = ["model", "threshold_pct"]
    counts = metrics.confusion_counts(predictions, group_columns, matrix_cells)
    return metrics.with_confusion_shares(counts, group_columns).withColumnRenamed(
        "label", TARGET
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workload, precision, recall, F1 and random-subsample F1 quartiles per threshold."""
    trial_ids = [
        repeat * SWEEP_PARTS
        + F.floor(seeded_uniform([KEY], f"sweep/{repeat}") * SWEEP_PARTS)
        for repeat in range(SWEEP_DEALS)
    ]
    scored_df = drop_incomplete_rows(
        read_labelled(spark, data_dir), [SWEPT_SCORE]
    ).select(
        F.explode(F.array(F.lit(_ALL_ROWS), *trial_ids)).alias("trial"),
        F.col(TARGET).alias("label"),
        round_half_even(1 - F.col(SWEPT_SCORE), RISK_DECIMALS).alias("score"),
    )
    trials_df = spark.range(_ALL_ROWS, SWEEP_DEALS * SWEEP_PARTS, numPartitions=1).toDF(
        "trial"
    )
    sweeps_df = materialize(metrics.threshold_scores(scored_df, ["trial"], trials_df))

    is_overall = F.col("trial") == _ALL_ROWS
    overall_df = sweeps_df.filter(is_overall).drop("trial")
    ranking_key = F.struct("f1_score", -F.col("threshold_pct"))
    (best_threshold,) = collect_single_row(
        overall_df.agg(F.max_by("threshold_pct", ranking_key))
    )
    quartiles = {"f1_q1": 0.25, "f1_median": 0.5, "f1_q3": 0.75}
    quartile_exprs = [
        F.percentile("f1_score", p).alias(name) for name, p in quartiles.items()
    ]
    quartiles_df = (
        sweeps_df.filter(~is_overall).groupBy("threshold_pct").agg(*quartile_exprs)
    )
    return overall_df.withColumn("best", F.col("threshold_pct") == best_threshold).join(
        quartiles_df, "threshold_pct"
    )


@job
def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each application's missing external scores from its three nearest neighbours."""
    missing_count = (len(EXTERNAL_SCORES) - row_non_null_count(EXTERNAL_SCORES)).alias(
        "filled_count"
    )
    scores = read_table(spark, data_dir, "applications").select(
        KEY, *EXTERNAL_SCORES, missing_count
    )
    return neighbours.fill_from_neighbours(scores, KEY, EXTERNAL_SCORES)


@job
def knn_default_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unlabelled applicants' risk by k-NN vote, with Euclidean and Manhattan distance."""
    complete_df = drop_incomplete_rows(
        read_table(spark, data_dir, "applications"), VOTING_SCORES
    )
    point = F.array(*VOTING_SCORES)
    target = F.col(TARGET)
    labelled_points = neighbours.as_points(
        complete_df.filter(target.isin(*OUTCOMES)), KEY, point, TARGET
    )
    queries = neighbours.as_points(complete_df.filter(target.isNull()), KEY, point)
    index = neighbours.NeighbourIndex(labelled_points, VOTING_NEIGHBOURS)
    distance_metrics = ("euclidean", "manhattan")
    neighbour_dfs = parallel_map(
        lambda metric: index.nearest(queries, neighbours.Distance(metric, 9)),
        distance_metrics,
    )
    return (
        union_tagged(dict(zip(distance_metrics, neighbour_dfs)), "metric")
        .groupBy(F.col("id").alias(KEY), "metric")
        .agg(
            F.avg("value").alias("uniform_probability"),
            neighbours.inverse_distance_mean(F.col("value")).alias(
                "weighted_probability"
            ),
            F.max("distance").alias("farthest_distance"),
            (F.avg("value") > 0.5).cast("int").alias("predicted"),
        )
    )
