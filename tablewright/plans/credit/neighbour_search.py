"""Tune the k-NN default classifier using a single neighbour search per distance metric."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even
from tablewright.ml.preparation import compute_training_statistics
from tablewright.ml.search import DEFAULT_METRIC, Trial, grid, search_report
from tablewright.operators.neighbours import Distance, NeighbourIndex
from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.reshaping import union_all, union_tagged
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, TARGET, read_labelled
from tablewright.plans.credit.comparison import CORE_TASK
from tablewright.runtime import parallel_map, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

WEIGHTINGS = ("uniform", "distance")
METRICS = ("euclidean", "manhattan")
DECIMALS = 9

_SCORES_SCHEMA = """
    k int, weighting string, metric string, mean_score double, std_score double, best boolean
"""


def _find_out_of_fold_neighbours(
    df: DataFrame, folds: list[int], max_k: int
) -> dict[str, DataFrame]:
    """Find each row's out-of-fold neighbours per metric, using one index ``space`` per fold."""
    fold_statistics = compute_training_statistics(
        df, CORE_TASK.features, [F.col("fold") != fold for fold in folds]
    )
    columns = (f"{KEY} AS id", "feature_values AS point", f"{TARGET} AS value", "fold")
    points = union_all(
        statistics.encoder().transform(df).selectExpr(f"{fold} AS space", *columns)
        for fold, statistics in zip(folds, fold_statistics)
    )
    index = NeighbourIndex(points.filter("space <> fold"), max_k)
    queries = points.filter("space = fold")
    neighbour_dfs = parallel_map(
        lambda metric: index.nearest(queries, Distance(metric, DECIMALS)), METRICS
    )
    return dict(zip(METRICS, neighbour_dfs))


def _compute_vote_probabilities(
    neighbours: DataFrame, labels: DataFrame, max_k: int
) -> DataFrame:
    """Compute ``probability`` per ``weighting`` from the ``k`` nearest neighbours (all if fewer).

    The search output already co-locates each row's neighbours, and labels are joined before
    exploding to one vote per parameter combination, so the exploded rows are never shuffled.
    """
    rank_window = Window.partitionBy("id").orderBy("rank")
    value = F.col("value")
    distance = F.col("distance")
    weighted_probability = F.coalesce(
        F.avg(F.when(distance == 0, value)).over(rank_window),
        F.sum(F.try_divide(value, distance)).over(rank_window)
        / F.sum(F.try_divide(F.lit(1), distance)).over(rank_window),
    )
    probabilities = F.array(F.avg(value).over(rank_window), weighted_probability)
    last_k = F.lead("rank", default=max_k + 1).over(rank_window) - 1
    return (
        neighbours.withColumns({"shares": probabilities, "last_k": last_k})
        .join(labels, "id")
        .withColumn("k", F.explode(F.sequence("rank", "last_k")))
        .select(
            "k",
            *labels.columns,
            F.explode(F.map_from_arrays(F.lit(list(WEIGHTINGS)), "shares")),
        )
        .withColumnsRenamed({"key": "weighting", "value": "probability"})
    )


@job
def knn_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_neighbours: int = 21,
    folds: int = 5,
) -> DataFrame:
    """Grid-search k, weighting and distance metric by cross-validated balanced accuracy.

    Folds are stratified, using contiguous id ranges within each class. A single exact search for
    the largest k covers all smaller values. The result is empty if fewer than two folds have rows.
    """
    start_time = time.perf_counter()
    labelled_df = CORE_TASK.labelled(read_labelled(spark, data_dir))
    fold = F.expr(f"int({folds} * (row_number - 1) DIV group_size)")
    df = with_row_numbers(labelled_df, [TARGET], [KEY]).withColumn("fold", fold)
    non_empty_folds = sorted(row.fold for row in df.select("fold").distinct().collect())
    if len(non_empty_folds) < 2:
        return create_small_dataframe(spark, [], _SCORES_SCHEMA)

    param_columns = ["k", "weighting", "metric"]
    predicted = (round_half_even("probability", DECIMALS) > 0.5).cast("int")
    labels = df.select(F.col(KEY).alias("id"), TARGET, "fold")
    neighbours_by_metric = _find_out_of_fold_neighbours(
        df, non_empty_folds, most_neighbours
    )
    votes = {
        metric: _compute_vote_probabilities(neighbours, labels, most_neighbours)
        for metric, neighbours in neighbours_by_metric.items()
    }
    fold_scores_df = (
        union_tagged(votes, "metric")
        .groupBy(*param_columns, "fold", TARGET)
        .agg(F.avg((predicted == F.col(TARGET)).cast("double")).alias("recall"))
        .groupBy(*param_columns, "fold")
        .avg("recall")
    )
    scores = {tuple(key): score for *key, score in fold_scores_df.collect()}
    trials = [
        Trial(
            params,
            DEFAULT_METRIC,
            tuple(scores[*params.values(), fold_id] for fold_id in non_empty_folds),
        )
        for params in grid(
            k=range(1, most_neighbours + 1), weighting=WEIGHTINGS, metric=METRICS
        )
    ]
    best_trial = max(trials, key=lambda trial: round(trial.mean, DECIMALS))
    best_by_model = {"neighbours": (best_trial, time.perf_counter() - start_time)}
    OutputFolder(spark, output_dir).report(
        "knn_search", search_report(spark, best_by_model)
    )
    rows = [
        (*trial.settings.values(), trial.mean, trial.deviation, trial is best_trial)
        for trial in trials
    ]
    return create_small_dataframe(spark, rows, _SCORES_SCHEMA)
