"""Approximate nearest-neighbour loan search on the charge-off features, with measured recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.preparation import fit_encoder
from tablewright.operators.centroids import CentroidLayout
from tablewright.operators.cleaning import split_by_known_levels
from tablewright.operators.neighbours import Distance, NeighbourIndex, as_points
from tablewright.plans import job
from tablewright.plans.lending.cleaning import load_accepted_loans
from tablewright.plans.lending.models import STATUS_TASK
from tablewright.runtime import materialize, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

_TRIAL_SCHEMA = (
    "reach double, recall double, blocks_per_query double, rows_per_query double"
)


@job
def approx_similar_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    count: int = 25,
    recall: float = 0.95,
    every: int = 50,
) -> DataFrame:
    """Find the most similar accepted loans for each loan whose id is a multiple of ``every``.

    The search uses the smallest reach that meets the target ``recall`` against the exact nearest
    neighbours. A report gives the recall and per-query cost of each reach tried, which helps tune
    the reach of larger searches, such as the voting ensemble's k-NN model.
    """
    output = OutputFolder(spark, output_dir)
    loans = load_accepted_loans(spark, data_dir, prepared_dir)
    features = STATUS_TASK.features.within(loans.columns)
    valid_loans, invalid_loans = split_by_known_levels(loans, features.ordered)
    output.set_aside("similar_borrowers_unknown_levels", invalid_loans)
    encoded = fit_encoder(valid_loans, features).transform(valid_loans)
    points = materialize(as_points(encoded, "id", F.col("feature_values"), "int_rate"))
    queries = points.filter(F.col("id").try_cast("long") % every == 0)
    index = NeighbourIndex(points, count, CentroidLayout)
    trials = index.try_reaches(queries, Distance(), recall, skip_self=True)
    metrics = [
        (trial.reach, trial.recall, trial.blocks_per_query, trial.rows_per_query)
        for trial in trials
    ]
    output.report(
        "similar_borrowers_recall",
        create_small_dataframe(spark, metrics, _TRIAL_SCHEMA),
    )
    return trials[-1].neighbours.selectExpr(
        "id",
        "rank AS neighbour_rank",
        "neighbour_id",
        "distance",
        "value AS neighbour_rate",
    )
