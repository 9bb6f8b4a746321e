"""Tests for KNN search against brute force, using small block sizes to force multiple blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.ml.imputation import KnnImputer
from tablewright.operators import blocks
from tablewright.plans.credit.outside_scores import (
    VOTING_SCORES,
    knn_default_vote,
    knn_impute,
)
from tablewright.plans.lending.columns import CREDIT_FILE_COLUMNS
from tablewright.plans.lending.exploration import approx_nearest_loans
from tablewright.sources.schemas import EXTERNAL_SCORES
from tests.support import assert_same_rows, load, standardised


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MOST_BLOCK_ROWS", 96)
    monkeypatch.setattr(blocks, "CELL_ROWS", 24)
    monkeypatch.setattr(blocks, "VISITS_PER_TASK", 150)


@pytest.fixture(scope="module")
def applications(rough_data):
    return load(rough_data, "applications").set_index("sk_id_curr").sort_index()


@pytest.mark.usefixtures("small_blocks")
def test_knn_impute_uses_mean_of_exact_nearest_neighbours(
    spark, rough_data, applications
):
    scores = applications[list(EXTERNAL_SCORES)]
    values = scores.to_numpy()
    imputed = scores.fillna(scores.mean())
    for row, column in np.argwhere(np.isnan(values)):
        squared_diffs = (values - values[row]) ** 2
        donor_mask = ~np.isnan(values[:, column]) & ~np.isnan(squared_diffs).all(axis=1)
        if donor_mask.any():
            nearest = (
                np.nanmean(squared_diffs[donor_mask], axis=1)
                .round(12)
                .argsort(kind="stable")[:3]
            )
            imputed.iloc[row, column] = values[donor_mask, column][nearest].mean()
    expected = imputed.assign(filled_count=scores.isna().sum(axis=1)).reset_index()
    assert_same_rows(knn_impute(spark, rough_data), expected)


@pytest.mark.usefixtures("small_blocks")
def test_knn_vote_uses_exact_nearest_labelled_neighbours(
    spark, rough_data, applications
):
    applicants = applications[[*VOTING_SCORES, "target"]].dropna(
        subset=list(VOTING_SCORES)
    )
    labelled = applicants.dropna().to_numpy()
    expected = []
    for key, *point, _ in applicants[applicants["target"].isna()].itertuples():
        for metric, norm_order in (("euclidean", 2), ("manhattan", 1)):
            distances = np.linalg.norm(
                labelled[:, :2] - point, norm_order, axis=1
            ).round(9)
            nearest = distances.argsort(kind="stable")[:5]
            votes = labelled[nearest, 2]
            knn_dists = distances[nearest]
            weighted_vote = np.average(
                votes, weights=1 / knn_dists if knn_dists.all() else knn_dists == 0
            )
            expected.append(
                (
                    key,
                    metric,
                    votes.mean(),
                    weighted_vote,
                    knn_dists.max(),
                    votes.mean() > 0.5,
                )
            )
    actual = knn_default_vote(spark, rough_data)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_approximate_neighbours_have_high_recall(spark, medium_data):
    loans = (
        load(medium_data, "accepted_loans")
        .set_index("id")[[*CREDIT_FILE_COLUMNS, "int_rate"]]
        .dropna()
    )
    rates = loans.pop("int_rate")
    points = standardised(loans)
    actual = (
        approx_nearest_loans(spark, medium_data)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    per_loan = actual.groupby("id")

    assert list(actual["neighbour_rank"]) == [1, 2, 3, 4, 5] * len(loans)
    assert (per_loan["neighbour_id"].nunique() == 5).all()
    assert (actual["id"] != actual["neighbour_id"]).all()
    diffs = (
        points.loc[actual["id"]].to_numpy()
        - points.loc[actual["neighbour_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(diffs, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(actual["neighbour_rate"], rates[actual["neighbour_id"]])
    np.testing.assert_allclose(
        actual["estimated_rate"], per_loan["neighbour_rate"].transform("mean")
    )

    queries = points.sample(1_000, random_state=0)
    all_points = points.to_numpy()
    kth_distances = queries.apply(
        lambda query: np.sort(np.linalg.norm(all_points - query, axis=1))[5],
        1,
        raw=True,
    )
    neighbours = actual[actual["id"].isin(queries.index)]
    assert (
        neighbours["distance"] <= neighbours["id"].map(kth_distances) + 1e-9
    ).mean() > 0.95


@pytest.mark.usefixtures("small_blocks")
def test_knn_imputer_is_accurate_and_transforms_rows_independently(spark):
    complete_df = spark.range(3_000).selectExpr(
        "id", "id / 3000 AS draw", "sin(id) AS a", "cos(3 * id) AS b", "a + b AS c"
    )
    masked_df = complete_df.withColumn("true_c", F.col("c")).withColumns(
        {
            "a": F.expr("IF(id = 0, NULL, a)"),
            "b": F.expr("IF(id = 0, NULL, b)"),
            "c": F.expr("IF(id % 4 = 0, NULL, c)"),
        }
    )
    imputer = KnnImputer.learn(masked_df, ["a", "b", "c"])
    imputed = imputer.transform(masked_df).toPandas().set_index("id").sort_index()

    assert imputed["c_filled"].where(imputed["c"].notna()).equals(imputed["c"])
    assert (imputed["c_filled"] - imputed["true_c"])[
        imputed["c"].isna()
    ].abs().mean() < 0.05
    assert imputed.loc[0, "c_filled"] == pytest.approx(imputed["c"].mean())
    single_row = imputer.transform(masked_df.where("id = 8")).first()
    assert single_row.c_filled == imputed.loc[8, "c_filled"]


@pytest.mark.usefixtures("small_blocks")
def test_contiguous_nulls_are_imputed_from_neighbours_not_global_mean(spark):
    df = spark.range(2_000).selectExpr(
        "id",
        "id * 7919 % 2000 / 2000 AS draw",
        "double(id) AS a",
        "IF(id < 600, NULL, a) AS b",
    )
    imputed = KnnImputer.learn(df, ["a", "b"]).transform(df).toPandas()
    assert len(imputed) == 2_000 and set(imputed["b_filled"][imputed["b"].isna()]) == {
        601
    }
