"""Test k-NN mutual information and feature clustering against row-level references."""

import numpy as np
import pandas as pd
import pytest
from tablewright.operators.redundancy import (
    Dendrogram,
    compute_explained_variance_matrix,
)
from tablewright.plans.credit.redundancy import target_feature_clusters
from tests.support import load, read_report, write_rows


def brute_force_mutual_information(values, labels):
    pdf = pd.DataFrame({"value": values, "label": labels}).dropna()
    pdf = pdf.assign(place=pdf.value.rank(method="dense"))[
        pdf.label.duplicated(keep=False)
    ]
    ranks = pdf.place.to_numpy()
    labels = pdf.label.to_numpy()
    terms = []
    digamma = np.append([np.nan, 0], np.cumsum(1 / np.arange(1, len(pdf) + 1)))
    for rank, label in zip(ranks, labels):
        distances = np.abs(ranks - rank)
        same_label = labels == label
        within_radius = distances <= np.sort(distances[same_label])[:4][-1]
        counts = [
            len(pdf),
            (within_radius & same_label).sum() - 1,
            same_label.sum(),
            within_radius.sum() - 1,
        ]
        terms.append(digamma[counts] @ [1, 1, -1, -1])
    return len(pdf), max(np.mean(terms), 0) if terms else None


def test_dependent_but_uncorrelated_features_cluster_first(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(3_000, 2)), columns=["x", "other"]
    )
    pdf = pdf.assign(twin=pdf.x**2, constant=1.0, flag=(pdf.x**2 + pdf.other > 1.5) * 1)
    variance_ratios = compute_explained_variance_matrix(
        spark.createDataFrame(pdf), list(pdf)[:4], "flag"
    )
    assert abs(pdf.x.corr(pdf.twin)) < 0.1 and not variance_ratios[3].any()
    assert Dendrogram.single_linkage(
        1 - np.maximum(variance_ratios, variance_ratios.T)
    ).cut(0.2) == [0, 1, 0, 3]


def test_distances_and_merge_heights_match_reference(spark, rough_data, tmp_path):
    applications = (
        load(rough_data, "applications").dropna(subset="target").select_dtypes("number")
    )
    features = applications.drop(columns=["sk_id_curr", "target"]).sort_index(axis=1)
    deciles = (10 * (features.rank(method="min") - 1) // features.count()).fillna(-1)
    predictions = deciles.apply(
        lambda bins: applications.target.groupby(bins).transform("mean")
    )
    variances = predictions.var(ddof=0).where(predictions.nunique() > 1)
    explained_variances = deciles.apply(
        lambda bins: predictions.groupby(bins).transform("mean").var(ddof=0)
    )
    variance_ratios = explained_variances.div(variances, axis=0).fillna(0).to_numpy()
    heights = distances = 1 - np.maximum(variance_ratios, variance_ratios.T)
    for k in range(len(heights)):
        heights = np.minimum(heights, np.maximum(heights[:, [k]], heights[k]))

    actual = target_feature_clusters(spark, rough_data, tmp_path, cutoff=0.3).toPandas()
    pairs = tuple(
        features.columns.get_indexer(actual[column])
        for column in ("feature_a", "feature_b")
    )
    np.testing.assert_array_equal(pairs, np.triu_indices(len(heights), 1))
    np.testing.assert_allclose(actual.distance, distances[pairs], atol=2e-9)
    np.testing.assert_allclose(actual.merge_height, heights[pairs], atol=2e-9)
    merges = read_report(tmp_path, "feature_merge_tree").sort_values("merge_no")
    assert (
        merges.height.is_monotonic_increasing
        and merges["size"].iloc[-1] == len(merges) + 1
    )
    clusters = (
        read_report(tmp_path, "feature_clusters_at_cutoff")
        .set_index("feature")
        .cluster_name
    )
    same_cluster = actual.feature_a.map(clusters) == actual.feature_b.map(clusters)
    assert same_cluster.any() and (same_cluster == (actual.merge_height <= 0.3)).all()


def test_unlabelled_input_returns_no_clusters(spark, tiny_data, tmp_path):
    write_rows(tmp_path, tiny_data, "applications", [{"sk_id_curr": 1}])
    assert target_feature_clusters(spark, str(tmp_path)).count() == 0
