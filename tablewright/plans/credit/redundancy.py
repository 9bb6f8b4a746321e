"""Identify applicant features that carry redundant information about default risk."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import numeric_columns
from tablewright.operators.redundancy import (
    Dendrogram,
    compute_explained_variance_matrix,
)
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY, TARGET, is_labelled
from tablewright.runtime import create_small_dataframe, repartition_if_underutilized
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw

_PAIRS_SCHEMA = (
    "feature_a string, feature_b string, distance double, merge_height double"
)
_MERGES_SCHEMA = (
    "merge_no int, first_cluster string, second_cluster string, height double, size int"
)
_CLUSTERS_SCHEMA = "feature string, cluster_name string, cluster_size int"


@job
def target_feature_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: float = 0.5,
) -> DataFrame:
    """Cluster numeric features by redundancy and return each pair's distance and merge height.

    ``distance`` is 1 minus the larger fraction of variance that either feature explains in the
    other's predictions. ``merge_height`` is the height at which single linkage merges the pair.
    Reports list every merge, and each feature's cluster with the dendrogram cut at ``cutoff``.
    """
    output = OutputFolder(spark, output_dir)
    raw_df = read_raw(spark, data_dir, "applications")
    features = sorted(numeric_columns(raw_df, [KEY, TARGET]))
    pairs = []
    merges = []
    assignments = []
    explained_variance = compute_explained_variance_matrix(
        repartition_if_underutilized(raw_df, KEY).filter(is_labelled()),
        features,
        TARGET,
    )
    if explained_variance is not None:
        distances = (1 - np.maximum(explained_variance, explained_variance.T)).round(9)
        dendrogram = Dendrogram.single_linkage(distances)
        heights = dendrogram.heights()
        cluster_ids = dendrogram.cut(cutoff)
        for a, b in combinations(range(len(features)), 2):
            pairs.append((features[a], features[b], distances[a, b], heights[a, b]))
        for merge_no, (*children, height) in enumerate(dendrogram.merges, start=1):
            child_names = [
                ",".join(features[index] for index in child) for child in children
            ]
            merges.append((merge_no, *child_names, height, sum(map(len, children))))
        assignments = [
            (feature, features[cluster_id], cluster_ids.count(cluster_id))
            for feature, cluster_id in zip(features, cluster_ids)
        ]
    output.report(
        "feature_merge_tree", create_small_dataframe(spark, merges, _MERGES_SCHEMA)
    )
    output.report(
        "feature_clusters_at_cutoff",
        create_small_dataframe(spark, assignments, _CLUSTERS_SCHEMA),
    )
    return create_small_dataframe(spark, pairs, _PAIRS_SCHEMA)
