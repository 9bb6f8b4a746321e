"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import stored
from tablewright.operators.lookups import salted_join

EDGE_SCHEMA = "node long, parent long"


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into ``labels``, which maps each index to its component's minimum index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return equivalent edges that point each node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        merge_component_labels(
            np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return pa.table(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges into stars within buckets of bounded size, regardless of node degree."""

    def contract_bucket(bucket: pa.Table) -> pa.Table:
        return build_star_edges(bucket["node"].to_numpy(), bucket["parent"].to_numpy())

    num_buckets = max(1, math.ceil(edges.count() / edges_per_task))
    bucketed = edges.withColumn(
        "portion", F.pmod(F.xxhash64("node", "parent"), F.lit(num_buckets))
    )
    return stored(
        bucketed.groupBy("portion").applyInArrow(contract_bucket, EDGE_SCHEMA),
        "contracted-links",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("parent").alias("node"), F.col("node").alias("parent")
    )
    return edges.select(F.inline(F.array(F.struct("node", "parent"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    has_parent = F.bool_or(F.col("parent") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("inner"))
    )
    return nodes.filter("inner").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least(F.min("parent"), F.col("node")).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "parent"
    )
    reparented = salted_join(edges, min_neighbours, ["parent"]).select(
        "node", F.col("least").alias("parent")
    )
    return stored(reparented, "large-stars")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = stored(_min_neighbours(edges), "least-neighbours")
    reparented = (
        salted_join(edges, min_neighbours, ["node"])
        .filter("parent <> least")
        .select("parent", "least")
    )
    return stored(
        min_neighbours.union(reparented).toDF("node", "parent").distinct(),
        "small-stars",
    )


def connected_components(edges: DataFrame, edges_per_task: int = 2**18) -> DataFrame:
    """Map each ``node`` to its component's minimum node as ``parent``, omitting that minimum.

    ``edges`` must be materialized. Large-star and small-star steps (Kiveris et al., 2014) run until
    the graph is a star forest. Between rounds, each task contracts about ``edges_per_task`` edges
    locally, which eliminates most rounds. To avoid skew, every step spreads the edges of a
    high-degree node over many tasks.
    """
    while not _is_star_forest(edges := _contract_edges(edges, edges_per_task)):
        edges = _small_star(_large_star(edges))
    return edges
