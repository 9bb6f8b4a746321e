"""Audit the integrity of archive replicas with Merkle trees.

Each file of each replica gets a tree whose leaves are its records and whose internal nodes cover
ordered byte ranges. Trees are built where the replica is stored, and can be persisted. An audit
compares the roots and only reads the children of nodes that differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import stored
from tablewright.llm.warc import list_files, locate
from tablewright.runtime import (
    broadcast_if_small,
    collect_single_row,
    create_small_dataframe,
)
from tablewright.sources import files

_LEAF_SCHEMA = (
    "file string, position long, start long, end long, sha256 string, bytes_found long"
)
_FAULT_SCHEMA = "file string, ordinal long, replica string, fault string"
_NODE_KEY = ["file", "position"]
_RECORDS_PER_READ = 256
_MISSING_FILE_SIZE = -1


def _digest(node_type: str, content: Column) -> Column:
    """Hash the content with its byte range, prefixed by the node type for domain separation."""
    return F.sha2(
        F.concat_ws(" ", F.lit(node_type), "start", "end", content), 256
    ).alias("digest")


def _get_expected_leaves(index: DataFrame) -> DataFrame:
    return index.selectExpr(
        "file",
        "ordinal AS position",
        "offset AS start",
        "offset + length AS end",
        "sha256",
    )


def _hash_ranges(
    replica_dir: str, file_name: str, leaves: Iterable[dict]
) -> list[tuple[str, int]]:
    filesystem, root = locate(replica_dir)
    try:
        file = filesystem.open_input_file(f"{root}/{file_name}")
    except FileNotFoundError:
        return [("", _MISSING_FILE_SIZE) for _ in leaves]
    with file:
        file_size = file.size()
        # Read one byte past the last record to detect appended data.
        contents = (
            file.read_at(
                leaf["end"] - leaf["start"] + leaf["last"],
                min(leaf["start"], file_size),
            )
            for leaf in leaves
        )
        return [
            (hashlib.sha256(content).hexdigest(), len(content)) for content in contents
        ]


def _compute_replica_leaves(index: DataFrame, replica_dir: str) -> DataFrame:
    """Hash each record's byte range in a replica, splitting large files across tasks."""

    def hash_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file = groupby(batch.to_pylist(), itemgetter("file"))
            hashed = [
                leaf
                for name, group in by_file
                for leaf in _hash_ranges(replica_dir, name, group)
            ]
            digests, bytes_found = map(pa.array, zip(*hashed))
            ranges = batch.select([*_NODE_KEY, "start", "end"])
            yield ranges.append_column("sha256", digests).append_column(
                "bytes_found", bytes_found
            )

    leaves = _get_expected_leaves(index).drop("sha256")
    file_sizes = broadcast_if_small(
        leaves.groupBy("file").agg(F.max("end").alias("size"))
    )
    return (
        leaves.join(file_sizes, "file")
        .withColumn("last", F.col("end") == F.col("size"))
        .repartition("file", F.expr(f"position div {_RECORDS_PER_READ}"))
        .sortWithinPartitions(*_NODE_KEY)
        .mapInArrow(hash_leaves, _LEAF_SCHEMA)
    )


def build_merkle_trees(
    index: DataFrame, replica_dir: str | None = None, fan_out: int = 32
) -> list[DataFrame]:
    """Build one Merkle tree per replica file and return the materialized levels, leaves first.

    If ``replica_dir`` is None, build the expected trees from the checksums in the index.
    """
    leaves = (
        _get_expected_leaves(index)
        if replica_dir is None
        else _compute_replica_leaves(index, replica_dir)
    )
    levels = [
        stored(leaves.select("*", _digest("leaf", F.col("sha256"))), "merkle-leaves")
    ]
    last_position = collect_single_row(index.agg(F.max("ordinal")))[0] or 0
    while last_position:
        children = F.sort_array(F.collect_list(F.struct("position", "digest"))).alias(
            "children"
        )
        parents = (
            levels[-1]
            .groupBy("file", F.expr(f"position div {fan_out}").alias("position"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), children)
        )
        digest = _digest("node", F.col("children.digest"))
        nodes = parents.select(
            *_NODE_KEY, "start", "end", digest, F.expr("children.position children")
        )
        levels.append(stored(nodes, "merkle-nodes"))
        last_position //= fan_out
    return levels


def differing_nodes(
    left_levels: Sequence[DataFrame], right_levels: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return the left nodes that differ from the right ones at each level, roots first.

    Below the roots, only the children of differing nodes are compared.
    """
    mismatches = []
    for left, right in zip(reversed(left_levels), reversed(right_levels), strict=True):
        if mismatches:
            candidates = mismatches[-1].select(
                "file", F.explode("children").alias("position")
            )
            candidates = broadcast_if_small(candidates)
            left, right = (
                level.join(candidates, _NODE_KEY, "left_semi")
                for level in (left, right)
            )
        mismatches.append(
            stored(
                left.join(right, [*_NODE_KEY, "digest"], "left_anti"), "differing-nodes"
            )
        )
    return mismatches


def audit_replicas(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = 32
) -> DataFrame:
    """Return the index rows of each replica's corrupt records, adding ``replica`` and ``fault``.

    The fault is ``missing`` if the file does not exist, ``truncated`` if the file ends before the
    record does, ``extended`` if bytes follow the last record, and ``altered`` otherwise. Inserted
    or deleted bytes shift, and therefore corrupt, all later records in a file. Use
    :func:`find_unindexed_files` for files that are not in the index. Index rows with a null file,
    ordinal, offset or length are skipped, and the rest are deduplicated. The result is empty if the
    index is empty or there are no replicas.
    """
    index = index.drop("replica", "fault").dropna(
        subset=["file", "ordinal", "offset", "length"]
    )
    index = stored(index.dropDuplicates(["file", "ordinal"]), "audited-index")
    expected_trees = build_merkle_trees(index, None, fan_out)
    actual_bytes = F.col("bytes_found")
    expected_bytes = F.col("end") - F.col("start")
    fault = (
        F.when(actual_bytes == _MISSING_FILE_SIZE, "missing")
        .when(actual_bytes < expected_bytes, "truncated")
        .when(actual_bytes > expected_bytes, "extended")
        .otherwise("altered")
    )
    replica_faults = [
        differing_nodes(
            build_merkle_trees(index, replica_dir, fan_out), expected_trees
        )[-1].select("file", "position", F.lit(name), fault)
        for name, replica_dir in replicas.items()
    ]
    empty_df = create_small_dataframe(index.sparkSession, [], _FAULT_SCHEMA)
    return index.join(
        reduce(DataFrame.union, replica_faults, empty_df), ["file", "ordinal"]
    )


def find_unindexed_files(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return each ``file`` of a ``replica`` that is not in the index, with ``fault`` "stray".

    Only directory listings are read, using :func:`list_files`. Missing directories are skipped, and
    if the index is empty every file is reported. Null and duplicate file names in the index are
    ignored, as are its other columns.
    """
    spark = index.sparkSession
    listings = [
        list_files(spark, replica_dir).select("file", F.lit(name), F.lit("stray"))
        for name, replica_dir in replicas.items()
        if files.exists(spark, replica_dir)
    ]
    empty_df = create_small_dataframe(spark, [], _FAULT_SCHEMA).drop("ordinal")
    indexed_files = index.select("file").distinct()
    return reduce(DataFrame.union, listings, empty_df).join(
        indexed_files, "file", "left_anti"
    )
