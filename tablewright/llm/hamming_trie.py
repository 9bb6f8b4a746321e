"""Link 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs, and a pair is pruned as soon as its two prefixes differ in more
bits than allowed. The bits are split into blocks, and near-duplicate fingerprints must match
exactly on a few of them. Each combination of such blocks gets its own trie, with those blocks as
the prefix, so traversal starts from nodes paired with themselves. Pairs that are too large for one
task are expanded with Spark joins, and the rest are traversed locally within tasks.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import find_runs
from tablewright.llm.components import (
    EDGE_SCHEMA,
    merge_component_labels,
    build_star_edges,
)
from tablewright.llm.corpus import stored
from tablewright.runtime import broadcast_if_small

_PAIR_KEY = ["trie", "left", "right"]
_EXPECTED_SUBTRIE_SIZE = 128
_BITS_PER_SPARK_STEP = 4
_PAIRS_PER_BATCH = 2**16


def _build_tries(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> list[np.ndarray]:
    """Build path-compressed tries over ranges of sorted keys. The given ranges are the first nodes.

    Returns each node's key range, a mask of the bits after its common prefix, and the index of the
    first of its two children.
    """
    levels, num_nodes = [], 0
    while len(low):
        suffix_mask = keys[low] ^ keys[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        is_internal = suffix_mask > 0
        num_nodes = num_nodes + len(low)
        levels.append(
            (low, high, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
        )
        low = low[is_internal]
        high = high[is_internal]
        branch_bit = (suffix_mask ^ suffix_mask >> np.uint64(1))[is_internal]
        last_zero, first_one = low, high - 1
        while (first_one - last_zero > 1).any():
            middle = (last_zero + first_one) // 2
            is_set = keys[middle] & branch_bit > 0
            last_zero = np.where(is_set, last_zero, middle)
            first_one = np.where(is_set, middle, first_one)
        low = np.stack([low, first_one], 1).ravel()
        high = np.stack([first_one, high], 1).ravel()
    return [np.concatenate(column) for column in zip(*levels)]


def _walk_pairs(max_distance: int, members: pa.Table) -> pa.Table:
    """Traverse the node pairs and return star edges connecting keys within ``max_distance``."""
    members = members.sort_by(
        [(name, "ascending") for name in (*_PAIR_KEY, "node", "key")]
    )
    pair_columns = [members[name].to_numpy() for name in _PAIR_KEY]
    keys = members["key"].to_numpy().view(np.uint64)
    starts, sizes = find_runs(*pair_columns, members["node"].to_numpy())
    low, high, suffix_mask, first_child = _build_tries(keys, starts, starts + sizes)
    paths = keys[low]
    roots, root_counts = find_runs(*(column[starts] for column in pair_columns))
    labels = np.arange(len(keys))
    run_ids = labels.copy()
    stack = [np.stack([roots, roots + root_counts - 1])]
    while stack:
        a, b = pairs = stack.pop()
        if len(a) > _PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        prefix_distances = np.bitwise_count(
            (paths[a] ^ paths[b]) & ~(suffix_mask[a] | suffix_mask[b])
        )
        a, b = pairs = pairs[:, prefix_distances <= max_distance]
        # Skip pairs whose keys are already in one component, which keeps dense clusters cheap.
        is_connected = labels[low[a]] == labels[low[b]]
        is_connected &= (run_ids[low[pairs]] == run_ids[high[pairs] - 1]).all(axis=0)
        a, b = np.where(suffix_mask[a] >= suffix_mask[b], pairs, pairs[::-1])[
            :, ~is_connected
        ]
        if (is_leaf := suffix_mask[a] == 0).any():
            labels = merge_component_labels(labels, low[a[is_leaf]], low[b[is_leaf]])
            run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
            a, b = a[~is_leaf], b[~is_leaf]
        if len(a):
            self_child = first_child[a[a == b]]
            cross_child = first_child[a[a != b]]
            other_node = b[a != b]
            self_join_pairs = [
                [self_child, self_child],
                [self_child, self_child + 1],
                [self_child + 1, self_child + 1],
            ]
            stack.append(
                np.hstack(
                    [
                        *self_join_pairs,
                        [cross_child, other_node],
                        [cross_child + 1, other_node],
                    ]
                )
            )
    fingerprints = members["fingerprint"].to_numpy()
    return build_star_edges(fingerprints, fingerprints[labels])


def _trie_keys(num_fingerprints: int, max_distance: int) -> tuple[list[Column], int]:
    """Return the permuted fingerprint for each trie, and a prefix length in bits.

    Fingerprints within ``max_distance`` share a prefix of that length in at least one trie.
    """
    for num_shared in range(1, 5):
        num_blocks = max_distance + num_shared
        depth = num_shared * (64 // num_blocks)
        if num_fingerprints <= _EXPECTED_SUBTRIE_SIZE << depth:
            break
    blocks = list(pairwise(64 * i // num_blocks for i in range(num_blocks + 1)))

    def append_block(key: Column, block: tuple[int, int]) -> Column:
        start, end = block
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), 64 - (end - start)
        )
        return F.shiftleft(key, end - start).bitwiseOR(bits)

    block_orders = [
        [*prefix_blocks, *(block for block in blocks if block not in prefix_blocks)]
        for prefix_blocks in combinations(blocks, num_shared)
    ]
    return [
        reduce(append_block, order, F.lit(0).cast("long")) for order in block_orders
    ], depth


def _expand_node_pairs(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Replace node pairs with their descendant pairs at ``depth`` within ``max_distance``."""
    members = members.withColumn("child", F.shiftrightunsigned("key", 64 - depth))
    children = members.groupBy(*_PAIR_KEY).agg(
        F.collect_set(F.when(F.col("node") == F.col("left"), F.col("child"))).alias(
            "lefts"
        ),
        F.collect_set(F.when(F.col("node") == F.col("right"), F.col("child"))).alias(
            "rights"
        ),
    )
    candidate_pairs = (
        children.withColumn("a", F.explode("lefts"))
        .withColumn("b", F.explode("rights"))
        .filter(
            (F.col("a") <= F.col("b")) & (F.bit_count(F.expr("a ^ b")) <= max_distance)
        )
        .select(
            *_PAIR_KEY,
            "a",
            "b",
            F.explode(F.array_distinct(F.array("a", "b"))).alias("child"),
        )
    )
    return members.join(
        broadcast_if_small(candidate_pairs), [*_PAIR_KEY, "child"]
    ).selectExpr(
        "fingerprint", "trie", "key", "a AS left", "b AS right", "child AS node"
    )


def near_links(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int = 2**15
) -> DataFrame:
    """Return materialized edges with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. No task holds
    a node pair with more than ``keys_per_task`` keys, and there are fewer edges than keys across
    all tries.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("The bit distance must lie between 0 and 16")
    row_count = fingerprints.count()
    keys, depth = _trie_keys(row_count, max_distance)
    members = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias("trie", "key")
    )
    prefix = F.shiftrightunsigned("key", 64 - depth)
    members = members.withColumns({"left": prefix, "right": prefix, "node": prefix})
    row_count *= len(keys)

    def walk_bucket(bucket: pa.Table) -> pa.Table:
        return _walk_pairs(max_distance, bucket)

    def find_edges(df: DataFrame) -> DataFrame:
        bucket_id = F.pmod(
            F.xxhash64(*_PAIR_KEY), F.lit(max(1, math.ceil(row_count / keys_per_task)))
        )
        return (
            df.withColumn("portion", bucket_id)
            .groupBy("portion")
            .applyInArrow(walk_bucket, EDGE_SCHEMA)
        )

    edge_dfs = []
    while row_count > keys_per_task:
        pair_sizes = members.groupBy(*_PAIR_KEY).count()
        oversized_pairs = broadcast_if_small(
            pair_sizes.filter(F.col("count") > max(2, keys_per_task)).drop("count")
        )
        if oversized_pairs.count() == 0:
            break
        edge_dfs.append(
            find_edges(members.join(oversized_pairs, _PAIR_KEY, "left_anti"))
        )
        depth = min(64, depth + _BITS_PER_SPARK_STEP)
        expanded = _expand_node_pairs(
            members.join(oversized_pairs, _PAIR_KEY, "left_semi"), depth, max_distance
        )
        members = stored(expanded, "trie-nodes")
        row_count = members.count()
    return stored(
        reduce(DataFrame.union, [*edge_dfs, find_edges(members)]), "near-links"
    )
