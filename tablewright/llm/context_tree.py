"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is modelled as eight binary decisions, each with its own context tree of preceding bytes. A
node's weighted probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product
of its children's weighted probabilities, which mixes all context lengths. A prediction weights a
node by the KT estimate's share of that mean, and gives the remaining weight to the child.

An n-gram is packed into one integer: the predicted byte in the lowest bits, then its context from
the most recent byte backwards. Weights are computed bottom-up, two levels per shuffle, so a subtree
that must be processed in a single task never has more than 65,536 n-grams.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import stored
from tablewright.operators.batches import stack_lists

MAX_DEPTH = 6

_BITS = range(8)
_GRAMS_PER_TASK = 2**15
_WEIGHTED_GRAM_SCHEMA = (
    "key long, seen long, count long, "
    "mixed array<double>, passed array<double>, log_weighted array<double>"
)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, distinct)))[inverse]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log-probability of any sequence with these bit counts."""
    log_numerator = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * math.lgamma(0.5)
    )
    return log_numerator - _log_gamma(zeros + ones + 1)


def _compute_bit_weights(
    grams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    depths: range,
    child_log_probs: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mixture terms for one bit of each n-gram.

    The bit's probability is ``mixed + passed * p``, where ``p`` comes from the deeper levels.
    ``child_log_probs`` and the third result hold each node's log-probability at only one of its
    n-grams.
    """
    is_one = grams >> (7 - bit) & 1
    bit_prefix = (grams & 0xFF) >> (8 - bit)
    mixed = np.zeros(len(grams))
    passed = np.ones(len(grams))
    for depth in depths:
        context = grams & (256**depth - 1) << 8
        _, first_indices, node_ids = np.unique(
            context | bit_prefix, return_index=True, return_inverse=True
        )
        ones = np.bincount(node_ids, counts * is_one)
        total = np.bincount(node_ids, counts)
        log_kt = _kt_log_probability(total - ones, ones)
        if child_log_probs is None:
            log_weighted, stop_prob = log_kt, 1.0
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(node_ids, child_log_probs))
            log_weighted = log_sum - math.log(2)
            stop_prob = np.exp(log_kt - log_sum)[node_ids]
        estimate = (
            np.where(is_one, ones[node_ids], (total - ones)[node_ids]) + 0.5
        ) / (total[node_ids] + 1)
        mixed = stop_prob * estimate + (1 - stop_prob) * mixed
        passed = (1 - stop_prob) * passed
        child_log_probs = np.zeros(len(grams))
        child_log_probs[first_indices] = log_weighted
    return mixed, passed, child_log_probs


def _compute_level_weights(grams: DataFrame, max_depth: int) -> DataFrame:
    """Compute each n-gram's per-bit ``mixed`` and ``passed``, from the root to ``max_depth``."""
    min_depth = max(0, max_depth - 1)
    is_leaf_level = "log_weighted" not in grams.columns
    depths = range(max_depth, min_depth - 1, -1)

    def compute_weights(subtrees: pa.Table) -> pa.Table:
        subtrees = subtrees.sort_by("key")
        keys = subtrees["key"].to_numpy()
        counts = subtrees["count"].to_numpy()
        child_log_probs = (
            [None] * 8 if is_leaf_level else stack_lists(subtrees["log_weighted"]).T
        )
        bit_weights = [
            _compute_bit_weights(keys, counts, bit, depths, child_log_probs[bit])
            for bit in _BITS
        ]
        result = subtrees.select(["key", "seen", "count"])
        offsets = 8 * np.arange(len(keys) + 1)
        for name, terms in zip(("mixed", "passed", "log_weighted"), zip(*bit_weights)):
            list_array = pa.ListArray.from_arrays(
                offsets, np.column_stack(terms).ravel()
            )
            result = result.append_column(name, list_array)
        return result

    num_buckets = max(1, math.ceil(grams.count() / _GRAMS_PER_TASK))
    subtree_key = F.col("key").bitwiseAND((256**min_depth - 1) << 8)
    bucketed = grams.withColumn(
        "portion", F.pmod(F.xxhash64(subtree_key), F.lit(num_buckets))
    )
    weights = stored(
        bucketed.groupBy("portion").applyInArrow(
            compute_weights, _WEIGHTED_GRAM_SCHEMA
        ),
        "context-levels",
    )
    if min_depth == 0:
        return weights

    weights = weights.withColumn("shorter", F.col("key").bitwiseAND(256**min_depth - 1))
    parent_grams = weights.groupBy(F.col("shorter").alias("key")).agg(
        F.sum("seen").alias("seen"),
        F.sum("count").alias("count"),
        F.array(*[F.sum(F.col("log_weighted")[bit]) for bit in _BITS]).alias(
            "log_weighted"
        ),
    )
    parent_weights = _compute_level_weights(
        stored(parent_grams, "shorter-grams"), min_depth - 1
    )
    parent_weights = parent_weights.select(
        F.col("key").alias("shorter"), F.struct("mixed", "passed").alias("above")
    )
    mixed = [
        F.expr(f"above.mixed[{bit}] + above.passed[{bit}] * mixed[{bit}]")
        for bit in _BITS
    ]
    passed = [F.expr(f"above.passed[{bit}] * passed[{bit}]") for bit in _BITS]
    return weights.join(parent_weights, "shorter").select(
        "key", "seen", F.array(*mixed).alias("mixed"), F.array(*passed).alias("passed")
    )


def gram_log_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10_probability`` of each n-gram's predicted byte given its context.

    ``grams`` must be materialized, with columns ``key``, ``seen`` and the training ``count``.
    N-grams that never occur in training also get a probability.
    """
    log_prob = sum(F.log10(F.col("mixed")[bit]) for bit in _BITS).alias(
        "log10_probability"
    )
    return stored(
        _compute_level_weights(grams, depth).select("key", "seen", log_prob),
        "byte-model",
    )
