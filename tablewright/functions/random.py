"""Deterministic random draws that depend only on a seed and a row's key.

Unlike ``rand`` and ``randomSplit``, results are reproducible regardless of input partitioning or
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

Seed = int | str

# For means up to 2, nearly all counts are below this, and comparisons are faster than binary search.
_NUM_COMMON_COUNTS = 6


def seeded_hash(key_columns: Sequence[ColumnOrName], seed: Seed) -> Column:
    """Return a 64-bit hash of the key columns that also accounts for which of them are null."""
    columns = [as_column(column) for column in key_columns]
    return F.xxhash64(
        F.lit(str(seed)), *columns, *[column.isNull() for column in columns]
    )


def seeded_uniform(key_columns: Sequence[ColumnOrName], seed: Seed) -> Column:
    """Draw a uniform value from [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(key_columns, seed), 11) / float(2**53)


def poisson_counts(draws: np.ndarray, mean: float) -> np.ndarray:
    """Convert uniform draws to Poisson counts using the inverse CDF. ``mean`` must be positive."""
    half_width = 8 * math.sqrt(mean) + 16
    support = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_weights = np.log(mean / np.maximum(support, 1)).cumsum()
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    bounds = cumulative[:-1]
    scaled = draws * cumulative[-1]
    if mean > 2:
        return support[np.searchsorted(bounds, scaled, side="right")]
    capped = sum(
        (scaled >= bound).view(np.uint8) for bound in bounds[:_NUM_COMMON_COUNTS]
    )
    counts = capped.astype(support.dtype)
    tail_indices = np.flatnonzero(capped == _NUM_COMMON_COUNTS)
    counts[tail_indices] = np.searchsorted(bounds, scaled[tail_indices], side="right")
    return counts


def seeded_poisson(
    mean: Column, key_columns: Sequence[ColumnOrName], seed: Seed
) -> Column:
    """Draw a Poisson count. Fastest when many rows share a mean, such as one mean per class."""

    def draw_counts(mean_column: pa.Array, draw_column: pa.Array) -> pa.Array:
        means = mean_column.to_numpy()
        draws = draw_column.to_numpy()
        counts = np.zeros(len(means), np.int64)
        for group_mean in np.unique(means[means > 0]):
            counts[means == group_mean] = poisson_counts(
                draws[means == group_mean], group_mean
            )
        return pa.array(counts)

    return F.arrow_udf(draw_counts, "bigint")(
        mean.cast("double"), seeded_uniform(key_columns, seed)
    )


def derive_uniform_draws(draws: np.ndarray, stream: int) -> np.ndarray:
    """Derive new uniform draws inside a task from the output of :func:`seeded_uniform`.

    Each ``stream`` is independent of the others (SplitMix64; Steele, Lea and Flood, 2014), so
    passing one column to the task is enough for any number of repetitions or bootstrap samples.
    """
    bits = (draws * 2**53).astype(np.uint64) + np.uint64(
        (stream + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) / 2**53


def bootstrap_counts(draws: np.ndarray, sample_index: int) -> np.ndarray:
    """Return each row's count in the given bootstrap sample, drawn from Poisson(1)."""
    return poisson_counts(derive_uniform_draws(draws, sample_index), 1.0)


def weighted_bootstrap_counts(
    draws: np.ndarray, weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Like :func:`bootstrap_counts`, but for rows with integer frequency ``weights``.

    A sum of Poisson counts is also Poisson, so one count is drawn per set bit of the weight.
    """
    draws = derive_uniform_draws(draws, sample_index)
    weights = weights.astype(np.int64)
    counts = np.zeros(len(draws), np.int64)
    for bit in range(int(weights.max(initial=0)).bit_length()):
        rows = np.flatnonzero(weights >> bit & 1)
        counts[rows] += poisson_counts(derive_uniform_draws(draws[rows], bit), 2**bit)
    return counts
