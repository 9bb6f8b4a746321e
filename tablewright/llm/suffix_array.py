"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) for one shard."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tablewright.llm.arrays import ranges, find_runs

NGRAM_BYTES = 8
_SUFFIXES_PER_BATCH = 2**14


def encode_ngrams(text: np.ndarray) -> np.ndarray:
    """Encode every 8-byte n-gram as an integer, preserving lexicographic order."""
    return np.ndarray(len(text) - NGRAM_BYTES + 1, ">u8", text, strides=(1,)).astype(
        np.uint64
    )


def ngram_offsets(width: int) -> list[int]:
    """Return the start offsets of the 8-byte n-grams needed to cover ``width`` bytes."""
    return [*range(0, width - NGRAM_BYTES, NGRAM_BYTES), width - NGRAM_BYTES]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a cyclic text, sorted on at least the first ``depth`` bytes.

    Suffixes are first bucketed by leading n-gram, and each points to its bucket's first slot. A
    bucket with a common prefix of ``k`` bytes is sorted by the pointers found ``k`` bytes later,
    and its sub-buckets are refined in turn. Pointers are updated immediately, so a bucket whose
    sort keys come from a fully sorted bucket is itself sorted in a single step.
    """
    ngrams = encode_ngrams(np.resize(text, len(text) + NGRAM_BYTES - 1))
    suffixes = np.argsort(ngrams).astype(np.int32)
    bucket_starts, sizes = find_runs(ngrams[suffixes])
    del ngrams
    pointers = np.empty_like(suffixes)
    pointers[suffixes] = np.repeat(bucket_starts, sizes)
    prefix_lengths = np.full(len(text), NGRAM_BYTES, np.int32)

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        """Split the buckets in ``slots`` and return the slots that still need sorting."""
        members = suffixes[slots]
        buckets = pointers[members]
        next_buckets = pointers.take(members + prefix_lengths[buckets], mode="wrap")
        keys = buckets.astype(np.int64) << 32 | next_buckets
        order = np.argsort(keys)
        starts, counts = find_runs(keys[order])
        new_lengths = (
            prefix_lengths[buckets[starts]]
            + prefix_lengths[next_buckets[order[starts]]]
        )
        suffixes[slots] = members = members[order]
        pointers[members] = np.repeat(slots[starts], counts)
        prefix_lengths[slots[starts]] = np.minimum(new_lengths, depth)
        return slots[np.repeat((counts > 1) & (new_lengths < depth), counts)]

    bucket_starts = bucket_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    batch_starts, _ = find_runs(np.cumsum(sizes) // _SUFFIXES_PER_BATCH)
    for first, end in pairwise([*batch_starts, len(bucket_starts)]):
        unsorted_slots = ranges(bucket_starts[first:end], sizes[first:end])
        while len(unsorted_slots):
            unsorted_slots = refine_buckets(unsorted_slots)
    return suffixes


def min_owner_per_window(
    text: np.ndarray, starts: np.ndarray, owners: np.ndarray, width: int
) -> np.ndarray:
    """For the ``width``-byte window at each start, return the lowest owner of any equal window."""
    window_indices = np.full(len(text), -1, np.int32)
    window_indices[starts] = np.arange(len(starts))
    order = window_indices[sort_suffixes(text, width)]
    order = order[order >= 0]
    sorted_starts = starts[order]
    ngrams = encode_ngrams(text)
    is_boundary = np.zeros(len(sorted_starts), bool)
    for offset in ngram_offsets(width):
        keys = ngrams[sorted_starts + offset]
        is_boundary[1:] |= keys[1:] != keys[:-1]
    run_starts, counts = find_runs(np.cumsum(is_boundary))
    min_owners = np.empty_like(owners)
    min_owners[order] = np.repeat(
        np.minimum.reduceat(owners[order], run_starts), counts
    )
    return min_owners
