"""Matrix aggregates: NumPy aggregates each Arrow batch, and Spark merges the partial results.

A p x p matrix of sums takes one BLAS call per batch, whereas SQL would need p * p aggregates.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted
from tablewright.runtime import get_partition_count

Partial = TypeVar("Partial")

MERGE_FAN_IN = 64
_MERGE_BYTES = 2**27


def stack_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric arrays to a matrix; nulls become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`stack_lists`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def fold_batches(
    table: DataFrame,
    names: Sequence[str],
    aggregate: Callable[[np.ndarray], Partial],
    merge: Callable[[Partial, Partial], Partial],
    result_bytes: int = 1,
) -> Partial | None:
    """Reduce numeric columns to a single result whose size is independent of the row count.

    ``aggregate`` receives each batch as a matrix with NaN for null, and returns an array or a tuple
    of arrays. Partial results are merged by tree reduction with a fan-in of at most
    ``MERGE_FAN_IN``, or less if ``result_bytes`` is large. Returns None for an empty table.
    """

    def merge_and_serialize(partials: Iterable[Partial]) -> Iterator[pa.RecordBatch]:
        acc = None
        for partial in partials:
            acc = partial if acc is None else merge(acc, partial)
        if acc is not None:
            yield pa.record_batch([pa.array([pickle.dumps(acc)])], names=["partial"])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            aggregate(
                np.array([column.to_numpy(zero_copy_only=False) for column in batch]).T
            )
            for batch in batches
            if batch.num_rows
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(blob.as_py()) for batch in batches for blob in batch[0]
        )

    cast_exprs = [f"double({quoted(name)}) AS c{i}" for i, name in enumerate(names)]
    partials_df = table.selectExpr(*cast_exprs).mapInArrow(
        aggregate_partition, "partial binary"
    )
    num_tasks = get_partition_count(partials_df)
    fan_in = max(2, min(MERGE_FAN_IN, _MERGE_BYTES // result_bytes))
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        partials_df = partials_df.repartition(num_tasks).mapInArrow(
            merge_partition, "partial binary"
        )
    results = [pickle.loads(row.partial) for row in partials_df.collect()]
    return reduce(merge, results) if results else None
