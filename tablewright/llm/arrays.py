"""Small NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of null-free texts, end to end, and the offsets at which they begin and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_and_bounds`, without a copy."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Slices that hold at most ``limit`` bytes in the column ``text``, or else a single row."""
    for batch in batches:
        if batch.num_rows:
            _, bounds = to_bytes_and_offsets(batch["text"])
            row = 0
            while row < batch.num_rows:
                end = max(
                    row + 1, np.searchsorted(bounds, bounds[row] + limit, "right") - 1
                )
                yield batch.slice(row, end - row)
                row = end


def with_memory_release(
    step: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that at its end hands freed memory back, as its worker lives on for other steps."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return task


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero and the running totals of ``lengths``."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    numbers = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
    numbers += np.arange(len(numbers))
    return numbers


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))
