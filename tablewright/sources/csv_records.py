"""Split large CSV files into records in parallel, with support for multiline quoted fields.

Whether a newline ends a record depends on all preceding quotes. The first pass therefore computes
each byte range's final quote state for both initial states (inside and outside quotes). A prefix
scan over the ranges resolves the actual state. The second pass assembles lines into records within
each task, so only the one record that crosses each range boundary is shuffled.

For a well-formed file this is equivalent to quote parity. As in Spark's own reader, a quote opens a
quoted field only at the start of a field, so a stray quote does not corrupt the rest of the file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.runtime import collect_bounded, new_temp_path

MAX_RECORD_BYTES = 2**26
# Covers 256 TiB at Spark's default of 128 MiB per range.
MAX_RANGES = 2**21

_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
# Match lines that end inside quotes when starting outside and inside quotes, respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_OPEN_QUOTE_PATTERN}$",
    f'^{_QUOTED}(?:"{_BARE},{_OPEN_QUOTE_PATTERN})?$',
)

_RANGE_SCHEMA = "file long, start long, size long, ends_inside array<boolean>, has_end array<boolean>"
# ``crossing`` is the per-file index of a record that may span several ranges. The header is 0.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "record": pa.binary(),
        "is_sound": pa.bool_(),
        "crossing": pa.int64(),
        "file": pa.int64(),
        "start": pa.int64(),
    }
)

RangeKey = tuple[int, int]


def _group_lines_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[RangeKey, Iterator[pa.Array]]]:
    """Yield the (file, start) key and the line chunks of each byte range that a task reads."""

    def iter_chunks() -> Iterator[tuple[RangeKey, pa.Array]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["start"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch["line"][start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, for both initial states.

    Row 0 assumes that the first line starts outside quotes, and row 1 that it starts inside.
    """
    opens, stays_open = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    parity = np.logical_xor.accumulate(opens & ~stays_open)
    # Some lines reset the state regardless of how they start. Only toggles since the last reset count.
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset < 0, [[False], [True]], (opens ^ parity)[last_reset])
        ^ parity
    )


def _scan_range_quote_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _group_lines_by_range(batches):
        in_quotes = np.array([False, True])
        has_end = np.zeros(2, bool)
        size = 0
        for lines in chunks:
            states = compute_quote_states(lines)[in_quotes.astype(int)]
            in_quotes = states[:, -1]
            has_end = has_end | ~states.all(axis=1)
            size += lines.total_values_length + len(lines)
        outcomes = {"ends_inside": [in_quotes.tolist()], "has_end": [has_end.tolist()]}
        yield pa.record_batch(
            {"file": [file], "start": [start], "size": [size], **outcomes}
        )


@dataclass(frozen=True)
class _RecordSplitter:
    """Split byte ranges into records, given each range's initial quote state and crossing index."""

    beginnings: Mapping[RangeKey, tuple[bool, int]]
    overlong: Collection[tuple[int, int]]
    most_bytes: int

    @staticmethod
    def scan(lines_df: DataFrame, max_bytes: int) -> _RecordSplitter:
        """Run the prefix scan. Like Spark's own planning, it needs only a few values per range."""
        ranges = collect_bounded(
            lines_df.mapInArrow(_scan_range_quote_states, _RANGE_SCHEMA),
            MAX_RANGES,
            "ranges",
        )
        initial_states, spanned_bytes = {}, Counter()
        for file, file_ranges in groupby(sorted(ranges), itemgetter(0)):
            in_quotes, crossing = False, 0
            for _, start, size, ends_inside, has_end in file_ranges:
                initial_states[file, start] = (in_quotes, crossing)
                spanned_bytes[file, crossing] += 0 if has_end[in_quotes] else size
                in_quotes, crossing = (
                    ends_inside[in_quotes],
                    crossing + has_end[in_quotes],
                )
        oversized = {
            record for record, size in spanned_bytes.items() if size > max_bytes
        }
        return _RecordSplitter(initial_states, oversized, max_bytes)

    def _split_range(
        self, range_key: RangeKey, chunks: Iterable[pa.Array]
    ) -> Iterator[tuple]:
        """Yield batches of records or single fragments, with a validity flag and crossing index."""
        if range_key not in self.beginnings:
            raise RuntimeError(
                "The files were cut into other ranges on the second pass; run again"
            )
        (in_quotes, first_crossing), pending, size, is_valid = (
            self.beginnings[range_key],
            [],
            0,
            True,
        )
        crossing = first_crossing
        for lines in chunks:
            states = compute_quote_states(lines)[int(in_quotes)]
            in_quotes = states[-1]
            ends = np.flatnonzero(~states).astype(np.int32) + 1
            if len(ends):
                yield [
                    b"\n".join(pending + lines[: ends[0]].to_pylist())
                ], is_valid, crossing
                yield pc.binary_join(
                    pa.ListArray.from_arrays(ends, lines), b"\n"
                ), True, None
                lines = lines[ends[-1] :]
                pending = []
                size = 0
                is_valid = True
                crossing = None
            pending += lines.to_pylist()
            size += lines.total_values_length + len(lines)
            if size > self.most_bytes:
                yield [b"\n".join(pending)], False, None
                pending, size, is_valid = [b""], 0, False
        if pending:
            yield [b"\n".join(pending)], is_valid, first_crossing + (crossing is None)

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_key, chunks in _group_lines_by_range(batches):
            for records, is_valid, crossing in self._split_range(range_key, chunks):
                metadata = (is_valid, crossing, *range_key)
                if (range_key[0], crossing) in self.overlong:
                    metadata = (False, None, *range_key)
                scalars = map(pa.scalar, metadata, _FRAGMENT_SCHEMA.types[1:])
                columns = [pa.repeat(scalar, len(records)) for scalar in scalars]
                yield pa.record_batch([records, *columns], schema=_FRAGMENT_SCHEMA)


def split_records(
    spark: SparkSession, path: str, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Materialize the raw bytes of each CSV ``record`` and return them with an ``is_header`` flag.

    Records end in LF or CRLF, and blank lines are skipped. A record longer than ``max_bytes``,
    for example after an unclosed quote, may be split into several fragments. ``is_sound`` is
    false for those fragments.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )
    splitter = _RecordSplitter.scan(lines_df, max_bytes)
    schema = from_arrow_schema(_FRAGMENT_SCHEMA)
    temp_path = new_temp_path(spark, "csv-records")
    lines_df.mapInArrow(splitter, schema).write.parquet(temp_path)
    fragments_df = spark.read.schema(schema).parquet(temp_path)
    concat_expr = "aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> concat(a, X'0A', b))"
    reassembled_df = (
        fragments_df.where("crossing IS NOT NULL")
        .groupBy("file", "crossing")
        .agg(
            F.expr("sort_array(collect_list(struct(start, record))).record AS parts"),
            F.bool_and("is_sound").alias("is_sound"),
        )
        .selectExpr(f"{concat_expr} AS record", "is_sound", "crossing = 0 AS is_header")
    )
    interior_df = fragments_df.where("crossing IS NULL").selectExpr(
        "record", "is_sound", "false"
    )
    strip_cr_expr = (
        "substring(record, 1, length(record) - int(endswith(record, X'0D'))) AS record"
    )
    records_df = reassembled_df.union(interior_df).selectExpr(
        strip_cr_expr, "is_sound", "is_header"
    )
    return records_df.where("length(record) > 0")
