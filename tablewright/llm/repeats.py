"""Exact substring deduplication across documents using a sharded suffix array.

Byte windows are partitioned by content, so identical windows land in the same shard, and each
shard sorts its suffixes. The same sort runs before every shuffle and forwards only the earliest
document's copy, so even a passage that makes up a third of the corpus causes no shard skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.random import seeded_uniform
from tablewright.llm.arrays import to_bytes_and_offsets, with_memory_release, find_runs
from tablewright.llm.corpus import let, stored, text_or_empty, with_text
from tablewright.llm.stretches import (
    DocumentSegments,
    compress_locations,
    mix_hash64,
    decompress_locations,
)
from tablewright.llm.suffix_array import NGRAM_BYTES, min_owner_per_window
from tablewright.runtime import broadcast_if_small, collect_single_row

_BLOCK_SCHEMA = "shard long, places binary, text binary, repeats binary"
_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"
_SORT_BATCH_BYTES = 2**21
# Cap windows per search: it needs dozens of bytes per window, versus about five for the segments.
_SEARCHED_WINDOWS = 2**19
_SAMPLED_WINDOWS_PER_SHARD = 2**15

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class _Sharding:
    """Executor-side sharding steps. ``crowded`` lists minimizers too frequent for one shard."""

    width: int
    shards: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def anchors(self, segments: DocumentSegments, windows: np.ndarray) -> np.ndarray:
        return segments.minimizers(windows, max(NGRAM_BYTES, self.width // 3))

    def routes(self, segments: DocumentSegments, windows: np.ndarray) -> np.ndarray:
        """Hash each window for partitioning: by minimizer, or by all bytes if that is a hot key."""
        minimizers = self.anchors(segments, windows)
        is_skewed = np.isin(minimizers, self.crowded)
        minimizers[is_skewed] = segments.minimizers(windows[is_skewed], self.width)
        return mix_hash64(minimizers)

    def contested(self, segments: DocumentSegments, windows: np.ndarray) -> np.ndarray:
        """Flag windows whose long minimizer occurs in multiple documents; only these can repeat."""
        minimizers = segments.minimizers(windows, max(NGRAM_BYTES, self.width // 3 * 2))
        owners = segments.owners()
        # Each run takes its first window's owner, so runs must not cross document boundaries.
        run_starts, run_lengths = find_runs(minimizers, owners)
        order = np.argsort(minimizers[run_starts])
        owners = owners[run_starts[order]]
        offsets, counts = find_runs(minimizers[run_starts[order]])
        is_shared = np.minimum.reduceat(owners, offsets) < np.maximum.reduceat(
            owners, offsets
        )
        is_candidate = np.empty(len(run_starts), bool)
        is_candidate[order] = np.repeat(is_shared, counts)
        return np.repeat(is_candidate, run_lengths)

    def repeated(self, segments: DocumentSegments, windows: np.ndarray) -> np.ndarray:
        """Flag windows that also occur in a document with a lower ID, using a suffix sort."""
        is_duplicate = np.zeros(len(windows), bool)
        candidates = np.flatnonzero(self.contested(segments, windows))
        n_bytes = len(candidates) + self.width * np.count_nonzero(
            np.diff(windows[candidates]) > 1
        )
        buckets = [candidates]
        if n_bytes > _SORT_BATCH_BYTES:
            n_buckets = 4 * math.ceil(n_bytes / _SORT_BATCH_BYTES)
            bucket_ids = (
                self.routes(segments, windows[candidates]) // self.shards % n_buckets
            )
            buckets = [candidates[bucket_ids == bucket] for bucket in range(n_buckets)]
        for bucket in filter(len, buckets):
            subset = segments.only(windows[bucket])
            deduped, inverse = subset.distinct()
            min_owners = min_owner_per_window(
                deduped.text, deduped.windows(), deduped.owners(), self.width
            )
            is_duplicate[bucket] = min_owners[inverse] < subset.owners()
        return is_duplicate

    def read_documents(self, batches: Batches) -> Iterator[DocumentSegments]:
        """Yield batches that fit in one sort, splitting long documents into overlapping chunks."""
        texts, locations, n_bytes = [], [], 0
        for batch in batches:
            data, offsets = to_bytes_and_offsets(batch["text"])
            keys = zip(batch["doc_id"].to_pylist(), batch["variant"].to_pylist())
            for key, begin, end in zip(keys, offsets.tolist(), offsets[1:].tolist()):
                for start in range(begin, end - self.width + 1, _SORT_BATCH_BYTES // 2):
                    text = data[
                        start : min(
                            end, start + _SORT_BATCH_BYTES // 2 + self.width - 1
                        )
                    ]
                    if n_bytes + len(text) > _SORT_BATCH_BYTES:
                        yield DocumentSegments.joined(
                            self.width, texts, np.array(locations)
                        )
                        texts, locations, n_bytes = [], [], 0
                    texts.append(text)
                    locations.append((*key, start - begin, len(text) - self.width + 1))
                    n_bytes += len(text) + 1
        if texts:
            yield DocumentSegments.joined(self.width, texts, np.array(locations))

    def read_shards(
        self, batches: Batches
    ) -> Iterator[tuple[int, DocumentSegments, np.ndarray]]:
        """Yield each shard's ID, segments and known repeats. Blocks must be sorted by shard."""
        blocks = (block for batch in batches for block in batch.to_pylist())
        for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
            text, locations, repeats = bytearray(), [], []
            for block in shard_blocks:
                text += zstandard.decompress(block["text"])
                locations.append(decompress_locations(block["places"]))
                repeats.append(decompress_locations(block["repeats"]))
            locations = np.concatenate(locations)
            repeats = np.concatenate(repeats)
            yield shard, DocumentSegments(
                self.width, np.frombuffer(text, np.uint8), locations
            ), repeats

    def sections(self, segments: DocumentSegments) -> Iterator[DocumentSegments]:
        """Split a shard into buckets to search one at a time; identical windows share a bucket."""
        n_buckets = math.ceil(segments.places[:, 3].sum() / _SEARCHED_WINDOWS)
        if n_buckets <= 1:
            yield segments
            return
        buckets = [[] for _ in range(n_buckets)]
        for chunk in segments.slices(_SEARCHED_WINDOWS):
            windows = chunk.windows()
            bucket_ids = mix_hash64(self.routes(chunk, windows)) % n_buckets
            for bucket_id, parts in enumerate(buckets):
                parts.append(chunk.only(windows[bucket_ids == bucket_id]))
        for parts in buckets:
            locations = np.concatenate([part.places for part in parts])
            yield DocumentSegments.joined(
                self.width, [part.text for part in parts], locations
            )

    def deal(
        self, segments: DocumentSegments, stride: int, salt: int
    ) -> Iterator[tuple]:
        """Route each window to within ``stride`` of its final shard, omitting text for repeats."""
        windows = segments.windows()
        is_duplicate = self.repeated(segments, windows)
        group_ids = self.routes(segments, windows) % self.shards // stride
        group_ids = group_ids.astype(np.min_scalar_type(self.shards // stride))
        order = np.argsort(group_ids, kind="stable")
        for start, count in zip(*find_runs(group_ids[order])):
            indices = order[start : start + count]
            remaining = segments.only(windows[indices[~is_duplicate[indices]]])
            _, repeats = segments.locate(windows[indices[is_duplicate[indices]]])
            yield int(
                group_ids[indices[0]]
            ) * stride + salt % stride, remaining.places, remaining.text, repeats

    def count_anchors(self, batches: Batches) -> Batches:
        for segments in self.read_documents(batches):
            windows = segments.windows()
            minimizers = self.anchors(
                segments, windows[~self.repeated(segments, windows)]
            )
            value_counts = np.unique(minimizers.view(np.int64), return_counts=True)
            yield pa.record_batch(list(value_counts), ["anchor", "windows"])

    def deal_documents(self, stride: int, batches: Batches) -> Batches:
        for segments in self.read_documents(batches):
            yield _blocks(self.deal(segments, stride, TaskContext.get().partitionId()))

    def deal_further(self, stride: int, batches: Batches) -> Batches:
        for shard, segments, repeats in self.read_shards(batches):
            passthrough_block = (shard, repeats[:0], b"", repeats)
            yield _blocks([passthrough_block, *self.deal(segments, stride, shard)])

    def report_spans(self, batches: Batches) -> Batches:
        for _, segments, known_repeats in self.read_shards(batches):
            repeats = [known_repeats]
            for bucket in self.sections(segments):
                windows = bucket.windows()
                repeats.append(
                    bucket.locate(windows[self.repeated(bucket, windows)])[1]
                )
            doc_id, variant, start, count = np.concatenate(repeats).T.copy()
            end = start + count + self.width - 1
            yield pa.record_batch(
                dict(doc_id=doc_id, variant=variant, start=start, end=end)
            )


def _blocks(raw_blocks: Iterable[tuple]) -> pa.RecordBatch:
    rows = [
        (
            shard,
            compress_locations(locations),
            zstandard.compress(text, 1),
            compress_locations(repeats),
        )
        for shard, locations, text, repeats in raw_blocks
    ]
    return pa.record_batch(
        list(map(list, zip(*rows))), ["shard", "places", "text", "repeats"]
    )


def _find_skewed_minimizers(
    texts: DataFrame, sharding: _Sharding, shard_windows: int
) -> np.ndarray:
    """Sample for minimizers that fill over a quarter of a shard. Only affects load balancing."""
    sample_rate = min(1.0, _SAMPLED_WINDOWS_PER_SHARD / shard_windows)
    hot_keys = (
        texts.filter(seeded_uniform(["doc_id", "variant"], "anchors") < sample_rate)
        .mapInArrow(sharding.count_anchors, "anchor long, windows long")
        .groupBy("anchor")
        .agg(F.sum("windows").alias("windows"))
        .filter(F.col("windows") > sample_rate * shard_windows / 4)
        .orderBy(F.desc("windows"), "anchor")
        .limit(4 * sharding.shards)
    )
    return np.array([row.anchor for row in hot_keys.collect()], np.int64).view(
        np.uint64
    )


def _find_repeated_spans(
    texts: DataFrame,
    total_bytes: int,
    width: int,
    shard_windows: int,
    fan_out_bits: int,
) -> DataFrame:
    n_shards = max(1, math.ceil(total_bytes / shard_windows))
    extra_bits = (n_shards - 1).bit_length() - fan_out_bits
    first_stride, *later_strides = [
        *(2**bits for bits in range(extra_bits, 0, -fan_out_bits)),
        1,
    ]
    sharding = _Sharding(width, math.ceil(n_shards / first_stride) * first_stride)
    if n_shards > 1:
        sharding = replace(
            sharding, crowded=_find_skewed_minimizers(texts, sharding, shard_windows)
        )

    def shuffle_by_shard(blocks: DataFrame) -> DataFrame:
        return blocks.repartition("shard").sortWithinPartitions("shard")

    blocks = texts.mapInArrow(
        with_memory_release(partial(sharding.deal_documents, first_stride)),
        _BLOCK_SCHEMA,
    )
    for stride in later_strides:
        blocks = shuffle_by_shard(blocks).mapInArrow(
            partial(sharding.deal_further, stride), _BLOCK_SCHEMA
        )
    return shuffle_by_shard(blocks).mapInArrow(
        with_memory_release(sharding.report_spans), _SPAN_SCHEMA
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""
    last_index = F.size(spans) - 1
    run_starts = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    run_ends = F.filter(
        spans,
        lambda span, i: (i == last_index) | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_windows: int = 2**22,
    fan_out_bits: int = 10,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with the byte ``spans`` of its duplicated text.

    A byte is duplicated if it is part of ``min_bytes`` consecutive bytes that also occur in a
    document with a lower ``doc_id``. Spans are maximal, sorted and half-open. The other parameters
    only affect performance: a shard holds about ``shard_windows`` windows, and a task writes to at
    most ``2 ** fan_out_bits`` shards, so larger corpora need multiple shuffles.

    Null, empty and short texts have no spans, and long texts are not truncated. Rows sharing a
    ``doc_id`` never count as duplicates of each other, and each gets its own spans. Rows with a
    null ``doc_id`` are excluded from matching and have no spans. Other columns are passed through,
    and empty input produces empty output.
    """
    if min_bytes < NGRAM_BYTES:
        raise ValueError(f"A repeat has to be at least {NGRAM_BYTES} bytes long")
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    text_hash = F.xxhash64("text")
    doc_stats = keyed_docs.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("bytes"),
        (F.min(text_hash) < F.max(text_hash)).alias("ambiguous"),
    )
    doc_stats = stored(doc_stats, "document-sizes")
    ambiguous_ids = broadcast_if_small(doc_stats.filter("ambiguous").drop("bytes"))
    keyed_docs = keyed_docs.join(ambiguous_ids, "doc_id", "left").withColumn(
        "variant", F.when(F.col("ambiguous"), text_hash).otherwise(0)
    )
    texts = keyed_docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "variant", "text"
    )
    total_bytes = collect_single_row(doc_stats.agg(F.sum("bytes")))[0] or 0
    spans = (
        _find_repeated_spans(texts, total_bytes, min_bytes, shard_windows, fan_out_bits)
        .groupBy("doc_id", "variant")
        .agg(
            let(F.sort_array(F.collect_list(F.struct("start", "end"))), _merged).alias(
                "spans"
            )
        )
    )
    spans = stored(spans, "repeated-spans").hint("shuffle_hash")
    return keyed_docs.join(spans, ["doc_id", "variant"], "left").select(
        "doc", F.coalesce("spans", F.array()).alias("spans")
    )


def _segments_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, doc_spans in zip(texts.cast(pa.large_binary()), spans):
        data = text.as_py() or b""
        bounds = [
            0,
            *(bound for span in doc_spans.as_py() for bound in span.values()),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, even if a span splits a character."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _segments_outside_spans(texts, span_lists)),
            pa.binary(),
            size=len(texts),
        )

    return F.arrow_udf(remove_spans, "binary")(text, spans)


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with ``spans`` removed, dropping any partially covered characters."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining_texts = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _segments_outside_spans(texts, span_lists)
        )
        return pa.array(remaining_texts, pa.string(), size=len(texts))

    return F.arrow_udf(remove_spans, "string")(text, spans)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the duplicate passages found by :func:`find_repeats` from each document.

    Fully duplicated documents are dropped. Partially duplicated ones have ``n_chars`` recomputed,
    if that column exists. All other rows, including those with null or empty text, are unchanged.
    """
    repeats = find_repeats(docs, min_bytes)
    deduped_doc = with_text(docs, F.col("doc"), F.col("rest"))
    is_unchanged = F.size("spans") == 0
    remaining_text = F.explode(
        F.array(text_outside_spans(F.col("doc.text"), F.col("spans")))
    )
    return (
        repeats.select("doc", "spans", remaining_text.alias("rest"))
        .filter(is_unchanged | (F.col("rest") != ""))
        .select(F.when(is_unchanged, F.col("doc")).otherwise(deduped_doc).alias("doc"))
        .select("doc.*")
    )
