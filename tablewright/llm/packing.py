"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    split_batches_by_size,
    lengths_to_offsets,
    ranges,
    with_memory_release,
)
from tablewright.llm.bin_completion import Bin, complete_bins
from tablewright.llm.corpus import stored, text_or_empty
from tablewright.llm.tokenizing import TokenCache, broadcast_tokenizer
from tablewright.operators.ordering import with_row_numbers

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "at long, sequence_id long, offset long, pool_optimal boolean"
_BATCH_BYTES = 2**22
_SEQUENCES_PER_POOL = 2**32


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(length)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_index), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the token ``ids`` as little-endian 32-bit
    integers. Only a document's first piece may be shorter than ``capacity``.

    A null or empty text yields only the EOS token. Document ids are passed through, so they may be
    null, and rows are not deduplicated. Other columns are ignored, and empty input yields empty
    output.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_cache = None
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            token_cache = token_cache or TokenCache(tokenizer_broadcast.value)
            token_ids, offsets = token_cache(batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(with_memory_release(tokenize_batches), _PIECE_SCHEMA)


def _compute_placements(lengths: list[int], bins: list[Bin]) -> np.ndarray:
    """Return the sequence index and offset of each piece in a pool."""
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)
    placements = np.empty((2, len(lengths)), np.int64)
    for sequence, sizes in enumerate(bins):
        offset = 0
        for size in sizes:
            placements[:, rows_by_length[size].pop()] = sequence, offset
            offset += size
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pool_pieces: int = 2**14,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, overwriting existing ones.

    Pieces are assigned round-robin in hash order to pools of at most ``pool_pieces``, so the result
    is independent of the input file layout. Each pool is packed in one task by bin completion, which
    needs only the lengths. If a pool exhausts its search budget, the best packing found is used, so
    every piece is placed exactly once, including duplicates. Ties are broken by ``doc_id`` and
    ``piece``. A third column, ``pool_optimal``, is false where a larger budget might have produced
    fewer sequences.
    """
    output_cols = ["sequence_id", "offset", "pool_optimal"]
    key_cols = ["doc_id", "piece", "length"]
    pieces = pieces.drop(*output_cols)
    indexed = pieces.selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS at"
    )
    # Token ids have no long repeated runs, so they need a codec with entropy coding.
    indexed = stored(indexed, "pieces", compression="zstd")
    num_pools = max(1, math.ceil(indexed.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in (*key_cols, "at")])
        lengths = pool["length"].to_pylist()
        if not 0 < min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"Every piece must hold 1 to {capacity} tokens")
        bins, is_optimal = complete_bins(
            lengths, capacity, steps_per_piece * len(lengths)
        )
        sequence_ids, offsets = _compute_placements(lengths, bins)
        sequence_ids += pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
        return pa.table(
            [pool["at"], sequence_ids, offsets, [is_optimal] * len(pool)],
            ["at", *output_cols],
        )

    piece_metadata = indexed.select("at", *[f"row.{name}" for name in key_cols])
    shuffled = with_row_numbers(
        piece_metadata, [], [F.xxhash64(*key_cols), *key_cols, "at"]
    )
    pooled = shuffled.withColumn("pool", (F.col("row_number") - 1) % num_pools)
    placements = pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    return indexed.join(placements.hint("shuffle_hash"), "at").select(
        "row.*", *output_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its pieces' ``doc_ids``, ``offsets`` and concatenated ``ids``.

    Null and duplicate document ids are preserved. Other columns are ignored, and empty input yields
    empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
