"""Count the words or byte n-grams of a corpus, and sum their lookup values per document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import split_batches_by_size
from tablewright.llm.corpus import stored

# Returns the keys of a batch of texts (at least one per text) and each text's offset into them.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

FREQUENT_KEY_BYTES = 24 * 2**20
_BATCH_BYTES = 3 * 2**20


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in ``text``, over all rows (``seen``) and training rows (``count``)."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            keys, offsets = extract_keys(batch["text"])
            encoded = pc.dictionary_encode(keys)
            codes = encoded.indices.to_numpy()
            is_held_out = np.repeat(
                ~batch["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            total_counts = np.bincount(codes)
            train_counts = total_counts - np.bincount(
                codes[is_held_out], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {"key": encoded.dictionary, "seen": total_counts, "count": train_counts}
            )

    partial_counts = texts.select("text", "training").mapInArrow(
        count_batches, f"key {key_type}, seen long, count long"
    )
    totals = partial_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in ("seen", "count")]
    )
    return stored(totals, "key-counts")


def _min_broadcast_frequency(
    lookup_df: DataFrame, num_value_cols: int, limit_bytes: int
) -> int:
    """Return the smallest power-of-two frequency threshold whose keys fit in ``limit_bytes``."""
    key_bytes = (
        F.length("key") + 4 if dict(lookup_df.dtypes)["key"] == "binary" else F.lit(8)
    )
    histogram = lookup_df.groupBy(F.length(F.bin("seen"))).agg(
        F.sum(key_bytes + 8 * num_value_cols)
    )
    for bit_length, size_bytes in sorted(histogram.collect(), reverse=True):
        limit_bytes -= size_bytes
        if limit_bytes < 0:
            return 2**bit_length
    return 1


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_bytes: int = FREQUENT_KEY_BYTES,
) -> DataFrame:
    """Return each text's ``row``, ``n_keys`` and the sums of ``value_cols`` over its keys.

    ``lookup_df`` must be materialized and list every ``key`` with its frequency, ``seen``. The most
    frequent keys, up to ``max_broadcast_bytes``, are broadcast. The rest are looked up with a join,
    which therefore has no hot keys. The lookup table can be any size, and no key is dropped.
    """
    is_frequent = F.col("seen") >= _min_broadcast_frequency(
        lookup_df, len(value_cols), max_broadcast_bytes
    )
    frequent_keys = lookup_df.filter(is_frequent).select("key", *value_cols).toArrow()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(frequent_keys)

    def sum_frequent_values(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_lookup.value
        padded = {name: np.append(lookup[name].to_numpy(), 0.0) for name in value_cols}
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            keys, offsets = extract_keys(batch["text"])
            indices = pc.index_in(keys, lookup["key"]).fill_null(-1).to_numpy()
            sums = {
                name: np.add.reduceat(v[indices], offsets[:-1])
                for name, v in padded.items()
            }
            misses = np.flatnonzero(indices < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets), keys.take(misses)
            )
            base_columns = {
                "row": batch["row"],
                "n_keys": np.diff(offsets),
                "rare": rare_keys,
            }
            yield pa.record_batch(base_columns | sums)

    dtypes = dict(texts.dtypes + lookup_df.dtypes)
    fields = [f"row {dtypes['row']}", "n_keys long", f"rare array<{dtypes['key']}>"]
    schema = ", ".join([*fields, *(f"{name} double" for name in value_cols)])
    partial_sums = texts.select("row", "text").mapInArrow(sum_frequent_values, schema)
    partial_sums = stored(
        partial_sums.withColumn("at", F.monotonically_increasing_id()), "partial-sums"
    )
    rare_sums = (
        partial_sums.select("at", F.explode("rare").alias("key"))
        .join(lookup_df.filter(~is_frequent).hint("shuffle_hash"), "key")
        .groupBy("at")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in value_cols])
    )
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums.join(rare_sums, "at", "left").select("row", "n_keys", *totals)
