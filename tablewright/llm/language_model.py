"""Score documents with language models trained on the corpus itself.

Both models normalize a text to its words, with A-Z lowercased, followed by one end-of-text marker.
A null or blank text becomes just the marker, and long texts are not truncated. Ids are only passed
through, duplicate rows are each used for training and scored, and a null ``training`` flag means
the row is held out. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import to_bytes_and_offsets
from tablewright.llm.context_tree import MAX_DEPTH, gram_log_probabilities
from tablewright.llm.corpus import row_join_key, text_or_empty
from tablewright.llm.key_tables import FREQUENT_KEY_BYTES, count_keys, sum_values
from tablewright.runtime import collect_single_row

# The end marker never occurs in valid UTF-8. It also pads the context before the start of a text.
_SPACE, _END = 0x20, 0xFF
_BYTE_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r\xff", b"     \xfe").lower()


def _build_byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one byte stream, along with their offsets.

    Each word is followed by a space, and each text by the end marker.
    """
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    terminated = np.insert(
        normalized, np.repeat(offsets[1:], 2), np.tile([_SPACE, _END], len(texts))
    )
    previous = np.roll(terminated, 1)
    stream = terminated[
        (terminated != _SPACE) | (previous != _SPACE) & (previous != _END)
    ]
    return stream, np.append(0, np.flatnonzero(stream == _END) + 1)


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    stream, text_offsets = _build_byte_stream(texts)
    token_offsets = np.append(
        0, np.flatnonzero((stream == _SPACE) | (stream == _END)) + 1
    )
    buffers = [None, pa.py_buffer(token_offsets.astype(np.int32)), pa.py_buffer(stream)]
    return pa.Array.from_buffers(
        pa.binary(), len(token_offsets) - 1, buffers
    ), token_offsets.searchsorted(text_offsets)


def _extract_ngrams(depth: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    stream, offsets = _build_byte_stream(texts)
    padded = np.append(np.zeros(7, np.uint8), stream)
    grams = np.ndarray(len(stream), ">i8", padded, strides=(1,)).astype(np.int64)
    for context_length in range(depth):
        positions = offsets[:-1] + context_length
        grams[positions[positions < offsets[1:]]] |= -1 << 8 * (context_length + 1)
    grams &= 256 ** (depth + 1) - 1
    return pa.array(grams), offsets


def _texts(docs: DataFrame, is_training: Column) -> DataFrame:
    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    return docs.select(
        row_join_key().alias("row"), text_or_empty().alias("text"), training_flag
    )


def score_bytes(
    docs: DataFrame,
    is_training: Column,
    depth: int = 3,
    max_broadcast_bytes: int = FREQUENT_KEY_BYTES,
) -> DataFrame:
    """Score every row by context-tree weighting with ``depth`` bytes of context.

    Returns the ``row`` join key, ``n_bytes``, the log10 probability ``score`` and the code length
    ``bits_per_byte``. The model is trained on rows matching ``is_training`` and is not updated
    during scoring. With no training data, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The context must be 0 to {MAX_DEPTH} bytes long")
    texts = _texts(docs, is_training)
    extract_grams = partial(_extract_ngrams, depth)
    model = gram_log_probabilities(count_keys(texts, extract_grams, "long"), depth)
    score = F.col("log10_probability")
    num_bytes = F.col("n_keys")
    return sum_values(
        texts, extract_grams, model, ["log10_probability"], max_broadcast_bytes
    ).select(
        "row",
        num_bytes.alias("n_bytes"),
        score.alias("score"),
        (-score * math.log2(10) / num_bytes).alias("bits_per_byte"),
    )


def score_words(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    max_broadcast_bytes: int = FREQUENT_KEY_BYTES,
) -> DataFrame:
    """Score every row with the baseline model: word unigrams with additive smoothing.

    Returns the ``row`` join key, ``n_tokens``, the in-vocabulary token count ``n_known``, the total
    number of ``train_tokens`` and the log10 probability ``base_score``.
    """
    texts = _texts(docs, is_training)
    counts = count_keys(texts, _extract_tokens, "binary")
    is_known = F.col("count") > 0
    train_stats = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(is_known))
    train_tokens, vocab_size = collect_single_row(train_stats)
    probability = (F.col("count") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    model = counts.withColumns(
        {"base_score": F.log10(probability), "known": F.signum("count")}
    )
    return sum_values(
        texts, _extract_tokens, model, ["base_score", "known"], max_broadcast_bytes
    ).select(
        "row",
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
