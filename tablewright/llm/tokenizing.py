"""Cached byte-level BPE tokenization, run once per distinct word instead of once per occurrence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.arrays import to_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_TOKENIZER_BYTES = 64 * 2**20
_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 2**12
_WORDS_PER_STRING = 32


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, by default the one in ``TOKENIZER_DIR``.

    Only plain byte-level BPE is supported, because texts are split at boundaries that it never
    merges across.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = (
        (model["type"], splitter.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets at which the tokenizer always splits, regardless of context.

    These fall between a visible character and a space or line feed, and between an ASCII letter
    and a period or comma. Relies on there being no whitespace from U+00C0 to U+07FF.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts as integers word by word, keeping the results in a size-bounded cache."""

    def __init__(self, encode_word: Callable[[str], Sequence[int]]):
        self._numbers_of = encode_word
        self._words = pa.array([], pa.large_binary())
        self._numbers = pa.array([], pa.large_list(pa.int32()))

    def _lists_of(self, words: list[str]) -> pa.Array:
        return pa.array(list(map(self._numbers_of, words)), self._numbers.type)

    def _learn(self, words: pa.Array) -> None:
        chunks = [self._numbers]
        for start in range(len(self._words), len(words), _WORDS_PER_CALL):
            new_words = words.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            chunks.append(
                self._lists_of([word.decode(errors="replace") for word in new_words])
            )
        self._words, self._numbers = words, pa.concat_arrays(chunks)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all texts and the offset at which each starts."""
        data, text_bounds = to_bytes_and_offsets(texts)
        bounds = _find_word_boundaries(data, text_bounds)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        codes = dict_encoded.indices[len(self._words) :]
        self._learn(dict_encoded.dictionary)
        values = self._numbers.take(codes)
        while self._words.nbytes + self._numbers.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._numbers = self._words[:half], self._numbers[:half]
        first_words = np.searchsorted(bounds, text_bounds)
        return values.flatten().to_numpy(), values.offsets.to_numpy()[first_words]


class TokenCache(WordCache):
    """Encodes texts as token IDs, tokenizing uncached words in batches.

    The overhead of a tokenizer call is about the cost of encoding one word. Words are therefore
    concatenated wherever the tokenizer is guaranteed to split between them, and the resulting IDs
    are mapped back to words using each token's byte length.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        super().__init__(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        added = tokenizer.get_added_tokens_decoder()
        self._sizes = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        self._sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._sizes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._spells_all_bytes = all(
            byte in vocabulary for byte in ByteLevel.alphabet()
        )

    def _lists_of(self, words: list[str]) -> pa.Array:
        if not self._spells_all_bytes:
            return super()._lists_of(words)
        data, bounds = to_bytes_and_offsets(pa.array(words, pa.string()))
        can_concat = np.isin(
            bounds, _find_word_boundaries(data, bounds[:0]), kind="table"
        )
        can_concat[::_WORDS_PER_STRING] = False
        strings = (
            "".join(words[a:b])
            for a, b in pairwise(np.flatnonzero(~can_concat).tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._numbers_of, strings)), np.int32)
        token_offsets = np.cumulative_sum(self._sizes[ids], include_initial=True)
        return pa.LargeListArray.from_arrays(token_offsets.searchsorted(bounds), ids)
