"""Compute exact BPE token counts for every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that it re-encodes to the same two tokens (van Antwerpen and Neubeck, 2024). Of the tokens
ending at a given byte, exactly one is therefore compatible with the last token of the preceding
prefix, and the count is that prefix's count plus one.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.arrays import split_batches_by_size, to_bytes_and_offsets
from tablewright.llm.corpus import text_or_empty, with_text
from tablewright.llm.tokenizing import WordCache, broadcast_tokenizer

_COUNTS_SCHEMA = "n_bytes long, prefix_tokens array<int>"
_BATCH_BYTES = 2**21
_PAIR_CACHE_SIZE = 2**18


def _alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points to the bytes with no visible Latin-1 form."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


class PrefixCounter:
    """Counts prefix tokens for one vocabulary, identifying tokens by their merge rank."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        alphabet = _alphabet()
        tokens = {chr(byte): byte - 256 for byte in range(256)}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            symbols = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (symbol.translate(alphabet) for symbol in symbols)
            pair = tokens.get(left), tokens.get(right)
            if None not in pair and self._stay_apart(*pair):
                tokens[left + right], self._merged[pair], self._halves[rank] = (
                    rank,
                    rank,
                    pair,
                )
        self._endings = ahocorasick.Automaton()
        entries = {text: (token, len(text)) for text, token in tokens.items()}
        for text in tokens:
            suffixes = (entries.get(text[start:]) for start in range(len(text)))
            self._endings.add_word(text, tuple(filter(None, suffixes)))
        self._endings.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._splitter = ByteLevel(add_prefix_space=False)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges next to their boundary, latest first, and checks whether an earlier
        merge would apply across it.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < 0 and right < 0:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _unsplit_counts(self, piece: str) -> list[int]:
        """Return token counts for the first 0, 1, 2, ... bytes of one pre-tokenized piece."""
        data = piece.encode().decode("latin-1")
        is_compatible = self._fits
        candidates_by_end = dict(reversed(list(self._endings.iter(data))))
        last_tokens, counts = [], [0]
        for end in range(len(data)):
            for token, size in candidates_by_end[end]:
                if size > end or is_compatible(last_tokens[-size], token):
                    break
            last_tokens.append(token)
            counts.append(counts[-size] + 1)
        return counts

    def _pieces(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _total(self, text: str) -> int:
        return sum(self._unsplit_counts(piece)[-1] for piece in self._pieces(text))

    def _plain_counts(self, text: str) -> list[int]:
        """Return prefix token counts for a text without added tokens.

        A prefix pre-tokenizes into the same pieces as the full text, except that its trailing
        whitespace stays in one piece and a truncated contraction (such as 'l from 'll) is split.
        """
        counts, previous, prev_base, base = [0], "", 0, 0
        for piece in self._pieces(text):
            start, piece_counts = len(counts) - 1, self._unsplit_counts(piece)
            counts += [base + count for count in piece_counts[1:]]
            if previous.isspace() and piece[0].isspace():
                counts[start + len(piece[0].encode())] = prev_base + self._total(
                    previous + piece[0]
                )
            if piece[0] == "'" and len(piece) == 3:
                counts[start + len(piece[:2].encode())] = base + self._total(piece[:2])
            previous, prev_base, base = piece, base, base + piece_counts[-1]
        return counts

    def steps(self, word: str) -> list[int]:
        """Return per-byte token count deltas. Running totals hold only at character boundaries."""
        if word.removeprefix(" ").isalpha() and max(word) < "\u0530":
            counts = self._unsplit_counts(word)
        else:
            counts, offset = [0], 0
            for match in self._added.finditer(word):
                segment_counts, base = (
                    self._plain_counts(word[offset : match.end()]),
                    counts[-1],
                )
                segment_counts[-1] = segment_counts[-1 - len(match[0].encode())] + 1
                counts += [base + count for count in segment_counts[1:]]
                offset = match.end()
            counts += [
                counts[-1] + count for count in self._plain_counts(word[offset:])[1:]
            ]
        return list(map(sub, counts[1:], counts))


def _cumulative_counts_per_character(texts: pa.Array, deltas: np.ndarray) -> pa.Array:
    """Return each text's running total of ``deltas`` at every character boundary, starting at 0."""
    data, bounds = to_bytes_and_offsets(texts)
    char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    totals = np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)[
        char_bounds
    ]
    text_starts = char_bounds.searchsorted(bounds)
    counts = totals[1:] - np.repeat(totals[text_starts[:-1]], np.diff(text_starts))
    offsets = text_starts + np.arange(len(text_starts))
    return pa.ListArray.from_arrays(offsets, np.insert(counts, text_starts[:-1], 0))


def _with_prefix_counts(
    docs: DataFrame, keep_col: Column, tokenizer_path: str | None
) -> DataFrame:
    """Return ``keep_col`` for each row, followed by its text's byte and prefix token counts."""
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(keep_col, F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_COUNTS_SCHEMA)])

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            cache = cache or WordCache(PrefixCounter(tokenizer_json.value).steps)
            deltas, bounds = cache(batch["text"])
            columns = [
                batch[0],
                np.diff(bounds),
                _cumulative_counts_per_character(batch["text"], deltas),
            ]
            yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(count_tokens, schema)


def count_prefix_tokens(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each row.

    ``prefix_tokens[i]`` is the token count of the first ``i`` characters tokenized on their own,
    without BOS or EOS tokens. Null or empty texts give ``[0]``, and long texts are not truncated.
    IDs are passed through, duplicate rows are kept, other columns are ignored, and empty input
    gives empty output.
    """
    return _with_prefix_counts(docs, F.col("doc_id").cast("long"), tokenizer_path)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return prefix_tokens[F.least(F.lit(n_chars), F.size(prefix_tokens) - 1)]


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Token counts are not monotonic, so a shorter prefix may still exceed the budget.
    """
    lengths = F.transform(
        prefix_tokens, lambda count, length: F.when(count <= budget, length)
    )
    full_text_fits = F.element_at(prefix_tokens, -1) <= budget
    return F.when(full_text_fits, F.size(prefix_tokens) - 1).otherwise(
        F.array_max(lengths)
    )


def truncate_texts(
    docs: DataFrame, budget: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens.

    Requires no shuffle. If there is an ``n_chars`` column, it is updated for truncated texts. All
    other rows and values are unchanged, including null texts and duplicate rows.
    """
    if budget < 0:
        raise ValueError("A token budget cannot be negative")
    counts = _with_prefix_counts(docs, F.struct("*").alias("doc"), tokenizer_path)
    cutoffs = counts.select(
        "doc", longest_prefix(F.col("prefix_tokens"), budget).alias("fits")
    )
    truncated = with_text(docs, F.col("doc"), F.left("doc.text", "fits"))
    doc = F.when(F.col("fits") < F.length("doc.text"), truncated).otherwise(
        F.col("doc")
    )
    return cutoffs.select(doc.alias("doc")).select("doc.*")
