"""Map rare spelling variants to much more frequent words at edit distance 1.

Two such words are identical outside any window that contains their first mismatch. Each word is
therefore assigned to a few candidate groups, using the word with a window masked out as the
blocking key. Oversized groups are split by halving the window until they are small enough. A
bit-sliced index then finds each word's neighbour count and most frequent neighbour within the
groups, so word pairs are never materialized.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.arrays import find_runs
from tablewright.llm.bit_slices import PositionIndex, lowest_set_bits, count_set_bits
from tablewright.llm.corpus import lower_ascii, stored, text_or_empty
from tablewright.operators.lookups import salted_join, join_lookup
from tablewright.operators.reshaping import union_all

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_WORDS_PER_INDEX = 1024
_WORDS_PER_SHARD = 2**16
_MATCH_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n": pa.int64(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows are not deduplicated, and other columns
    are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", lower_ascii(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``."""
    long_words = occurrences.where(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _halve_windows(members: DataFrame) -> DataFrame:
    """Split each member into two rows, one for each half of its ``[start, stop)`` window.

    A group contains words of length ``span`` and ``span - 1``, aligned at both ends.
    """
    midpoint = "int((start + stop) DIV 2)"
    halves = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    group_key = "concat_ws(' ', span, start, stop, left(word, start) || right(word, span - stop))"
    halved = members.selectExpr("word", "n", "span", halves).where("start < stop")
    return halved.withColumn("group", F.expr(group_key))


def _build_candidate_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Assign words to groups so that exactly one group covers each neighbour pair's first mismatch.

    A group has at most ``group_words`` members unless its window is a single character, in which
    case its size is bounded by the size of the alphabet.
    """
    spans = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS span"
    )
    members = _halve_windows(spans.selectExpr("*", "0 AS start", "span AS stop"))
    finalized = []
    while True:
        sizes = members.where("stop - start > 1").groupBy("group").count()
        oversized = stored(
            sizes.where(F.col("count") > group_words), "crowded-spellings"
        )
        if oversized.isEmpty():
            fills_span = (F.length("word") == F.col("span")).alias("fills_span")
            return union_all([*finalized, members]).select(
                "group", "stop", fills_span, "word", "n"
            )
        flagged = stored(join_lookup(members, oversized, ["group"]), "spelling-groups")
        finalized.append(flagged.where("count IS NULL"))
        members = _halve_windows(flagged.where("count IS NOT NULL"))


def _search_shard(members: pa.Table) -> pa.Table:
    """Find each word's neighbours in a shard, indexing a few complete groups at a time.

    Words are sorted by descending frequency so that the lowest set bit is the best match.
    """
    codes = members["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    members = members.append_column("number", [codes]).filter(
        np.bincount(codes)[codes] > 1
    )
    members = members.sort_by(
        [("number", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    starts, _ = find_runs(members["number"].to_numpy())
    matches = [_MATCH_SCHEMA.empty_table()]
    for start, stop in pairwise(
        [*starts[find_runs(starts // _WORDS_PER_INDEX)[0]], len(members)]
    ):
        batch = members.slice(start, stop - start)
        _, groups = np.unique(batch["number"], return_inverse=True)
        index = PositionIndex(batch["word"].to_pylist())
        hits = index.one_edit_apart(
            groups, batch["stop"].to_numpy(), batch["fills_span"].to_numpy()
        )
        n_near = count_set_bits(hits)
        matched = batch.filter(n_near > 0)
        best = batch.take(lowest_set_bits(hits[n_near > 0]))
        columns = [
            matched["word"],
            matched["n"],
            n_near[n_near > 0],
            best["word"],
            best["n"],
        ]
        matches.append(pa.table(columns, _MATCH_SCHEMA))
    return pa.concat_tables(matches)


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, the end of each word's chain of ``form`` links, using pointer jumping."""
    has_form = F.col("form").isNotNull()
    variants = words.where(has_form).withColumn("root", F.col("form"))
    while True:
        next_hops = variants.select(
            F.col("word").alias("root"), F.col("root").alias("onward")
        )
        joined = stored(salted_join(variants, next_hops, ["root"]), "spelling-roots")
        variants = joined.select(
            *words.columns, F.coalesce("onward", "root").alias("root")
        )
        if joined.where("onward IS NOT NULL").isEmpty():
            return (
                words.where(~has_form).withColumn("root", F.col("word")).union(variants)
            )


def group_variants(
    counts: DataFrame, min_ratio: float = 5, group_words: int = 4096
) -> DataFrame:
    """Map each ``word``, given its count ``n``, to the more frequent word it is a variant of.

    ``n_near`` is the number of words exactly one code point insertion, deletion or substitution
    away. The most frequent of these, with ties broken by code point order, becomes the word's
    ``form`` if its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Words may have any length. Counts of duplicate words are summed. Null words and words without
    a positive count are dropped, other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form has to be more frequent than its variant, or forms could circle"
        )
    totals = counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    vocabulary = stored(totals.where("word IS NOT NULL AND n > 0"), "vocabulary")
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(4 * vocabulary.count() / _WORDS_PER_SHARD))
    matches = (
        _build_candidate_groups(vocabulary, group_words)
        .withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard, from_arrow_schema(_MATCH_SCHEMA))
    )
    merged = (
        union_all([matches, vocabulary.withColumn("n_near", F.lit(0))])
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr("min_by(best, struct(-coalesce(best_n, 0), best)) AS best"),
            F.max("best_n").alias("best_n"),
        )
    )
    is_variant = F.col("best_n") >= min_ratio * F.col("n")
    form = F.when(is_variant, F.col("best"))
    form_n = F.when(is_variant, F.col("best_n"))
    words = merged.select(
        "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
    )
    resolved = _with_roots(stored(words, "spelling-forms"))
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")
