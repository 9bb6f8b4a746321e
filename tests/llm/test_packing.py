"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.bin_completion import best_fit, complete_bins, min_bins_lower_bound
from tablewright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tablewright.llm.queries import packed_pieces
from tablewright.llm.tokenizing import TokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import load


def min_bin_count(sizes, capacity):
    @cache
    def search(num_placed, loads):
        if num_placed == len(sizes):
            return len(loads)
        candidate_bins = enumerate((*loads, 0))
        next_states = [
            (*loads[:i], *loads[i + 1 :], bin_load + sizes[num_placed])
            for i, bin_load in candidate_bins
        ]
        return min(
            search(num_placed + 1, tuple(sorted(state)))
            for state in next_states
            if state[-1] <= capacity
        )

    return search(0, ())


def expected_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_no_gaps(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_bin_completion_finds_optimal_packing(sizes):
    bins, is_optimal = complete_bins(sizes, 30, 10**6)
    assert sorted(sum(bins, ())) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        min_bins_lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)
        and is_optimal
    )
    for limited_result in (complete_bins(sizes, 30, steps) for steps in (0, 3, 10, 30)):
        assert len(limited_result.bins) == len(bins) or not limited_result.is_optimal


def test_bin_completion_beats_best_fit_and_stays_valid_at_step_limit():
    adversarial_sizes = [4, 4, 3, 3, 3, 3]
    assert (
        len(complete_bins(adversarial_sizes, 10, 100).bins)
        == 2
        < len(best_fit(adversarial_sizes, 10))
    )
    sizes = random.Random(0).choices(range(200, 1100), k=3_000)
    bin_counts = []
    for steps in (0, 50, 300_000):
        bins = complete_bins(sizes, 2048, steps).bins
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 2048
        bin_counts.append(len(bins))
    assert bin_counts[0] == len(best_fit(sizes, 2048)) >= bin_counts[1] > bin_counts[2]


def test_sequences_contain_every_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>b.  c's\n\n d",
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
    ]
    rows = [
        *enumerate(texts),
        *((None, generate_text(n, n)) for n in range(1, 40)),
        (3, "one"),
        (3, "x"),
    ]
    pieces_df = tokenize_and_split(documents(spark, rows), capacity=64)
    packed_df = pack_pieces(pieces_df, capacity=64, pool_pieces=300)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_no_gaps(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_pool_is_not_marked_optimal_when_step_limit_is_reached(spark):
    pieces_df = spark.range(6).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id < 2, 4, 3) AS length"
    )
    for steps, num_sequences, is_optimal in ((0, 3, False), (100, 2, True)):
        packed_rows = pack_pieces(
            pieces_df, capacity=10, steps_per_piece=steps
        ).collect()
        assert assert_no_gaps(packed_rows, 10) == num_sequences
        assert {row.pool_optimal for row in packed_rows} == {is_optimal}


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).count() == 0


def test_report_uses_no_more_sequences_than_best_fit(spark, tiny_data):
    docs = load(tiny_data, "documents")
    packed_rows = packed_pieces(spark, tiny_data).collect()
    pieces = expected_pieces(zip(docs.doc_id, docs.text), 2048)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert assert_no_gaps(packed_rows, 2048) <= len(
        best_fit([row.length for row in packed_rows], 2048)
    )


def test_multi_pool_packing_is_independent_of_partitioning_and_near_optimal(spark):
    pieces_df = spark.range(2_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id",
        "0 AS piece",
        "1 + pmod(xxhash64(doc_id), 900) AS length",
    )
    first, second = (
        sorted(pack_pieces(df, pool_pieces=250).collect())
        for df in (pieces_df, pieces_df.sort("length").repartition(5))
    )
    lower_bound = sum(row.length for row in first) / 2048
    assert (
        first == second
        and len({row.sequence_id for row in first}) < lower_bound + 2_000 / 250
    )


def test_token_cache_matches_tokenizer_and_batches_cache_misses():
    tokenizer = load_reference_tokenizer()
    rng = random.Random(0)
    # Concatenate synthetic fragments at random to cover token boundary combinations.
    fragments = [
        *"ab1.,' \n\t\xa0\u2003é語😀",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    token_cache = TokenCache(tokenizer.to_str())
    calls = []
    ids, offsets = token_cache(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    encode = token_cache._numbers_of
    token_cache._numbers_of = lambda text: calls.append(text) or encode(text)
    token_cache(pa.array(["".join(f" word{i}" for i in range(3_000))]))
    assert 0 < len(calls) < 300
