"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import repeats
from tablewright.llm.queries import repeated_passages
from tablewright.llm.repeats import find_repeats, remove_repeats
from tablewright.llm.suffix_array import sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic text of 50 bytes, the minimum length of a detectable repeat.
SINGLE_WINDOW_TEXT = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"


def brute_force_spans(rows, width=50):
    encoded_docs = [
        (key, (text or "").encode() if key is not None else b"") for key, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(filter(lambda row: row[1], encoded_docs)):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded_docs:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_doc_by_window[data[start : start + width]] < doc_id:
                repeat_mask[start : start + width] = b"x" * width
        yield tuple(run.span() for run in re.finditer(b"x+", repeat_mask))


def assert_matches_brute_force(spark, rows, width=50, partitions=3, **options):
    result = find_repeats(
        documents(spark, rows, partitions), width, **options
    ).collect()
    expected = [
        (*row, spans) for row, spans in zip(rows, brute_force_spans(rows, width))
    ]
    actual = [(r.doc.doc_id, r.doc.text, tuple(map(tuple, r.spans))) for r in result]
    assert Counter(actual) == Counter(expected)


def overlapping_rows():
    passage = generate_text(0, 60)
    window_text = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = [
        (100 - n, generate_text(n, 20) + passage[n:] + generate_text(-n, n))
        for n in range(1, 30)
    ]
    rows += [
        (200, f"<{window_text}>"),
        (201, f"({window_text})"),
        (202, window_text[1:]),
        (203, window_text),
    ]
    rows += [
        (210, window_text[::-1][:25]),
        (211, window_text[::-1][25:]),
        (212, window_text[::-1]),
    ]
    rows += [(220, "ab" * 200), (221, "ba" * 90), (222, "a" * 300), (223, "\x00" * 70)]
    rows += [
        (230, generate_text(77, 30) * 2),
        (230, generate_text(77, 30) * 2),
        (230, generate_text(78, 30) + passage),
    ]
    rows += [
        (None, passage),
        (None, generate_text(79, 30)),
        (240, generate_text(79, 30)),
        (-(2**63), generate_text(5, 20)),
    ]
    return rows + list(enumerate(EDGE_CASE_TEXTS * 2, 300))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"abababababab", b"\xff"]), min_size=1
    )
)
def test_suffixes_are_sorted_lexicographically(parts):
    text = b"".join(parts) * 2 + parts[0]
    order = sort_suffixes(np.frombuffer(text, np.uint8), 50)
    prefixes = [(text * 51)[start : start + 50] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_windows": 256}, {"width": 9, "shard_windows": 900, "fan_out_bits": 2}],
)
def test_spans_match_brute_force_regardless_of_sharding(spark, options):
    assert_matches_brute_force(spark, overlapping_rows(), **options)


@pytest.mark.parametrize("copies, partitions", [(2, 1), (1_000, 1), (2, 2), (1_000, 3)])
def test_detects_adjacent_single_window_duplicates(spark, copies, partitions):
    rows = [(doc_id, SINGLE_WINDOW_TEXT) for doc_id in range(copies)]
    assert_matches_brute_force(spark, rows, partitions=partitions)


def test_detects_repeat_at_boundary_of_adjacent_documents(spark):
    rows = [
        (1, f"{generate_text(1, 20)}<{SINGLE_WINDOW_TEXT}"),
        (2, f"{SINGLE_WINDOW_TEXT}>{generate_text(2, 20)}"),
    ]
    assert_matches_brute_force(spark, rows, partitions=1)


def test_texts_longer_than_one_sort_chunk_are_fully_searched(spark):
    long_text = generate_text(1, 330_000)
    rows = [(1, long_text), (2, f"{long_text}|tail")]
    actual = find_repeats(documents(spark, rows), shard_windows=2**23).select(
        "doc.doc_id", "spans"
    )
    assert dict(actual.collect()) == {1: [], 2: [(0, len(long_text.encode()))]}


def test_removal_preserves_columns_and_multibyte_characters(spark):
    passage = generate_text(0, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"new è{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    result = remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    actual = {
        row.doc_id: (row.text, row.n_chars, row.spans) for row in result.collect()
    }
    expected_texts = {1: rows[0][1], 2: "new è end", 4: None, 5: ""}
    assert actual == {
        doc_id: (text, len(text or ""), "own spans")
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_report_hashes_deduplicated_text(spark, tiny_data):
    table = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    expected = set()
    for (doc_id, text), spans in zip(rows, brute_force_spans(rows)):
        deduplicated = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.add(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert set(repeated_passages(spark, tiny_data).collect()) == expected


def test_chunked_shard_search_finds_all_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SEARCHED_WINDOWS", 500)
    assert_matches_brute_force(spark, overlapping_rows())
