"""Test prefix token counts by encoding every prefix with the reference tokenizer."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm.queries import token_counts
from tablewright.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix,
    tokens_in_prefix,
    truncate_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import load

TEXT_FRAGMENTS = [
    *"  \n\t\r.,'!-=1aeslré日🙂\x00\x1c\x85\xa0\u2003\u3000\u0301",
    *[
        "'ll",
        "'ve",
        "'re",
        "'s",
        " the",
        "ing",
        "aaaa",
        "....",
        "2024",
        "\n\n",
        "Привет",
    ],
    *["<|endoftext|>", "<|endof", "|>", " international"],
]


def encoded_lengths(texts):
    return list(
        map(
            len,
            load_reference_tokenizer().encode_batch(texts, add_special_tokens=False),
        )
    )


def test_prefix_counts_match_reference_tokenizer(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1_500)),
    ]
    result = count_prefix_tokens(documents(spark, list(enumerate(texts)), 2)).collect()
    prefixes = [
        (text or "")[:end] for text in texts for end in range(len(text or "") + 1)
    ]
    actual = [count for row in sorted(result) for count in row.prefix_tokens]
    expected = encoded_lengths(prefixes)
    assert [
        text for text, a, b in zip(prefixes, actual, expected, strict=True) if a != b
    ] == []


def test_prefix_counts_support_token_count_and_longest_prefix_lookups(spark):
    texts = [
        "an international agreement",
        "a" * 20_000,
        " " * 5_000 + "x",
        generate_text(0, 60_000),
    ]
    counts = F.col("prefix_tokens")
    actual = count_prefix_tokens(
        documents(spark, [(None, text) for text in texts * 2], 1)
    ).select(
        tokens_in_prefix(counts, 10**9),
        tokens_in_prefix(counts, 11),
        longest_prefix(counts, 2),
    )
    expected = []
    for text in texts:
        *prefix_counts, total_tokens = encoded_lengths(
            [*(text[:end] for end in range(60)), text]
        )
        expected.append(
            (
                total_tokens,
                prefix_counts[11],
                max(end for end in range(60) if prefix_counts[end] <= 2),
            )
        )
    assert sorted(actual.collect()) == sorted(expected * 2)
    assert expected[0][1] > 2 and expected[0][2] == len("an international")


def test_truncation_keeps_longest_prefix_within_budget_and_preserves_other_columns(
    spark,
):
    def truncate(text):
        lengths = encoded_lengths([text[:end] for end in range(len(text) + 1)])
        return text[: max(end for end, length in enumerate(lengths) if length <= 5)]

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 200)),
        (None, "an international agreement"),
    ] * 2
    expected = documents(
        spark, [(doc_id, text and truncate(text)) for doc_id, text in rows]
    )
    actual = truncate_texts(documents(spark, rows, 2), 5)
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_rejects_non_byte_level_tokenizer(spark):
    word_bpe_path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(documents(spark, []), word_bpe_path)


def test_empty_input_returns_no_rows(spark):
    assert count_prefix_tokens(documents(spark, [])).collect() == []
    assert truncate_texts(documents(spark, []), 5).collect() == []


def test_report_matches_reference_tokenizer(spark, tiny_data):
    docs = load(tiny_data, "documents")
    lengths = zip(docs.doc_id, docs.text, encoded_lengths(list(docs.text)))
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in lengths
    ]
    assert sorted(
        row[:4] for row in token_counts(spark, tiny_data).collect()
    ) == sorted(expected)
