"""Test Order MinHash against a brute-force reference and check its sensitivity to edits."""

import random
import re
import struct
from collections import Counter
from itertools import product
from operator import eq

import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm.corpus import WORD_PATTERN
from tablewright.llm.fingerprints import fingerprint_similarity, with_fingerprints
from tablewright.runtime import materialize, create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words


def chained_hash(*values):
    state = 42
    for value in values:
        is_text = isinstance(value, str)
        is_long = isinstance(value, int) and value >= 2**30
        data = (
            value.encode() if is_text else struct.pack("<q" if is_long else "<i", value)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state


def brute_force_fingerprint(text, num_hashes=64):
    tokens = [
        token
        for word in split_words(text)
        for token in (word if len(word) > 40 else [word])
    ]
    seen, kmers = Counter(), []
    for pos in range(len(tokens)):
        base_hash = (
            chained_hash(*reversed(tokens[max(0, pos - 4) : pos + 1])) >> 31 << 30
        )
        kmers.append(
            (
                pos,
                (
                    chained_hash(base_hash, seen[base_hash]) >> 31 << 30
                    if seen[base_hash]
                    else base_hash
                ),
            )
        )
        seen[base_hash] += 1
    fingerprint = ""
    for hash_index in range(num_hashes):
        ranked = sorted(
            kmers, key=lambda kmer: (kmer[1] - 2**63 * hash_index // num_hashes) % 2**63
        )
        min_hashes = [kmer_hash for _, kmer_hash in sorted((ranked * 2)[:2])]
        fingerprint += f"{chained_hash(*min_hashes) >> 32 if min_hashes else 0:08x}"
    return fingerprint


def mean_similarity(spark, pairs, **options):
    df = create_small_dataframe(spark, pairs, "a string, b string")
    for column in df.columns:
        df = with_fingerprints(df, column, column, **options)
    return (
        materialize(df)
        .agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b"))))
        .first()[0]
    )


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 70,
        generate_text(1, 16) * 4,
        generate_text(2, 64),
        generate_text(3, 20_000),
    ]
    texts += [
        f"{char * length} a\n{char * length}" for char in "x語🙂" for length in (40, 41)
    ]
    docs_df = documents(spark, [(None, text) for text in texts] + [(1, "one")] * 2)
    rows = with_fingerprints(docs_df).collect()
    assert len(rows) == len(texts) + 2
    assert all(row.fingerprint == brute_force_fingerprint(row.text) for row in rows)


def test_similarity_reflects_edits_reordering_and_repetition(spark):
    texts = [
        [generate_text(4 * n + part, 150) + " " for part in range(4)] for n in range(30)
    ]

    def similarity_after(edit):
        return mean_similarity(
            spark, [("".join(parts), "".join(edit(parts))) for parts in texts]
        )

    assert similarity_after(lambda parts: parts) == 1
    assert similarity_after(
        lambda parts: [*parts[:3], generate_text(999, 150)]
    ) == pytest.approx(0.36, abs=0.05)
    assert similarity_after(lambda parts: parts[2:] + parts[:2]) == pytest.approx(
        0.5, abs=0.05
    )
    assert similarity_after(lambda parts: parts * 2) == pytest.approx(0.25, abs=0.05)
    assert similarity_after(lambda parts: generate_text(999, 600)) == 0


def test_similarity_degrades_gradually_for_text_without_whitespace(spark):
    rng = random.Random(0)
    text, other = (
        "".join(map(chr, rng.sample(range(0x4E00, 0x9FFF), 2_000))) for _ in range(2)
    )
    assert mean_similarity(spark, [(text, text + "!"), (text, "!" + text)]) > 0.9
    assert 0.2 < mean_similarity(spark, [(text, text[:1_500] + other[:500])]) < 0.55
    assert mean_similarity(spark, [(text, other)]) == 0


def test_similarity_equals_fraction_of_matching_brute_force_hashes(spark):
    texts = [
        None,
        "",
        "one",
        generate_text(0, 80),
        generate_text(0, 80) + " " + generate_text(1, 20),
        "ab" * 50,
        "ab" * 60,
    ]
    pairs = list(product(texts, texts))
    df = create_small_dataframe(spark, pairs, "a string, b string")
    df = materialize(with_fingerprints(with_fingerprints(df, "a", "x"), "b", "y"))
    actual = df.select(
        "a", "b", fingerprint_similarity(F.col("x"), F.col("y"))
    ).collect()
    hashes = {text: re.findall(".{8}", brute_force_fingerprint(text)) for text in texts}
    assert set(actual) == {
        (a, b, sum(map(eq, hashes[a], hashes[b])) / 64) for a, b in pairs
    }


def test_supports_character_level_tokens(spark):
    text = generate_text(0, 300).replace(" ", "").replace("\n", "")
    assert mean_similarity(spark, [(text, text + "!")], token=WORD_PATTERN) == 0
    assert mean_similarity(spark, [(text, text + "!")], token="(?s).", k=8) > 0.9


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
