"""Test spelling variant groups against an all-pairs comparison of synthetic words."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.bit_slices import PositionIndex
from tablewright.llm.spelling import count_words, group_variants, extract_words
from tablewright.runtime import create_small_dataframe
from tests.llm.plain_versions import is_one_edit, spelling_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def collect_variant_groups(spark, rows, **options):
    counts = with_conflicting_columns(
        create_small_dataframe(spark, rows, "word string, n long")
    )
    return sorted(map(tuple, group_variants(counts, **options).collect()))


@given(st.lists(st.text("abé🙂", max_size=5), min_size=1, max_size=150, unique=True))
def test_index_finds_exactly_the_words_at_edit_distance_one(words):
    zeros = np.zeros(len(words), int)
    bitsets = PositionIndex(words).one_edit_apart(zeros, zeros + 6, zeros == 0)
    actual = np.unpackbits(bitsets.view(np.uint8), axis=1, bitorder="little")[
        :, : len(words)
    ]
    assert actual.tolist() == [
        [is_one_edit(word, other) for other in words] for word in words
    ]


@pytest.mark.parametrize("group_words", [4096, 6])
def test_groups_match_brute_force_with_skewed_blocking_keys(spark, group_words):
    rng = random.Random(1)
    words = ["".join(rng.choices("aab", k=rng.randint(0, 9))) for _ in range(400)]
    words += ["ubiquitous" + "".join(suffix) for suffix in product("xyzé", repeat=4)]
    words += ["ubiquitous" + "".join(suffix) for suffix in product("sxy", repeat=3)]
    counts = {word: rng.choice([1, 1, 5, 24, 25, 125, 625]) for word in words}
    assert collect_variant_groups(
        spark, counts.items(), group_words=group_words
    ) == spelling_groups(counts)


def test_grouping_handles_chains_ties_and_invalid_rows(spark):
    chain = {"stem" + "x" * length: 5**length for length in range(7)}
    tied = {
        "colour": 2,
        "colouz": 10,
        "coloré": 10,
        "coloué": 10,
        "z" * 3_000: 1,
        "z" * 3_001: 9,
    }
    rows = [*chain.items(), *tied.items(), ("twice", 2), ("twice", 3), ("twine", 1)]
    actual = collect_variant_groups(
        spark, [*rows, (None, 7), ("twire", None), ("twise", 0)]
    )
    assert actual == spelling_groups(chain | tied | {"twice": 5, "twine": 1})
    assert ("stem", "stemx", "stemxxxxxx", 1, 1, 5) in actual
    assert ("colour", "colouz", "colouz", 2, 2, 10) in actual


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLES écoles Écoles42short-ÉCOLES")] * 2 + [(2, "Lengthy " * 50_000)]
    docs = documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS])
    counts = count_words(extract_words(docs, 6), min_count=2)
    assert dict(counts.collect()) == {"Écoles": 6, "écoles": 2, "lengthy": 50_000}


def test_empty_input_returns_no_rows(spark):
    assert group_variants(count_words(extract_words(documents(spark, [])))).count() == 0
