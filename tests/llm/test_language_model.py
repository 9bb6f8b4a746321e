"""Test context-tree weighting (CTW) and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm.language_model import score_bytes, score_words
from tablewright.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, previous `depth` bytes in reverse, bit) for each bit."""
    stream = (
        "".join(f"{word} " for word in split_words(ascii_lower(text))).encode()
        + b"\xff"
    )
    padded = b"\xff" * depth + stream
    for pos, byte in enumerate(stream):
        bits = f"{byte:08b}"
        yield from (
            (bits[:n], padded[pos : pos + depth][::-1], bits[n]) for n in range(8)
        )


def log_weighted(events, level, depth):
    """Return the CTW log probability: log(KT estimate / 2 + product over the children / 2)."""
    bit_counts, log_kt, children = Counter(), 0.0, {}
    for i, (context, bit) in enumerate(events):
        log_kt += math.log((bit_counts[bit] + 0.5) / (i + 1))
        bit_counts[bit] += 1
        children.setdefault(context[: level + 1], []).append((context, bit))
    if level == depth:
        return log_kt
    log_children = sum(
        log_weighted(child, level + 1, depth) for child in children.values()
    )
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


@pytest.mark.parametrize("depth, frequent_bytes", [(3, 2**20), (4, 500)])
def test_byte_scores_are_log_ratios_of_weighted_probabilities(
    spark, depth, frequent_bytes
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "abab abab abac " * 3, "the cat the hat", "abab the Zoo"]
        )
    ]
    rows += [(None, "the"), rows[7]]
    trees = {}
    for doc_id, text in rows:
        for prefix, *event in (
            iter_bit_contexts(text, depth) if doc_id in range(8) else ()
        ):
            trees.setdefault(prefix, []).append(event)
    train_log_probs = {
        prefix: log_weighted(events, 0, depth) for prefix, events in trees.items()
    }
    expected = [
        sum(
            log_weighted([*trees.get(prefix, []), event], 0, depth)
            - train_log_probs.get(prefix, 0)
            for prefix, *event in iter_bit_contexts(text, depth)
        )
        / math.log(10)
        for _, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    ]
    scores_df = score_bytes(
        documents(spark, rows), F.col("doc_id") < 8, depth, frequent_bytes
    )
    assert [row.score for row in scores_df.sort("row").collect()] == pytest.approx(
        expected
    )


def reference_word_scores(rows, is_training):
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized:
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, len(tokens), num_in_vocab, counts.total(), pytest.approx(score)


@pytest.mark.parametrize("frequent_bytes", [0, 2_000])
def test_word_scores_are_independent_of_broadcast_size(spark, frequent_bytes):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 90) for n in range(20))])
    )
    scores_df = score_words(
        documents(spark, rows), F.col("doc_id") > 3, 0.1, frequent_bytes
    )
    actual = sorted((row.row.doc_id, *row[1:]) for row in scores_df.collect())
    assert actual == list(reference_word_scores(rows, lambda doc_id: doc_id > 3))


def test_report_holds_out_ten_percent_and_prefers_fluent_text(spark, tmp_path):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = [(n, generate_text(n, 200)) for n in range(60)] + [
        (59, generate_text(59, 200)),
        (61, generate_text(0, 50_000)),
    ]
    fluent_id, reversed_id, *_ = (
        doc_id for doc_id, _ in rows if not is_training(doc_id)
    )
    rows[reversed_id] = (reversed_id, rows[reversed_id][1][::-1])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = language_model_scores(spark, str(tmp_path)).sort("doc_id").collect()
    assert [(row.doc_id, *row[2:6]) for row in actual] == list(
        reference_word_scores(rows, is_training)
    )
    assert all(row.held_out != is_training(row.doc_id) for row in actual)
    assert actual[fluent_id].bits_per_byte < 2.5 < 5 < actual[reversed_id].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_bytes(documents(spark, [(1, "Some text")]), F.lit(False), depth=1)
    assert scores_df.first()[1:] == pytest.approx((11, -88 * math.log10(2), 8))


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert language_model_scores(spark, str(tmp_path)).count() == 0
