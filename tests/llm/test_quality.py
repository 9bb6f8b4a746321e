"""Test quality metrics against a Python reference and the label model against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tablewright.llm.quality import fit_label_model, score_quality, filter_by_quality
from tablewright.llm.queries import quality_verdicts
from tablewright.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import load


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def reference_posteriors(votes):
    """Compute posteriors by row-level expectation-maximisation, with a prior pseudo-count of 20."""
    positive, negative = votes == 1, votes == -1
    good_share = 0.8
    accuracy_on_good = 0.98
    accuracy_on_bad = 0.4
    for _ in range(500):
        joint_good = good_share * (
            accuracy_on_good**positive * (1 - accuracy_on_good) ** negative
        ).prod(axis=1)
        joint_bad = (1 - good_share) * (
            accuracy_on_bad**negative * (1 - accuracy_on_bad) ** positive
        ).prod(axis=1)
        posteriors = joint_good / (joint_good + joint_bad)
        good_share = (posteriors.sum() + 20 * 0.8) / (len(posteriors) + 20)
        accuracy_on_good = (posteriors @ positive + 20 * 0.98) / (
            posteriors @ (positive | negative) + 20
        )
        accuracy_on_bad = ((1 - posteriors) @ negative + 20 * 0.4) / (
            (1 - posteriors) @ (positive | negative) + 20
        )
    return posteriors


def test_posteriors_and_verdicts_match_reference_fit(spark, small_data):
    scored = score_quality(
        spark.read.parquet(f"{small_data}/documents.parquet")
    ).toPandas()
    expected = reference_posteriors(np.stack(scored.votes))
    np.testing.assert_allclose(scored.quality_probability, expected, atol=1e-4)
    assert list(scored.kept) == list(~scored.base_failed & (expected >= 0.5))


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \n \nx\nx\r\n<&>",
        generate_text(1, 49),
    ]
    texts += [
        generate_text(1, 50),
        generate_text(2, 40_000) + " " + generate_text(2, 10_000),
        (generate_text(3, 30) + "\n") * 3,
    ]
    scored = score_quality(documents(spark, list(enumerate(texts)))).collect()
    assert len(scored) == len(texts)
    for row in scored:
        expected = reference_measures(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    rows = []
    for label in rng.choices([1, -1], [0.7, 0.3], k=20_000):
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        rows.append(([vote * (rng.random() < 0.8) for vote in votes],))
    model = fit_label_model(
        create_small_dataframe(spark, rows, "votes array<int>"), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_filter_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean_rows = [(n, generate_text(n, 200)) for n in range(40)] + [
        (None, generate_text(41, 99)),
        (0, generate_text(0, 200)),
    ]
    clean_rows.append(
        (50, generate_text(50, 300).replace("\n", " ") + "\nAll rights reserved." * 2)
    )
    # Synthetic low-quality documents.
    low_quality_texts = [
        generate_text(60, 200).replace(" ", " | "),
        generate_text(61, 200).upper().replace(" ", "!! "),
    ]
    docs = documents(
        spark, clean_rows + list(enumerate([*low_quality_texts, *EDGE_CASE_TEXTS]))
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(
        clean_rows
    )
    assert -1 in score_quality(docs).where("doc_id = 50").first().votes


def test_verdicts_agree_with_held_out_labels(spark, small_data):
    verdicts = (
        quality_verdicts(spark, small_data).toPandas().merge(load(small_data, "labels"))
    )
    base_passed = verdicts[~verdicts.base_failed]
    assert base_passed[base_passed.quality == 1].kept.mean() > 0.99
    assert base_passed[base_passed.quality == 0].kept.mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
