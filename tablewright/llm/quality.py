"""Weakly supervised quality filtering using built-in Spark functions.

Heuristic rules label a document good or bad, or abstain. Expectation-maximisation (Dawid and Skene,
1979) estimates each rule's per-class accuracy from agreement between rules, without labelled data.
Documents are classified by posterior probability, so a single noisy rule cannot reject one.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    expand_struct,
    let,
    row_join_key,
    stored,
    text_or_empty,
)
from tablewright.runtime import broadcast_if_small

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Priors for the class balance and rule accuracies, and their weight as a document pseudo-count.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 20


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the text metrics. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for a good document, -1 for a bad one and 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Mostly the published web-text heuristics of Rae et al. (2021), each with an abstention range.
RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.07 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule("real_words", "n_letterless < 0.05 * n_words", "n_letterless > 0.2 * n_words"),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule("emphasis", "n_mark_runs < 0.02 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.7 * n_lines",
        "n_ended_lines < 0.12 * (n_lines - 1)",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < least(3 * sqrt(n_words), 0.3 * n_words)",
    ),
    Rule(
        "word_length",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(_: Column, i: Column) -> Column:
        return F.concat_ws(" ", words[i], words[i + 1], words[i + 2])

    def count_covered(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_trigrams, i - 1)
            next_entry = F.get(sorted_trigrams, i + 1)
            return (entry.words == prev_entry.words) | (entry.words == next_entry.words)

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda e: F.sequence(e.at, e.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams, lambda x, i: F.struct(x.alias("words"), i.alias("at"))
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed), count_covered)
        )

    return let(
        F.transform(F.slice(words, 3, F.size(words)), build_trigram), count_repeated
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. ``text`` must not be null."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        punctuated_lines = F.filter(
            lines, lambda line: F.right(line, F.lit(4)).rlike(r'[.!?"。]\s*$')
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(punctuated_lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_non_letters": count_matches(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
            "n_letterless": F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_mark_runs": count_matches("[!?#*$%&]{2,}"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def shares(self) -> tuple[float, ...]:
        """Return all model parameters as a flat tuple."""
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)

    def prior_log_odds(self) -> float:
        """Return the log-odds that a document is good when every rule abstains."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[tuple[float, float, float]]:
        """Return each rule's log-likelihood ratios for votes of -1, 0 and 1."""
        return [
            (
                math.log((1 - good_acc) / bad_acc),
                0.0,
                math.log(good_acc / (1 - bad_acc)),
            )
            for good_acc, bad_acc in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        terms = [
            F.lit(list(weights))[votes[i] + 1]
            for i, weights in enumerate(self.evidence())
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds()))))


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Compute the expected class counts per vote pattern, then re-estimate the model parameters."""
    weights = model.evidence()
    good_counts, bad_counts = ([[0.0] * 3 for _ in weights] for _ in range(2))
    total_good = 0.0
    for votes, n_docs in pattern_counts.items():
        log_odds = model.prior_log_odds() + sum(
            w[v + 1] for w, v in zip(weights, votes)
        )
        expected_good = n_docs / (1 + math.exp(-log_odds))
        total_good += expected_good
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote + 1] += expected_good
            bad_counts[rule_index][vote + 1] += n_docs - expected_good

    def smooth_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior * _PRIOR_TEXTS) / (
            successes + failures + _PRIOR_TEXTS
        )

    return LabelModel(
        smooth_rate(
            total_good, sum(pattern_counts.values()) - total_good, _PRIOR_GOOD_SHARE
        ),
        tuple(
            smooth_rate(n_pos, n_neg, _PRIOR_ON_GOOD) for n_neg, _, n_pos in good_counts
        ),
        tuple(
            smooth_rate(n_neg, n_pos, _PRIOR_ON_BAD) for n_neg, _, n_pos in bad_counts
        ),
    )


def fit_label_model(
    votes_df: DataFrame,
    rule_count: int,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Fit a label model on the ``votes`` column until parameters change by less than ``tolerance``.

    Spark aggregates the vote patterns, so at most ``3 ** MAX_RULES`` rows reach the driver.
    If EM does not converge within ``max_iterations``, log a warning and return the latest model.
    """
    if not 0 < rule_count <= MAX_RULES:
        raise ValueError(f"Expected 1 to {MAX_RULES} rules")
    count_rows = votes_df.groupBy("votes").count().collect()
    pattern_counts = dict(
        sorted((tuple(votes), n_docs) for votes, n_docs in count_rows)
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * rule_count, (_PRIOR_ON_BAD,) * rule_count
    )
    for _ in range(max_iterations):
        prev_model = model
        model = _run_em_step(model, pattern_counts)
        if math.dist(prev_model.shares(), model.shares()) < tolerance:
            return model
    log.warning("The rule accuracies did not converge in %d steps", max_iterations)
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, text metrics, ``votes`` and the filter result for each row.

    ``base_failed`` flags texts that are too short or mostly repetition. All others are marked
    ``kept`` if their ``quality_probability`` is at least ``min_probability``.

    Null text is treated as empty: all its metrics are 0 and it fails. Long texts are not truncated.
    IDs do not affect scoring and may be null. Duplicate rows each contribute to the fit and are
    each scored. Other columns are ignored, and empty input produces empty output.
    """
    metrics_df = docs.select(
        row_join_key().alias("row"),
        expand_struct(compute_text_metrics(text_or_empty())),
    )
    votes = F.array(*[rule.vote() for rule in rules]).alias("votes")
    votes_df = stored(
        metrics_df.select("row.*", *metrics_df.columns[1:], votes), "quality-votes"
    )
    model = fit_label_model(votes_df, len(rules))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return votes_df.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "quality_probability": model.probability(F.col("votes")),
        }
    ).withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all columns and duplicates."""
    scores = score_quality(docs, rules, min_probability)
    rejected_keys = (
        scores.filter(~F.col("kept")).select("doc_id", "text_hash").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), row_join_key().alias("row"))
    is_rejected = F.col("row") == F.struct("doc_id", "text_hash")
    return keyed_docs.join(
        broadcast_if_small(rejected_keys), is_rejected, "left_anti"
    ).select("doc.*")
