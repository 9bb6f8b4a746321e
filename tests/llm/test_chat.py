"""Round-trip tests for chat training examples, using synthetic conversation turns."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.chat import (
    CONTROL_STRINGS,
    expand_replies,
    parse_turns,
    extract_loss_masked_text,
)
from tablewright.llm.queries import chat_examples, parse_examples_for_hashing
from tablewright.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).repartition(3)


def make_edge_case_rows():
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é🙂",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]\\"]
    conv_ids = [1, 1, 1, 2, 3, None]
    rows = [
        (
            rng.choice(conv_ids),
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=5)),
        )
        for turn in [*range(60), None, None, 5, 5]
    ]
    rows += [(4, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, *rows[:3], (5, 0, "user", generate_text(0, 50_000))]


def conversations(rows):
    turns_by_conv = {}
    normalized = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for _, _, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    return turns_by_conv


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    turns = zip(
        "system user assistant assistant user".split(), ["s", "</s>", "é", "b", "?"]
    )
    turns_df = table(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    first_example = r"[ROLE]system[TEXT]s[/ROLE][INST]<\/s>[/INST]<s>é</s>"
    examples = expand_replies(turns_df, keep_unanswered=False).sort("n_turns").collect()
    assert [row.text for row in examples] == [first_example, first_example + "<s>b</s>"]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == ["é", "b"]


@pytest.mark.parametrize("part_turns", [128, 4])
def test_edge_case_turns_round_trip(spark, many_partitions, part_turns):
    parts_df = expand_replies(
        table(spark, make_edge_case_rows()), part_turns=part_turns
    ).sort("part")
    parsed_df = parts_df.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), extract_loss_masked_text()
    )
    actual = {}
    for conv_id, n_turns, turns, loss_text in parsed_df.collect():
        prev_turns, prev_loss_text = actual.get((conv_id, n_turns), ([], ""))
        actual[conv_id, n_turns] = prev_turns + turns, prev_loss_text + loss_text
    assert actual == {
        (conv_id, n_turns): (turns[:n_turns], text if role == "assistant" else "")
        for conv_id, turns in conversations(make_edge_case_rows()).items()
        for n_turns, (role, text) in enumerate(turns, 1)
        if role == "assistant" or n_turns == len(turns)
    }


def test_report_hashes_transcript_and_loss_text(spark):
    long_conversation = [
        (6, turn, ("user", "assistant")[turn % 2], f"<s>{turn}") for turn in range(301)
    ]
    rows = make_edge_case_rows() + long_conversation
    expected = set()
    for conv_id, turns in conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.add((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert {row[:5] for row in chat_examples(table(spark, rows)).collect()} == expected


def test_empty_input_returns_no_rows(spark):
    assert chat_examples(table(spark, [])).count() == 0


def test_hashed_row_count_is_linear_in_conversation_length(spark):
    turns_df = spark.range(1_280).selectExpr(
        "0L AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "'ok' AS text",
    )
    rows = parse_examples_for_hashing(expand_replies(turns_df)).collect()
    assert len(rows) == 640 + 10 and sum(row.examples for row in rows) == 640
