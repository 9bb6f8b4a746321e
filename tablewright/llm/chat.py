"""Convert conversations into training examples, one per assistant reply.

The chat template formats a user turn as ``[INST]text[/INST]``, a reply as ``<s>text</s>`` and any
other turn as ``[ROLE]role[TEXT]text[/ROLE]``. To prevent turn injection, texts and roles are escaped
by adding a backslash after the first character of each control string and after each backslash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.corpus import text_or_empty
from tablewright.operators.ordering import with_row_numbers
from tablewright.runtime import broadcast_if_small

USER_OPEN, USER_CLOSE = "[INST]", "[/INST]"
REPLY_OPEN, REPLY_CLOSE = "<s>", "</s>"
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    USER_OPEN,
    USER_CLOSE,
    REPLY_OPEN,
    REPLY_CLOSE,
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
)

PART_TURNS = 128

_EXAMPLE_KEY_COLUMNS = ("conv_id", "n_turns", "is_whole", "part")


def _build_alternation_regex(*markers: str) -> str:
    return "|".join(map(re.escape, markers))


def escape(text: Column) -> Column:
    """Escape all control strings and backslashes in the text."""
    patterns = [
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            turn, _build_alternation_regex(USER_OPEN, REPLY_OPEN, ROLE_OPEN, ROLE_TEXT)
        )
        role = (
            F.when(turn.startswith(USER_OPEN), "user")
            .when(turn.startswith(REPLY_OPEN), "assistant")
            .otherwise(unescape(fields[1]))
        )
        return F.struct(
            role.alias("role"), unescape(F.element_at(fields, -1)).alias("text")
        )

    turns = F.split(text, _build_alternation_regex(USER_CLOSE, REPLY_CLOSE, ROLE_CLOSE))
    return F.transform(F.array_remove(turns, ""), parse_turn)


def extract_loss_masked_text() -> Column:
    """Extract the unescaped text covered by the loss mask in a row from :func:`expand_replies`."""
    length = F.col("loss_end") - F.col("loss_start")
    return unescape(F.substring("text", F.col("loss_start") + 1, length))


def _number_turns(turns_df: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Number the turns, returning single-part and multi-part conversations separately.

    Single-part conversations use a plain window. Multi-part ones can be very large, so they are
    numbered in slices.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_counts_df = normalized_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(turn_counts_df.filter(F.col("count") > part_turns))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df, long_df = (
        normalized_df.join(long_ids_df, is_long, how)
        for how in ("left_anti", "left_semi")
    )
    sort_keys = [F.isnull("turn"), "turn", "role", "text"]
    conv_window = Window.partitionBy("conv_id")
    window_columns = {
        "row_number": F.row_number().over(conv_window.orderBy(*sort_keys)).cast("long"),
        "group_size": F.count("*").over(conv_window),
    }
    return short_df.withColumns(window_columns), with_row_numbers(
        long_df, ["conv_id"], sort_keys
    )


def _format_parts(
    numbered_df: DataFrame, part_turns: int, keep_unanswered: bool
) -> DataFrame:
    """Format each chunk of ``part_turns`` turns as one string, with the end offset of each example."""
    content = escape(F.col("text"))
    is_reply = F.col("role") == "assistant"
    role_prefix = F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_TEXT))
    formatted = (
        F.when(is_reply, F.concat(F.lit(REPLY_OPEN), content, F.lit(REPLY_CLOSE)))
        .when(
            F.col("role") == "user",
            F.concat(F.lit(USER_OPEN), content, F.lit(USER_CLOSE)),
        )
        .otherwise(F.concat(role_prefix, content, F.lit(ROLE_CLOSE)))
    )
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("row_number")
    with_offsets_df = numbered_df.withColumns(
        {"part": F.expr(f"(row_number - 1) div {part_turns}"), "text": formatted}
    ).withColumn("end", F.sum(F.length("text")).over(cumulative_window))

    end = F.col("end")
    is_last = F.col("row_number") == F.col("group_size")
    example = F.struct(
        F.col("row_number").alias("n_turns"),
        is_last.alias("is_whole"),
        end,
        F.when(is_reply, end - F.length("text") + len(REPLY_OPEN))
        .otherwise(0)
        .alias("loss_start"),
        F.when(is_reply, end - len(REPLY_CLOSE)).otherwise(0).alias("loss_end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("row_number", "text")))
    return with_offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns.getField("text"), "").alias("text"),
        F.collect_list(
            F.when(is_reply | is_last & F.lit(keep_unanswered), example)
        ).alias("ends"),
    )


def _build_final_part_rows(parts_df: DataFrame) -> DataFrame:
    """Return each example's final part, truncated after the example's last turn."""
    examples_df = parts_df.select("conv_id", "part", "text", F.inline("ends"))
    return examples_df.select(
        *_EXAMPLE_KEY_COLUMNS,
        F.left("text", "end").alias("text"),
        "loss_start",
        "loss_end",
    )


def _build_context_rows(parts_df: DataFrame) -> DataFrame:
    """Return each example's preceding parts as context rows with an empty loss mask."""
    keyed_df = parts_df.withColumn("conversation", F.struct("conv_id"))
    preceding_parts = F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part")
    examples_df = keyed_df.filter("part > 0").select(
        "conversation", "part", F.inline("ends")
    )
    context_keys_df = examples_df.select(
        "conversation", "n_turns", "is_whole", preceding_parts
    )
    context_df = context_keys_df.join(keyed_df, ["conversation", "part"])
    return context_df.select(*_EXAMPLE_KEY_COLUMNS, "text", F.lit(0), F.lit(0))


def build_short_and_long_examples(
    turns_df: DataFrame, keep_unanswered: bool = True, part_turns: int = PART_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`expand_replies` rows for single-part and multi-part conversations separately.

    Single-part rows stay partitioned by ``conv_id``, so per-conversation operations need no shuffle.
    """
    short_df, long_df = (
        _format_parts(numbered_df, part_turns, keep_unanswered)
        for numbered_df in _number_turns(turns_df, part_turns)
    )
    return _build_final_part_rows(short_df), _build_final_part_rows(long_df).union(
        _build_context_rows(long_df)
    )


def expand_replies(
    turns_df: DataFrame, keep_unanswered: bool = True, part_turns: int = PART_TURNS
) -> DataFrame:
    """Build one example per assistant reply, with all prior turns as context and loss on that reply only.

    Examples are keyed by ``conv_id`` and ``n_turns``; ``is_whole`` is true if no turn follows. An
    example is one row unless it exceeds ``part_turns`` turns, in which case it is split so that no
    task holds a huge conversation; concatenate ``text`` in ``part`` order to reassemble it.
    ``loss_start`` and ``loss_end`` are code point offsets into the row's text. With
    ``keep_unanswered``, a conversation that does not end in a reply gets an extra example with an
    empty loss mask, so no turn is dropped.

    Null texts and roles become empty strings, and long texts are not truncated. Null ids form one
    conversation. Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows
    are kept as separate turns. Other columns are ignored, and empty input produces empty output.
    """
    short_df, long_df = build_short_and_long_examples(
        turns_df, keep_unanswered, part_turns
    )
    return short_df.union(long_df)
