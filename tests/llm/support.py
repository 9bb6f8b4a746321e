"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.runtime import create_small_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row spans variant rest size unit draw copies shard order fingerprint text_hash copy "
    "votes kept n_words piece length offset ids key count held_out position fault a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "İ ẞ É\u00a0no\u2003split\u0085here \x1c \x00 日本語 🙂🙂",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su tor vé ün ba di fe go hu ja".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=num_words)
    return "".join(map(str.__add__, words, separators)).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_columns = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *[F.lit(f"own {name}").alias(name) for name in new_columns])


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    full_rows = [(*(*row, "web")[:3], row[1] and len(row[1]) or 0) for row in rows]
    df = create_small_dataframe(
        spark, full_rows, "doc_id long, text string, source string, n_chars long"
    )
    return with_conflicting_columns(df).repartition(num_partitions)


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
