"""Shared helpers for corpus operators: word patterns, row join keys and materialization."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.runtime import freeing_shuffle_files, new_temp_path
from tablewright.sources import files
from tablewright.sources.tables import read_raw, get_table_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_ROW_GROUP_BYTES = 128 * 2**20
_BLOOM_FILTER_WORDS = 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file so it is not left to one task."""
    df = read_raw(spark, data_dir, table_name)
    size_bytes, file_count = files.get_size_and_file_count(
        spark, get_table_path(data_dir, table_name)
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, size_bytes >> 20)
    if file_count == 1 and size_bytes <= _ROW_GROUP_BYTES and num_partitions > 1:
        return df.repartition(num_partitions)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def row_join_key() -> Column:
    """Build a non-null join key that distinguishes rows unless both id and text are equal."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def sieve(df: DataFrame, lookup_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``lookup_df`` and possible matches.

    A broadcast Bloom filter avoids shuffling ``df``. Each lookup key sets one of 2^26 bits, so at
    most 2^20 64-bit words are broadcast. More keys only raise the false positive rate. Null is
    treated like any other key.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _BLOOM_FILTER_WORDS).alias(
        "word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_filter = lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("marks"))
    hashed = df.select(F.struct("*").alias("row"), word_index, bit_mask.alias("bit"))
    joined = hashed.join(F.broadcast(stored(bloom_filter, "sieve")), "word", "left")
    is_absent = F.expr("coalesce(marks & bit, 0) = 0")
    return joined.filter(is_absent).select("row.*"), joined.filter(~is_absent).select(
        "row.*"
    )


def with_text(docs: DataFrame, doc: Column, text: Column) -> Column:
    """Replace ``text`` in a row struct of ``docs``, updating ``n_chars`` if that column exists."""
    doc = doc.withField("text", text)
    if "n_chars" in docs.columns:
        return doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return doc


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline a named column into a lambda and evaluate it per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once even if a filter reads them."""
    return F.inline(F.array(struct_col))


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are freed as soon as the write completes. ``compression`` defaults to
    the session's Parquet codec.
    """
    spark = df.sparkSession
    path = new_temp_path(df.sparkSession, label)
    with freeing_shuffle_files(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
