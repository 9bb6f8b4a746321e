"""Reports that run each corpus operator on a data directory with its standard settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.chat import (
    parse_turns,
    build_short_and_long_examples,
    extract_loss_masked_text,
)
from tablewright.llm.corpus import read_corpus
from tablewright.llm.fingerprints import with_fingerprints
from tablewright.llm.fixity import audit_replicas, find_unindexed_files
from tablewright.llm.language_model import score_bytes, score_words
from tablewright.llm.main_text import extract_main_text
from tablewright.llm.manifest import build_manifest
from tablewright.llm.mixing import cyclic_weights, plan_mix
from tablewright.llm.packing import tokenize_and_split, pack_pieces
from tablewright.llm.quality import score_quality
from tablewright.llm.repeats import bytes_outside_spans, find_repeats
from tablewright.llm.simhash import near_duplicate_groups
from tablewright.llm.spelling import count_words, group_variants, extract_words
from tablewright.llm.token_counts import count_prefix_tokens, longest_prefix
from tablewright.llm.warc import list_files, read_warc

SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_LIMIT = 512
MIN_WORD_LENGTH = 6

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents, and hash the remainder."""
    repeats = find_repeats(read_corpus(spark, data_dir))
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("doc.text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, quality probability and filter result."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = score_quality(read_corpus(spark, data_dir))
    return scores.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its assigned shards."""
    plan = plan_mix(read_corpus(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("copies")).alias("taken"),
        F.col("copies.shard").alias("shards"),
    )


def build_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces, adding a CRC32 of each piece's token IDs."""
    return tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences."""
    return pack_pieces(
        build_pieces_with_checksums(read_corpus(spark, data_dir)).drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest ``doc_id`` in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_examples"), 0
    )
    for part in parts:
        for turn in part["turns"] or ():
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            totals["n_turns"] += 1
        loss_hash.update(part["trained"].encode())
        totals["loss_chars"] += len(part["trained"])
        totals["formatted_chars"] += part["chars"]
        totals["n_examples"] += part["examples"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's parts sequentially, since SHA-256 cannot be parallelised."""
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    rows = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_pylist(batch_rows, _CONVERSATION_DIGEST_SCHEMA)


def _parse_examples(examples: DataFrame) -> DataFrame:
    return examples.select(
        "conv_id",
        "n_turns",
        "part",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        extract_loss_masked_text().alias("trained"),
        F.length("text").alias("chars"),
        F.expr("int(part = 0) AS examples"),
    )


def parse_examples_for_hashing(examples: DataFrame) -> DataFrame:
    """Parse examples into one row per part to hash, aggregating the other parts per conversation.

    This reduces the row count for a long conversation from quadratic to linear.
    """
    needs_hash = F.expr("turns IS NOT NULL OR trained <> ''")
    group_keys = [
        F.when(needs_hash, F.col(name)).alias(name) for name in ("n_turns", "part")
    ]
    text_aggs = [F.first(name).alias(name) for name in ("turns", "trained")]
    sum_aggs = [F.sum(name).alias(name) for name in ("chars", "examples")]
    return (
        _parse_examples(examples)
        .groupBy("conv_id", *group_keys)
        .agg(*text_aggs, *sum_aggs)
    )


def _compute_digests(parts: DataFrame) -> DataFrame:
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return sorted_parts.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def chat_examples(turns: DataFrame) -> DataFrame:
    """Summarise the turns and training targets parsed back from each conversation's examples.

    Null texts and roles are treated as empty, and null IDs are grouped into one conversation.
    Empty input produces empty output.
    """
    short_df, long_df = build_short_and_long_examples(turns)
    return _compute_digests(_parse_examples(short_df)).union(
        _compute_digests(parse_examples_for_hashing(long_df))
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's example count and digests of its turns and training targets."""
    return chat_examples(read_corpus(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint."""
    return with_fingerprints(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def damaged_records(
    spark: SparkSession, primary_dir: str, mirror_dir: str
) -> DataFrame:
    """Report damaged records and unindexed files in the mirror of a WARC directory."""
    index = (
        read_warc(spark, primary_dir).where("damage IS NULL").drop("payload", "damage")
    )
    replicas = {"mirror": mirror_dir}
    unindexed_files = find_unindexed_files(list_files(spark, primary_dir), replicas)
    return audit_replicas(index, replicas).unionByName(
        unindexed_files, allowMissingColumns=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level and word-level log10 probability, using a 10% holdout."""
    docs = read_corpus(spark, data_dir)
    is_training = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(False)
    )
    word_scores = score_words(docs, is_training)
    byte_scores = score_bytes(docs, is_training).dropDuplicates(["row"])
    scores = word_scores.join(byte_scores, "row").withColumn(
        "doc_id", F.col("row.doc_id")
    )
    held_out = (~is_training).alias("held_out")
    return scores.select(
        "doc_id", held_out, *word_scores.columns[1:], "score", "bits_per_byte"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit within ``TOKEN_LIMIT``."""
    prefix_counts = F.col("prefix_tokens")
    n_tokens = F.element_at(prefix_counts, -1).cast("long")
    return count_prefix_tokens(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(prefix_counts, TOKEN_LIMIT)
        .cast("long")
        .alias("chars_within_limit"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and markup."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to its likely canonical spelling."""
    occurrences = extract_words(read_corpus(spark, data_dir), MIN_WORD_LENGTH)
    return group_variants(count_words(occurrences, MIN_WORD_LENGTH))


def proof_report(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each replica row against the original's manifest, reporting its proof as a digest."""
    siblings = F.transform("proof", lambda step: F.concat(step.left, step.right))
    digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    results = build_manifest(original).verify(replica)
    return results.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def verified_copy(spark: SparkSession, data_dir: str, copy_dir: str) -> DataFrame:
    """Verify the documents in ``copy_dir`` against a Merkle manifest of ``data_dir``."""
    return proof_report(read_corpus(spark, data_dir), read_corpus(spark, copy_dir))
