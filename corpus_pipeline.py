"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and writes its result to Parquet, so losing
an executor only requires recomputing part of one stage. All stages except the last preserve their
input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.corpus import read_corpus, stored
from tablewright.llm.mixing import cyclic_weights, mix_documents
from tablewright.llm.packing import assemble_sequences, pack_pieces
from tablewright.llm.quality import filter_by_quality
from tablewright.llm.queries import SOURCE_WEIGHTS, build_pieces_with_checksums
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.sources.outputs import OutputFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null, empty or very short ones."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a smaller id.

    Documents left empty by the removal are dropped. Null and empty input texts are unaffected.
    """
    return remove_repeats(docs, min_bytes=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its weight; rows keep their id and appear up to twice."""
    return mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicate rows, into 2,048-token sequences.

    A null or empty text produces only the end-of-text token.
    """
    return pack_pieces(build_pieces_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequence layout.

    The training ``sequences`` and the ``mixed_documents`` they encode are written to ``output_dir``.
    """
    output = OutputFolder(spark, output_dir)
    results = [read_corpus(spark, sf_dir)]
    for name, stage in STAGES:
        results.append(stored(stage(spark, results[-1], sf_dir), name))
    *_, mixed_df, packed_df = results
    output.table("mixed_documents", mixed_df)
    output.table("sequences", assemble_sequences(packed_df))
    return packed_df.drop("ids")
