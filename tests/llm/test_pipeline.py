"""Test the corpus pipeline on synthetic data with low-quality text, duplicates and shared passages."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tablewright.llm.corpus import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(500, 70)
    rows = [
        (n, generate_text(n, 150), ("web", "books", None)[n % 3]) for n in range(30)
    ]
    rows += [
        (40, generate_text(40, 2_000), "web"),
        (41, generate_text(40, 2_000) + " more.", "web"),
        rows[0],
    ]
    rows += [(n, f"{generate_text(n, 200)}{n} {passage}", "books") for n in (50, 51)]
    rows += [
        (60, generate_text(60, 200).replace(" ", "### "), "web"),
        (None, None, None),
        (62, "", "web"),
    ]
    input_df = docs_df = documents(spark, rows)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        results.append(docs_df.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == [0, *range(30), 40, 41, 50, 51]
    assert sorted(row.doc_id for row in doc_deduped) == [*range(30), 40, 50, 51]
    assert len(passage_deduped) == len(doc_deduped)
    assert [row.doc_id for row in passage_deduped if passage in row.text] == [50]
    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) == 2
    encoded = load_reference_tokenizer().encode_batch([row.text for row in mixed])
    assert sum(row.length for row in packed) == sum(len(ids) + 1 for ids in encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, stage):
    rows = [(doc_id, text, None) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    assert stage(spark, documents(spark, rows), "").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_written_sequences_decode_to_mixed_texts(spark, tmp_path):
    rows = [(n, generate_text(n, 60_000 if n == 0 else 150), "web") for n in range(12)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    layout = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").toPandas()
    sequences = (
        pd.read_parquet(tmp_path / "out" / "sequences").set_index("sequence_id").ids
    )
    mixed = pd.read_parquet(tmp_path / "out" / "mixed_documents")
    tokenizer = load_reference_tokenizer()
    assert sequences.str.len().sum() == 4 * layout.length.sum() and 0 in set(
        mixed.doc_id
    )
    for doc in mixed.itertuples():
        pieces = (
            layout[layout.doc_id == doc.doc_id]
            .drop_duplicates("piece")
            .sort_values("piece")
        )
        spans = pieces[["sequence_id", "length", "offset"]].values
        token_chunks = [
            np.frombuffer(sequences[seq_id], "<u4", length, 4 * offset)
            for seq_id, length, offset in spans
        ]
        assert tokenizer.decode(np.concatenate(token_chunks)[:-1]) == doc.text
