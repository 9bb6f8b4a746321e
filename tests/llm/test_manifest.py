"""Test Merkle manifests against reference trees built level by level. All tampering is simulated."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.manifest import Manifest, build_manifest
from tablewright.llm.veb_blocks import DIGEST_DTYPE, Block, address
from tablewright.runtime import create_small_dataframe
from tablewright.sources.outputs import OutputFolder
from tests.llm import plain_versions as plain
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def doc(doc_id, source, text):
    metadata = {"lang": text and "en", "n_chars": None if text is None else len(text)}
    return {"doc_id": doc_id, "source": source, **metadata, "text": text}


DOCS = [
    *(doc(i, "hot", generate_text(i, 5)) for i in range(-3, 80)),
    *(doc(100 + i, f"é{i % 11}", "same") for i in range(25)),
    *(doc(200 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(doc(300 + i, "", "nine") for i in range(9)),
    *(doc(doc_id, "Z", text) for doc_id in (None, 7) for text in ("first", "second")),
    doc(400, "🙂 alone", generate_text(1, 50_000)),
]


def table(spark, docs):
    df = create_small_dataframe(
        spark, [tuple(record.values()) for record in docs], DOC_SCHEMA
    )
    return with_conflicting_columns(df).repartition(3)


def reference_veb_order(depth, pos, levels, fan_out):
    """Return the nodes of a full subtree in van Emde Boas order, using the recursive definition."""
    if levels == 1:
        return [(depth, pos)]
    top_levels = levels // 2
    order = reference_veb_order(depth, pos, top_levels, fan_out)
    for subtree_pos in range(
        pos * fan_out**top_levels, (pos + 1) * fan_out**top_levels
    ):
        order += reference_veb_order(
            depth + top_levels, subtree_pos, levels - top_levels, fan_out
        )
    return order


@settings(deadline=None)
@given(st.integers(2, 4), st.integers(1, 6), st.data())
def test_addresses_are_contiguous_in_veb_order(fan_out, levels, data):
    num_leaves = data.draw(st.integers(1, fan_out ** (levels - 1)))
    order = reference_veb_order(0, 0, levels, fan_out)
    order = [
        (depth, pos)
        for depth, pos in order
        if pos * fan_out ** (levels - 1 - depth) < num_leaves
    ]
    actual = [
        address(depth, np.array([pos]), num_leaves, levels, fan_out)[0]
        for depth, pos in order
    ]
    assert actual == list(range(len(order)))


@pytest.mark.parametrize("count", [257, 300, 4096])
def test_block_root_and_siblings_match_reference_tree(count):
    digests = [hashlib.sha256(bytes(i)).digest() for i in range(count)]
    block = Block.build(np.frombuffer(b"".join(digests), DIGEST_DTYPE), 3, 16)
    root, proofs = plain.tree([digest.hex() for digest in digests], 16)
    assert block.nodes[0].tobytes().hex() == root
    for height in range(3):
        siblings = block.siblings(height, np.arange(count) // 16**height)
        assert [(a.decode(), b.decode()) for a, b in siblings] == [
            proof[height] for proof in proofs
        ]


@pytest.fixture(scope="module")
def in_small_blocks(spark):
    return build_manifest(table(spark, DOCS), fan_out=3, block_height=2)


def test_proofs_match_reference_trees_across_multiple_tiers(spark, in_small_blocks):
    root, entries = plain.manifest(DOCS, 3)
    results = in_small_blocks.verify(table(spark, DOCS)).collect()
    assert (in_small_blocks.root, in_small_blocks.crown, in_small_blocks.tiers) == (
        root,
        3,
        5,
    )
    assert all(row.verified and row.folded_root == root for row in results)
    proofs = [(row.leaf, row.subroot, list(map(tuple, row.proof))) for row in results]
    assert sorted(proofs) == sorted(entry[1:] for entry in entries)


def test_saved_manifest_accepts_original_rows_and_rejects_modified_or_unknown(
    spark, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    docs = DOCS + DOCS[:2]
    build_manifest(table(spark, docs), block_height=1).save(output)
    manifest = Manifest.load(output)
    tampered_docs = [
        DOCS[5] | {"lang": None},
        doc(200, None, ""),
        doc(999, "hot", "new"),
    ]
    results = manifest.verify(table(spark, [DOCS[0]] * 40 + tampered_docs)).collect()
    assert manifest.root == plain.manifest(docs)[0] != plain.manifest(DOCS)[0]
    actual = sorted((row.doc_id, row.verified, row.leaf is not None) for row in results)
    expected_failures = [(2, False, True), (200, False, True), (999, False, False)]
    assert actual == [(-3, True, True)] * 40 + expected_failures


def test_single_leaf_is_root_and_wrong_root_fails_verification(spark):
    manifest = build_manifest(table(spark, DOCS[:1]))
    (row,) = replace(manifest, root="0" * 64).verify(table(spark, DOCS[:1])).collect()
    assert manifest.root == row.subroot == row.folded_root == plain.leaf(DOCS[0])
    assert (row.proof, row.verified) == ([], False)


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root is None and manifest.verify(table(spark, [])).count() == 0
