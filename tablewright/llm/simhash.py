"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.corpus import row_join_key, sieve, stored, text_or_empty
from tablewright.llm.hamming_trie import near_links
from tablewright.operators.lookups import salted_join

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        return pa.array(
            [_fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    lowest ``doc_id`` in the connected component. Fingerprints are deduplicated before the search,
    and salted joins spread large groups across tasks, so groups of any size stay cheap.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. A null ``doc_id`` sorts last. Rows sharing an ID are grouped by their own texts, and
    ties for ``is_first`` go to the lowest text hash. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashes = docs.select(row_join_key().alias("row"), fingerprint).select(
        "row.*", "fingerprint"
    )
    hashes = stored(hashes, "simhashes")
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    nodes = stored(
        hashes.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )

    parents = connected_components(near_links(nodes, max_distance)).hint("merge")
    node_roots = nodes.join(
        parents, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root"))
    node_roots = stored(node_roots, "fingerprint-roots")
    min_key = F.min("first")
    canonical_docs = node_roots.groupBy("root").agg(
        min_key.doc_id.alias("component_id"), min_key.text_hash.alias("first_hash")
    )
    groups = salted_join(node_roots.drop("first"), canonical_docs, ["root"]).drop(
        "root"
    )
    is_first = F.expr("doc_id <=> component_id AND text_hash = first_hash").alias(
        "is_first"
    )
    doc_groups = salted_join(hashes, groups, ["fingerprint"])
    return doc_groups.select(*hashes.columns, "component_id", is_first)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one copy of the first row in each group from :func:`near_duplicate_groups`.

    Text is only shuffled for IDs that may have a row dropped; all other rows bypass the shuffle.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        F.struct("doc_id", "text_hash").alias("row"), "is_first"
    ).count()
    duplicate_keys = stored(
        key_counts.filter("NOT is_first OR count > 1"), "surplus-rows"
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), row_join_key().alias("row"))
    unaffected_docs, candidates = sieve(keyed_docs, duplicate_keys, "row.doc_id")
    tiebreaker = F.to_json(F.col("doc").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(tiebreaker))
    deduped = candidates.withColumn("copy", row_number).filter("copy = 1")
    canonical_docs = deduped.join(
        duplicate_keys.filter("NOT is_first").hint("merge"), "row", "left_anti"
    )
    return unaffected_docs.select("doc.*").union(canonical_docs.select("doc.*"))
