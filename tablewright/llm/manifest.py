"""Merkle manifests: a root hash for a whole dataset and an inclusion proof for every document.

Each source has a Merkle tree over its documents, and a top-level tree combines the sources'
subroots. All trees are stored as aligned blocks of a few levels. The roots of one tier of blocks
are the leaves of the next, so no task holds more than one block, regardless of the size or number
of sources. Texts are hashed map-side, so only their digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tablewright.functions.columns import as_column
from tablewright.llm.corpus import stored
from tablewright.llm.veb_blocks import DIGEST_DTYPE, Block
from tablewright.operators.lookups import salted_join
from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.reshaping import union_all
from tablewright.operators.rollups import join_group_stats
from tablewright.runtime import collect_single_row, create_small_dataframe
from tablewright.sources.outputs import OutputFolder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOFS_PER_BATCH = 1024
_BLOCK_KEY = ["tier", "source", "block"]
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_BLOCK_SCHEMA = pa.schema(
    {
        "tier": pa.int32(),
        "source": pa.string(),
        "block": pa.int64(),
        "leaves": pa.int64(),
        "height": pa.int32(),
        "is_top": pa.bool_(),
        "digest": pa.binary(),
        "nodes": pa.binary(),
    }
)
_SUMMARY_SCHEMA = "root string, fields array<string>, fan_out int, block_height int, crown int, tiers int"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<byte length>:<text>`` (null: ``-``)."""
    values = [as_column(name).cast("string") for name in fields]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in prefixed]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root by hashing a leaf with the siblings at each proof step."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256),
    )


def _hash_documents(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    key_cols = [F.col("doc_id").cast("long"), F.col("source").cast("string")]
    return stored(
        docs.select(*key_cols, F.unhex(leaf_digest(fields)).alias("digest")), "leaves"
    )


def _with_group_position(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    numbered = with_row_numbers(df, partition_by, order_by)
    return numbered.withColumn("position", F.col("row_number") - 1).drop("row_number")


def _build_tiers(
    nodes: DataFrame, first_tier: int, fan_out: int, block_height: int
) -> list[DataFrame]:
    """Build tiers of blocks over each source's ordered digests until every source has a root block."""
    capacity, tiers = fan_out**block_height, []

    def build_block(group: pa.Table) -> pa.Table:
        (first_row,) = group.slice(0, 1).to_pylist()
        width = first_row["group_size"]
        height = min(
            block_height, next(level for level in count() if fan_out**level >= width)
        )
        digests = b"".join(group.sort_by("position")["digest"].to_pylist())
        packed = Block.build(
            np.frombuffer(digests, DIGEST_DTYPE), height, fan_out
        ).nodes.tobytes()
        metadata = {"leaves": len(group), "height": height, "is_top": width <= capacity}
        content = {"digest": packed[: DIGEST_DTYPE.itemsize], "nodes": packed}
        return pa.Table.from_pylist([first_row | metadata | content], _BLOCK_SCHEMA)

    for tier in count(first_tier):
        keyed = nodes.selectExpr(
            "*", f"{tier} AS tier", f"position DIV {capacity} AS block"
        )
        blocks = keyed.groupBy(*_BLOCK_KEY).applyInArrow(
            build_block, from_arrow_schema(_BLOCK_SCHEMA)
        )
        tiers.append(stored(blocks, "manifest-blocks"))
        non_root_blocks = (
            tiers[-1].where("NOT is_top").select("source", "block", "digest")
        )
        if non_root_blocks.isEmpty():
            return tiers
        nodes = _with_group_position(non_root_blocks, ["source"], ["block"]).drop(
            "block"
        )


def _block_proofs(block: Block, slots: np.ndarray, root_proof: pa.Array) -> pa.Array:
    """Build each slot's proof: its siblings within the block, then the proof of the block's root."""
    steps, step_indices = [], []
    for level in range(block.height):
        ancestors, inverse = np.unique(
            slots // block.fan_out**level, return_inverse=True
        )
        step_indices.append(len(steps) + inverse)
        steps += block.siblings(level, ancestors)
    step_indices += [
        np.full(len(slots), len(steps) + i) for i in range(len(root_proof))
    ]
    all_steps = pa.concat_arrays(
        [pa.array(steps, _PROOF_STEP_TYPE), root_proof.cast(_PROOF_STEP_TYPE)]
    )
    offsets = np.arange(len(slots) + 1, dtype=np.int32) * len(step_indices)
    return pa.ListArray.from_arrays(
        offsets, all_steps.take(np.array(step_indices, np.int64).T.ravel())
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, the positions of its ``leaves``, and the trees' ``blocks``.

    ``crown`` is the first tier of the top-level tree over the sources. Every block except the
    topmost records the parent tier and the position at which its root is a leaf.
    """

    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    fields: Sequence[str]
    fan_out: int
    block_height: int
    crown: int
    tiers: int

    def save(self, output: OutputFolder, name: str = "manifest") -> None:
        """Write the manifest as three Parquet tables."""
        summary = (
            self.root,
            self.fields,
            self.fan_out,
            self.block_height,
            self.crown,
            self.tiers,
        )
        output.table(f"{name}_leaves", self.leaves)
        output.table(f"{name}_blocks", self.blocks)
        output.table(
            f"{name}_root",
            create_small_dataframe(output.spark, [summary], _SUMMARY_SCHEMA),
        )

    @staticmethod
    def load(output: OutputFolder, name: str = "manifest") -> Manifest:
        """Load a manifest written to this folder by :meth:`save`."""
        tables = (output.read(f"{name}_leaves"), output.read(f"{name}_blocks"))
        return Manifest(*tables, *collect_single_row(output.read(f"{name}_root")))

    def _answer(
        self, requests: DataFrame, tier: int, root_proofs: DataFrame
    ) -> DataFrame:
        """Look up the leaf, subroot and proof for each requested ``source`` and ``position`` in a tier.

        ``asker`` identifies the request. ``root_proofs`` holds the subroot and proof of each
        block's root. Requests in the same ``portion`` are batched into one row before being joined
        to their block.
        """
        capacity = self.fan_out**self.block_height
        fan_out = self.fan_out
        request_id_type = to_arrow_type(requests.schema["asker"].dataType.toNullable())
        hash_fields = dict.fromkeys(["leaf", "subroot"], pa.string())
        schema = pa.schema(
            {
                "asker": request_id_type,
                **hash_fields,
                "proof": pa.list_(_PROOF_STEP_TYPE),
            }
        )

        def generate_proofs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                nodes = np.frombuffer(row["nodes"].as_buffer(), DIGEST_DTYPE)
                block = Block(
                    nodes, row["leaves"].as_py(), row["height"].as_py(), fan_out
                )
                for start in range(0, len(row["asked"]), _PROOFS_PER_BATCH):
                    slots, request_ids = (
                        row["asked"].values.slice(start, _PROOFS_PER_BATCH).flatten()
                    )
                    leaves = pa.array(block.spelled(0, slots.to_numpy()), pa.string())
                    proofs = _block_proofs(block, slots.to_numpy(), row["proof"].values)
                    columns = [
                        request_ids,
                        leaves,
                        pa.repeat(row["subroot"], len(slots)),
                        proofs,
                    ]
                    yield pa.record_batch(columns, schema.names).cast(schema)

        batched_requests = (
            requests.selectExpr(
                "*", f"{tier} AS tier", f"position DIV {capacity} AS block"
            )
            .groupBy(*_BLOCK_KEY, "portion")
            .agg(
                F.expr(
                    f"collect_list(struct(position % {capacity} AS slot, asker)) AS asked"
                )
            )
        )
        blocks = self.blocks.where(F.col("tier") == tier)
        for table in (
            blocks.select(*_BLOCK_KEY, "leaves", "height", "nodes"),
            root_proofs,
        ):
            batched_requests = join_group_stats(
                batched_requests, table.hint("merge"), _BLOCK_KEY
            )
        return batched_requests.mapInArrow(generate_proofs, from_arrow_schema(schema))

    def _proofs_of_blocks(self) -> DataFrame:
        """Compute the subroot and proof of every block's root, from the top tier down."""
        empty_proof = (
            "CAST(array() AS array<struct<left: string, right: string>>) AS proof"
        )
        root_block = self.blocks.where("parent_tier IS NULL")
        root_proofs = root_block.selectExpr(
            *_BLOCK_KEY, "string(NULL) AS subroot", empty_proof
        )
        for tier in range(self.tiers - 1, 0, -1):
            requests = self.blocks.where(F.col("parent_tier") == tier).select(
                F.struct(*_BLOCK_KEY).alias("asker"),
                F.when(F.lit(tier < self.crown), F.col("source")).alias("source"),
                "position",
                F.lit(0).alias("portion"),
            )
            subroot = F.col("leaf" if tier == self.crown else "subroot").alias(
                "subroot"
            )
            child_proofs = self._answer(requests, tier, root_proofs).select(
                "asker.*", subroot, "proof"
            )
            root_proofs = root_proofs.union(stored(child_proofs, "block-proofs"))
        return root_proofs

    def _positions(self, hashed_docs: DataFrame) -> DataFrame:
        """Add each row's matching leaf position, falling back to the first with its source and id."""
        join_key = F.struct("source", "doc_id").alias("name")
        min_position = F.min("position")
        leaves = self.leaves.select("*", join_key)
        hashed_docs = hashed_docs.select("*", join_key)
        has_duplicates = (F.max("position") > min_position).alias("is_shared")
        by_key = stored(
            leaves.groupBy("name").agg(min_position.alias("position"), has_duplicates),
            "names",
        )
        joined = salted_join(hashed_docs, by_key, ["name"])
        if not by_key.where("is_shared").isEmpty():
            by_digest = leaves.groupBy("name", "digest").agg(min_position.alias("own"))
            joined = salted_join(joined, by_digest, ["name", "digest"])
            joined = joined.withColumn("position", F.coalesce("own", "position"))
        return stored(joined.select("doc_id", "source", "digest", "position"), "claims")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a full or partial copy of the dataset against the Merkle root.

        Returns ``doc_id`` and ``source``; the manifest's ``leaf``, ``subroot``, ``root`` and
        ``proof``, which lists the ``left`` and ``right`` siblings from the leaf upwards; the
        ``folded_root`` recomputed from the row's content; and ``verified``, true if the roots match.
        Proofs take kilobytes each, so they are generated last and never shuffled.

        Each input row produces one output row. Rows are matched on source and id with null-safe
        equality. If several leaves share that key, the first with the same digest is used, falling
        back to the first with that key. Unmatched rows have a null leaf and proof and fail
        verification.
        """
        capacity = self.fan_out**self.block_height
        root = F.lit(self.root).cast("string")
        doc_positions = self._positions(_hash_documents(docs, self.fields))
        matched = doc_positions.where("position IS NOT NULL")
        with_block = matched.selectExpr("*", f"position DIV {capacity} AS block")
        numbered = with_row_numbers(
            with_block.withColumn("arrival", F.spark_partition_id()),
            ["source", "block"],
            ["position", "arrival"],
        )
        request_id = "struct(doc_id, source, digest)"
        batch_id = f"(row_number - 1) DIV {capacity}"
        requests = numbered.selectExpr(
            "source", "position", f"{request_id} asker", f"{batch_id} portion"
        )
        proofs = self._answer(requests, 0, self._proofs_of_blocks())
        computed_root = compute_root_from_proof(
            F.lower(F.hex("asker.digest")), F.col("proof")
        ).alias("folded_root")
        results = [
            proofs.select("asker.*", "*", computed_root),
            doc_positions.where("position IS NULL"),
        ]
        return union_all(results).select(
            *(
                "doc_id",
                "source",
                "leaf",
                "subroot",
                root.alias("root"),
                "proof",
                "folded_root",
            ),
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fan_out: int = 16,
    block_height: int = 3,
) -> Manifest:
    """Hash each row into a leaf, then build a Merkle tree per source and one over the sources.

    Each group of ``fan_out`` consecutive nodes, including a partial last group, is hashed into a
    parent until one node remains. ``block_height`` only affects the storage layout.

    Leaves are sorted by ``doc_id`` and then digest, and sources in byte order, both ascending with
    nulls first. Duplicate rows each get a leaf. Null and empty fields hash differently, texts are
    hashed in full, and columns outside ``fields`` are ignored. The root of an empty table is None.
    """
    if fan_out < 2 or block_height < 1:
        raise ValueError("Expected a fan-out of at least 2 and a positive block height")
    leaves = _with_group_position(
        _hash_documents(docs, fields), ["source"], ["doc_id", "digest"]
    )
    source_tiers = _build_tiers(leaves.drop("doc_id"), 0, fan_out, block_height)
    source_roots = _with_group_position(
        union_all(source_tiers).where("is_top"), [], ["source"]
    )
    subroots = source_roots.selectExpr(
        "string(NULL) AS source", "digest", "position", "group_size"
    )
    top_tiers = _build_tiers(subroots, len(source_tiers), fan_out, block_height)
    non_root_blocks = union_all([*source_tiers, *top_tiers]).where("NOT is_top")
    blocks = [
        non_root_blocks.selectExpr("*", "tier + 1 AS parent_tier", "block AS position"),
        source_roots.drop("group_size").withColumn(
            "parent_tier", F.lit(len(source_tiers))
        ),
        top_tiers[-1],
    ]
    (root,) = collect_single_row(top_tiers[-1].agg(F.lower(F.hex(F.min("digest")))))
    layout = (
        fan_out,
        block_height,
        len(source_tiers),
        len(source_tiers) + len(top_tiers),
    )
    return Manifest(
        leaves.drop("group_size"), union_all(blocks), root, list(fields), *layout
    )
