"""Test WARC round trips and replica audits with simulated corruption."""

import gzip
import hashlib
import random
import shutil
from collections import Counter
from itertools import product

import pytest

from tablewright.llm.fixity import (
    audit_replicas,
    differing_nodes,
    build_merkle_trees,
    find_unindexed_files,
)
from tablewright.llm.queries import damaged_records
from tablewright.llm.warc import read_warc, write_warc
from tablewright.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DATE = "2024-01-01T00:00:00Z"
PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    *((n, f"https://example.org/{n}", generate_text(n, 40)) for n in range(120)),
    *((None, None, text) for text in EDGE_CASE_TEXTS * 2),
    (7, "https://example.org/a b\r\nContent-Length: 1", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (200, "https://example.org/long", generate_text(0, 60_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, PAGES, PAGE_SCHEMA)
    ).repartition(2)
    return folder, write_warc(pages_df, str(folder), DATE, file_bytes=10_000)


def flip_bit(path, offset):
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


def test_records_round_trip_and_match_index(spark, archive):
    folder, index_df = archive
    records_df = read_warc(spark, str(folder))
    index_columns = index_df.columns[:5]
    assert sorted(records_df.select(index_columns).collect()) == sorted(
        index_df.select(index_columns).collect()
    )
    payloads = Counter(row.payload.decode() for row in records_df.collect())
    assert payloads == Counter(html or "" for _, _, html in PAGES)
    for path in folder.iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: resource"
        )


def test_audit_reports_exactly_the_damaged_records(spark, archive, tmp_path):
    folder, index_df = archive
    by_file = {}
    for row in sorted(index_df.collect(), key=lambda row: row[:2]):
        by_file.setdefault(row.file, []).append(row)
    altered, truncated, extended, missing, *_ = sorted(
        by_file, key=lambda name: -len(by_file[name])
    )
    mirror = shutil.copytree(
        folder, tmp_path / "mirror", ignore=shutil.ignore_patterns(missing)
    )
    flip_bit(mirror / altered, by_file[altered][9].offset)
    (mirror / truncated).write_bytes(
        (folder / truncated).read_bytes()[: by_file[truncated][-2].offset + 3]
    )
    (mirror / extended).write_bytes((folder / extended).read_bytes() + b"\0")
    expected = [
        (by_file[altered][9], "altered"),
        (by_file[extended][-1], "extended"),
        *((row, "truncated") for row in by_file[truncated][-2:]),
        *((row, "missing") for row in by_file[missing]),
    ]
    replicas = {"primary": str(folder), "mirror": str(mirror)}
    faults_df = audit_replicas(
        with_conflicting_columns(index_df.union(index_df)), replicas, fan_out=8
    )
    assert sorted(
        faults_df.select("replica", "file", "offset", "fault").collect()
    ) == sorted(("mirror", row.file, row.offset, fault) for row, fault in expected)


def test_single_bit_flip_changes_one_root_to_leaf_path(spark, archive, tmp_path):
    folder, index_df = archive
    record = index_df.filter("ordinal = 11").first()
    mirror = shutil.copytree(folder, tmp_path / "mirror")
    flip_bit(mirror / record.file, record.offset + 20)
    levels = differing_nodes(
        *(build_merkle_trees(index_df, str(path), 4) for path in (mirror, folder))
    )
    changed_nodes = [level.select("file", "position").collect() for level in levels]
    assert changed_nodes == [[(record.file, position)] for position in (0, 0, 2, 11)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    index_df = write_warc(
        create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path), DATE
    )
    assert (
        audit_replicas(index_df, {"primary": str(tmp_path)}).count()
        == index_df.count()
        == 0
    )
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_audit_without_replicas_reports_no_faults(archive):
    assert audit_replicas(archive[1], {}).count() == 0


def test_reports_unindexed_files(spark, archive, tmp_path):
    folder, index_df = archive
    mirror = shutil.copytree(folder, tmp_path / "mirror")
    (mirror / "left over.txt").write_text("no record")
    replicas = {
        "primary": str(folder),
        "mirror": str(mirror),
        "lost": str(tmp_path / "lost"),
    }
    assert find_unindexed_files(index_df, replicas).collect() == [
        ("left over.txt", "mirror", "stray")
    ]
    unindexed = find_unindexed_files(
        index_df.limit(0), {"primary": str(folder)}
    ).collect()
    assert sorted(row.file for row in unindexed) == sorted(
        path.name for path in folder.iterdir()
    )
    assert find_unindexed_files(index_df, {}).count() == 0


def test_merkle_roots_match_roots_recomputed_from_bytes(archive):
    folder, index_df = archive

    def make_node(kind, start, end, *digests):
        serialized = " ".join(map(str, (kind, start, end, *digests)))
        return start, end, hashlib.sha256(serialized.encode()).hexdigest()

    levels = build_merkle_trees(index_df, str(folder), 4)
    nodes = {}
    for row in sorted(index_df.collect(), key=lambda row: row[:2]):
        record_hash = hashlib.sha256(
            (folder / row.file).read_bytes()[row.offset :][: row.length]
        )
        leaf = make_node(
            "leaf", row.offset, row.offset + row.length, record_hash.hexdigest()
        )
        nodes.setdefault(row.file, []).append(leaf)
    for _, name in product(levels[1:], nodes):
        groups = [
            nodes[name][start : start + 4] for start in range(0, len(nodes[name]), 4)
        ]
        nodes[name] = [
            make_node("node", g[0][0], g[-1][1], *(child[2] for child in g))
            for g in groups
        ]
    assert {
        row.file: [(row.start, row.end, row.digest)] for row in levels[-1].collect()
    } == nodes


def test_audit_and_reader_agree_with_per_record_checksums(spark, archive, tmp_path):
    (folder, index_df), rng = archive, random.Random(0)
    mirror = shutil.copytree(folder, tmp_path / "mirror")
    for path in sorted(mirror.iterdir()):
        flip_bit(path, rng.randrange(path.stat().st_size))
        path.write_bytes(path.read_bytes()[:-5])
    (mirror / "foreign.warc.gz").write_bytes(gzip.compress(b"no record"))
    intact, damaged = set(), set()
    for row in index_df.collect():
        record_hash = hashlib.sha256(
            (mirror / row.file).read_bytes()[row.offset :][: row.length]
        )
        (intact if record_hash.hexdigest() == row.sha256 else damaged).add(
            (row.file, row.offset)
        )

    faults_df = damaged_records(spark, str(folder), str(mirror))
    assert set(faults_df.select("file", "offset").collect()) == damaged | {
        ("foreign.warc.gz", None)
    }
    rows = read_warc(spark, str(mirror)).collect()
    assert intact <= {(row.file, row.offset) for row in rows if row.damage is None}
    assert {row.file for row in rows if row.damage} == {
        path.name for path in mirror.iterdir()
    }
    assert sum(row.length for row in rows) == sum(
        path.stat().st_size for path in mirror.iterdir()
    )
