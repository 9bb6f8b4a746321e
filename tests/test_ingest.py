"""Tests for CSV and image ingestion. All file contents are synthetic."""

import struct
import zlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablewright.plans.credit.ingest import ingest_credit_exports
from tablewright.plans.images.ingest import ingest_images
from tablewright.plans.lending.ingest import ingest_loan_export
from tablewright.plans.quality.ingest import ingest_undeclared_export
from tablewright.runtime import create_small_dataframe
from tablewright.sources.csv import infer_column_types, read_csv, write_csv
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import COLUMN_TYPES, CREDIT_TABLES
from tablewright.sources.tables import read_raw
from tests.support import read_counts

EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\r\nreturn",
    "lone\rreturn",
    "\n",
    "#comment",
    "NA",
    "null",
    "007",
    "é 🙂",
    "﻿mark",
    "long " * 10_000,
]


def test_declared_schemas_match_sample_tables(spark, tiny_data):
    for name, types in COLUMN_TYPES.items():
        assert read_raw(spark, tiny_data, name).dtypes == list(types.items())


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (f"{index:03}", 0.1 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows.append(("Total amount funded: 5", None, None))
    schema = "id string, loan_amnt double, loan_desc string"
    write_csv(create_small_dataframe(spark, rows, schema), str(tmp_path / "export"))
    loaded_df = ingest_loan_export(spark, str(tmp_path / "export"), tmp_path / "tables")
    assert sorted(loaded_df.collect()) == rows


def test_malformed_loan_record_is_quarantined(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        'id,loan_amnt,loan_desc\n1,lots,"a\nb"\n2,5,""\n'
    )
    loaded_df = ingest_loan_export(
        spark, str(tmp_path / "loans.csv"), tmp_path / "tables"
    )
    assert loaded_df.collect() == [("2", 5.0, None)]
    assert read_counts(tmp_path / "tables", "accepted_loans_set_aside") == {
        "accepted_loans": 1
    }


def test_undeclared_loan_columns_load_as_strings_unless_overridden(spark, tmp_path):
    export_path = tmp_path / "loans.csv"
    export_path.write_text("id,loan_amnt,title,tax_liens\n1,5,Car,0\n2,6,Roof,2\n")
    loaded_df = ingest_loan_export(
        spark, str(export_path), overrides="tax_liens:int", multiline=False
    )
    assert sorted(loaded_df.collect()) == [("1", 5.0, "Car", 0), ("2", 6.0, "Roof", 2)]
    with pytest.raises(ValueError, match="None of the 2 records"):
        ingest_loan_export(spark, str(export_path), overrides="title:double")


def test_overrides_take_precedence_over_inferred_types(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,amount\n007,1.5\n")
    path = str(tmp_path)
    types = infer_column_types(spark, path, {"code": "string"})
    assert types == {"code": "string", "amount": "double"}
    with pytest.raises(ValueError, match="no column named cod"):
        infer_column_types(spark, path, {"cod": "string"})


def test_undeclared_export_preserves_leading_zeros_and_quarantines_bad_rows(
    spark, tmp_path
):
    export_path = tmp_path / "towns.csv"
    tables_dir = tmp_path / "tables"
    export_path.write_text(
        "code,town,size\n007,Orléans,12\n010,,\n011,Nîmes,3,extra\n", "latin-1"
    )
    totals_df = ingest_undeclared_export(
        spark, str(export_path), "towns", tables_dir, "code", "latin-1"
    )
    assert totals_df.collect() == [
        ("code", "string", 2, 0, 6),
        ("town", "string", 2, 1, 7),
        ("size", "int", 2, 1, None),
    ]
    assert read_raw(spark, tables_dir, "towns").collect() == [
        ("007", "Orléans", 12),
        ("010", None, None),
    ]
    assert read_counts(tables_dir, "towns_set_aside") == {"towns": 1}


def test_credit_ingest_handles_mixed_encodings_and_is_idempotent(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    tables_dir = tmp_path / "tables"
    for table in CREDIT_TABLES:
        (exports_dir / table).mkdir(parents=True)
        (exports_dir / table / "empty.csv").write_text(
            ",".join(COLUMN_TYPES[table]) + "\n"
        )
    header = "sk_id_bureau,months_balance,status\n"
    balance_dir = exports_dir / "bureau_balance"
    (balance_dir / "a.csv").write_text(
        f"{header}9007199254740993,-1,é€\n2,soon,C\n3,-1\n", "utf-8"
    )
    (balance_dir / "b.csv").write_text(
        f"{header}4,-2,é\n5,-2,\n6,-2,C,extra\n", "latin-1"
    )

    for _ in range(2):
        totals_df = ingest_credit_exports(spark, str(exports_dir), tables_dir)
    assert totals_df.filter("column_name = 'status'").collect() == [
        ("bureau_balance", "status", "string", 3, 1, 3)
    ]
    assert sorted(read_raw(spark, tables_dir, "bureau_balance").collect()) == [
        (4, -2, "é"),
        (5, -2, None),
        (9007199254740993, -1, "é€"),
    ]
    assert read_counts(tables_dir, "bureau_balance_set_aside") == {"bureau_balance": 3}


@pytest.mark.parametrize("header", ["b,a", "a", "a,b,c"])
def test_mismatched_csv_header_raises(spark, tmp_path, header):
    (tmp_path / "wrong.csv").write_text(f"{header}\n1,2\n")
    records = read_csv(spark, str(tmp_path / "wrong.csv"), {"a": "int", "b": "int"})
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        OutputFolder(spark, tmp_path / "tables").load_records("numbers", records)


def png(colour_type, width, scanlines):
    def encode_chunk(chunk_type, data):
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, len(scanlines), 8, colour_type, 0, 0, 0)
    )
    pixels = encode_chunk(
        b"IDAT", zlib.compress(b"".join(bytes([0, *line]) for line in scanlines))
    )
    return b"\x89PNG\r\n\x1a\n" + header + pixels + encode_chunk(b"IEND", b"")


def test_images_decode_to_rgb_and_bad_files_are_quarantined(spark, tmp_path):
    image_dir = tmp_path / "pictures"
    output_dir = tmp_path / "output"
    image_dir.mkdir()
    (image_dir / "a b+c.png").write_bytes(
        png(2, 2, [[1, 2, 3, 4, 5, 6], [7, 8, 9, 250, 251, 252]])
    )
    (image_dir / "alpha.png").write_bytes(png(6, 1, [[10, 20, 30, 255]]))
    (image_dir / "broken 1%.png").write_bytes(b"not an image")
    (image_dir / "unlisted.png").write_bytes(png(2, 1, [[0, 0, 0]]))
    file_names = ["a b+c.png", "alpha.png", "broken 1%.png", "absent.png"]
    manifest_df = create_small_dataframe(
        spark, enumerate(file_names), "label int, file_name string"
    )
    manifest_df.write.parquet(str(tmp_path / "manifest"))

    images_df = ingest_images(
        spark, str(image_dir), str(tmp_path / "manifest"), output_dir
    )
    assert sorted(images_df.collect()) == [
        (0, 2, 2, 65.5, 66.5, 67.5, 4),
        (1, 1, 1, 10, 20, 30, 10),
    ]
    image = spark.read.parquet(str(output_dir / "images")).filter("label = 0").first()
    assert (image.red, image.green, image.blue) == (
        [1, 4, 7, 250],
        [2, 5, 8, 251],
        [3, 6, 9, 252],
    )
    quarantine_df = spark.read.parquet(
        str(output_dir / "quarantine" / "images")
    ).select("label", "problem")
    assert dict(quarantine_df.collect()) == {2: "undecodable", 3: "missing"}
