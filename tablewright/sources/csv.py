"""Read and write CSV with a header. Quotes are escaped by doubling and empty fields are null."""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.runtime import collect_bounded, new_temp_path
from tablewright.sources.csv_records import split_records
from tablewright.sources.schemas import to_ddl_schema

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CHARSETS = {"utf-8": "UTF-8", "latin-1": "ISO-8859-1", "auto": "ISO-8859-1"}
_MAX_HEADER_VARIANTS = 100


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "error"
) -> None:
    """Write a folder of CSV files; ``mode`` is Spark's save mode.

    ``single_file`` shuffles the output into one partition, so use it only for small results.
    """
    df = df.repartition(1) if single_file else df
    df.write.options(**_CSV_OPTIONS).csv(path, mode=mode)


def _resolve_charset(encoding: str) -> str:
    if encoding not in _CHARSETS:
        raise ValueError(
            f"encoding must be one of {sorted(_CHARSETS)}, not {encoding!r}"
        )
    return _CHARSETS[encoding]


def _create_reader(spark: SparkSession, encoding: str) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, encoding=_resolve_charset(encoding))


def read_header(spark: SparkSession, path: str, encoding: str = "utf-8") -> list[str]:
    """Return the column names from the first file's header."""
    return _create_reader(spark, encoding).csv(path).columns


def _read_multiline_records(
    spark: SparkSession, path: str, columns: Collection[str], encoding: str
) -> DataFrame:
    """Return the text of each non-header ``record``, checking that all headers match ``columns``."""
    is_utf8 = _resolve_charset(encoding) == "UTF-8"
    decode_expr = (
        "make_valid_utf8(string(record))" if is_utf8 else "decode(record, 'ISO-8859-1')"
    )
    records = split_records(spark, path).withColumn("record", F.expr(decode_expr))
    headers = records.filter("is_header").select("record").distinct()
    for (header,) in collect_bounded(
        headers, _MAX_HEADER_VARIANTS, "different headers"
    ):
        if next(csv.reader([header.lower()])) != [name.lower() for name in columns]:
            raise ValueError(
                f"A CSV header in {path} does not conform to the schema: {header}"
            )
    return records.filter("NOT is_header")


def infer_column_types(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str],
    encoding: str = "utf-8",
    multiline: bool = False,
) -> dict[str, str]:
    """Infer column types from a pass over all files, with ``overrides`` taking precedence."""
    columns = read_header(spark, path, encoding)
    if unknown_columns := sorted(set(overrides) - set(columns)):
        raise ValueError(
            f"The files in {path} have no column named {', '.join(unknown_columns)}"
        )
    if not multiline:
        return dict(
            _create_reader(spark, encoding).csv(path, inferSchema=True).dtypes
        ) | dict(overrides)
    # Infer from a copy with one line per record, which is splittable and has the same types.
    raw_records = read_csv(
        spark, path, dict.fromkeys(columns, "string"), encoding, multiline
    )
    temp_dir = new_temp_path(spark, "csv-lines")
    single_line_columns = [
        F.regexp_replace(quoted(name), r"[\r\n]", "/").alias(name) for name in columns
    ]
    write_csv(
        raw_records.filter(F.isnull(CORRUPT_RECORD_COLUMN)).select(
            *single_line_columns
        ),
        temp_dir,
    )
    return infer_column_types(spark, temp_dir, overrides)


def _parse_records(
    records: DataFrame, column_types: Mapping[str, str], schema: str
) -> DataFrame:
    options = {
        **_CSV_OPTIONS,
        "header": "false",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    # Nondeterministic spark_partition_id() blocks pushdown, so filters do not re-parse the record.
    should_parse = F.col("is_sound") & (F.spark_partition_id() >= 0)
    parsed = records.withColumn(
        "row", F.when(should_parse, F.from_csv("record", schema, options))
    )
    corrupt_record_expr = (
        f"IF(is_sound, row.{CORRUPT_RECORD_COLUMN}, record) AS {CORRUPT_RECORD_COLUMN}"
    )
    return parsed.selectExpr(
        *[f"row.{quoted(name)}" for name in column_types], corrupt_record_expr
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    encoding: str = "utf-8",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files; the scan fails if any file's header does not match ``column_types``.

    Records that do not match the schema keep their raw text in the extra column
    ``unreadable_record``. ``encoding`` is ``utf-8``, ``latin-1`` or ``auto``, which decodes each
    value as UTF-8 if valid and falls back to Latin-1. ``multiline`` allows line breaks inside
    quoted fields. Files remain splittable across tasks in that mode, at the cost of a second pass
    and a materialized copy of the records.
    """
    schema = to_ddl_schema({**column_types, CORRUPT_RECORD_COLUMN: "string"})
    if multiline:
        raw_records = _read_multiline_records(spark, path, column_types, encoding)
        records = _parse_records(raw_records, column_types, schema)
    else:
        records = _create_reader(spark, encoding).csv(
            path,
            schema,
            enforceSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
    if encoding != "auto":
        return records
    decode_template = (
        "coalesce(try_validate_utf8(string(encode({0}, 'ISO-8859-1'))), {0}) AS {0}"
    )
    return records.selectExpr(
        *[
            decode_template.format(quoted(name)) if dtype == "string" else quoted(name)
            for name, dtype in records.dtypes
        ]
    )
