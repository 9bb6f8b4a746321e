"""Initial load of a CSV export that has no declared schema yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profiling import compute_control_totals
from tablewright.plans import job
from tablewright.sources.csv import infer_column_types, read_csv
from tablewright.sources.outputs import OutputFolder


@job
def ingest_undeclared_export(
    spark: SparkSession,
    export_dir: str,
    table: str,
    output_dir: str | None = None,
    as_text: str = "",
    encoding: str = "utf-8",
    multiline: bool = False,
) -> DataFrame:
    """Load a CSV folder into Parquet with an inferred schema, and return its control totals.

    ``as_text`` is a comma-separated list of columns to always read as strings, such as codes with
    leading zeros. Inferring the other types requires an extra pass over the files.
    """
    overrides = {name: "string" for name in as_text.split(",") if name}
    column_types = infer_column_types(spark, export_dir, overrides, encoding, multiline)
    records = read_csv(spark, export_dir, column_types, encoding, multiline)
    return compute_control_totals(
        OutputFolder(spark, output_dir).load_records(f"{table}.parquet", records)
    )
