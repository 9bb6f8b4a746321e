"""Ingest the credit CSV exports into the Parquet tables that all other credit jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profiling import compute_control_totals
from tablewright.operators.reshaping import union_tagged
from tablewright.plans import job
from tablewright.runtime import parallel_map
from tablewright.sources.csv import read_csv
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import COLUMN_TYPES, CREDIT_TABLES


@job
def ingest_credit_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    encoding: str = "auto",
    multiline: bool = False,
) -> DataFrame:
    """Load ``<export_dir>/<table>`` for the seven tables, and return control totals per column.

    Files may be UTF-8 or Latin-1. A header that does not match the declared schema fails the job,
    while malformed records are quarantined and counted. Reruns overwrite the tables.
    ``output_dir`` can be used as the ``data_dir`` of downstream jobs.
    """
    output = OutputFolder(spark, output_dir)

    def ingest_table(table: str) -> DataFrame:
        records = read_csv(
            spark, f"{export_dir}/{table}", COLUMN_TYPES[table], encoding, multiline
        )
        return compute_control_totals(output.load_records(f"{table}.parquet", records))

    return union_tagged(
        dict(zip(CREDIT_TABLES, parallel_map(ingest_table, CREDIT_TABLES))),
        "table_name",
    )
