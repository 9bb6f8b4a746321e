"""Shared final step of the credit cleaning jobs: profile input quality and write the output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.operators.profiling import profile_input_quality
from tablewright.operators.reshaping import union_tagged
from tablewright.runtime import run_in_parallel
from tablewright.sources.outputs import OutputFolder


def publish(
    output: OutputFolder,
    name: str,
    result_df: DataFrame,
    inputs: Mapping[str, DataFrame],
    single_file: bool = False,
) -> DataFrame:
    """Write the result as Parquet and CSV, and report the inputs' missing values and duplicates."""

    def write_result() -> DataFrame:
        stored_df = output.table(name, result_df)
        output.csv(name, stored_df, single_file)
        return stored_df

    def write_quality_report() -> None:
        profiles = {table: profile_input_quality(df) for table, df in inputs.items()}
        output.report(f"{name}_input_quality", union_tagged(profiles, "table_name"))

    return run_in_parallel(write_result, write_quality_report)[0]
