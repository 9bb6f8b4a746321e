"""Read raw Parquet tables from a data directory."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import non_finite_as_null
from tablewright.runtime import parallel_map
from tablewright.sources.schemas import COLUMN_TYPES


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null."""
    return non_finite_as_null(read_raw(spark, data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but raise if a declared column is missing or has the wrong type."""
    df = read_table(spark, data_dir, name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in COLUMN_TYPES[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not fit its schema: {'; '.join(mismatches)}"
        )
    return df


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str],
    reader: Callable[[SparkSession, str, str], DataFrame] = read_raw,
) -> dict[str, DataFrame]:
    """Read the named tables, listing and opening their files in parallel."""
    return dict(
        zip(names, parallel_map(lambda name: reader(spark, data_dir, name), names))
    )
