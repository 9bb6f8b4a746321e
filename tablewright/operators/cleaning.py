"""Column selection by data type and normalisation of missing values to null."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.functions.columns import as_column, quoted

FLOATING_TYPES = ("double", "float")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]


def _nullify_floats_unless(df: DataFrame, condition: str) -> DataFrame:
    expr_template = f"IF({condition}, {{0}}, NULL) AS {{0}}"
    return df.selectExpr(
        *[
            (
                expr_template.format(quoted(name))
                if dtype in FLOATING_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return _nullify_floats_unless(df, "NOT isnan({0})")


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and positive or negative infinity with null."""
    return _nullify_floats_unless(df, "abs({0}) < double('inf')")


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    return df.withColumns(
        {name: as_column(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def exclude_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def split_by_known_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether every listed column is null or a known level."""
    is_valid = F.lit(True)
    for name, allowed_levels in levels.items():
        is_valid &= as_column(name).isNull() | as_column(name).isin(*allowed_levels)
    return df.filter(is_valid), df.filter(~is_valid)
