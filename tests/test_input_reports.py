"""Tests for input data quality reports, checked against pandas."""

import math

import pandas as pd
import pytest

from tablewright.operators.profiling import profile_input_quality
from tablewright.plans.quality.reports import ALL_TABLES, table_shapes
from tablewright.runtime import create_small_dataframe
from tablewright.sources.tables import read_raw
from tests.support import load


@pytest.mark.parametrize(
    "name", ["applications", "rejected_loans", "installments_payments"]
)
def test_missing_and_duplicate_counts_for_wide_and_narrow_tables(
    spark, rough_data, name
):
    pdf = pd.read_parquet(f"{rough_data}/{name}.parquet")
    actual = (
        profile_input_quality(read_raw(spark, rough_data, name))
        .toPandas()
        .set_index("column_name")
    )
    assert actual["missing_count"].to_dict() == pdf.isna().sum().to_dict()
    assert set(actual["repeated_rows"]) == {pdf.duplicated().sum()}
    assert set(actual["row_count"]) == {len(pdf)}


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    df = create_small_dataframe(
        spark, [(1.0, None), (None, 1.0), (math.nan, 1.0)], "a double, b double"
    )
    report_df = profile_input_quality(df).select("missing_count", "repeated_rows")
    assert report_df.collect() == [(2, 1), (1, 1)]


def test_table_shapes_match_pandas_for_all_tables(spark, rough_data):
    actual = {
        name: counts for name, *counts in table_shapes(spark, rough_data).collect()
    }
    assert list(actual) == list(ALL_TABLES)
    for name, counts in actual.items():
        pdf = load(rough_data, name)
        num_string_columns = sum(
            pd.api.types.infer_dtype(pdf[column]) == "string" for column in pdf
        )
        assert counts == [
            *pdf.shape,
            pdf.select_dtypes("number").shape[1],
            num_string_columns,
        ]
