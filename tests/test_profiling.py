"""Tests for profiling, level counts and distribution statistics on small, hand-checked tables."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import categories, cleaning, distributions, profiling
from tablewright.plans.credit.exploration import income_qq_points
from tablewright.plans.quality.reports import duplicate_report
from tablewright.runtime import create_small_dataframe
from tests.support import load


@pytest.fixture(scope="module")
def untidy(spark):
    rows = [
        (1.0, None, "b"),
        (np.nan, None, "a"),
        (None, None, "a"),
        (np.inf, None, "b"),
    ]
    return create_small_dataframe(
        spark, rows, "`loan. amount` double, nothing string, kind string"
    )


def test_nan_is_missing_and_infinity_is_not(untidy):
    assert profiling.profile_nulls(untidy).collect() == [
        ("loan. amount", "double", 1, 4, 2, True, 50.0),
        ("nothing", "string", 2, 4, 4, True, 100.0),
        ("kind", "string", 2, 4, 0, False, 0.0),
    ]


def test_empty_table_profile_has_one_row_per_column(untidy):
    empty_df = untidy.where("false")
    assert [row.missing_pct for row in profiling.profile_nulls(empty_df).collect()] == [
        None
    ] * 3
    assert profiling.describe_numeric(empty_df).collect() == [
        ("loan. amount", 0, *[None] * 7)
    ]
    summary_df = profiling.summarise_duplicates(profiling.repeated_rows(empty_df), 0)
    assert summary_df.collect() == [(0, 0, 0, 0, None)]


def test_mode_ties_are_broken_by_code_point_order(untidy):
    assert sorted(profiling.describe_categorical(untidy).collect()) == [
        ("kind", 4, 2, "a", 2, 50.0),
        ("nothing", 0, 0, None, None, None),
    ]


def test_duplicate_detection_treats_null_and_nan_as_equal(untidy):
    assert profiling.repeated_rows(untidy.repartition(4)).collect() == [
        (None, None, "a", 2)
    ]
    quality_rows = profiling.profile_input_quality(untidy).collect()
    assert [(row.missing_count, row.repeated_rows) for row in quality_rows] == [
        (2, 1),
        (4, 1),
        (0, 1),
    ]


def test_pruning_keeps_columns_exactly_at_threshold(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 70, NULL, id) AS just_filled",
        "IF(id < 71, NULL, id) AS sparse",
        "IF(id < 95, 'x', 'y') AS just_varied",
        "IF(id < 96, 'x', 'y') AS constant",
        "string(id % 10) AS just_few",
        "string(id % 11) AS many",
    )
    report_df = profiling.build_pruning_report(
        df, df, profiling.PruningRules(max_levels=10)
    )
    dropped_columns = {row.column_name for row in report_df.where("dropped").collect()}
    assert dropped_columns == {"sparse", "constant", "many"}


def test_exclude_rows_keeps_rows_where_condition_is_null(spark):
    raw_df = create_small_dataframe(spark, [("1",), ("2",), ("x",)], "n string")
    numeric_df = cleaning.cast_columns(raw_df, {"n": "int"})
    assert cleaning.exclude_rows(numeric_df, F.col("n") > 1).collect() == [
        (1,),
        (None,),
    ]


def test_level_exactly_at_rarity_threshold_is_frequent(spark):
    kind_expr = "CASE WHEN id < 1 THEN 'rare' WHEN id < 3 THEN 'edge' WHEN id < 50 THEN 'usual' END"
    df = spark.range(400).selectExpr(f"{kind_expr} AS kind")
    assert categories.find_frequent_levels(df, "kind", 0.005) == (
        ["edge", "usual"],
        True,
    )


def test_levels_differing_only_in_case_pivot_to_separate_columns(spark):
    df = create_small_dataframe(
        spark, [(1, "A b"), (1, "a b"), (1, None), (2, "a b")], "id int, x string"
    )
    shares_df = categories.pivot_level_shares(
        df, "id", categories.find_levels(df, ["x"])
    )
    assert shares_df.columns == ["id", "x_a_b", "x_a_b_2"]
    assert sorted(shares_df.collect()) == [(1, 1 / 3, 1 / 3), (2, 0, 1)]


def test_label_encode_assigns_codes_in_sorted_order(spark):
    df = create_small_dataframe(
        spark, [("b",), ("B",), ("b",), (None,), ("a",)], "x string"
    )
    encoded_rows = categories.label_encode(df, "x", "code").collect()
    assert (len(encoded_rows), dict(encoded_rows)) == (
        5,
        {"B": 0, "a": 1, "b": 2, None: None},
    )


def test_crosstab_shares_accept_preaggregated_counts(spark):
    rows = [("a", 0, 6), ("a", 1, 2), ("b", 1, 2), (None, 1, 5)]
    counts_df = create_small_dataframe(spark, rows, "kind string, outcome int, n int")
    assert sorted(
        categories.compute_crosstab_shares(
            counts_df, ["kind"], "outcome", "n"
        ).collect()
    ) == [
        ("kind", "a", 0, 6, 0.75, 0.8),
        ("kind", "a", 1, 2, 0.25, 0.8),
        ("kind", "b", 1, 2, 1.0, 0.2),
    ]


def test_fixed_width_histogram_includes_empty_bins_and_maximum(spark):
    values_df = create_small_dataframe(
        spark, [(0.0,), (1.0,), (None,), (6.0,)], "value double"
    )
    bins = sorted(distributions.histogram(values_df, width=2, padding=0).collect())
    assert [(row.bin_low, row.row_count) for row in bins] == [(0, 2), (2, 0), (4, 1)]
    assert distributions.histogram(values_df.where("value = 1")).isEmpty()


def test_qq_points_match_numpy(spark, rough_data):
    applications = load(rough_data, "applications")
    probabilities = np.arange(1, 100) / 100
    normal_quantiles = [
        NormalDist().inv_cdf(probability) for probability in probabilities
    ]
    points = income_qq_points(spark, rough_data).toPandas().sort_values("percent_no")
    assert points["feature"].nunique() == 3
    for feature, actual in points.groupby("feature"):
        sample_quantiles = applications[feature].quantile(probabilities)
        np.testing.assert_allclose(
            actual[["sample_quantile", "normal_quantile"]].T,
            [sample_quantiles, normal_quantiles],
        )
        np.testing.assert_allclose(
            actual[["slope", "intercept"]],
            [np.polyfit(normal_quantiles, sample_quantiles, 1)] * 99,
        )


def test_duplicate_rows_are_written_for_inspection(spark, tiny_data, tmp_path):
    for summary in duplicate_report(spark, tiny_data, tmp_path).collect():
        duplicates_df = spark.read.parquet(
            str(tmp_path / "repeated_rows" / summary.table_name)
        )
        assert (
            sum(row.copies - 1 for row in duplicates_df.collect())
            == summary.duplicate_count
        )
