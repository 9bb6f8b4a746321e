"""Tests for distributed row numbers, running totals and quantiles against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from tablewright import runtime
from tablewright.operators import ordering, quantiles, reshaping
from tablewright.runtime import create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture(params=["one slice", "many slices", "no broadcast"])
def layout(request, monkeypatch):
    if request.param != "one slice":
        request.getfixturevalue("many_partitions")
    if request.param == "no broadcast":
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "a", "b", None], 2_000, p=[0.7, 0.2, 0.001, 0.099])
    weights = rng.integers(0, 5, 2_000)
    return pd.DataFrame(
        {"group": groups, "place": rng.permutation(2_000), "weight": weights}
    )


@pytest.mark.usefixtures("layout")
def test_running_totals_continue_across_partitions(spark, skewed):
    groups = skewed.sort_values("place", ascending=False).groupby(
        "group", dropna=False
    )["weight"]
    expected = skewed.assign(
        weight_total=groups.transform("sum"), weight_running=groups.cumsum()
    )
    df = spark.createDataFrame(skewed)
    actual = ordering.with_running_totals(df, ["group"], [-F.col("place")], ["weight"])
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_shuffle_once_and_split_skewed_group(spark, skewed, capsys):
    df = spark.createDataFrame(skewed).repartition(4)
    actual = ordering.with_running_totals(df, ["group"], ["place"], ["weight"])
    actual.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    hot_key_rows = (
        actual.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("group == 'hot'")
    )
    assert hot_key_rows["task"].value_counts(normalize=True).max() < 0.5


@pytest.mark.parametrize("partitions", [1, 3])
def test_running_totals_order_nulls_infinities_and_edge_case_strings(spark, partitions):
    numbers = [None, -np.inf, -1e300, 0.0, 5e-324, np.inf]
    texts = [None, "", '"', "é", "🙂"]
    sorted_rows = [(number, text, 1) for number in numbers for text in texts]
    df = create_small_dataframe(
        spark, sorted_rows, "x double, text string, one int"
    ).repartition(partitions)
    actual = ordering.with_running_totals(df, [], ["x", "text"], ["one"]).sort(
        "one_running"
    )
    assert actual.collect() == [
        (*row, 30, position) for position, row in enumerate(sorted_rows, 1)
    ]
    assert ordering.with_running_totals(
        df.where("one = 0"), [], ["x"], ["one"]
    ).isEmpty()


@pytest.mark.usefixtures("layout")
def test_row_numbers_continue_across_partitions(spark, skewed):
    groups = skewed.groupby("group", dropna=False)["place"]
    expected = skewed.assign(
        group_size=groups.transform("size"), row_number=groups.rank()
    )
    actual = ordering.with_row_numbers(
        spark.createDataFrame(skewed), ["group"], ["place"]
    )
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("many_partitions")
@hypothesis_settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.lists(
            strategies.integers(-9, 9) | strategies.floats(-1e6, 1e6), min_size=1
        ),
        min_size=8,
    )
)
@pytest.mark.parametrize("crowded_band_rows", [1, 1_000])
def test_quantiles_match_numpy(spark, monkeypatch, crowded_band_rows, groups):
    monkeypatch.setattr(quantiles, "CROWDED_BAND_ROWS", crowded_band_rows)
    probabilities = [0, 0.05, 0.25, 1 / 3, 0.5, 0.99, 1]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    df = create_small_dataframe(spark, rows, "group int, value double")
    expected = [
        (group_id, probability, np.quantile(values, probability))
        for group_id, values in enumerate(groups)
        for probability in probabilities
    ]
    actual = quantiles.quantile_points(df, ["group"], probabilities)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-8
    )


@pytest.mark.usefixtures("layout")
def test_exact_quantiles_handle_extreme_clustered_and_duplicate_values(spark):
    groups = {
        "extreme": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-200, 1e300],
        "one band": [1e9 + step / 8 for step in range(300)],
        None: [2.0] * 200 + [1.0, 3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts = quantiles.count_values(
        create_small_dataframe(spark, rows, "name string, value double"), ["name"]
    )
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "high": 0.999}
    for name, *actual in quantiles.exact_quantiles(
        counts, ["name"], probabilities
    ).collect():
        expected = np.quantile(groups.pop(name), list(probabilities.values()))
        np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert not groups


def test_quantile_filter_excludes_boundary_values(spark):
    filtered_rows = quantiles.filter_within_quantiles(spark.range(61), ["id"]).collect()
    assert sorted(row.id for row in filtered_rows) == list(range(4, 57))


def test_quantile_filter_on_all_null_column_returns_no_rows(spark):
    df = spark.range(50).withColumn("empty", F.lit(None).cast("double"))
    assert quantiles.filter_within_quantiles(df, ["id", "empty"]).isEmpty()


def test_overlapping_head_and_tail_have_no_duplicates(spark):
    actual = ordering.head_and_tail(spark.range(7), {"id": False}, count=5)
    assert sorted(actual.collect()) == [
        (position, 7 - position) for position in range(1, 8)
    ]


def test_top_per_group_keeps_ties(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (1, 4), (2, None)], "key int, month int"
    )
    top_df = ordering.top_per_group(df, ["key"], [F.desc("month")])
    assert sorted(top_df.collect()) == [(1, 5, 1), (1, 5, 1), (2, None, 1)]


def test_number_duplicates_splits_large_group_across_partitions(spark):
    df = spark.range(350_010).select(
        F.when(F.col("id") < 10, F.col("id") % 5).alias("value")
    )
    numbered_df = reshaping.number_duplicates(df)
    assert numbered_df.count() == numbered_df.distinct().count() == 350_010
    partition_ids_df = (
        numbered_df.where("value IS NULL").select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > 1
