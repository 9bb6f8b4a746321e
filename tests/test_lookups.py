"""Tests that lookups match left joins and distribute skewed keys when too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tablewright import runtime
from tablewright.operators.lookups import join_lookup
from tests.support import assert_same_rows, settings


@pytest.fixture
def rows(spark):
    key_expr = "int(CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 500 END) AS key"
    return spark.range(6_000, numPartitions=3).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(400, numPartitions=2).selectExpr(
        "id % 390 AS key", "string(id) AS value"
    )


@pytest.mark.parametrize("limit_bytes", [0, 2**20])
def test_join_lookup_matches_left_join(rows, lookup, monkeypatch, limit_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", limit_bytes)
    assert_same_rows(
        join_lookup(rows, lookup, ["key"]), rows.join(lookup, "key", "left").toArrow()
    )
    assert join_lookup(rows.where("id < 0"), lookup, ["key"]).isEmpty()


@pytest.mark.parametrize("nested", ["array({}, 1L)", "named_struct('part', {})"])
def test_salted_join_matches_nested_keys_when_only_lookup_is_nullable(
    spark, monkeypatch, nested
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(600).selectExpr(
        "id", f"{nested.format('greatest(id, 400L)')} AS key"
    )
    lookup_df = spark.range(500).selectExpr(
        f"{nested.format('nullif(id, 450)')} AS key", "-id value"
    )
    actual = dict(join_lookup(df, lookup_df, ["key"]).select("id", "value").collect())
    assert actual == {
        i: None if i == 450 or i >= 500 else -max(i, 400) for i in range(600)
    }


@pytest.mark.usefixtures("many_partitions")
def test_skewed_and_null_keys_are_spread_across_partitions(
    spark, rows, lookup, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    no_skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with settings(spark, no_skew_join_conf):
        joined_df = join_lookup(rows, lookup, ["key"]).select(
            "value", F.spark_partition_id().alias("task")
        )
        assert joined_df.toPandas()["task"].value_counts().max() < 6_000 / 6


def test_broadcast_size_estimate_includes_nested_values(spark):
    long_string = "repeat('x', 5000)"
    for value_expr in (
        f"binary({long_string})",
        f"array(array(struct({long_string})))",
        f"map(1, {long_string})",
    ):
        df = spark.range(2).selectExpr(f"IF(id = 0, {value_expr}, NULL) AS `a.b`")
        assert runtime.fits_broadcast(df, 5_500) and not runtime.fits_broadcast(
            df, 5_000
        )
