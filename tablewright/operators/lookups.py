"""Skew-tolerant joins against lookup tables that grow with the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, as_column
from tablewright.runtime import fits_broadcast, materialize, collect_single_row


def _compute_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the salt count for each key hash with more rows than an average shuffle partition.

    There are fewer hot keys than partitions, and fewer salts in total than twice the partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialize(df.groupBy(key_hash.alias("key")).count())
    rows_per_partition = max(
        1, (collect_single_row(counts_df.agg(F.sum("count")))[0] or 0) / num_partitions
    )
    hot_keys = counts_df.filter(F.col("count") > rows_per_partition).collect()
    return {key: math.ceil(count / rows_per_partition) for key, count in hot_keys}


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join with salting so that a hot key's rows are spread across tasks.

    Hot-key rows are salted by a hash of all their columns and their input partition ID, so even
    duplicate rows can get different salts. Matching lookup rows are replicated for each salt.
    ``df`` is read twice, first to count its keys.
    """
    # Use nullable types: Spark cannot cast nullable array elements or struct fields to non-nullable.
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *[as_column(key).try_cast(schema[key].dataType) for key in join_keys]
    )
    salt_counts = _compute_salt_counts(df, key_hash)
    salt_count_map = F.map_from_arrays(
        array_literal(salt_counts, "long"), array_literal(salt_counts.values(), "long")
    )
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *map(as_column, df.columns))
    salted_df = df.withColumn(
        "_lane", F.pmod(row_hash, num_salts) if salt_counts else F.lit(0)
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_lane"], "left"
    ).drop("_lane")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table, broadcasting if its measured size allows and salting otherwise."""
    materialized_df = materialize(lookup_df)
    if fits_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(join_keys), "left")
    return salted_join(df, materialized_df, join_keys)
