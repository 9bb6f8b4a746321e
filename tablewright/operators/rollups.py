"""Aggregate expressions and joins for rolling child tables up to their parents.

Every aggregate here supports partial aggregation, so even a heavily skewed parent key is reduced
within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, quoted


def means(columns: Iterable[str]) -> list[Column]:
    """Return the mean of each column, aliased to the original column name."""
    return [F.expr(f"avg({name}) AS {name}") for name in map(quoted, columns)]


def build_aggregates(aggregates_by_column: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build aggregates (``min``, ``max``, ``mean``, etc.) named ``<column>_<aggregate>``."""
    return [
        F.expr(f"{aggregate}({quoted(name)}) AS {quoted(f'{name}_{aggregate}')}")
        for name, aggregates in aggregates_by_column.items()
        for aggregate in aggregates
    ]


def share_where(condition: Column) -> Column:
    """Return the fraction of rows that match the condition, treating null as false."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over matching rows, treating nulls as 0; return null if no row matches."""
    return F.sum(F.when(condition, F.coalesce(as_column(value), F.lit(0))))


def count_where(condition: Column) -> Column:
    """Count the matching rows; return null rather than 0 if there are none."""
    return F.sum(F.when(condition, 1))


def latest_value(value: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Return the most recent non-null value, breaking ties by the greatest value."""
    value = as_column(value)
    timestamped_value = F.struct(
        as_column(time_col).alias("time"), value.alias("value")
    )
    return F.max(F.when(value.isNotNull(), timestamped_value))["value"]


def best_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return one row per group with the greatest ``order_by`` values; nulls rank lowest."""
    value_cols = [quoted(name) for name in df.columns if name not in by]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*map(as_column, order_by)))
    return df.groupBy(*by).agg(top_row.alias("best")).select(*by, "best.*")


def join_rollup(
    df: DataFrame,
    rollup_df: DataFrame,
    join_key: str,
    suffix: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Left-join a rollup, appending ``suffix`` to its column names that collide with ``df``.

    ``flag_col`` names an indicator column that is 1 for matched rows and null otherwise.
    """
    existing_cols = {name.lower() for name in df.columns if name != join_key}
    rollup_df = rollup_df.toDF(
        *[
            name + suffix if name.lower() in existing_cols else name
            for name in rollup_df.columns
        ]
    )
    if flag_col is not None:
        rollup_df = rollup_df.withColumn(flag_col, F.lit(1))
    return df.join(rollup_df, join_key, "left")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Inner-join per-group statistics onto ``df`` using null-safe equality on the group keys."""
    key_aliases = {name: f"_group_key_{i}" for i, name in enumerate(by)}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(
        stats_df.withColumnsRenamed(key_aliases), F.expr(join_condition)
    ).drop(*key_aliases.values())


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    value_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join ``value_col`` from a lookup of any size, using salting to avoid skew.

    Lookup rows marked ``is_hot`` are broadcast, so the caller must bound their number. Rows with a
    hot or null key are salted by ``salt_cols`` while the remaining keys are joined.
    """
    hot_df = F.broadcast(
        lookup_df.filter("is_hot").select(join_key, F.col(value_col).alias("_hot"))
    )
    cold_df = lookup_df.filter("NOT is_hot").select(
        join_key, value_col, F.xxhash64(join_key).alias("_lane")
    )
    is_resolved = F.col("_hot").isNotNull() | F.col(join_key).isNull()
    salt = F.when(is_resolved, F.xxhash64(*salt_cols)).otherwise(F.xxhash64(join_key))
    salted_df = df.join(hot_df, join_key, "left").withColumn("_lane", salt)
    joined_df = salted_df.join(cold_df, [join_key, "_lane"], "left")
    return joined_df.withColumn(value_col, F.coalesce("_hot", value_col)).drop(
        "_hot", "_lane"
    )


def outer_join_rollups(
    rollups: Iterable[DataFrame], join_key: str | list[str]
) -> DataFrame:
    """Combine the rollups with a full outer join on ``join_key``."""
    return reduce(lambda left, right: left.join(right, join_key, "full"), rollups)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the child keys that have no match in the parent, each with its ``row_count``."""
    counts_df = child_df.groupBy(join_key).agg(F.count("*").alias("row_count"))
    return counts_df.join(parent_df.select(join_key), join_key, "left_anti")


def require_same_row_count(
    before_df: DataFrame, after_df: DataFrame, entity_name: str
) -> int:
    """Return the row count, raising ``ValueError`` if the joins changed it."""
    expected = before_df.count()
    actual = after_df.count()
    if actual != expected:
        raise ValueError(
            f"The joins turned {expected} {entity_name} into {actual} rows"
        )
    return actual
