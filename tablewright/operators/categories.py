"""Categorical columns: level discovery, value counts, rare-level grouping and encoding."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    as_column,
    make_unique_names,
    quoted,
)
from tablewright.functions.text import level_index
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import with_row_numbers, with_running_totals
from tablewright.operators.reshaping import melt
from tablewright.runtime import collect_bounded, materialize

LEVEL_LIMIT_SETTING = "spark.tablewright.maxLevels"


def collect_levels(levels_df: DataFrame, num_sets: int = 1) -> list[Row]:
    """Collect a DataFrame that has one row per level in each of ``num_sets`` sets.

    Each level becomes a column, so exceeding ``spark.tablewright.maxLevels`` (default 10,000)
    is treated as an error in the column selection.
    """
    limit = int(levels_df.sparkSession.conf.get(LEVEL_LIMIT_SETTING, "10000"))
    return collect_bounded(
        levels_df, limit * num_sets, f"levels; {LEVEL_LIMIT_SETTING} allows more"
    )


def find_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the sorted non-null levels of each column, computed in a single pass."""
    levels_df = melt(df, columns, kind="string").dropna().distinct()
    levels = {name: [] for name in columns}
    for name, level in sorted(collect_levels(levels_df)):
        levels[name].append(level)
    return levels


def one_hot_encode(
    df: DataFrame, levels: Mapping[str, Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep`` plus a 0/1 column ``<column>_<level>`` per level; null encodes as zeros."""
    level_indices = [(name, i) for name in levels for i in range(len(levels[name]))]
    output_cols = make_unique_names(
        [f"{name}_{levels[name][i]}" for name, i in level_indices], keep
    )
    indexed_df = df.withColumns(
        {
            f"_position_{name}": level_index(name, col_levels)
            for name, col_levels in levels.items()
        }
    )
    indicator_exprs = [
        f"int({quoted(f'_position_{name}')} <=> {i}) AS {quoted(output_col)}"
        for (name, i), output_col in zip(level_indices, output_cols)
    ]
    return indexed_df.selectExpr(*map(quoted, keep), *indicator_exprs)


def pivot_level_shares(
    df: DataFrame, key: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each key's share of rows per level, in columns named as in :func:`one_hot_encode`."""
    encoded_df = one_hot_encode(df, levels, keep=[key])
    share_exprs = [
        F.expr(f"avg({name}) AS {name}") for name in map(quoted, encoded_df.columns[1:])
    ]
    return (
        encoded_df.groupBy(key).agg(*share_exprs)
        if share_exprs
        else encoded_df.distinct()
    )


def find_frequent_levels(
    df: DataFrame, column: str, min_share: float
) -> tuple[list[str], bool]:
    """Return the levels with at least ``min_share`` of all rows, and whether rarer ones exist."""
    threshold = Fraction(str(min_share))
    is_frequent = F.col("count") >= math.ceil(threshold * df.count())
    counts_df = df.filter(as_column(column).isNotNull()).groupBy(quoted(column)).count()
    frequent_df = counts_df.select(F.when(is_frequent, as_column(column))).distinct()
    levels = [
        level
        for (level,) in collect_bounded(
            frequent_df, int(1 / threshold) + 1, "common levels"
        )
    ]
    return sorted(level for level in levels if level is not None), None in levels


def group_rare_levels(
    column: ColumnOrName, frequent_levels: Sequence[str], other_label: str
) -> Column:
    """Replace levels not in ``frequent_levels`` with ``other_label``, preserving nulls."""
    column = as_column(column)
    return F.when(column.isNull() | column.isin(*frequent_levels), column).otherwise(
        other_label
    )


def value_counts(
    df: DataFrame, column: str, max_rare_count: int = 0, other_label: str = "Other"
) -> DataFrame:
    """Return the count, share and rank of each non-null ``level``, ranked by descending count.

    Levels with at most ``max_rare_count`` rows are grouped under ``other_label``. ``level_count``
    is the number of original levels in each output row.
    """
    counts_df = (
        df.select(as_column(column).alias("level")).dropna().groupBy("level").count()
    )
    label = F.when(F.col("count") > max_rare_count, F.col("level")).otherwise(
        other_label
    )
    grouped_df = counts_df.groupBy(label.alias("level")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("level_count"),
        F.lit(1).alias("one"),
    )
    ranked_df = with_running_totals(
        grouped_df, [], [-F.col("row_count"), "level"], ["row_count", "one"]
    )
    return ranked_df.select(
        "level",
        "row_count",
        "level_count",
        (F.col("row_count") / F.col("row_count_total")).alias("share"),
        F.col("one_running").cast("int").alias("count_rank"),
    )


def compute_crosstab_shares(
    df: DataFrame,
    columns: Sequence[str],
    outcome_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the outcome distribution within each level of each column.

    ``share_in_level`` sums to 1 over a level's outcomes, and ``level_share`` is the level's share
    of its column. For pre-aggregated input, ``weight_col`` names the count column.
    """
    id_cols = [outcome_col] if weight_col is None else [outcome_col, weight_col]
    crosstab_df = materialize(
        melt(df, columns, id_cols, kind="string")
        .dropna()
        .groupBy("feature", F.col("value").alias("level"), outcome_col)
        .agg(
            (F.count("*") if weight_col is None else F.sum(weight_col)).alias(
                "row_count"
            )
        )
    )
    feature_totals_df = crosstab_df.groupBy("feature").agg(
        F.sum("row_count").alias("feature_rows")
    )
    level_total = F.sum("row_count").over(Window.partitionBy("feature", "level"))
    return crosstab_df.join(F.broadcast(feature_totals_df), "feature").select(
        *crosstab_df.columns,
        F.try_divide("row_count", level_total).alias("share_in_level"),
        F.try_divide(level_total, "feature_rows").alias("level_share"),
    )


def label_encode(
    df: DataFrame, input_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each value's 0-based index among the sorted distinct values of its group."""
    distinct_df = df.select(*by, quoted(input_col)).dropna().distinct()
    codes_df = with_row_numbers(distinct_df, by, [quoted(input_col)]).select(
        *by, quoted(input_col), (F.col("row_number") - 1).alias(output_col)
    )
    return join_lookup(df, codes_df, [*by, input_col])
