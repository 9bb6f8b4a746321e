"""Data-quality profiles. Most have one row per column and shuffle only partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, as_column, quoted
from tablewright.functions.numeric import rounded_percent
from tablewright.operators.cleaning import (
    FLOATING_TYPES,
    nan_as_null,
    numeric_columns,
    text_columns,
)
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.reshaping import (
    count_row_occurrences,
    melt,
    union_tagged,
    fill_missing_keys,
)
from tablewright.runtime import materialize

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_REGISTERS_LOG2 = 14
# A KLL sketch of this size has a rank error below 0.2%.
_QUANTILE_SKETCH_SIZE = 2_000
_NULL_BITS_PER_MASK = 62


def _aggregate_per_column(
    df: DataFrame, agg_exprs: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Evaluate one struct of aggregates per column in a single pass and unpivot them into rows."""
    dtypes = dict(df.dtypes)
    labels = array_literal(
        [
            {"column_name": name, "data_type": dtypes[name]}
            for name in columns or df.columns
        ],
        "struct<column_name:string, data_type:string>",
    )
    return (
        df.selectExpr(
            "count(*) AS row_count", f"array({', '.join(agg_exprs)}) AS figures"
        )
        .select("row_count", F.inline(F.arrays_zip(labels.alias("labels"), "figures")))
        .select("labels.*", "row_count", "figures.*")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Report each column's type, the number of columns of that type, and its null/NaN count."""
    dtypes = [dtype for _, dtype in df.dtypes]
    agg_exprs = []
    for name, dtype in df.dtypes:
        value = (
            f"nanvl({quoted(name)}, NULL)" if dtype in FLOATING_TYPES else quoted(name)
        )
        agg_exprs.append(
            f"struct({dtypes.count(dtype)} AS columns_of_type, count({value}) AS present)"
        )
    missing_count = F.col("row_count") - F.col("present")
    return _aggregate_per_column(df, agg_exprs).select(
        "column_name",
        "data_type",
        "columns_of_type",
        "row_count",
        missing_count.alias("missing_count"),
        (missing_count > 0).alias("any_missing"),
        rounded_percent(missing_count, "row_count").alias("missing_pct"),
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for a load: row, null and character counts per column."""
    agg_exprs = []
    for name, dtype in df.dtypes:
        length = (
            f"coalesce(sum(length({quoted(name)})), 0)" if dtype == "string" else "NULL"
        )
        null_count = f"count(*) - count({quoted(name)})"
        agg_exprs.append(
            f"struct({null_count} AS null_count, bigint({length}) AS text_length)"
        )
    return _aggregate_per_column(df, agg_exprs)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    columns = numeric_columns(df)
    values_df = melt(df, columns, name_column="column_name")
    moments_df = values_df.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
    )
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median_value": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    quantiles_df = exact_quantiles(values_df, ["column_name"], probabilities)
    summary_df = moments_df.join(quantiles_df, "column_name", "left")
    return fill_missing_keys(summary_df, "column_name", columns, zeros=["value_count"])


def approximate_profile(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Profile numeric columns: exact count, min and max; approximate cardinality and quantiles."""
    columns = numeric_columns(df)
    probabilities = ", ".join(
        f"double({probability})" for probability in quantiles.values()
    )
    agg_exprs = [f"""struct(
            count({name}) AS value_count,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value,
            hll_sketch_estimate(hll_sketch_agg(
                IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_REGISTERS_LOG2}
            )) AS distinct_estimate,
            IF(count({name}) = 0, NULL, kll_sketch_get_quantile_double(
                kll_sketch_agg_double(double({name}), {_QUANTILE_SKETCH_SIZE}), array({probabilities})
            )) AS marks
        )""" for name in map(quoted, columns)]
    quantile_cols = {
        name: F.get("marks", position) for position, name in enumerate(quantiles)
    }
    profile_df = _aggregate_per_column(df, agg_exprs, columns).withColumns(
        quantile_cols
    )
    return profile_df.drop("data_type", "row_count", "marks")


def _most_frequent(count: Column) -> Column:
    """Return the mode of pre-counted values, breaking ties by lowest code point order."""
    return F.min(F.when(count > 0, F.struct(-count, "value")))["value"]


def describe_categorical(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode of each string column."""
    columns = text_columns(df)
    values_df = melt(df, columns, kind="string", name_column="column_name").dropna()
    summary_df = (
        values_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            _most_frequent(F.col("count")).alias("top_value"),
            F.max("count").alias("top_count"),
            (100 * F.max("count") / F.sum("count")).alias("top_pct"),
        )
    )
    return fill_missing_keys(
        summary_df, "column_name", columns, ["value_count", "distinct_count"]
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``."""
    return count_row_occurrences(nan_as_null(df)).filter(F.col("copies") > 1)


def summarise_duplicates(duplicates_df: DataFrame, row_count: int) -> DataFrame:
    """Return a one-row summary of :func:`repeated_rows` for a table with ``row_count`` rows."""
    total_rows = F.lit(row_count).cast("long")
    duplicate_count = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    return duplicates_df.agg(
        total_rows.alias("row_count"),
        duplicate_count.alias("duplicate_count"),
        F.count("*").alias("duplicated_sets"),
        F.coalesce(F.max("copies"), F.lit(min(row_count, 1))).alias("largest_set"),
        F.try_divide(100 * duplicate_count, total_rows).alias("duplicate_pct"),
    )


def profile_input_quality(df: DataFrame) -> DataFrame:
    """Count missing values per column and duplicate rows for the whole table in one pass.

    Only null bitmasks and a 128-bit row fingerprint are shuffled, regardless of row width.
    """
    columns = [quoted(name) for name in df.columns]
    null_masks = []
    null_counts = []
    for start in range(0, len(columns), _NULL_BITS_PER_MASK):
        bits = list(enumerate(columns[start : start + _NULL_BITS_PER_MASK]))
        mask_sql = " | ".join(
            f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in bits
        )
        null_masks.append(f"{mask_sql} AS gaps{start}")
        null_counts += [
            f"coalesce(sum(getbit(gaps{start}, {bit}) * copies), 0)" for bit, _ in bits
        ]
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(columns)}) AS fingerprint{seed}"
        for seed in (1, 2)
    ]
    totals_df = count_row_occurrences(
        nan_as_null(df).selectExpr(*null_masks, *hash_exprs)
    ).selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies - 1), 0) AS repeated_rows",
        f"array({', '.join(null_counts)}) AS missing_count",
    )
    column_names = array_literal(df.columns, "string").alias("column_name")
    per_column = F.inline(F.arrays_zip(column_names, "missing_count"))
    return totals_df.select(per_column, "row_count", "repeated_rows").withColumn(
        "missing_pct", rounded_percent("missing_count", "row_count")
    )


def compare_profiles(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare missing rates, modes and category overlap for two tables with the same columns."""
    splits = {"train": train_df, "test": test_df}
    missing_pct = F.try_divide(100 * F.col("missing_count"), "row_count")
    train_missing_df, test_missing_df = [
        profile_nulls(df).select(
            "column_name", missing_pct.alias(f"{split}_missing_pct")
        )
        for split, df in splits.items()
    ]
    columns = text_columns(train_df)
    counts_df = (
        melt(union_tagged(splits, "_side"), columns, ["_side"], "string", "column_name")
        .dropna()
        .groupBy("column_name", "value")
        .agg(*[F.count_if(F.col("_side") == split).alias(split) for split in splits])
    )
    level_counts = {
        "shared_levels": F.count_if((F.col("train") > 0) & (F.col("test") > 0)),
        "train_only_levels": F.count_if(F.col("test") == 0),
        "test_only_levels": F.count_if(F.col("train") == 0),
    }
    levels_df = counts_df.groupBy("column_name").agg(
        *[_most_frequent(F.col(split)).alias(f"{split}_top") for split in splits],
        *[count.alias(name) for name, count in level_counts.items()],
    )
    levels_df = fill_missing_keys(
        levels_df, "column_name", columns, zeros=list(level_counts)
    )
    return train_missing_df.join(test_missing_df, "column_name").join(
        levels_df, "column_name", "left"
    )


@dataclass(frozen=True)
class PruningRules:
    """Thresholds for dropping a column. ``max_missing_pct=None`` disables the sparsity check."""

    max_missing_pct: float | None = 70
    max_top_pct: float = 95
    max_levels: int = 1_000
    min_filled_pct: float = 5


def build_pruning_report(
    raw_df: DataFrame, usable_df: DataFrame, rules: PruningRules
) -> DataFrame:
    """Report which columns to drop and why.

    Sparsity is measured on ``raw_df``. String columns are also checked on ``usable_df`` for being
    near-constant, high-cardinality or nearly empty.
    """
    non_null_count = F.col("value_count")
    checks = {
        "is_sparse": F.col("missing_pct") > F.lit(rules.max_missing_pct),
        "near_constant": 100 * F.col("top_count") > rules.max_top_pct * non_null_count,
        "too_many_levels": F.col("distinct_count") > rules.max_levels,
        "nearly_empty": 100 * non_null_count
        < rules.min_filled_pct * F.col("row_count"),
    }
    profile_df = profile_nulls(raw_df).join(
        describe_categorical(usable_df), "column_name", "left"
    )
    flags = [
        F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()
    ]
    return profile_df.select("column_name", *flags).withColumn(
        "dropped", F.greatest(*checks)
    )


def count_column_differences(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count how often each difference ``left - right`` occurs for each pair of columns.

    ``differing_rows`` counts the rows where the two are unequal or either is null.
    """
    pair_keys = ["left_column", "right_column"]
    differences = [
        F.struct(
            F.lit(left).alias("left_column"),
            F.lit(right).alias("right_column"),
            (as_column(left) - as_column(right)).cast("double").alias("difference"),
        )
        for left, right in column_pairs
    ]
    counts_df = materialize(
        df.select(F.inline(F.array(*differences)))
        .groupBy(*pair_keys, "difference")
        .agg(F.count("*").alias("row_count"))
    )
    difference = F.col("difference")
    row_count = F.col("row_count")
    pair_totals_df = counts_df.groupBy(*pair_keys).agg(
        F.sum(F.when(difference.isNotNull(), row_count)).alias("compared"),
        F.sum(F.when(difference == 0, 0).otherwise(row_count)).alias("differing_rows"),
    )
    return (
        counts_df.filter(difference.isNotNull())
        .join(F.broadcast(pair_totals_df), pair_keys)
        .select(
            *counts_df.columns,
            (row_count / F.col("compared")).alias("share"),
            "differing_rows",
        )
    )
