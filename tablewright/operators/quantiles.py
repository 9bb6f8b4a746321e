"""Exact quantiles that, unlike ``percentile``, do not collect a group's values in a single task.

The first scan builds a histogram of narrow buckets to find which bucket contains each quantile. The
second scan keeps only those buckets, so just a few percent of the values are shuffled and ranked.

The operators read a numeric ``value`` column and ignore nulls. Pre-aggregated input provides the
count of each value in a ``rows`` column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column, quoted
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.reshaping import melt
from tablewright.operators.rollups import join_group_stats
from tablewright.runtime import broadcast_if_small

# Buckets with more rows than this are ranked across multiple tasks.
CROWDED_BAND_ROWS = 1_000_000

_MAX_DENOMINATOR = 100_000
# Log-scale buckets, each 4% wider than the previous one; about 70,000 cover all doubles.
_BUCKET_SQL = (
    "coalesce(int(signum(value)) * int(24 * (ln(least(abs(value), 1E308)) + 746)), 0)"
)


def count_values(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and non-null ``value``, with its count in ``rows``."""
    non_null_df = table.filter(F.col("value").isNotNull())
    return non_null_df.groupBy(*by, "value").agg(F.count("*").alias("rows"))


def _find_quantile_steps_in_range(wanted: Sequence[int], num_steps: int) -> Column:
    """Return the requested quantiles that lie less than one position from a range of sorted rows.

    Quantiles are expressed in units of 1/``num_steps``.
    """
    offset = "(rows_running - rows)"
    span = "greatest(group_rows - 1, 1)"
    first = f"IF({offset} = 0, 0, ({offset} - 1) * {num_steps} DIV {span} + 1)"
    last = f"IF(rows_running = group_rows, {num_steps}, (rows_running * {num_steps} - 1) DIV {span})"
    in_range = f"filter(array({', '.join(map(str, wanted))}), s -> s >= {first} AND s <= {last})"
    return F.expr(f"IF({first} <= {last}, {in_range}, array())")


def _rank_candidate_values(
    values: DataFrame, by: Sequence[str], matching_steps: Column, num_sets: int
) -> DataFrame:
    """Return the distinct values of the candidate buckets, with their position in the group."""
    weight = "rows" if "rows" in values.columns else "1L AS rows"
    group_keys, input_keys = (
        ([*by, "set_no"], [*by, "memberships"]) if num_sets else (by, by)
    )
    bucket_keys = [*group_keys, "band"]
    group_window = Window.partitionBy(*group_keys)
    row_count = F.sum("rows")
    bucketed_df = (
        values.selectExpr(*map(quoted, input_keys), "double(value) AS value", weight)
        .filter("value IS NOT NULL")
        .withColumn("band", F.expr(_BUCKET_SQL))
    )

    def count_per_set(df: DataFrame, *keys: str) -> DataFrame:
        aggregated_df = df.groupBy(*input_keys, *keys).agg(row_count.alias("rows"))
        exploded_df = aggregated_df.withColumn(
            "set_no", F.explode(F.lit(list(range(num_sets))))
        )
        return exploded_df.filter("substring(memberships, set_no + 1, 1) = '1'")

    candidate_buckets_df = broadcast_if_small(
        (count_per_set(bucketed_df, "band") if num_sets else bucketed_df)
        .groupBy(*bucket_keys)
        .agg(row_count.alias("rows"))
        .withColumn("rows_running", row_count.over(group_window.orderBy("band")))
        .withColumn("group_rows", row_count.over(group_window))
        .filter(F.array_size(matching_steps) > 0)
    )
    if num_sets:
        keys_df = candidate_buckets_df.select(F.struct(*by, "band").alias("_wanted"))
        candidates_df = bucketed_df.join(
            keys_df, F.struct(*by, "band") == F.col("_wanted"), "left_semi"
        )
        bucketed_df = count_per_set(candidates_df, "band", "value")
    offsets_df = candidate_buckets_df.select(
        *bucket_keys, "group_rows", F.expr("rows_running - rows AS rows_below")
    )
    counts_df = (
        join_group_stats(bucketed_df, offsets_df, bucket_keys)
        .groupBy(*bucket_keys, "group_rows", "rows_below", "value")
        .agg(row_count.alias("rows"))
    )
    if candidate_buckets_df.filter(F.col("rows") > CROWDED_BAND_ROWS).isEmpty():
        bucket_window = Window.partitionBy(*bucket_keys).orderBy("value")
        ranked_df = counts_df.withColumn("rows_running", row_count.over(bucket_window))
    else:
        ranked_df = with_running_totals(counts_df, bucket_keys, ["value"], ["rows"])
    return ranked_df.withColumn("rows_running", F.expr("rows_below + rows_running"))


def quantile_points(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    num_sets: int = 0,
) -> DataFrame:
    """Return one row per group and ``probability`` with the exact ``quantile``.

    The quantile at p lies at position p * (n - 1) of the sorted values and is interpolated
    linearly. Positions use integer arithmetic, so a quantile that falls on a value is exact.

    With ``num_sets`` overlapping sets, the result is also grouped by ``set_no``. Each value then
    needs a ``memberships`` string with one 0 or 1 per set, and is counted once for all its sets.
    """
    fractions = [Fraction(p).limit_denominator(_MAX_DENOMINATOR) for p in probabilities]
    num_steps = math.lcm(*[fraction.denominator for fraction in fractions])
    matching_steps = _find_quantile_steps_in_range(
        sorted({int(fraction * num_steps) for fraction in fractions}), num_steps
    )
    interpolation_weight = f"max(step * (group_rows - 1) % {num_steps} / {num_steps})"
    group_keys = [*by, "set_no"] if num_sets else by
    return (
        _rank_candidate_values(values, by, matching_steps, num_sets)
        .withColumn("step", F.explode(matching_steps))
        .groupBy(*group_keys, "step")
        .agg(
            F.expr(
                f"min(value) + (max(value) - min(value)) * {interpolation_weight} AS quantile"
            )
        )
        .select(*group_keys, F.expr(f"step / {num_steps} AS probability"), "quantile")
    )


def exact_quantiles(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Like :func:`quantile_points`, with one row per group and one column per named quantile."""
    points_df = quantile_points(values, by, list(quantiles.values()))
    return points_df.groupBy(*by).agg(
        *[
            F.min_by("quantile", F.abs(F.col("probability") - probability)).alias(name)
            for name, probability in quantiles.items()
        ]
    )


def filter_within_quantiles(
    table: DataFrame, names: Sequence[str], low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Keep rows strictly between the ``low`` and ``high`` quantiles in every listed column.

    All bounds are computed on the unfiltered table.
    """
    bounds = exact_quantiles(
        melt(table, names), ["feature"], {"low": low, "high": high}
    ).collect()
    within_bounds = F.lit(len(bounds) == len(names))
    for name, lower, upper in bounds:
        within_bounds &= (as_column(name) > lower) & (as_column(name) < upper)
    return table.filter(within_bounds)
