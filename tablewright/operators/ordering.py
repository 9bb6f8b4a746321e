"""Row numbers and running totals that scale to arbitrarily large groups.

A plain window function processes each group in a single task. These operators range-partition the
rows into slices of similar size, aggregate each slice, and use the totals of the preceding slices
as an offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.operators.rollups import join_group_stats
from tablewright.runtime import (
    broadcast_if_small,
    materialize,
    collect_single_row,
    get_partition_count,
)

# Part file numbers are padded to five digits, so file names only sort correctly up to this limit.
_MAX_ORDERED_FILES = 100_000
# Slices vary in size and are hash-partitioned, so use several per task to balance the load.
_SLICES_PER_TASK = 4


def _sum_preceding_slices(total_col: str, by: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(total_col).over(preceding), F.lit(0))


def _assign_slice(df: DataFrame, order_by: Sequence[ColumnOrName]) -> Column:
    """Return each row's slice index using binary search over sampled range boundaries.

    The boundaries affect only load balancing, not correctness.
    """
    sort_key = F.struct(
        *[as_column(col).alias(f"_{i}") for i, col in enumerate(order_by)]
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = min(1.0, _SLICES_PER_TASK * num_tasks / max(1, df.count()))
    sample_df = df.sample(sample_fraction, seed=0).agg(
        F.collect_list(sort_key).alias("cuts")
    )
    (bounds_json,) = collect_single_row(sample_df.select(F.to_json("cuts")))
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), sample_df.schema["cuts"].dataType)
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    steps = [
        2**bit for bit in range((_SLICES_PER_TASK * num_tasks).bit_length(), -1, -1)
    ]
    return F.aggregate(F.lit(steps), F.lit(0), advance_index)


def _running_totals_within_slice(
    by: Sequence[str], order_by: Sequence[ColumnOrName], weight_cols: Sequence[str]
) -> dict[str, Column]:
    slice_window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {f"{name}_running": F.sum(name).over(running_window) for name in weight_cols}


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum, ``<weight>_running``, and a group total, ``<weight>_total``.

    ``order_by`` sorts ascending; negate a numeric column to sort descending. The sort key should be
    unique within each group, as it is after grouping by it. The rows are shuffled once.
    """
    materialized_df = materialize(df)
    if get_partition_count(materialized_df) > 1:
        return running_totals_by_slices(materialized_df, by, order_by, weight_cols)
    group_window = Window.partitionBy("_slice", *by)
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in weight_cols}
    sliced_df = materialized_df.withColumn("_slice", F.spark_partition_id())
    return sliced_df.withColumns(
        totals | _running_totals_within_slice(by, order_by, weight_cols)
    ).drop("_slice")


def running_totals_by_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`with_running_totals` for materialized input, using the same plan at any size."""
    running_sums = _running_totals_within_slice(by, order_by, weight_cols)
    # Use explode so that Spark does not inline the search into the join keys and re-evaluate it.
    sliced_df = df.withColumn(
        "_slice", F.explode(F.array(_assign_slice(df, [*by, *order_by])))
    )
    slice_totals_df = sliced_df.groupBy("_slice", *by).agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )
    offsets_df = slice_totals_df.select(
        "_slice",
        *by,
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in weight_cols
        ],
        *[
            _sum_preceding_slices(name, by).alias(f"{name}_running")
            for name in weight_cols
        ],
    )
    return (
        join_group_stats(sliced_df, broadcast_if_small(offsets_df), ["_slice", *by])
        .withColumns(
            {name: F.col(name) + local_sum for name, local_sum in running_sums.items()}
        )
        .drop("_slice")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group and the ``group_size``, in one shuffle."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(position_cols))
    if get_partition_count(sliced_df) <= 1:
        window = Window.partitionBy("_slice", *by)
        with_offsets_df = sliced_df.withColumns(
            {
                "group_size": F.count("*").over(window),
                "_shift": 1 - F.min("_place").over(window),
            }
        )
    else:
        slice_stats_df = sliced_df.groupBy("_slice", *by).agg(
            F.count("*").alias("_rows"), F.min("_place").alias("_first")
        )
        offsets_df = slice_stats_df.select(
            "_slice",
            *by,
            F.sum("_rows").over(Window.partitionBy(*by)).alias("group_size"),
            (_sum_preceding_slices("_rows", by) + 1 - F.col("_first")).alias("_shift"),
        )
        with_offsets_df = join_group_stats(
            sliced_df, broadcast_if_small(offsets_df), ["_slice", *by]
        )
    numbered_df = with_offsets_df.withColumn(
        "row_number", F.col("_place") + F.col("_shift")
    )
    return numbered_df.drop("_slice", "_place", "_shift")


def _build_sort_order(
    ascending: Mapping[str, bool], reverse: bool = False
) -> list[Column]:
    return [
        as_column(name).asc() if is_ascending != reverse else as_column(name).desc()
        for name, is_ascending in ascending.items()
    ]


def sort_for_export(scan_df: DataFrame, ascending: Mapping[str, bool]) -> DataFrame:
    """Sort a file scan so that its output is globally ordered when read in file name order.

    Scan position is the tiebreaker, which allows a single hot sort key to span multiple files.
    """
    sort_order = _build_sort_order(ascending)
    indexed_df = scan_df.withColumn("_place", F.monotonically_increasing_id())
    if (
        int(scan_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        partitioned_df = indexed_df.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_order, "_place"
        )
    else:
        partitioned_df = indexed_df.repartitionByRange(*sort_order, "_place")
    return partitioned_df.sortWithinPartitions(*sort_order).drop("_place")


def head_and_tail(
    df: DataFrame, ascending: Mapping[str, bool], count: int
) -> DataFrame:
    """Return the first and last ``count`` rows in sort order, with their ``row_position``.

    Avoids a global sort: each task keeps its local top N, and only those are merged and numbered.
    """

    def take_top_rows(reverse: bool) -> DataFrame:
        sort_order = _build_sort_order(ascending, reverse)
        position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
        return (
            df.orderBy(*sort_order)
            .limit(count)
            .select(position.alias("row_position"), "*")
        )

    tail_df = take_top_rows(reverse=True).withColumn(
        "row_position", df.count() + 1 - F.col("row_position")
    )
    return take_top_rows(reverse=False).unionByName(
        tail_df.filter(F.col("row_position") > count)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], count: int = 1
) -> DataFrame:
    """Return the rows of each group whose ``rank`` is at most ``count``; tied rows share a rank.

    Spark applies the limit in every task before the shuffle, so skewed groups stay cheap.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)
