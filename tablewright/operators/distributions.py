"""Statistics for histograms, box plots, density curves and Q-Q plots.

All operators read a numeric column named ``value`` and ignore its nulls.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal
from tablewright.operators.quantiles import (
    count_values,
    exact_quantiles,
    quantile_points,
)
from tablewright.runtime import broadcast_if_small, materialize, collect_single_row

WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    num_bins: int = 30,
    width: float | None = None,
    padding: float = 0.1,
) -> DataFrame:
    """Compute the count and percentage per group and bin, including empty bins.

    All groups share the same bins. The value range is padded on both sides, then split into
    ``num_bins`` equal bins, or covered by bins of the given ``width``. Returns no rows if all
    values are equal.
    """
    df = df.filter(F.col("value").isNotNull())
    min_value, max_value = collect_single_row(df.agg(F.min("value"), F.max("value")))
    if min_value == max_value:
        df = df.filter(F.lit(False))
        min_value = 0.0
        max_value = 1.0
    margin = (max_value - min_value) * padding
    start = min_value - margin
    end = max_value + margin
    if width is None:
        width = (end - start) / num_bins
    else:
        num_bins = math.ceil((end - start) / width)

    bin_expr = F.least(
        F.floor((F.col("value") - start) / width), F.lit(num_bins - 1)
    ).cast("int")
    bin_counts_df = (
        df.groupBy(*group_cols, bin_expr.alias("bin_no"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .filter(F.col("total") > 0)
    )
    bin_no = F.col("bin_no")
    count = F.coalesce(F.try_element_at("counts", bin_no), F.lit(0))
    return bin_counts_df.withColumn(
        "bin_no", F.explode(array_literal(range(num_bins), "int"))
    ).select(
        *group_cols,
        bin_no,
        (start + bin_no * width).alias("bin_low"),
        (start + (bin_no + 1) * width).alias("bin_high"),
        count.alias("row_count"),
        (100 * count / F.col("total")).alias("pct"),
    )


def box_stats(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, exact quartiles, whiskers and outliers per group from value counts."""
    counts_df = materialize(counts_df)
    quartiles_df = exact_quantiles(
        counts_df, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value, row_count = F.col("value"), F.col("rows")
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        counts_df.join(broadcast_if_small(quartiles_df), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("count"),
            (F.sum(value * row_count) / F.sum(row_count)).alias("mean"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(row_count)).alias("outlier_count"),
        )
    )


def kernel_density(
    df: DataFrame, group_cols: Sequence[str], grid: Sequence[float]
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at the grid points, using Scott's bandwidth.

    All values contribute; duplicates are counted first so each distinct value is evaluated once.
    """
    sample_size = F.count("value")
    bandwidths_df = (
        df.groupBy(*group_cols)
        .agg(
            sample_size.alias("size"),
            (F.stddev_samp("value") * sample_size ** (-1 / 5)).alias("bandwidth"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
    )
    distance = (F.col("x") - F.col("value")) / F.col("bandwidth")
    kernel_sum = F.sum(F.col("rows") * F.exp(-distance * distance / 2))
    normaliser = F.max("size") * F.max("bandwidth") * math.sqrt(2 * math.pi)
    return (
        count_values(df, group_cols)
        .join(broadcast_if_small(bandwidths_df), list(group_cols))
        .select("*", F.posexplode(array_literal(grid, "double")).alias("grid_no", "x"))
        .groupBy(*group_cols, "grid_no", "x")
        .agg(
            F.max("bandwidth").alias("bandwidth"),
            (kernel_sum / normaliser).alias("density"),
        )
    )


def qq_points(
    df: DataFrame, group_cols: Sequence[str], num_intervals: int = 100
) -> DataFrame:
    """Return exact and normal quantiles in steps of ``1 / num_intervals``, with a fitted line."""
    probabilities = [i / num_intervals for i in range(1, num_intervals)]
    normal_quantiles = array_literal(map(NormalDist().inv_cdf, probabilities), "double")
    point_no = F.rint(F.col("probability") * num_intervals).cast("int")
    points_df = quantile_points(df, group_cols, probabilities).select(
        *group_cols,
        point_no.alias("point_no"),
        F.element_at(normal_quantiles, point_no).alias("normal_quantile"),
        F.col("quantile").alias("sample_quantile"),
    )
    window = Window.partitionBy(*group_cols)
    regr_cols = ("sample_quantile", "normal_quantile")
    return points_df.withColumns(
        {
            "slope": F.regr_slope(*regr_cols).over(window),
            "intercept": F.regr_intercept(*regr_cols).over(window),
        }
    )
