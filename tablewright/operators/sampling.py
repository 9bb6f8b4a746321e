"""Seeded sampling, splits and folds that are independent of input partitioning and row order.

``key_cols`` must uniquely identify each row. For a DataFrame without a unique key, create one with
:func:`tablewright.operators.reshaping.number_duplicates`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.random import (
    Seed,
    seeded_hash,
    seeded_poisson,
    seeded_uniform,
)
from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.reshaping import number_duplicates
from tablewright.runtime import broadcast_if_small, collect_single_row

DEFAULT_SEED = 1

_BUCKET_BITS = 14


def compute_sampling_rate(sample_size: int, row_count: int) -> float:
    """Return the rate that samples about ``sample_size`` of ``row_count`` rows, capped at 1."""
    return min(1.0, sample_size / row_count) if row_count else 1.0


def sample_rows(
    df: DataFrame,
    rate: float,
    key_cols: Sequence[str] | None = None,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows with probability ``rate``. Without a key, sample duplicates independently."""
    if rate >= 1:
        return df
    if key_cols is None:
        numbered_df = number_duplicates(df)
        return sample_rows(numbered_df, rate, numbered_df.columns, seed).drop("copy_no")
    return df.filter(seeded_uniform(key_cols, f"sample/{seed}") < rate)


def with_random_row_numbers(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str], seed: Seed
) -> DataFrame:
    """Add a randomly ordered ``row_number`` within each group, along with ``group_size``."""
    hashed_df = df.withColumn("_draw", seeded_hash(key_cols, seed))
    return with_row_numbers(hashed_df, group_cols, ["_draw", *key_cols]).drop("_draw")


def _round_share_size(size: Column, fraction: float) -> Column:
    return F.floor(size * fraction + 0.5)


def _find_draw_cutoffs(hashed_df: DataFrame, ranks: Mapping[str, Column]) -> DataFrame:
    """Return the ``_draw`` at each rank per ``_stratum``. Ranks are expressions over its ``size``.

    Hashes are counted in narrow buckets, and only buckets containing a requested rank are sorted.
    """
    bucketed_df = hashed_df.select(
        "_stratum", "_draw", F.shiftright("_draw", 64 - _BUCKET_BITS).alias("band")
    )
    stratum_window = Window.partitionBy("_stratum")
    count = F.col("count")
    offset = F.col("before")
    contains_rank = [(rank - offset).between(1, count) for rank in ranks.values()]
    cutoff_buckets_df = (
        bucketed_df.groupBy("_stratum", "band")
        .count()
        .withColumn("size", F.sum(count).over(stratum_window))
        .withColumn("before", F.sum(count).over(stratum_window.orderBy("band")) - count)
        .filter(F.array_contains(F.array(*contains_rank), True))
    )
    row_number = offset + F.row_number().over(
        Window.partitionBy("_stratum", "band").orderBy("_draw")
    )
    cutoff_exprs = {
        name: F.when(F.col("number") == rank, F.col("_draw"))
        for name, rank in ranks.items()
    }
    return (
        bucketed_df.join(broadcast_if_small(cutoff_buckets_df), ["_stratum", "band"])
        .withColumn("number", row_number)
        .groupBy("_stratum")
        .agg(*[F.max(expr).alias(name) for name, expr in cutoff_exprs.items()])
    )


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str] = (),
    test: float = 0.2,
    validation: float = 0.0,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified train/validation/test ``split`` column.

    ``test`` is a fraction of each stratum and ``validation`` is a fraction of the remaining rows.
    Split sizes are exact to the nearest row. Two scans of the keys find each stratum's hash
    cutoffs, which avoids sorting or shuffling the full rows.
    """
    size, row_hash = F.col("size"), F.col("_draw")
    test_size = _round_share_size(size, test)
    ranks = {
        "_tested": test_size,
        "_held": test_size + _round_share_size(size - test_size, validation),
    }
    hashed_df = df.withColumns(
        {
            "_stratum": F.struct(F.lit(0), *strata),
            "_draw": seeded_hash(key_cols, f"split/{seed}"),
        }
    )
    split = (
        F.when(row_hash <= F.col("_tested"), "test")
        .when(row_hash <= F.col("_held"), "validation")
        .otherwise("train")
    )
    cutoffs_df = broadcast_if_small(_find_draw_cutoffs(hashed_df, ranks))
    return hashed_df.join(cutoffs_df, "_stratum", "left").select(
        *df.columns, split.alias("split")
    )


def with_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str] = (),
    folds: int = 5,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes within a stratum differ by at most one."""
    fold = ((F.col("row_number") - 1) % folds).cast("int")
    return with_random_row_numbers(df, key_cols, strata, f"folds/{seed}").select(
        *df.columns, fold.alias("fold")
    )


def repeated(df: DataFrame, repeats: int) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a zero-based ``repeat_no``."""
    return df.withColumn(
        "repeat_no", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add balanced class weights, dropping unlabelled rows.

    ``balanced_weight`` sums to the row count, and ``draw_weight`` sums to 1 within each class.
    """
    class_sizes_df = broadcast_if_small(
        df.select(label_col)
        .dropna()
        .groupBy(label_col)
        .agg(F.count("*").alias("_class_size"))
    )
    row_count, class_count = collect_single_row(
        class_sizes_df.agg(F.sum("_class_size"), F.count("*"))
    )
    class_size = F.col("_class_size")
    return df.join(class_sizes_df, label_col).select(
        *df.columns,
        F.try_divide(F.lit(row_count or 0), class_count * class_size).alias(
            "balanced_weight"
        ),
        (1 / class_size).alias("draw_weight"),
    )


def with_balanced_sample_counts(
    df: DataFrame, key_cols: Sequence[str], label_col: str, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Add class weights and ``copies``, each row's count in a class-balanced resample.

    Independent Poisson counts approximate sampling with replacement at about the original row
    count, so no coordination between rows is needed.
    """
    sample_count = seeded_poisson(
        F.col("balanced_weight"), key_cols, f"resample/{seed}"
    )
    return with_class_weights(df, label_col).withColumn("copies", sample_count)
