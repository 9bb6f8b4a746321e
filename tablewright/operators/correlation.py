"""Correlations computed over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted, sql_string_literal
from tablewright.functions.tails import significance_stars, t_test_p_value
from tablewright.operators.batches import fold_batches
from tablewright.operators.cleaning import nan_as_null
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.reshaping import melt
from tablewright.operators.rollups import join_skewed_lookup
from tablewright.runtime import materialize, create_small_dataframe

# A variance this small relative to its raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12
_MOST_HOT_VALUES = 50_000


def _compute_pairwise_moments(rows: np.ndarray) -> np.ndarray:
    """Return four matrices whose entry (i, j) covers the rows where both columns are finite.

    They hold the count, the mean of column i, its sum of squared deviations, and the sum of
    products of deviations.
    """
    is_finite = np.isfinite(rows)
    shift = np.where(is_finite, rows, 0)[
        is_finite.argmax(axis=0), np.arange(rows.shape[1])
    ]
    shifted = np.where(is_finite, rows - shift, 0)
    mask = is_finite.astype(float)
    counts = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = np.square(shifted).T @ mask
    offsets = sums / np.maximum(counts, 1)
    means = shift[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = shifted.T @ shifted - sums * offsets.T
    for i, j in np.argwhere(squares < _CANCELLATION_TOLERANCE * raw_squares):
        x, y = rows[:, [i, j]][is_finite[:, i] & is_finite[:, j]].T
        means[i, j] = x[0] + (x - x[0]).mean()
        deviations = x - means[i, j]
        squares[i, j] = deviations @ deviations
        products[i, j] = products[j, i] = deviations @ (y - y.mean())
    return np.stack([counts, np.where(counts > 0, means, 0), squares, products])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the update formula of Chan, Golub and LeVeque (1979)."""
    counts = left[0] + right[0]
    delta = right[1] - left[1]
    right_weight = right[0] / np.maximum(counts, 1)
    squares = left[2] + right[2] + delta * delta * left[0] * right_weight
    products = left[3] + right[3] + delta * delta.T * left[0] * right_weight
    return np.stack([counts, left[1] + delta * right_weight, squares, products])


def _compute_pearson_matrices(
    table: DataFrame, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    moments = fold_batches(table, names, _compute_pairwise_moments, _merge_moments)
    if moments is None:
        moments = np.zeros((4, len(names), len(names)))
    counts, _, squares, products = moments
    denominator = np.sqrt(squares) * np.sqrt(squares.T)
    return counts, np.clip(
        products / np.where(denominator > 0, denominator, np.nan), -1, 1
    )


def pearson_pairs(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for all column pairs in one pass; null if either is constant."""
    names = sorted(names)
    counts, r = _compute_pearson_matrices(table, names)
    rows = [
        (names[i], names[j], int(counts[i, j]), r[i, j])
        for i, j in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, pair_count bigint, r double"
    return nan_as_null(create_small_dataframe(table.sparkSession, rows, schema))


def find_correlated_clusters(
    table: DataFrame, names: Sequence[str], cutoff: float
) -> DataFrame:
    """Cluster columns into connected components, linking pairs with ``abs(r) >= cutoff``."""
    names = sorted(names)
    adjacency = (
        np.abs(_compute_pearson_matrices(table, names)[1])
        >= cutoff - _ROUNDING_TOLERANCE
    )
    np.fill_diagonal(adjacency, True)
    reachable = adjacency
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    rows = [
        (name, names[cluster.argmax()], int(cluster.sum()), int(links.sum()) - 1)
        for name, cluster, links in zip(names, reachable, adjacency)
    ]
    schema = "feature string, cluster_name string, cluster_size int, link_count int"
    return create_small_dataframe(table.sparkSession, rows, schema)


def _with_centred_rank(counts_df: DataFrame, value: str) -> DataFrame:
    """Add each distinct value's average rank within its pair, minus the pair's mean rank."""
    cumulative_df = with_running_totals(counts_df, ["pair"], [value], ["rows"])
    return cumulative_df.withColumn(
        "rank", F.expr("(2 * rows_running - rows - rows_total) / 2")
    )


def _spearman_by_pair(table: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute rho by joining each row once per pair and summing the x ranks per y value."""
    pair_structs = ", ".join(
        f"struct({pair_id} AS pair, double({quoted(a)}) AS x, double({quoted(b)}) AS y)"
        for pair_id, (a, b) in enumerate(pairs)
    )
    points_df = table.selectExpr(f"inline(array({pair_structs}))").dropna()
    rank = F.col("rank")
    row_count = F.count("*").alias("rows")
    x_ranks_df = _with_centred_rank(points_df.groupBy("pair", "x").agg(row_count), "x")
    sums_by_y_df = (
        join_lookup(points_df, x_ranks_df.select("pair", "x", "rank"), ["pair", "x"])
        .groupBy("pair", "y")
        .agg(
            row_count, F.sum(rank).alias("x_sum"), F.sum(rank * rank).alias("x_squares")
        )
    )
    denominator = F.sqrt(F.sum("x_squares") * F.sum(F.col("rows") * rank * rank))
    rho = F.try_divide(F.sum(rank * F.col("x_sum")), denominator)
    rho_df = (
        _with_centred_rank(sums_by_y_df, "y")
        .groupBy("pair")
        .agg(
            F.sum("rows").alias("pair_count"),
            F.when(F.abs(rho) > 1, F.signum(rho)).otherwise(rho).alias("rho"),
        )
    )
    pairs_df = create_small_dataframe(
        table.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, feature_a string, feature_b string",
    )
    return pairs_df.join(rho_df, "pair", "left").drop("pair").fillna(0, ["pair_count"])


def _compute_centred_ranks(points_df: DataFrame) -> DataFrame:
    """Rank each column's distinct values within the pairwise-complete rows of every column pair.

    ``ranks`` holds mean-centred average ranks. ``is_hot`` flags a bounded set of frequent values.
    """
    flag_cols = [f"has_{name}" for name in points_df.columns]
    flagged_df = points_df.withColumns(
        dict(zip(flag_cols, map(F.isnotnull, points_df.columns)))
    )
    counts_df = (
        melt(flagged_df, points_df.columns, flag_cols)
        .dropna()
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(name).alias(name) for name in flag_cols],
        )
    )
    ranks_sql = ", ".join(
        f"(2 * {name}_running - {name} - {name}_total) / 2" for name in flag_cols
    )
    return with_running_totals(
        counts_df, ["feature"], ["value"], ["rows", *flag_cols]
    ).selectExpr(
        "feature",
        "value",
        f"rows * {_MOST_HOT_VALUES} >= rows_total AS is_hot",
        f"array({ranks_sql}) AS ranks",
    )


def _spearman_by_column(
    table: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute rho with one join per column, ranking each column once for all of its pairs."""
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    points_df = table.selectExpr(
        *[f"double({quoted(col)}) AS x{i}" for i, col in enumerate(names)]
    )
    ranks_df = materialize(_compute_centred_ranks(points_df))
    joined_df = points_df
    long_tail_df = ranks_df.filter("NOT is_hot").select("feature").distinct()
    long_tail_cols = {row.feature for row in long_tail_df.collect()}
    for name in points_df.columns:
        col_ranks_df = ranks_df.filter(F.col("feature") == name)
        lookup_df = col_ranks_df.selectExpr(
            f"value AS {name}", "is_hot", f"ranks AS {name}_ranks"
        )
        if name in long_tail_cols:
            joined_df = join_skewed_lookup(
                joined_df, lookup_df, name, f"{name}_ranks", points_df.columns
            )
        else:
            joined_df = joined_df.join(
                F.broadcast(lookup_df.drop("is_hot")), name, "left"
            )

    def build_pair_sql(col_a: str, col_b: str) -> str:
        a, b = names.index(col_a), names.index(col_b)
        x = f"x{a}_ranks[{b}]"
        y = f"x{b}_ranks[{a}]"
        is_complete = f"isnotnull(x{a}) AND isnotnull(x{b})"
        denominator_sq = f"sum(IF({is_complete}, {x} * {x}, 0)) * sum(IF({is_complete}, {y} * {y}, 0))"
        return f"""struct({sql_string_literal(col_a)} AS feature_a, {sql_string_literal(col_b)} AS feature_b,
            count_if({is_complete}) AS pair_count, try_divide(sum({x} * {y}), sqrt({denominator_sq})) AS rho)"""

    stats_df = joined_df.selectExpr(
        f"array({', '.join(build_pair_sql(*pair) for pair in pairs)}) AS pairs"
    )
    clipped_rho = F.expr("IF(abs(rho) > 1, sign(rho), rho)")
    return stats_df.select(F.inline("pairs")).withColumn("rho", clipped_rho)


def spearman_pairs(table: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Spearman's ``rho`` over each pair's complete rows; ties get their average rank.

    Only distinct values are ranked, so the input rows are never sorted. Ranks are joined back once
    per pair or once per column, whichever there are fewer of.
    """
    columns = {name for pair in pairs for name in pair}
    return (_spearman_by_column if len(pairs) > len(columns) else _spearman_by_pair)(
        table, pairs
    )


def with_significance(pairs: DataFrame, coefficient: str) -> DataFrame:
    """Add the two-sided ``p_value`` and its significance ``stars``.

    The coefficient and p-value are null for pairs with fewer than three rows.
    """
    r = F.col(coefficient)
    dof = F.col("pair_count") - 2
    t = r * F.sqrt(F.try_divide(dof, 1 - r * r))
    return (
        pairs.withColumn(coefficient, F.when(dof > 0, r))
        .withColumn(
            "p_value", F.when(F.abs(r) == 1, 0.0).otherwise(t_test_p_value(t, dof))
        )
        .withColumn("stars", significance_stars("p_value"))
    )


def zero_weak_correlation(coefficient: str, cutoff: float) -> Column:
    """Return the correlation, or 0 where its absolute value is below ``cutoff``."""
    return F.when(F.abs(coefficient) < cutoff, 0.0).otherwise(F.col(coefficient))


@dataclass(frozen=True)
class SimilarFeatures:
    """Features that measure the same quantity, and whether they should increase with the target."""

    members: tuple[str, ...]
    rising: bool = True


def prune_correlated_features(
    table: DataFrame,
    target: str,
    groups: Mapping[str, SimilarFeatures],
    max_rho: float = 0.01,
) -> DataFrame:
    """Select each group's feature most correlated with the target and flag redundant features.

    Features are compared by Spearman's rho, rounded to two decimals, in the group's expected
    direction. Any other feature whose rho with the best one exceeds ``max_rho`` is ``dropped``.
    """
    pairs = []
    for group in groups.values():
        pairs += [(name, target) for name in group.members]
        pairs += combinations_with_replacement(group.members, 2)
    rho = {
        frozenset((row.feature_a, row.feature_b)): row.rho
        for row in spearman_pairs(table, pairs).collect()
    }
    report_rows = []
    for group_name, group in groups.items():
        candidates = [
            name for name in group.members if rho[frozenset((name, target))] is not None
        ]
        target_rho = {
            name: round(rho[frozenset((name, target))], 2) for name in candidates
        }
        select_best = max if group.rising else min
        best = select_best(target_rho, key=target_rho.get, default=group.members[0])
        for name in group.members:
            rho_with_best = rho[frozenset((name, best))]
            dropped = (
                name != best and rho_with_best is not None and rho_with_best > max_rho
            )
            report_rows.append(
                (name, group_name, target_rho.get(name), best, rho_with_best, dropped)
            )
    schema = """
        feature string, feature_group string, target_rho double, best_feature string,
        best_rho double, dropped boolean
    """
    return create_small_dataframe(table.sparkSession, report_rows, schema)
