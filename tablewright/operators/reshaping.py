"""Reshaping operators: unpivoting, tagged unions, and row replication and numbering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, quoted
from tablewright.runtime import create_small_dataframe

_COPIES_PER_CHUNK = 100_000


def melt(
    df: DataFrame,
    value_cols: Sequence[str],
    id_cols: Sequence[str] = (),
    kind: str = "double",
    name_column: str = "feature",
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, the source column name and its ``value``."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS {kind})" for name in value_cols)
    quoted_ids = [quoted(name) for name in id_cols]
    unpivoted_df = df.selectExpr(
        *quoted_ids,
        f"posexplode(CAST(array({values_sql}) AS array<{kind}>)) AS (_position, value)",
    )
    name = F.get(array_literal(value_cols, "string"), "_position")
    return unpivoted_df.select(*quoted_ids, name.alias(name_column), "value")


def melt_finite(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`melt`, keeping only finite values.

    For a wide table this is faster than cleaning each column first, because the generated code
    stays small enough for the JVM to compile it.
    """
    return melt(df, value_cols, id_cols).filter("abs(value) < double('inf')")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like :func:`union_all`, with a leading column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def fill_missing_keys(
    report_df: DataFrame, key: str, key_values: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Left-join the report onto ``key_values``, filling nulls in the ``zeros`` columns with 0."""
    keys_df = create_small_dataframe(
        report_df.sparkSession, [(value,) for value in key_values], f"{key} string"
    )
    joined_df = keys_df.join(report_df, key, "left")
    return joined_df.fillna(0, list(zeros)) if zeros else joined_df


def repeat_rows(
    df: DataFrame, count_col: str, estimate_col: str | None = None
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``copy_no``.

    Rows with very large counts are split into chunks and repartitioned before they are exploded.
    All other rows are exploded without a shuffle. ``estimate_col`` can name a column that
    approximates the count but is cheaper to filter on, which is then used to separate the two cases.
    """
    num_copies = F.col(count_col).cast("long")
    start = F.col("_first")
    end = F.col("_end")
    needs_chunking = F.col(estimate_col or count_col) > _COPIES_PER_CHUNK
    unchunked_df = df.filter(~needs_chunking).withColumns(
        {"_first": F.lit(0), "_end": num_copies}
    )
    chunked_df = (
        df.filter(needs_chunking)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), num_copies, F.lit(_COPIES_PER_CHUNK))),
        )
        .withColumn("_end", F.least(start + _COPIES_PER_CHUNK, num_copies))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_no = F.explode(F.when(start < end, F.sequence(start, end - 1)))
    return (
        unchunked_df.unionByName(chunked_df)
        .withColumn("copy_no", copy_no)
        .drop("_first", "_end")
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows in ``copy_no`` so that all columns together form a unique key."""
    return repeat_rows(count_row_occurrences(df), "copies").drop("copies")
