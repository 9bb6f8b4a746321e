"""Numeric expressions that treat null as missing and avoid infinite results."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, array_literal, as_column, quoted


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null on a zero denominator, null input or overflow."""
    return finite(F.try_divide(as_column(numerator), as_column(denominator)))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts, treating 0/0 as 0."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(denominator)), F.lit(0.0)
    )


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round a double half to even, matching NumPy, without converting to decimal."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def rounded_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute ``100 * count / total`` exactly, then round half to even to one decimal place."""
    percent = F.try_divide(
        (as_column(count) * 100).cast("decimal(20,0)"),
        as_column(total).cast("decimal(16,0)"),
    )
    return F.bround(percent, 1).cast("double")


def bucketize(value: ColumnOrName, upper_edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's bucket. Upper edges are inclusive."""
    value = as_column(value)
    return reduce(operator.add, [(value > edge).cast("int") for edge in upper_edges])


def indicator(condition: Column, on_null: int | None = None) -> Column:
    """Return 1 if the condition is true, 0 if it is false and ``on_null`` if it is null."""
    flag = condition.cast("int")
    return flag if on_null is None else F.coalesce(flag, F.lit(on_null))


def combine_columns(names: Sequence[str], operation: str) -> Column:
    """Compute the row-wise ``sum``, ``sum_of_squares``, ``product`` or ``difference``.

    Returns null if any input is null.
    """
    terms = [quoted(name) for name in names]
    formulas = {
        "sum": " + ".join(terms),
        "sum_of_squares": " + ".join(f"{term} * {term}" for term in terms),
        "product": " * ".join(terms),
        "difference": " - ".join(terms),
    }
    return finite(F.expr(formulas[operation]))


def row_sum(names: Sequence[str]) -> Column:
    """Sum across columns, ignoring nulls. Returns 0 if all are null."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0L)" for name in names))


def row_non_null_count(names: Sequence[str]) -> Column:
    """Count the non-null values across columns."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names))


def row_mean(names: Sequence[str]) -> Column:
    """Average across columns, ignoring nulls. Returns null if all are null."""
    return F.try_divide(row_sum(names), row_non_null_count(names))


def array_mean(values: ColumnOrName) -> Column:
    """Average an array that has no null elements. Returns null for an empty or null array."""
    values = as_column(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.array_size(values))


def impute_below_floor(
    value: ColumnOrName, fallback: ColumnOrName, floor: float
) -> Column:
    """Replace a value below ``floor`` with the greater of that value and ``fallback``."""
    value = as_column(value)
    return F.when(value < floor, F.greatest(value, as_column(fallback))).otherwise(
        value
    )


def days_to_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of months between two day offsets, rounded to one decimal place."""
    return finite(round_half_even((as_column(end) - as_column(start)) * 12 / 365, 1))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def digamma(count: Column) -> Column:
    """Compute digamma of a positive integer by table lookup if small, else by asymptotic series."""
    lookup_table = list(
        accumulate((1 / n for n in range(1, 40)), initial=-np.euler_gamma)
    )
    inverse = 1 / count.cast("double")
    series = (
        F.log(count)
        - inverse / 2
        - inverse**2 / 12
        + inverse**4 / 120
        - inverse**6 / 252
    )
    lookup_value = F.element_at(
        array_literal(lookup_table, "double"), count.cast("int")
    )
    return F.when(count <= len(lookup_table), lookup_value).otherwise(series)
