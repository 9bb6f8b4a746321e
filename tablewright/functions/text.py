"""Recode categorical values and parse numbers and dates from strings. All matching is exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, array_literal, as_column

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def map_values(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the value in ``mapping``, returning null if it is unmapped."""
    lookup_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(lookup_map, as_column(value))


def recode(
    value: ColumnOrName,
    groups: Mapping[str, Sequence[str]],
    prefixes: Sequence[str] = (),
) -> Column:
    """Merge categorical levels into groups, leaving unmatched levels unchanged.

    A level that starts with one of ``prefixes`` becomes that prefix. A level listed in
    ``groups`` becomes the name of its group.
    """
    value = as_column(value)
    prefix_cases = [F.when(value.startswith(prefix), prefix) for prefix in prefixes]
    group_cases = [
        F.when(value.isin(*members), group) for group, members in groups.items()
    ]
    return F.coalesce(*prefix_cases, *group_cases, value)


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``levels``, or null if it is not found."""
    position = F.array_position(array_literal(levels, "string"), as_column(value))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def ordinal_encode(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Like :func:`level_index`, but fail the job on a non-null value that is not in ``levels``."""
    value = as_column(value)
    unknown_level_error = F.raise_error(
        F.concat(F.lit("Unknown ordered level: "), value)
    )
    return F.when(
        value.isNotNull(), F.coalesce(level_index(value, levels), unknown_level_error)
    )


def replace_text(value: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of the literal string ``old`` with ``new``."""
    return F.replace(as_column(value), F.lit(old), F.lit(new))


def parse_percent(value: ColumnOrName) -> Column:
    """Parse ``'10.5%'`` as 10.5. Returns null if the number is not in plain decimal notation."""
    number_text = F.trim(replace_text(value, "%", ""))
    return F.when(number_text.rlike(_DECIMAL_NUMBER), number_text.try_cast("double"))


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def _parse_month(text: Column) -> Column:
    year = text.substr(5, 4).try_cast("int")
    month = level_index(text.substr(1, 3), _MONTHS) + 1
    return F.when(
        text.rlike(r"\A[A-Za-z]{3}-[0-9]{4}\z"), F.make_date(year, month, F.lit(1))
    )


def parse_date(value: ColumnOrName, pattern: str) -> Column:
    """Parse a valid date that exactly matches the fixed-width ``pattern``, or return null."""
    value = as_column(value)
    # Fast path for two common formats; the general date formatter is many times slower.
    if fast_parser := {"yyyy-MM-dd": _parse_iso_date, "MMM-yyyy": _parse_month}.get(
        pattern
    ):
        return fast_parser(value)
    date = F.try_to_date(value, pattern)
    is_exact_match = (F.length(value) == len(pattern)) & (
        F.date_format(date, pattern) == value
    )
    return F.when(is_exact_match, date)


def date_parts(value: ColumnOrName, pattern: str) -> Column:
    """Parse a date with :func:`parse_date` and return a struct of its ``year`` and ``month``."""
    date = parse_date(value, pattern)
    return F.struct(F.year(date).alias("year"), F.month(date).alias("month"))
