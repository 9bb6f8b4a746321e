"""JSON validation that is stricter than Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import finite

_CORRUPT_RECORD_COLUMN = "_unreadable"
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second and last element must be a sentinel. The sentinel
    is a hash of the text, so the text itself cannot contain it.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    schema = f"items array<struct<seal:string>>, {_CORRUPT_RECORD_COLUMN} string"

    def is_valid(parsed: Column) -> Column:
        items = parsed["items"]
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.array_size(items) == 2)
            & F.get(items, 0).isNotNull()
            & (F.get(items, 1)["seal"] == sentinel)
        )

    parsed_once = F.array(F.from_json(wrapped_json, schema, STRICT_JSON))
    return F.coalesce(F.exists(parsed_once, is_valid), F.lit(False))


def json_number(text: Column) -> Column:
    """Parse the text as exactly one finite JSON number, or return null."""
    return F.when(text.rlike(_JSON_NUMBER), finite(text.try_cast("double")))


def json_integer(text: Column) -> Column:
    """Parse an integral :func:`json_number`, such as ``700.0``, as a 64-bit integer, or return null."""
    decimal_value = text.try_cast("decimal(38,18)")
    return F.when(
        (json_number(text) % 1 == 0) & (decimal_value % 1 == 0),
        decimal_value.try_cast("long"),
    )
