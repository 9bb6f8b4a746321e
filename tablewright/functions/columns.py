"""Helpers for literals and for column names that may contain special characters."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str | None) -> str:
    """Return a SQL string literal, hex-encoded to avoid escaping and variable substitution."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"


def sql_double(number: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(number)!r}D)"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name literally, including any dots and spaces."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def make_unique_names(
    labels: Iterable[str], existing_names: Iterable[str] = ()
) -> list[str]:
    """Normalize labels to lowercase identifiers, suffixing collisions with ``_2``, ``_3``, etc."""
    used_names = {name.lower() for name in existing_names}
    names = []
    for label in labels:
        name = base_name = re.sub(r"[^a-z0-9]+", "_", label.lower())
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names
