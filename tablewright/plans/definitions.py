"""Reference SQL definitions of job outputs, used for documentation and result validation.

The queries live in the ``sql`` folder next to each job and target DuckDB, with the raw tables as
views. ``{{name}}`` expands to another query, ``{{nan_free table}}`` to a raw table with NaN
replaced by null, and ``{{finite table}}`` to one with both NaN and infinities replaced by null.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(?:(\w+) )?(\w+)\}\}")
_NULLIFY_PATTERNS = {"nan_free": "-?nan", "finite": "-?(nan|inf)"}
_NULLIFY_SQL_TEMPLATE = """
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR SIMILAR TO '{}',
              NULL, COLUMNS(*))
    FROM {}
"""


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL definitions, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_placeholders(statement: str) -> str:
    """Replace the placeholders in a SQL statement with subqueries."""

    def render_subquery(match: re.Match) -> str:
        nullify_mode, name = match.groups()
        if nullify_mode is None:
            return f"({load_sql_definition(name)})"
        return (
            f"({_NULLIFY_SQL_TEMPLATE.format(_NULLIFY_PATTERNS[nullify_mode], name)})"
        )

    return _PLACEHOLDER.sub(render_subquery, statement)


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition and expand its placeholders."""
    return expand_placeholders(find_sql_files()[name].read_text(encoding="utf-8"))
