"""Validation of JSON request bodies against a list of typed fields, entirely within the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import json
from tablewright.functions.columns import ColumnOrName, quoted

_KINDS = ("text", "number", "integer")


@dataclass(frozen=True)
class Field:
    """A case-sensitive JSON key of type ``text``, ``number`` or ``integer``.

    ``alias`` is a fallback key, used only when ``key`` is absent.
    """

    key: str
    kind: str = "number"
    required: bool = False
    alias: str | None = None

    @property
    def spellings(self) -> list[str]:
        """The accepted keys, in order of precedence."""
        return [self.key] if self.alias is None else [self.key, self.alias]

    @property
    def column(self) -> str:
        """The name of the parsed column."""
        return self.key.lower().replace(" ", "_")


def _parse_json_fields(fields: Sequence[Field], dtype: str) -> Column:
    fields_ddl = ", ".join(
        f"{quoted(key)}: {dtype}" for field in fields for key in field.spellings
    )
    return F.from_json("body", f"struct<{fields_ddl}>", json.STRICT_JSON)


def _resolve_field_sql(field: Field, struct_col: str) -> str:
    """Build SQL that reads the field from ``struct_col``, using its alias if the key is absent."""
    key = quoted(field.key)
    if field.alias is None:
        return f"{struct_col}.{key}"
    is_absent = f"_texts.{key} IS NULL AND _variants.{key} IS NULL"
    return f"IF({is_absent}, {struct_col}.{quoted(field.alias)}, {struct_col}.{key})"


def _string_array(exprs: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<string>)")


def _extract_typed_values(fields: Sequence[Field], kind: str) -> Column:
    """Return an array of the fields' values parsed as ``kind``, with null for type mismatches."""
    if kind == "text":
        string_or_null_sql = "IF(schema_of_variant({}) = 'STRING', {}, NULL)"
        return _string_array(
            string_or_null_sql.format(
                _resolve_field_sql(field, "_variants"),
                _resolve_field_sql(field, "_texts"),
            )
            for field in fields
        )
    raw_values = _string_array(_resolve_field_sql(field, "_texts") for field in fields)
    return F.transform(
        raw_values, json.json_integer if kind == "integer" else json.json_number
    )


def _count_non_null(values: ColumnOrName) -> Column:
    return F.array_size(F.array_compact(values))


def parse_requests(requests_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate each ``body``, adding a ``verdict`` and, if valid, the typed fields and their count.

    The verdict is the first match among ``malformed``, ``missing_field``, ``wrong_type`` and
    ``ok``. Unknown keys are ignored, and a duplicate key takes its last value.
    """
    # Parsing as string deliberately treats quoted and unquoted numbers alike. Only a variant can
    # distinguish a string from other types and a null from an absent key, which few fields need.
    variant_fields = [field for field in fields if field.kind == "text" or field.alias]
    parsed_df = requests_df.withColumns(
        {
            "_texts": _parse_json_fields(fields, "string"),
            "_variants": _parse_json_fields(variant_fields, "variant"),
        }
    )
    fields_by_kind = {
        kind: [field for field in fields if field.kind == kind] for kind in _KINDS
    }
    typed_df = parsed_df.select(
        "*",
        _count_non_null(
            _string_array(_resolve_field_sql(field, "_texts") for field in fields)
        ).alias("_filled"),
        *[
            _extract_typed_values(kind_fields, kind).alias(f"_{kind}")
            for kind, kind_fields in fields_by_kind.items()
        ],
    )
    required_exprs = [
        _resolve_field_sql(field, "_texts") for field in fields if field.required
    ]
    verdict = (
        F.when(~json.is_json_object("body"), "malformed")
        .when(
            _count_non_null(_string_array(required_exprs)) < len(required_exprs),
            "missing_field",
        )
        .when(
            sum(_count_non_null(f"_{kind}") for kind in _KINDS) < F.col("_filled"),
            "wrong_type",
        )
        .otherwise("ok")
    )
    output_exprs = {"filled_fields": "_filled"} | {
        field.column: f"_{field.kind}[{fields_by_kind[field.kind].index(field)}]"
        for field in fields
    }
    return typed_df.withColumn("verdict", verdict).selectExpr(
        *map(quoted, requests_df.columns),
        "verdict",
        *[
            f"IF(verdict = 'ok', {expr}, NULL) AS {quoted(name)}"
            for name, expr in output_exprs.items()
        ],
    )
