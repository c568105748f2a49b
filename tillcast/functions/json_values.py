"""Strict parsing of JSON documents that contain arrays of dated records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and exposes it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _record_struct_sql(
    ds_expr: str, numeric_exprs: Mapping[str, str], mistyped_expr: str
) -> str:
    fields = ", ".join(f"'{name}', {expr}" for name, expr in numeric_exprs.items())
    return f"named_struct('ds', {ds_expr}, {fields}, 'mistyped', {mistyped_expr})"


def _parse_with_schema(
    json_expr: str,
    checksum: str,
    key: str,
    numeric_fields: Sequence[str],
    fallback: str,
) -> str:
    """Build SQL for the fast path: parse with a typed schema, using ``fallback`` on any type mismatch."""
    fields = ", ".join(f"{name} double" for name in numeric_fields)
    schema = f"pair array<struct<{key} array<struct<ds string, {fields}>>, checksum long>>, flaw string"
    record = _record_struct_sql(
        "item.ds", {name: f"item.{name}" for name in numeric_fields}, "false"
    )
    parsed = f"named_struct('records', transform(get(typed.pair, 0).{key}, item -> {record}))"
    is_valid = f"typed.flaw IS NULL AND get(typed.pair, 1).checksum = {checksum}"
    return _let(
        "typed",
        f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if({is_valid}, {parsed}, {fallback})",
    )


def _parse_as_strings(
    json_expr: str, checksum: str, key: str, numeric_fields: Sequence[str]
) -> str:
    """Build SQL for the slow path: parse values as strings so an invalid one does not affect the others.

    Every JSON string, including keys, is first prefixed with "s" to distinguish "7" from 7 after parsing.
    For duplicate keys, the last value is used.
    """
    prefixed = f"""regexp_replace({json_expr}, r'{_JSON_STRING}', '"s$1"')"""
    schema = f"spair array<struct<s{key} string, schecksum long>>, flaw string"
    casts = {name: f"try_cast(item.s{name} AS double)" for name in numeric_fields}
    mistyped_expr = " OR ".join(
        f"item.s{name} IS NOT NULL AND {expr} IS NULL" for name, expr in casts.items()
    )
    fields = ", ".join(f"s{name} string" for name in ["ds", *numeric_fields])
    item = f"from_json(if(startswith(element, '{{'), element, NULL), '{fields}')"
    record = _let(
        "item", item, _record_struct_sql("substring(item.sds, 2)", casts, mistyped_expr)
    )
    elements = f"from_json(get(loose.spair, 0).s{key}, 'array<string>')"
    parsed = f"named_struct('records', transform({elements}, element -> {record}))"
    is_valid = f"loose.flaw IS NULL AND get(loose.spair, 1).schecksum = {checksum}"
    return _let(
        "loose",
        f"from_json({prefixed}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if({is_valid}, {parsed}, NULL)",
    )


def parse_json_records(column: str, key: str, numeric_fields: Sequence[str]) -> Column:
    """Parse the array of records under ``key`` from the JSON object in ``column``.

    Returns null unless the input is a well-formed JSON object. Otherwise returns a struct whose
    ``records`` field is null if the array is missing. Each record has a string ``ds``, the
    ``numeric_fields`` (null if missing or not a JSON number), and a ``mistyped`` flag that is set
    if any numeric field has the wrong type, such as a quoted number.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the
    input is wrapped in a two-element array whose second element must parse to the input's checksum.
    """
    checksum = f"xxhash64({column})"
    wrapped = f"""concat('{{"pair":[', {column}, ',{{"checksum":', string({checksum}), '}}]}}')"""
    parsed = _parse_with_schema(
        wrapped,
        checksum,
        key,
        numeric_fields,
        _parse_as_strings(wrapped, checksum, key, numeric_fields),
    )
    return when(col(column).rlike(r"\A\s*\{"), F.expr(parsed))
