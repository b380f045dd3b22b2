"""Strict parsing of JSON response bodies that may be truncated, off-schema or not JSON at all.

Spark stops reading after the first JSON value. To detect trailing content, the body is parsed as
the first element of an array whose second element, a sentinel, is reached only if nothing follows
the body. The sentinel is the hash of the body, so the body cannot spoof it.

Spark would also reformat numbers, so they are quoted before parsing to preserve the original text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorcast.functions.sql import literal
from floorcast.operators.frames import evaluate_once, with_expressions

_STRING_CONTENT = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_FILLER_CHARS = r'[^"0123456789-]*'
_NON_NUMERIC_SPAN = rf'{_FILLER_CHARS}+(?:"{_STRING_CONTENT}"{_FILLER_CHARS})*+'
_NEXT_NUMBER_PATTERN = rf"\G({_NON_NUMERIC_SPAN})({_NUMBER})(?=[ \t\r\n]*+[,\]}}])"
_END_SENTINEL = "string(xxhash64(body))"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', '_corrupt')"""


def _replace_string_prefixes(json_expr: str, old_prefix: str, new_prefix: str) -> str:
    """Build an expression that replaces the prefix of every JSON string, including object keys."""
    pattern = f'"{old_prefix}({_STRING_CONTENT})"'
    return f"""regexp_replace({json_expr}, {literal(pattern)}, '"{new_prefix}$1"')"""


def _parse_string_array(json_expr: str) -> str:
    return f"from_json({json_expr}, 'array<string>')"


@dataclass(frozen=True)
class TextArray:
    """A JSON member that holds an array of strings, or an array of such arrays if `nested`.

    Every `path` segment except the last names an array of objects, whose first element is used.
    """

    path: tuple[str, ...]
    nested: bool = False

    @property
    def field(self) -> str:
        """The DDL field definition of this member in the body's schema."""
        *parents, name = self.path
        field_ddl = (
            f"{name}: {'array<array<string>>' if self.nested else 'array<string>'}"
        )
        for parent in reversed(parents):
            field_ddl = f"{parent}: array<struct<{field_ddl}>>"
        return field_ddl

    def of_structs(self, parsed_expr: str) -> str:
        for name in self.path:
            parsed_expr = f"get({parsed_expr}, 0).{name}"
        return parsed_expr

    def of_text(self, json_expr: str) -> str:
        """Build an expression that extracts this member from any valid JSON object, level by level.

        For a string-typed field, the parser returns the content of a string but the raw JSON of any
        other value. To distinguish the two, every string is temporarily prefixed with an underscore.
        """
        value_expr = _replace_string_prefixes(json_expr, "", "_")
        for name in self.path:
            array_expr = _parse_string_array(
                f"from_json({value_expr}, '_{name} string')._{name}"
            )
            value_expr = f"get({array_expr}, 0)"
        strip_prefix = f"cell -> if(cell LIKE r'\\_%', substr(cell, 2), {_replace_string_prefixes('cell', '_', '')})"
        if self.nested:
            return f"transform({array_expr}, entry -> transform({_parse_string_array('entry')}, {strip_prefix}))"
        return f"transform({array_expr}, {strip_prefix})"


def _parse_body(*fields: str) -> str:
    wrapped_json = (
        f"""concat('{{"items":[', _json, ',{{"_end":"', {_END_SENTINEL}, '"}}]}}')"""
    )
    schema = (
        f"items array<struct<{', '.join([*fields, '_end: string'])}>>, _corrupt string"
    )
    return f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _is_complete_json(parsed_expr: str) -> str:
    is_valid = (
        f"{parsed_expr}._corrupt IS NULL AND get({parsed_expr}.items, 0) IS NOT NULL"
    )
    return f"({is_valid} AND get({parsed_expr}.items, 1)._end <=> {_END_SENTINEL})"


def read_members(payloads_df: DataFrame, **members: TextArray) -> DataFrame:
    """Add a column per member and a `complete` flag, true if `body` is exactly one JSON object.

    A member is null if it is missing or not an array, or if the body is not complete. Numbers are
    read as strings, duplicate keys resolve to the last value, and an element of the wrong type
    becomes null without affecting the others. Only bodies that do not match the schema are reparsed.
    """
    parsed_df = evaluate_once(
        payloads_df,
        _json=f"""regexp_replace(body, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')""",
        _typed=_parse_body(*(member.field for member in members.values())),
    )
    reparsed_df = evaluate_once(
        with_expressions(parsed_df, _fits=_is_complete_json("_typed")),
        _bare=f"if(_fits, NULL, {_parse_body()})",
    )
    member_exprs = {
        name: f"""CASE WHEN _fits THEN {member.of_structs("_typed.items")}
                       WHEN complete THEN {member.of_text("_json")} END"""
        for name, member in members.items()
    }
    validated_df = with_expressions(
        reparsed_df, complete=f"_fits OR {_is_complete_json('_bare')}"
    )
    return with_expressions(validated_df, **member_exprs).drop(
        "_json", "_typed", "_fits", "_bare"
    )
