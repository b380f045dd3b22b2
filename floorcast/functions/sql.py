"""Helpers for building SQL literals and combining expression strings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | date | None


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal; floats become doubles with no precision loss."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def alias_exprs(**expressions: str) -> list[str]:
    """Return aliased expression strings for `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def alias_agg_columns(**expressions: str) -> list[Column]:
    """Return aliased columns for `agg`."""
    return [F.expr(expression) for expression in alias_exprs(**expressions)]


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct_of(expressions: Iterable[str]) -> str:
    return f"struct({', '.join(expressions)})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def lookup(key: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up `key` in a small map literal, returning null if it is absent."""
    entries = ", ".join(literal(part) for entry in mapping.items() for part in entry)
    return f"try_element_at(map({entries}), {key})"


def any_null(columns: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{column} IS NULL" for column in columns) + ")"


def sum_of(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced expression tree; Spark plans a long chain of + very slowly."""
    terms = list(terms)
    mid = len(terms) // 2
    return (
        f"({sum_of(terms[:mid])} + {sum_of(terms[mid:])})" if mid else f"({terms[0]})"
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true in each row, treating null as false."""
    return sum_of(f"if({condition}, 1, 0)" for condition in conditions)
