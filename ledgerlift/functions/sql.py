"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str) -> str:
    """Quote ``value`` as a string literal, escaped to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def map_lookup(key: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up ``key`` in a small, static ``mapping``, using ``default`` for missing or null keys."""
    if not mapping:
        return literal(default)
    entries = literals(part for entry in mapping.items() for part in entry)
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def named(columns: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to aliased expressions."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def stack_rows(column_names: str, rows: Iterable[Iterable[str]]) -> str:
    """Build a ``stack`` expression that emits ``rows`` with comma-separated ``column_names``."""
    values = [", ".join(row) for row in rows]
    return f"stack({len(values)}, {', '.join(values)}) AS ({column_names})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for DataFrame methods that require them."""
    return [expr(expression) for expression in expressions]
