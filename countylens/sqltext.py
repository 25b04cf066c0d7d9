"""Quoting and literal formatting for SQL generated from column names, paths and fitted values."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column, table or database name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Format a string literal. Dollar signs are escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float) -> str:
    """Format a finite number as a double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> str:
    """Format finite numbers as an array literal."""
    return f"array({', '.join(map(double, values))})"
