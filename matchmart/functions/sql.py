"""Helpers for building SQL expression strings, which need only one JVM call regardless of length."""

from __future__ import annotations

from collections.abc import Mapping


def literal_sql(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` from a mapping of field names to SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal_sql(name)}, {sql}" for name, sql in fields.items())
        + ")"
    )


def case_when_sql(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the label of the first true condition, or null if none is true."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {sql} THEN {literal_sql(label)}" for label, sql in conditions.items()
        )
        + " END"
    )


def bind_sql(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so `value` is evaluated once however often it is referenced."""
    return f"aggregate(array(), {value}, (unchanged, nothing) -> unchanged, {name} -> {body})"
