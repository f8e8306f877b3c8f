"""Helpers for building SQL expression strings and converting them to ``Column``s."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def literal(value: str | int | bool | datetime | None) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"timestamp_micros({micros(value)})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def named(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def to_columns(**expressions: str) -> dict[str, Column]:
    """Convert expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def all_of(*conditions: str) -> str:
    return (
        "(" + " AND ".join(f"({cond})" for cond in conditions) + ")"
        if conditions
        else "true"
    )


def any_of(*conditions: str) -> str:
    return (
        "(" + " OR ".join(f"({cond})" for cond in conditions) + ")"
        if conditions
        else "false"
    )


def is_not_true(condition: str) -> str:
    """Check whether the condition is false or null."""
    return f"(({condition}) IS NOT TRUE)"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate. Empty ``choices`` yields ``false`` rather than invalid SQL."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def first_match(
    cases: Mapping[str | int, str], otherwise: str | int | None = None
) -> str:
    """Build a ``CASE`` that returns the label of the first true condition. ``cases`` maps labels to conditions."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matches(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array of the values from the (condition, value) pairs whose condition is true.

    This also keeps a long list of conditions out of the single method generated by whole-stage codegen.
    A dozen rules would make that method too large for the JVM to JIT-compile, and much slower.
    """
    return f"array_compact(array({', '.join(f'IF({cond}, {value}, NULL)' for cond, value in cases)}))"


def percentage(
    numerator: str, denominator: str, precision: int = 12, scale: int = 4
) -> str:
    """Compute a percentage using exact decimal arithmetic. Returns null if ``denominator`` is zero."""
    percent = f"100 * CAST({numerator} AS DECIMAL(20, 0)) / nullif({denominator}, 0)"
    return f"CAST({percent} AS DECIMAL({precision}, {scale}))"
