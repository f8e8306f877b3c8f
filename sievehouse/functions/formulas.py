"""Support for PySpark ``Column``s as conditions and values in checks, fixes and alerts.

The library composes SQL expression strings. A ``Column`` is wrapped in a ``Formula``, whose string value
is the name of a temporary column that ``with_formula_columns`` adds just before the expression is used.
Column-based checks therefore share a single scan with all other checks, and Catalyst compiles them together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sievehouse.functions.sql import any_of, to_columns, literal

_PREFIX = "_formula_"
_RUN_TIME_COLUMN = f"{_PREFIX}run_time"
_numbers = count()

# Match lambda parameters, window functions and opaque expressions (UDFs and raw arrays) in a Column's repr.
_LAMBDA_PARAM_PATTERN = r"(?<!['\w])[xyz]_\d+(?!['\w])"
_LAMBDA_DECLARATION_RE = re.compile(
    rf"{_LAMBDA_PARAM_PATTERN}(?=(?:, [xyz]_\d+)*\)? -> )"
)
_WINDOW_FUNCTION_RE = re.compile(r"\) OVER \(")
_OPAQUE_EXPRESSION_RE = re.compile(
    r"columnnodeexpression\(|\[(?:[A-Z]|L[\w.$]+;)@[0-9a-f]+"
)


class Formula(str):
    """A row-level ``Column`` with a ``signature`` that is stable across sessions.

    The signature is derived from the column's repr, so it changes when the logic does. Opaque expressions
    such as UDFs need an explicit ``version`` instead, which the author must bump on every change.
    """

    column: Column
    signature: str

    def __new__(cls, column: Column, version: str | None = None) -> Formula:
        column_repr = repr(column)
        if _WINDOW_FUNCTION_RE.search(column_repr):
            raise ValueError(
                "a window would see only the changed records; use unique, parent_exists or a query"
            )
        if version is None and _OPAQUE_EXPRESSION_RE.search(column_repr):
            raise ValueError(
                "edits of a UDF or a binary value cannot be seen; use Formula(column, version=...)"
            )
        formula = super().__new__(cls, f"{_PREFIX}{next(_numbers)}")
        formula.column = column
        formula.signature = (
            _renumber_lambda_params(column_repr)
            if version is None
            else f"version {version}"
        )
        return formula

    def __repr__(self) -> str:
        return f"Formula({self.signature})"


def to_expression(value: str | Column) -> str:
    """Wrap a ``Column`` in a ``Formula``. Strings are returned unchanged."""
    return Formula(value) if isinstance(value, Column) else value


def run_time() -> Column:
    """Return the run timestamp for checks, reviews and alerts. This is the ``Column`` equivalent of ``{{NOW}}``."""
    return col(_RUN_TIME_COLUMN)


def with_formula_columns(
    df: DataFrame, cases: Iterable[tuple[str, str]], now: datetime | None = None
) -> DataFrame:
    """Add a column for each ``Formula`` in the (condition, value) pairs.

    A value is evaluated only where its condition is true, so it adds no cost and cannot raise on
    other rows. Python UDFs are the exception: Spark evaluates them on every row.
    """
    cases = [case for case in cases if any(isinstance(expr, Formula) for expr in case)]
    if cases and now is not None:
        df = df.withColumns(to_columns(**{_RUN_TIME_COLUMN: literal(now)}))
    return _with_value_columns(
        _with_value_columns(df, [("true", condition) for condition, _ in cases]), cases
    )


def drop_formula_columns(df: DataFrame) -> DataFrame:
    """Drop the temporary columns added by ``with_formula_columns``."""
    formula_columns = [name for name in df.columns if name.startswith(_PREFIX)]
    return df.drop(*formula_columns) if formula_columns else df


def _with_value_columns(df: DataFrame, cases: Iterable[tuple[str, str]]) -> DataFrame:
    guards = defaultdict(list)
    for condition, value in cases:
        if isinstance(value, Formula):
            guards[value].append(condition)
    columns = {
        str(formula): when(F.expr(any_of(*conds)), formula.column)
        for formula, conds in guards.items()
    }
    return df.withColumns(columns) if columns else df


def _renumber_lambda_params(column_repr: str) -> str:
    """Renumber lambda parameters from 0 within a formula, since Spark numbers them across the whole session."""
    aliases = {
        name: f"${i}"
        for i, name in enumerate(
            dict.fromkeys(_LAMBDA_DECLARATION_RE.findall(column_repr))
        )
    }
    return re.sub(
        _LAMBDA_PARAM_PATTERN,
        lambda match: aliases.get(match[0], match[0]),
        column_repr,
    )
