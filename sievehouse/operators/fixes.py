"""Automatic data fixes that need no manual review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from sievehouse.functions.formulas import (
    to_expression,
    with_formula_columns,
    drop_formula_columns,
)
from sievehouse.functions.sql import to_columns, literal, quoted

FIXED_BY = "fixed_by"


@dataclass(frozen=True)
class Fix:
    """A fix for one rule's failures that sets ``column`` to ``value`` where ``when`` is true.

    ``value`` and ``when`` are SQL strings or PySpark ``Column``s, evaluated after earlier fixes.
    """

    check_name: str
    column: str
    value: str | Column
    when: str | Column = "true"
    active: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "value", to_expression(self.value))
        object.__setattr__(self, "when", to_expression(self.when))


def apply_fixes(rows: DataFrame, fixes: Sequence[Fix]) -> DataFrame:
    """Apply fixes in order. ``fixed_by`` lists the check names of the fixes that changed the row."""
    flags = {}
    for index, fix in enumerate(fixes):
        column = quoted(fix.column)
        flag = f"_fixed_{index}"
        rows = with_formula_columns(rows, [(fix.when, fix.value)])
        rows = rows.withColumns(
            to_columns(_mended=f"IF({fix.when}, {fix.value}, {column})")
        )
        rows = rows.withColumns(to_columns(**{flag: f"NOT _mended <=> {column}"}))
        rows = rows.withColumns(to_columns(**{fix.column: "_mended"}))
        flags[flag] = f"IF({flag}, array({literal(fix.check_name)}), array())"
    check_names = (
        f"concat({', '.join(['CAST(array() AS ARRAY<STRING>)', *flags.values()])})"
    )
    return (
        drop_formula_columns(rows)
        .withColumns(to_columns(**{FIXED_BY: check_names}))
        .drop("_mended", *flags)
    )
