"""Checks and a fix for multi-select fields stored as semicolon-delimited strings.

They are built from PySpark ``Column``s, so creating them requires an active SparkSession. Choices are
compared ignoring case and surrounding spaces, and a blank field has no choices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    lower,
    size,
    split,
    transform,
    trim,
)

from sievehouse.operators.checks import Check
from sievehouse.operators.fixes import Fix

SEPARATOR = ";"


def well_formed_choices(column: str) -> Check:
    """Check for empty, padded or duplicate choices, which make filters miss or double-count the record."""
    return Check(_needs_normalization(column), col(column))


def allowed_choices(column: str, values: Sequence[str]) -> Check:
    """Check that every choice is in ``values``, and report the invalid choices as evidence."""
    allowed = sorted({value.strip(" ").lower() for value in values})
    invalid_choices = F.filter(
        _parse_choices(column), lambda choice: ~lower(choice).isin(allowed)
    )
    return Check(size(invalid_choices) > 0, array_join(invalid_choices, SEPARATOR))


def build_choices_fix(check_name: str, column: str) -> Fix:
    """Build a fix for ``well_formed_choices`` failures, keeping each choice's first position and spelling."""
    return Fix(
        check_name,
        column,
        _normalize_choices(column),
        when=_needs_normalization(column),
    )


def _parse_choices(column: str) -> Column:
    parts = transform(split(column, SEPARATOR), lambda part: trim(part))
    lowercased = transform(parts, lambda part: lower(part))
    return F.filter(
        parts,
        lambda part, index: (part != "")
        & (array_position(lowercased, lower(part)) == index + 1),
    )


def _normalize_choices(column: str) -> Column:
    return array_join(_parse_choices(column), SEPARATOR)


def _needs_normalization(column: str) -> Column:
    return (trim(column) != "") & (col(column) != _normalize_choices(column))
