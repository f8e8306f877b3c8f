"""Data quality checks that rules can apply.

A check is a value object holding a failure condition and the evidence to report. A record fails
only when the condition is true, so a null result passes. Conditions such as ``when`` are Spark SQL
expressions over the record's columns and may use ``{{NOW}}``. A custom ``Check`` accepts either
SQL strings or PySpark ``Column``s.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

from sievehouse.functions.formulas import to_expression
from sievehouse.functions.numbers import as_amount, as_integer
from sievehouse.functions.sql import all_of, any_of, to_columns, literal, quoted
from sievehouse.functions.text import (
    as_boolean,
    blank,
    equals_any_ignore_case,
    format_key_values,
    malformed_id,
    present,
    is_unparseable,
    upper_trimmed,
)
from sievehouse.functions.times import TODAY, as_date, as_time
from sievehouse.operators.joins import join_lookup, prefilter_by_batch
from sievehouse.operators.latest import is_deleted
from sievehouse.operators.links import LINK, PARENT_DELETED, get_parent_ids
from sievehouse.operators.matching import find_duplicate_values
from sievehouse.specs import DEFAULT_SPEC, TableSpec

Tables = Mapping[str, DataFrame]

_PARENT_MISSING = f"{PARENT_DELETED} IS NULL"


@dataclass(frozen=True)
class Parent:
    """Joins records with a non-blank foreign key to their parent in ``table``, or in their own staged table.

    Adds ``_parent_deleted``, which is null when the parent is missing.
    """

    column: str
    table: str | None = None
    spec: TableSpec = DEFAULT_SPEC

    @property
    def wanted(self) -> str:
        return f"trim({self.column})"

    @property
    def offered(self) -> str:
        return f"trim({quoted(self.spec.id_column)})"

    def join(self, rows: DataFrame, staged: DataFrame, tables: Tables) -> DataFrame:
        parents = tables[self.table] if self.table else staged
        children = rows.filter(present(self.column)).withColumns(
            to_columns(**{LINK: self.wanted})
        )
        if rows is not staged:
            parents = prefilter_by_batch(parents, self.offered, children, LINK)
        return join_lookup(children, get_parent_ids(parents, self.spec), [LINK])


@dataclass(frozen=True)
class DuplicateLookup:
    """Keeps records whose value is duplicated in the staged table, and adds ``group_size``."""

    column: str

    @property
    def wanted(self) -> str:
        return upper_trimmed(self.column)

    offered = wanted

    def join(self, rows: DataFrame, staged: DataFrame, tables: Tables) -> DataFrame:
        join_key = self.wanted
        candidates = (
            staged
            if rows is staged
            else prefilter_by_batch(staged, join_key, rows, join_key)
        )
        duplicates = find_duplicate_values(
            candidates.withColumns(to_columns(_value=join_key)), ["_value"]
        )
        return join_lookup(
            rows.withColumns(to_columns(_value=join_key)),
            duplicates,
            ["_value"],
            "inner",
        )


@dataclass(frozen=True)
class Check:
    """A failure condition evaluated per record. Checks with equal ``needs`` share one scan and one join."""

    fails: str | Column
    evidence: str | Column
    needs: Parent | DuplicateLookup | None = None
    skip_if_empty: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "fails", to_expression(self.fails))
        object.__setattr__(self, "evidence", to_expression(self.evidence))

    @property
    def shows_dangling_link(self) -> bool:
        """Whether a failure's evidence is a foreign key value with no match in another table."""
        lookup = self.needs
        is_foreign_key = (
            isinstance(lookup, Parent)
            and bool(lookup.table)
            and self.evidence == lookup.column
        )
        return is_foreign_key and self.fails == _PARENT_MISSING

    def telling(self, parent_rows: DataFrame) -> DataFrame | None:
        """Return the new parent rows that can cause a failure, or None if they can only resolve failures."""
        if self.fails == PARENT_DELETED:
            return parent_rows.filter(is_deleted(parent_rows, self.needs.spec))
        return None if self.fails == _PARENT_MISSING else parent_rows

    def showing(self, **values: str) -> Check:
        """Return a copy of this check that reports the given key-value pairs as evidence."""
        return replace(self, evidence=format_key_values(**values))


@dataclass(frozen=True)
class QueryCheck:
    """A SQL query that returns record_id, exception_value, exception_details and etl_run_id.

    ``{{SOURCE_VIEW}}`` is a placeholder for the object's current rows; other tables are referenced by name.
    """

    query: str | None


@dataclass(frozen=True)
class InvalidCheck:
    """A configured check that cannot run. It is reported as an error without blocking other checks.

    If the only problem is a missing column (``awaits``), ``on_arrival`` builds the actual check from its name.
    """

    reason: str
    awaits: str | None = field(default=None, repr=False, compare=False)
    on_arrival: Callable[[str], Check] | None = field(
        default=None, repr=False, compare=False
    )


def _check(fail_condition: str, *columns: str) -> Check:
    evidence = (
        columns[0]
        if len(columns) == 1
        else format_key_values(**{name: name for name in columns})
    )
    return Check(fail_condition, evidence)


def not_blank(column: str) -> Check:
    """Check that the value is not null, empty or only spaces."""
    return _check(blank(column), column)


def not_null(column: str) -> Check:
    """Check that the value is not null. Unlike with ``not_blank``, an empty string passes."""
    return _check(f"{column} IS NULL", column)


def valid_datetime(*columns: str, formats: Sequence[str] = ()) -> Check:
    """Check that non-blank values are ISO dates or timestamps, or match one of ``formats``."""
    return _check(
        any_of(*(is_unparseable(name, as_time(name, formats)) for name in columns)),
        *columns,
    )


def valid_record_id(column: str) -> Check:
    """Check that non-blank values consist of 15 or 18 alphanumeric characters."""
    return _check(malformed_id(column), column)


def valid_boolean(column: str) -> Check:
    """Check that non-blank values can be parsed as booleans."""
    return _check(is_unparseable(column, as_boolean(column)), column)


def numeric(column: str, scale: int = 2) -> Check:
    """Check that non-blank values are plain decimals. Scientific notation fails."""
    return _check(is_unparseable(column, as_amount(column, scale=scale)), column)


def at_least(
    column: str,
    minimum: int = 0,
    *,
    strict: bool = False,
    when: str = "true",
    unparsed_fails: bool = False,
    scale: int = 2,
) -> Check:
    """Check that the amount is at least ``minimum``, or greater than it if ``strict``."""
    too_low = f"{as_amount(column, scale=scale)} {'<=' if strict else '<'} {minimum}"
    return _check(all_of(when, f"coalesce({too_low}, {unparsed_fails})"), column)


def integer_between(
    column: str,
    low: int | str,
    high: int | str,
    *,
    length: int | None = None,
    words: Sequence[str] = (),
    unparsed_fails: bool = True,
) -> Check:
    """Check that non-blank values are in ``words``, or are in-range integers with ``length`` digits if given."""
    is_invalid = (
        f"coalesce({as_integer(column)} NOT BETWEEN {low} AND {high}, {unparsed_fails})"
    )
    if length:
        is_invalid = any_of(is_invalid, f"length(trim({column})) <> {length}")
    return _check(
        all_of(
            present(column), f"NOT {equals_any_ignore_case(column, *words)}", is_invalid
        ),
        column,
    )


def allowed_values(
    column: str, values: Sequence[str], *, blank_fails: bool = True
) -> Check:
    """Check that the value is in ``values``, ignoring case and surrounding spaces."""
    not_allowed = f"NOT {equals_any_ignore_case(column, *values)}"
    return _check(
        not_allowed if blank_fails else all_of(present(column), not_allowed), column
    )


def pattern(
    column: str, *, like: Sequence[str] = ("%",), not_like: Sequence[str] = ()
) -> Check:
    """Check that trimmed non-blank values match a ``like`` pattern and no ``not_like`` pattern, ignoring case."""

    def matches_any(patterns: Sequence[str]) -> str:
        return any_of(
            *(
                f"trim({column}) ILIKE {literal(like_pattern)}"
                for like_pattern in patterns
            )
        )

    is_invalid = any_of(f"NOT {matches_any(like)}", matches_any(not_like))
    return _check(all_of(present(column), is_invalid), column)


def date_order(start: str, end: str) -> Check:
    """Check that ``start`` is not after ``end`` when both can be parsed."""
    return _check(f"{as_time(start)} > {as_time(end)}", start, end)


def not_greater(
    column: str,
    limit_col: str,
    *,
    factor: int = 1,
    when: str = "true",
    integers: bool = False,
) -> Check:
    """Check that ``column`` does not exceed ``factor`` times ``limit_col`` when both can be parsed."""
    parse = as_integer if integers else as_amount
    return _check(
        all_of(when, f"{parse(column)} > {factor} * {parse(limit_col)}"),
        column,
        limit_col,
    )


def columns_equal(left: str, right: str) -> Check:
    """Check that the columns are equal when both are non-blank, ignoring case and surrounding spaces."""
    return _check(f"{upper_trimmed(left)} <> {upper_trimmed(right)}", left, right)


def required(*columns: str, when: str = "true") -> Check:
    """Check that every column is non-blank."""
    return _check(all_of(when, any_of(*map(blank, columns))), *columns)


def any_required(*columns: str) -> Check:
    """Check that at least one of the columns is non-blank."""
    return _check(all_of(*map(blank, columns)), *columns)


def forbidden_combination(*conditions: str, show: Sequence[str]) -> Check:
    """Check that the conditions are not all true at once."""
    return _check(all_of(*conditions), *show)


def not_expired(end: str, *, when: str) -> Check:
    """Check that the end date is not before the run date."""
    return _check(all_of(when, f"{as_date(end)} < {TODAY}"), end)


def report_values(column: str) -> Check:
    """Report every non-blank value, for fields that have no list of allowed values yet."""
    return _check(present(column), column)


def foreign_key(
    column: str, table: str, *, skip_if_parent_empty: bool = False
) -> Check:
    """Check that a non-blank foreign key matches an id in any row of a raw table, including deleted rows.

    With ``skip_if_parent_empty``, the rule is deferred until that table has been loaded.
    """
    skip_if_empty = table if skip_if_parent_empty else None
    return Check(_PARENT_MISSING, column, Parent(column, table), skip_if_empty)


def parent_not_deleted(column: str, table: str) -> Check:
    """Check that no version of the parent record is marked as deleted, even if it was later restored."""
    return Check(PARENT_DELETED, column, Parent(column, table))


def parent_exists(column: str) -> Check:
    """Check that a non-blank foreign key matches a current record of the same object, in or outside the batch."""
    return Check(_PARENT_MISSING, column, Parent(column))


def unique(column: str) -> Check:
    """Check that non-blank values are unique, ignoring case. Every record in a duplicate group is reported."""
    return Check(
        "group_size > 1",
        format_key_values(Value=column, Count="group_size"),
        DuplicateLookup(column),
    )
