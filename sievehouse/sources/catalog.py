"""Load user-defined rules from a catalog table and resolve them against field mappings and raw tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row

from sievehouse.frames import collect_config_rows
from sievehouse.functions.sql import all_of, quoted
from sievehouse.functions.text import equals_any_ignore_case, present
from sievehouse.operators import checks
from sievehouse.operators.checks import InvalidCheck, Check, QueryCheck
from sievehouse.operators.rules import Rule

BUILT_IN_CHECKS = {
    "NOT_NULL": checks.not_blank,
    "VALID_RECORD_ID": checks.valid_record_id,
    "VALID_DATETIME": checks.valid_datetime,
    "VALID_BOOLEAN": checks.valid_boolean,
}
CUSTOM_SQL = "CUSTOM_SQL"
RUNNABLE_TYPES = (*BUILT_IN_CHECKS, CUSTOM_SQL)

FieldMappings = Mapping[tuple[str, str], str]


def get_confirmed_mappings(field_mapping_df: DataFrame) -> FieldMappings:
    """Map each (object, business field) pair to its manually confirmed column, preferring the oldest mapping."""
    is_usable = all_of(
        equals_any_ignore_case("mapping_status", "Confirmed"), present("api_field")
    )
    rows = collect_config_rows(field_mapping_df.filter(is_usable))
    rows_by_id_desc = sorted(rows, key=lambda row: row.field_mapping_id, reverse=True)
    return {
        (row.object_name, row.business_field): row.api_field for row in rows_by_id_desc
    }


def get_active_entries(
    catalog_df: DataFrame, check_types: Collection[str] = RUNNABLE_TYPES
) -> list[Row]:
    """Return the active catalog entries of the given check types, regardless of approval status."""
    active_df = catalog_df.filter(
        all_of("is_active", equals_any_ignore_case("check_type", *check_types))
    )
    return sorted(collect_config_rows(active_df), key=lambda row: row.rule_id)


def get_rule_severities(catalog_df: DataFrame) -> dict[int, str]:
    """Map each rule ID to its severity, including inactive rules."""
    return dict(collect_config_rows(catalog_df.select("rule_id", "severity")))


def resolve_rules(
    entries: Iterable[Row],
    raw_tables: Mapping[str, DataFrame],
    field_mappings: FieldMappings | None = None,
) -> dict[str, list[Rule]]:
    """Resolve catalog entries into rules by object. A confirmed mapping overrides a column of the same name.

    A rule whose table or column is missing gets an ``InvalidCheck``, so that runs report it. A built-in
    check becomes runnable in the refresh or micro-batch that adds its column.
    """
    rules = defaultdict(list)
    for entry in entries:
        check = _resolve_check(
            entry, raw_tables.get(entry.object_name), field_mappings or {}
        )
        rules[entry.object_name].append(
            Rule(
                entry.object_name,
                entry.check_name,
                entry.severity,
                check,
                entry.description,
                entry.rule_id,
            )
        )
    return dict(rules)


def get_covered_checks(
    rules: Iterable[Rule], columns: Iterable[str]
) -> list[tuple[str, str]]:
    """Return the (column, built-in check type) pairs already covered by one object's rules."""
    covered = {rule.check for rule in rules}
    return [
        (name, kind)
        for name in columns
        for kind in BUILT_IN_CHECKS
        if _build_built_in_check(kind, name) in covered
    ]


def _build_built_in_check(check_type: str, column: str) -> Check:
    return BUILT_IN_CHECKS[check_type](f"CAST({quoted(column)} AS STRING)")


def _resolve_check(
    entry: Row, raw_df: DataFrame | None, field_mappings: FieldMappings
) -> Check | QueryCheck | InvalidCheck:
    check_type = entry.check_type.strip(" ").upper()
    missing_table_error = f"{entry.object_name} has no raw table"
    if check_type == CUSTOM_SQL:
        return (
            InvalidCheck(missing_table_error)
            if raw_df is None
            else QueryCheck(entry.rule_definition)
        )
    target = (
        field_mappings.get(
            (entry.object_name, entry.target_column), entry.target_column
        )
        or ""
    )
    name = target.strip(" ").lower()
    build_check = partial(_build_built_in_check, check_type)
    if raw_df is None:
        return InvalidCheck(missing_table_error, name, build_check)
    column = {raw_column.lower(): raw_column for raw_column in raw_df.columns}.get(name)
    if column is None:
        return InvalidCheck(
            f"{entry.object_name} has no column {target!r} and no mapping for it",
            name,
            build_check,
        )
    return build_check(column)
