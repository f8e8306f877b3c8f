"""Tests for multi-select fields, comparing every short combination against a reference implementation."""

from __future__ import annotations

from itertools import product

from sievehouse.functions.formulas import with_formula_columns
from sievehouse.operators import choices
from sievehouse.operators.evaluation import failures
from sievehouse.operators.latest import with_key_and_version
from sievehouse.operators.rules import LOW, Rule
from tests.support import day, make_raw_df, make_record_id, rows_of, version

PARTS = ["", " ", "a", "A", " a", "É", "é ", "b\t"]
FIELDS = [
    None,
    *(";".join(parts) for count in (1, 2, 3) for parts in product(PARTS, repeat=count)),
]


def reference_choices(field: str | None) -> list[str]:
    first_seen = {}
    for part in (field or "").split(";"):
        first_seen.setdefault(part.strip(" ").lower(), part.strip(" "))
    return list(filter(None, first_seen.values()))


def test_checks_and_fix_match_reference_implementation(spark):
    staged_df = with_key_and_version(
        make_raw_df(
            spark, [version(n, 1, tags=field) for n, field in enumerate(FIELDS)]
        )
    )
    rules = [
        Rule("fund", "TIDY", LOW, choices.well_formed_choices("tags")),
        Rule("fund", "LISTED", LOW, choices.allowed_choices("tags", ["A ", "b"])),
    ]
    expected_failures, expected_fixes = [], []
    for n, field in enumerate(FIELDS):
        if disallowed := [
            choice
            for choice in reference_choices(field)
            if choice.lower() not in ("a", "b")
        ]:
            expected_failures.append(
                ("LISTED", make_record_id(n), ";".join(disallowed))
            )
        if (field or "").strip(" ") and field != (
            normalized := ";".join(reference_choices(field))
        ):
            expected_failures.append(("TIDY", make_record_id(n), field))
            expected_fixes.append((make_record_id(n), normalized))
    assert rows_of(
        failures(staged_df, rules, day(1)), "check_name", "record_id", "exception_value"
    ) == sorted(expected_failures)

    fix = choices.build_choices_fix("TIDY", "tags")
    assert (
        rows_of(
            with_formula_columns(staged_df, [(fix.when, fix.value)]).filter(fix.when),
            "id",
            fix.value,
        )
        == expected_fixes
    )


def test_rule_signature_changes_only_when_allowed_values_differ(spark):
    allowed_lists = (["a", "b"], ["B", "a"], ["a", "c"])
    original, equivalent, changed = (
        Rule("fund", "X", LOW, choices.allowed_choices("tags", allowed)).signature
        for allowed in allowed_lists
    )
    assert original == equivalent != changed
