"""Tests for each check type and for error isolation between rules.

All addresses and invalid values are synthetic.
"""

from __future__ import annotations

import pytest

from sievehouse.crm.objects import RULE_PACKS
from sievehouse.frames import create_local_df
from sievehouse.operators import checks, joins
from sievehouse.operators.checks import InvalidCheck, Check, QueryCheck
from sievehouse.operators.evaluation import evaluate_rules, failures
from sievehouse.operators.latest import current, with_key_and_version
from sievehouse.operators.rules import (
    HIGH,
    Rule,
    assign_rule_ids,
    get_rule_by_name,
    select_rules,
)
from sievehouse.sources import catalog
from tests.support import day, make_raw_df, make_record_id, rows_of, version

ALL_RULES = [rule for pack in RULE_PACKS.values() for rule in pack]


def get_check_by_name(check_name: str) -> Check:
    return get_rule_by_name(ALL_RULES, check_name).check


def build_rules(*rule_checks) -> list[Rule]:
    return assign_rule_ids(
        [Rule("gift", f"R{n}", HIGH, check) for n, check in enumerate(rule_checks, 1)]
    )


CHECK_CASES = {
    "not blank": (checks.not_blank("v"), ["x", "\t"], [None, "", "  "]),
    "not null": (checks.not_null("v"), [""], [None]),
    "datetime": (
        checks.valid_datetime("v"),
        [None, "", "2026-07-28"],
        ["2026-02-30", "soon"],
    ),
    "formats": (
        checks.valid_datetime("v", formats=["dd/MM/yyyy"]),
        ["28/07/2026"],
        ["07/28/2026"],
    ),
    "boolean": (checks.valid_boolean("v"), [None, "TRUE", "0", "n"], ["t", "2"]),
    "numeric": (checks.numeric("v"), [None, "12.50", "-3"], ["1.2E7", "1,000", "NaN"]),
    "words": (
        checks.integer_between("v", 1, 31, words=["Last_Day"]),
        ["last_day", "1"],
        ["abc"],
    ),
    "list": (
        checks.allowed_values("v", ["In Use"]),
        [" in USE "],
        [None, "", "in  use"],
    ),
    "tiny negative": (get_check_by_name("SU-005"), ["-0.004", "abc"], ["-0.06"]),
    "day of month": (
        get_check_by_name("RD-006"),
        ["31", "last_day", "abc"],
        ["0", "32"],
    ),
    "failed payments": (
        get_check_by_name("RD-020"),
        ["1.0", None, " "],
        ["-1", "-0.0001", "abc"],
    ),
    "year": (
        get_check_by_name("CAM-015"),
        ["2000", " 2027 ", ""],
        ["1999", "2028", "26", "02026", "abcd"],
    ),
    "email": (
        get_check_by_name("CON-006"),
        ["a@example.org", None],
        ["a@example.o", "a b@example.org"],
    ),
    "url": (get_check_by_name("CAM-URL-001"), ["WWW.example.org", ""], ["example.org"]),
}


@pytest.mark.parametrize(
    ("check", "passing", "failing"), CHECK_CASES.values(), ids=CHECK_CASES
)
def test_check_flags_only_invalid_values(spark, check, passing, failing):
    rows = [
        version(n, 1, **{check.evidence: value})
        for n, value in enumerate(passing + failing)
    ]
    failures_df = failures(
        with_key_and_version(make_raw_df(spark, rows)), build_rules(check), day(1, 8)
    )
    assert [
        value for _, value in rows_of(failures_df, "record_id", "exception_value")
    ] == failing


@pytest.mark.parametrize("broadcast_keys", [1000, 0], ids=["small", "large"])
def test_foreign_key_and_uniqueness_checks_use_rows_outside_the_batch(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    history = [
        version(1, 1, code="a"),
        version(2, 2, code=" A ", parent=f" {make_record_id(1)} "),
        version(3, 2, parent=make_record_id(4)),
        version(4, 1, isdeleted="true"),
        version(4, 2, isdeleted="true"),
    ]
    raw_df = make_raw_df(spark, history)
    rules = build_rules(
        checks.parent_exists("parent"),
        checks.unique("code"),
        checks.foreign_key("parent", "raw_gift"),
        checks.parent_not_deleted("parent", "raw_gift"),
        checks.foreign_key("parent", "empty"),
        checks.foreign_key("parent", "empty", skip_if_parent_empty=True),
    )
    staged_df = current(raw_df)
    tables = {"raw_gift": raw_df, "empty": raw_df.limit(0)}
    evaluation = evaluate_rules(
        staged_df,
        rules,
        day(3),
        tables,
        batch=staged_df.filter(f"id > '{make_record_id(1)}'"),
    )
    assert rows_of(evaluation.failures, "rule_id", "record_id") == [
        (1, make_record_id(3)),
        (2, make_record_id(2)),
        (4, make_record_id(3)),
        (5, make_record_id(2)),
        (5, make_record_id(3)),
    ]
    assert evaluation.results[5].status == "DEFERRED"


def test_counts_are_correct_for_many_rules_and_always_passing_rules(spark):
    staged_df = with_key_and_version(
        make_raw_df(spark, [version(n, 1, v=str(n)) for n in range(30)])
    )
    rules = build_rules(*(checks.at_least("v", minimum) for minimum in range(25)))
    evaluation = evaluate_rules(staged_df, rules, day(2), list_checked=True)
    assert [result.failed_count for result in evaluation.results] == list(range(25))
    assert rows_of(evaluation.failures) == rows_of(failures(staged_df, rules, day(2)))
    assert rows_of(evaluation.checked.rows, "record_id") == [
        make_record_id(n) for n in range(30)
    ]
    (passing_result,) = evaluate_rules(
        staged_df, build_rules(Check("false", "v")), day(2)
    ).results
    assert (passing_result.rows_checked, passing_result.failed_count) == (30, 0)


def test_rule_error_does_not_affect_other_rules(spark):
    select_template = "SELECT {} record_id, v exception_value, 'why' exception_details, '1.0' etl_run_id"
    from_clause = " FROM {{SOURCE_VIEW}}"
    rules = build_rules(
        checks.numeric("v"),
        QueryCheck(select_template.format("NULL") + from_clause + " -- every row\n;"),
        checks.not_blank("no_such_column"),
        Check("CAST(v AS INT) > 0", "v"),
        checks.foreign_key("v", "no_such_table"),
        InvalidCheck("unmapped"),
        QueryCheck(" "),
        QueryCheck("DROP VIEW precious"),
        QueryCheck(
            select_template.format("id") + from_clause + " WHERE CAST(v AS INT) > 0"
        ),
    )
    spark.range(1).createOrReplaceTempView("precious")
    staged_df = current(
        make_raw_df(spark, [version(1, 1, v="1"), version(2, 1, v="x")])
    )
    evaluation = evaluate_rules(staged_df, rules, day(2))
    assert [result.status for result in evaluation.results] == ["FAIL"] * 2 + [
        "ERROR"
    ] * 7
    assert rows_of(
        evaluation.failures, "rule_id", "record_id", "exception_value", "etl_run_id"
    ) == [
        (1, make_record_id(2), "x", 1),
        (2, "[NULL_ID]", "x", None),
    ]
    assert spark.catalog.dropTempView("precious")


def test_query_checks_use_ansi_sql_regardless_of_session_config(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    conditions = {
        """ "v" = 'Planned' """: "Planned",
        r"v = 'a\b'": r"a\b",
        "v = 'c:\\'": "c:\\",
        "v = 'it''s'": "it's",
        "v = '${x}'": "${x}",
    }
    query = "SELECT id record_id, v exception_value, '' exception_details, 1 etl_run_id FROM {{SOURCE_VIEW}} WHERE "
    rules = build_rules(
        *(
            QueryCheck(query + condition)
            for condition in [*conditions, "CAST(v AS INT) > 0"]
        )
    )
    staged_df = current(
        make_raw_df(
            spark,
            [version(n, 1, v=v) for n, v in enumerate([*conditions.values(), "its"])],
        )
    )
    evaluation = evaluate_rules(staged_df, rules, day(2))
    assert rows_of(evaluation.failures, "rule_id", "exception_value") == list(
        enumerate(conditions.values(), 1)
    )
    assert evaluation.results[-1].status == "ERROR"


def test_catalog_rules_apply_only_confirmed_field_mappings(spark):
    def make_entry(
        rule_id: int, target_column: str, object_name: str = "gift", active: bool = True
    ) -> dict:
        return {
            "rule_id": rule_id,
            "object_name": object_name,
            "target_column": target_column,
            "is_active": active,
        }

    entries_df = create_local_df(
        spark,
        [
            make_entry(1, "a"),
            make_entry(2, "Town"),
            make_entry(3, " B "),
            make_entry(4, "a", "Gift"),
            make_entry(5, "", active=False),
        ],
        "rule_id int, object_name string, target_column string, is_active boolean",
    ).selectExpr(
        "*",
        "' not_null' check_type",
        "'R' check_name",
        "'LOW' severity",
        "'' description",
    )
    glossary_df = spark.sql(
        """VALUES (1, 'gift', 'a', 'b', 'confirmed '), (2, 'gift', 'Town', 'b', 'Pending')
           AS t(field_mapping_id, object_name, business_field, api_field, mapping_status)"""
    )
    raw_tables = {"gift": make_raw_df(spark, [], ("a", "b"))}
    rules = catalog.resolve_rules(
        catalog.get_active_entries(entries_df),
        raw_tables,
        catalog.get_confirmed_mappings(glossary_df),
    )
    assert [
        (r.rule_id, r.is_broken)
        for object_rules in rules.values()
        for r in object_rules
    ] == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert catalog.get_covered_checks(rules["gift"], ["a", "b"]) == [("b", "NOT_NULL")]
    assert select_rules(rules, rule_id=4) == {"Gift": rules["Gift"]}
    with pytest.raises(ValueError, match="no active rule"):
        select_rules(rules, "gift", 4)
