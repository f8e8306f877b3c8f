"""Tests for checks, fixes and cleaning steps defined as PySpark Column expressions."""

from __future__ import annotations

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    lit,
    lower,
    pandas_udf,
    rand,
    split,
    to_timestamp,
    trim,
    upper,
)

from sievehouse.functions.formulas import Formula, run_time
from sievehouse.operators import checks
from sievehouse.operators.analysis import count_violations_by_year
from sievehouse.operators.checks import Check, DuplicateLookup
from sievehouse.operators.cleaning import AlertRule, CleanSpec, cleaned, build_alerts
from sievehouse.operators.evaluation import evaluate_rules, failures
from sievehouse.operators.fixes import FIXED_BY, Fix
from sievehouse.operators.latest import with_key_and_version
from sievehouse.operators.rules import ERROR, FAIL, LOW, Rule, assign_rule_ids
from sievehouse.plans.checking import Checker, read_all_exceptions
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.fixing import FixRunner
from sievehouse.plans.landing import land_delivery
from sievehouse.plans.objects import ObjectPlan
from sievehouse.plans.refresh import refresh
from sievehouse.specs import DELETED
from tests.support import day, make_raw_df, make_record_id, rows_of, spark_jobs, version


@pytest.fixture
def staged(spark):
    """Return a factory that builds a staged DataFrame with one row per ``size`` value, numbered from 1."""
    return lambda *sizes: with_key_and_version(
        make_raw_df(
            spark, [version(n, n, size=size) for n, size in enumerate(sizes, 1)]
        )
    )


def make_rules(*rule_checks: Check) -> list[Rule]:
    return assign_rule_ids(
        [
            Rule("gift", f"G-{number}", LOW, check)
            for number, check in enumerate(rule_checks, 1)
        ]
    )


def make_contains_check(word: str) -> Check:
    return Check(exists(split("size", ";"), lambda part: part == word), upper("size"))


def test_column_checks_match_sql_checks_without_extra_jobs(spark, staged):
    df = staged("1", "12", "a;b", None, "", "12")
    column_rules = make_rules(
        Check(col("size").try_cast("int") > 5, col("size")),
        make_contains_check("b"),
        Check(to_timestamp("systemmodstamp") > run_time(), run_time()),
        Check(col("group_size") > 1, "size", DuplicateLookup("size")),
    )
    sql_rules = make_rules(
        Check("try_cast(size AS INT) > 5", "size"),
        Check("array_contains(split(size, ';'), 'b')", "upper(size)"),
        Check("to_timestamp(systemmodstamp) > {{NOW}}", "{{NOW}}"),
        Check("group_size > 1", "size", DuplicateLookup("size")),
    )
    expected = rows_of(failures(df, sql_rules, day(4)))
    assert len(expected) == 7
    assert rows_of(failures(df, column_rules, day(4))) == expected
    assert rows_of(evaluate_rules(df, column_rules, day(4)).failures) == expected
    with spark_jobs(spark) as column_rule_jobs:
        evaluate_rules(df, column_rules[:3], day(4))
    with spark_jobs(spark) as single_sql_rule_jobs:
        evaluate_rules(df, sql_rules[:1], day(4))
    assert len(column_rule_jobs) == len(single_sql_rule_jobs)


def test_column_errors_are_limited_to_evaluated_rows_and_isolated_per_rule(staged):
    size_as_int = col("size").cast("int")
    df = staged("7", "x")
    raising_check = Check(size_as_int > 5, "size")
    missing_column_check = Check(col("absent") > 5, "size")
    evaluation = evaluate_rules(
        df,
        make_rules(
            raising_check,
            missing_column_check,
            Check(col("size").rlike("^[0-9]$"), size_as_int + 1),
        ),
        day(9),
    )
    assert [result.status for result in evaluation.results] == [ERROR, ERROR, FAIL]
    assert rows_of(evaluation.failures, "record_id", "exception_value") == [
        (make_record_id(1), "8")
    ]

    batch_df = df.withColumn(DELETED, col("size") == "x")
    (result,) = evaluate_rules(
        df, make_rules(raising_check), day(9), batch=batch_df
    ).results
    assert result.failed_count == 1


@pytest.mark.usefixtures("spark")
def test_signature_depends_only_on_check_logic():
    def get_signature(condition) -> str:
        return make_rules(Check(condition, rand()))[0].signature

    def build_conditions() -> list:
        parts = split("size", ";")
        return [
            exists(parts, lambda part: part == "a"),
            exists(parts, lambda part: part == "b"),
            exists(parts, lambda x: exists(parts, lambda y: x < y)),
            exists(parts, lambda x: exists(parts, lambda y: y < x)),
            F.size(F.filter(parts, lambda part, index: part == index)) > 0,
            col("size").cast("int") > 1,
            col("size").try_cast("int") > 1,
            col("size") > 1,
            col("size") > "1",
            col("x_1").isNull(),
            col("x_2").isNull(),
        ]

    signatures, rebuilt_signatures = (
        list(map(get_signature, build_conditions())) for _ in range(2)
    )
    assert signatures == rebuilt_signatures and len(set(signatures)) == len(signatures)


def test_rejects_unsupported_expressions_and_unversioned_udfs(staged):
    @pandas_udf("boolean")
    def is_title(values: pd.Series) -> pd.Series:
        return values.str.istitle()

    for column in (
        is_title("size"),
        col("size") == b"x",
        count("*").over(Window.partitionBy("size")) > 1,
    ):
        with pytest.raises(ValueError):
            Check(column, "size")
    original, redeclared, edited = (
        make_rules(Check(Formula(is_title("size"), udf_version), "size"))
        for udf_version in "112"
    )
    assert original[0].signature == redeclared[0].signature != edited[0].signature

    same_version_rules = make_rules(
        original[0].check, Check(Formula(~is_title("size"), "1"), "size")
    )
    failures_df = evaluate_rules(
        staged("Big", "small"), same_version_rules, day(9)
    ).failures
    assert rows_of(failures_df, "check_name", "exception_value") == [
        ("G-1", "Big"),
        ("G-2", "small"),
    ]


def test_rule_is_flagged_for_rescan_only_when_its_condition_changes(warehouse, staged):
    df = staged("a;b", "c")
    Checker(warehouse, "gift", make_rules(make_contains_check("b"))).incremental(
        df, warehouse.new_run()
    )
    redeclared_runner = Checker(
        warehouse,
        "gift",
        make_rules(replace(make_contains_check("b"), evidence=lower("size"))),
    )
    assert not redeclared_runner.states()[1].review_pending

    edited_runner = Checker(warehouse, "gift", make_rules(make_contains_check("c")))
    (result,) = edited_runner.incremental(df, warehouse.new_run())
    assert edited_runner.states()[1].review_pending and result.rows_checked == 0
    edited_runner.reset(1)
    edited_runner.incremental(df, warehouse.new_run())
    assert not edited_runner.states()[1].review_pending
    assert rows_of(edited_runner.exceptions(), "record_id", "resolved_at IS NULL") == [
        (make_record_id(1), False),
        (make_record_id(2), True),
    ]


def test_fixes_apply_sequentially_and_each_is_atomic(warehouse, staged):
    size_as_int = col("size").cast("int")
    fixes = [
        Fix("THROWS", "size", (size_as_int + 1).cast("string")),
        Fix("STRIP", "size", F.replace("size", lit("#"))),
        Fix(
            "DOUBLE",
            "size",
            (size_as_int * 2).cast("string"),
            when=col("size").rlike("^[0-9]+$"),
        ),
    ]
    runner, df = FixRunner(
        warehouse, "gift", fixes, {fix.check_name for fix in fixes}
    ), staged("#4", "x", None)
    runner.run(df, warehouse.new_run(), dry_run=False)
    assert runner.read().columns == [*df.columns, FIXED_BY]
    assert rows_of(runner.read(), "size", FIXED_BY) == [
        (None, []),
        ("8", ["STRIP", "DOUBLE"]),
        ("x", []),
    ]
    assert rows_of(runner.audit(), "check_name", "rows_affected") == [
        ("DOUBLE", 1),
        ("STRIP", 1),
        ("THROWS", None),
    ]


def test_cleaning_alerts_and_reports_accept_column_expressions(staged):
    df = staged("a;b", "c")
    check = make_contains_check("b")
    review_conditions = {"Has b": check.fails, "Many": col("parts") > 1}
    spec = CleanSpec("gift", {"parts": F.size(split("size", ";"))}, review_conditions)
    clean_df = cleaned(df, spec, day(9))
    assert clean_df.columns == [*df.columns, "parts", "review_reason", "clean_flag"]
    assert rows_of(clean_df, "parts", "review_reason") == [
        (1, None),
        (2, "Has b; Many"),
    ]
    assert rows_of(
        build_alerts(df, [AlertRule("G-1", LOW, "Has b", check)], day(9)),
        "current_value",
    ) == ["A;B"]
    assert rows_of(count_violations_by_year(df, check, "systemmodstamp")) == [(2026, 1)]


def test_incremental_refresh_supports_mixed_column_and_sql_checks(spark, warehouse):
    for day_number, size_by_record in enumerate(
        ({1: "a;b", 2: "c", 3: " "}, {1: "a", 2: "b"}), 1
    ):
        spec = CleanSpec("gift", {"size_clean": upper(trim("size"))})
        plan = ObjectPlan(
            "gift",
            make_rules(make_contains_check("b"), checks.not_blank("size")),
            spec,
            by_arrival=True,
        )
        run = warehouse.new_run()
        batch = [
            version(record, day_number, run.id, size=size)
            for record, size in size_by_record.items()
        ]
        land_delivery(warehouse, "gift", make_raw_df(spark, batch), run)
        refresh(warehouse, [plan], warehouse.new_run())
    open_exceptions_df = read_all_exceptions(warehouse).where("resolved_at IS NULL")
    assert rows_of(open_exceptions_df, "check_name", "record_id") == [
        ("G-1", make_record_id(2)),
        ("G-2", make_record_id(3)),
    ]
    assert rows_of(CleanLayer(warehouse, spec).read(), "size_clean") == ["", "A", "B"]
