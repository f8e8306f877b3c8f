"""Tests for rule cursors, batching and the exceptions table across runs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sievehouse.functions.sql import micros
from sievehouse.operators import backlog, checks
from sievehouse.operators.checks import Check, QueryCheck
from sievehouse.operators.latest import with_key_and_version
from sievehouse.operators.rules import CRITICAL, LOW, Rule
from sievehouse.operators.sampling import Sample
from sievehouse.plans.checking import (
    Checker,
    register_rules,
    report_rule_runs,
    read_result_history,
)
from sievehouse.plans.staging import Staging
from sievehouse.plans.upserts import KeyedTable
from tests.support import (
    SimulatedCrash,
    day,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)

NAMED = Rule("gift", "NAMED", CRITICAL, checks.not_blank("name"), rule_id=1)


@pytest.fixture
def staged(spark):
    """Return a factory that builds a staged DataFrame from (record, day, name) tuples."""
    return lambda *rows: with_key_and_version(
        make_raw_df(spark, [version(r, d, name=n) for r, d, n in rows], ("name",))
    )


def get_gate_counts(runner: Checker) -> tuple[int, int]:
    """Return the counts of open exceptions and out-of-date rules, asserting that all open exceptions are critical."""
    gate = runner.gate()
    assert gate.open_exceptions == gate.critical_open
    return gate.critical_open, gate.rules_not_current


def test_failure_after_resolution_opens_new_exception(warehouse, staged):
    runner = Checker(warehouse, "gift", [NAMED])
    for day_no, name in enumerate([None, " ", "fixed", ""], 1):
        runner.incremental(staged((1, day_no, name)), warehouse.new_run(day(day_no)))
    columns = (
        "first_detected_at",
        "last_detected_at",
        "exception_value",
        "resolved_at",
        "resolved_by",
    )
    assert rows_of(runner.exceptions(), *columns) == [
        (day(1), day(2), " ", day(3), "INCREMENTAL run 3"),
        (day(4), day(4), "", None, None),
    ]
    assert get_gate_counts(runner) == (1, 0)


def test_only_successful_full_scan_resolves_exceptions_for_deleted_records(
    warehouse, staged
):
    runner = Checker(warehouse, "gift", [NAMED])
    runner.incremental(staged((1, 1, None)), warehouse.new_run())
    remaining_df = staged((2, 2, "x"))
    runner.incremental(remaining_df, warehouse.new_run())
    runner.try_on_sample(Sample(remaining_df, True), remaining_df, warehouse.new_run())
    failing_runner = Checker(
        warehouse,
        "gift",
        [replace(NAMED, check=Check("CAST(name AS INT) > 0", "name"))],
    )
    assert (
        failing_runner.full_scan(staged((3, 3, "x")), warehouse.new_run())[0].status
        == "ERROR"
    )
    assert get_gate_counts(failing_runner) == (1, 1)
    assert failing_runner.states()[1].cursor_at == micros(day(2))
    runner.full_scan(remaining_df, warehouse.new_run())
    assert get_gate_counts(runner) == (0, 0)


def test_each_rule_has_its_own_cursor(warehouse, staged):
    Checker(warehouse, "gift", [NAMED]).incremental(
        staged((1, 1, None)), warehouse.new_run()
    )
    duplicates_sql = """
        SELECT id record_id, name exception_value, 'twin' exception_details, 1 etl_run_id
        FROM {{SOURCE_VIEW}} a WHERE (SELECT count(*) FROM {{SOURCE_VIEW}} b WHERE a.name = b.name) > 1"""
    runner = Checker(
        warehouse,
        "gift",
        [NAMED, Rule("gift", "TWIN", LOW, QueryCheck(duplicates_sql), rule_id=2)],
    )
    first_results = runner.incremental(
        staged((1, 1, "mended unseen"), (2, 2, "x")), warehouse.new_run()
    )
    second_results = runner.incremental(
        staged((2, 2, "x"), (3, 3, "x")), warehouse.new_run()
    )
    assert [
        (r.rows_checked, r.failed_count) for r in first_results + second_results
    ] == [(1, 0), (2, 0), (1, 0), (1, 1)]
    assert rows_of(
        runner.exceptions(), "rule_id", "record_id", "resolution_status"
    ) == [
        (1, make_record_id(1), "Open"),
        (2, make_record_id(3), "Open"),
    ]


def test_rule_that_missed_changes_falls_back_to_full_scan(spark, warehouse):
    runner = Checker(warehouse, "gift", [NAMED])
    staging = Staging(warehouse, "gift")
    run_results = []
    staging.absorb(make_raw_df(spark, [version(1, 1, name=None)]), warehouse.new_run())
    for day_no in (1, 2):
        staging.absorb(
            make_raw_df(spark, [version(2, day_no, name=None)]),
            run := warehouse.new_run(),
        )
        run_results.append(runner.follow_arrivals(staging, run))
    assert [result.rows_checked for (result,) in run_results] == [2, 1]
    assert runner.gate().critical_open == 2


def test_query_check_tracks_exceptions_for_ids_not_in_staging(spark, warehouse, staged):
    null_id_sql = """
        SELECT id record_id, 'x' exception_value, 'no id' exception_details, 1 etl_run_id
        FROM raw_gift WHERE id IS NULL"""
    rule = Rule("gift", "HAS_ID", CRITICAL, QueryCheck(null_id_sql), rule_id=1)
    statuses = []
    for day_no, raw_id in enumerate([None, None, 9], 1):
        runner = Checker(
            warehouse,
            "gift",
            [rule],
            {"raw_gift": make_raw_df(spark, [version(raw_id, 1)])},
        )
        statuses += [
            r.status
            for r in runner.incremental(staged((1, day_no, "x")), warehouse.new_run())
        ]
    assert statuses == ["FAIL", "FAIL", "PASS"]
    assert rows_of(runner.exceptions(), "record_id", "first_run", "resolved_run") == [
        ("[NULL_ID]", 1, 3)
    ]


def test_drain_resolves_exceptions_and_reads_exceptions_table_once(
    warehouse, staged, monkeypatch
):
    runner = Checker(warehouse, "gift", [NAMED])
    read_calls = []
    runner.incremental(staged(*((n, 1, None) for n in range(4))), warehouse.new_run())
    original_read = KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table: read_calls.append(table) or original_read(table),
    )
    runner.drain(
        staged((0, 1, None), (1, 2, "x"), (2, 3, " "), (3, 4, "x"), (4, 4, "")),
        batch_rows=1,
    )
    assert len(read_calls) == 1 and get_gate_counts(runner) == (3, 0)
    assert rows_of(runner.gate().blocking(), "record_id", "first_run") == [
        (make_record_id(0), 1),
        (make_record_id(2), 1),
        (make_record_id(4), 4),
    ]


def test_batches_include_ties_and_check_each_row_once_despite_crash(
    warehouse, staged, cut_power, monkeypatch
):
    monkeypatch.setattr(backlog, "ROWS_PER_RANGE", 2)
    days = ["soon", None, "", 1, 2, 2, 2, 3, 4, 5]
    staged_df = staged(*((n, day_no, None) for n, day_no in enumerate(days)))
    runner = Checker(warehouse, "gift", [NAMED])
    runner.incremental(staged_df, warehouse.new_run(), batch_rows=2)
    cut_power("control/results")
    with pytest.raises(SimulatedCrash):
        runner.drain(staged_df, batch_rows=2)
    runner.drain(staged_df, batch_rows=2)
    batch_columns = (
        "batch_no",
        "rows_checked",
        "cursor_at",
        "rows_behind",
        "rule_state",
    )
    assert rows_of(read_result_history(warehouse), *batch_columns) == [
        (1, 3, None, 7, "BATCHED"),
        (2, 4, day(2), 3, "BATCHED"),
        (3, 2, day(4), 1, "BATCHED"),
        (4, 1, day(5), 0, "FAIL"),
    ]
    assert rows_of(runner.exceptions(), "record_id") == [
        make_record_id(n) for n in range(10)
    ]


def test_only_logic_changes_flag_rule_for_review(spark, warehouse, staged, tmp_path):
    Checker(warehouse, "gift", [NAMED]).incremental(
        staged((1, 1, "x")), warehouse.new_run(day(1))
    )
    same_logic_rule = replace(
        NAMED, severity=LOW, description="new", check=NAMED.check.showing(N="name")
    )
    assert not Checker(warehouse, "gift", [same_logic_rule]).states()[1].review_pending
    runner = Checker(warehouse, "gift", [replace(NAMED, check=checks.not_null("name"))])
    assert (runner.states()[1].review_pending, runner.states()[1].cursor_at) == (
        True,
        micros(day(1)),
    )
    runner.incremental(staged((1, 1, "x"), (2, 2, None)), warehouse.new_run(day(2)))
    assert rows_of(report_rule_runs(warehouse, str(tmp_path))) == [
        ("gift", 1, 2, day(1), day(2), 86400, 2, 1, 1)
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/awaiting_rescan"), "check_name") == [
        "NAMED"
    ]
    runner.reset(1)
    assert (runner.states()[1].review_pending, runner.states()[1].cursor_at) == (
        False,
        None,
    )


def test_reregistering_rules_preserves_ids(warehouse):
    other_rule = replace(NAMED, check_name="OTHER")
    registered = register_rules(warehouse, [NAMED])
    reregistered = register_rules(
        warehouse, [other_rule, NAMED, replace(NAMED, object_name="fund")]
    )
    assert reregistered[1] == registered[0]
    assert len({rule.rule_id for rule in reregistered}) == 3
