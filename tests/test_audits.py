"""Tests for warehouse audits and maintenance, using injected faults."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sievehouse.crm.health import write_health_report
from sievehouse.operators import checks
from sievehouse.operators.cleaning import AlertRule, CleanSpec
from sievehouse.operators.history import without_relandings
from sievehouse.operators.latest import DuplicateKeysError, current
from sievehouse.operators.rules import CRITICAL, HIGH, LOW, Rule
from sievehouse.plans import maintenance
from sievehouse.plans.alerts import AlertTable
from sievehouse.plans.audits import audit_stored_layers, run_smoke_tests
from sievehouse.plans.checking import Checker
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.staging import Staging
from sievehouse.plans.upserts import KeyedTable, with_change_type
from sievehouse.session import run_in_parallel
from tests.support import day, make_raw_df, make_record_id, rows_of, version

NAMED = Rule("gift", "NAMED", HIGH, checks.not_blank("name"), rule_id=1)


def test_smoke_tests_detect_each_fault_and_use_current_severity(spark, warehouse):
    staging = Staging(warehouse, "gift")
    run = warehouse.new_run()
    staging.absorb(
        make_raw_df(spark, [version(1, 1, name=None), version(2, 1, name="x")]), run
    )
    Checker(warehouse, "gift", [NAMED]).full_scan(staging.read(), run)
    CleanLayer(warehouse, CleanSpec("gift", {})).refresh(
        staging.read(), run, critical_open=0
    )
    assert run_smoke_tests(warehouse, {"gift": [NAMED]}).failed == []

    for layer, duplicate_filter in (("staging", "name = 'x'"), ("clean", "true")):
        table = KeyedTable(warehouse, f"{layer}/gift")
        table.merge(
            with_change_type(table.read().filter(duplicate_filter), stored="false"), run
        )
    report = run_smoke_tests(warehouse, {"gift": [replace(NAMED, severity=CRITICAL)]})
    assert rows_of(report.tests, "test_name", "detail", "result") == [
        ("clean_unique_id", 2, "FAIL"),
        ("clean_vs_staging", 1, "WARN"),
        ("critical_in_clean", 1, "FAIL"),
        ("dq_zero_critical", 1, "FAIL"),
        ("staging_unique_id", 1, "FAIL"),
    ]
    with pytest.raises(DuplicateKeysError):
        staging.absorb(
            make_raw_df(spark, [version(2, 2, name="y")]), warehouse.new_run()
        )


def test_audit_reports_every_fault_and_continues_after_errors(
    spark, warehouse, tmp_path
):
    old_rows = [version(n, 1, name="x") for n in (1, 2, 3)]
    raw_df = make_raw_df(
        spark,
        [*old_rows, version(2, 2), version(3, 2, isdeleted="true"), version(4, 2)],
    )
    scenarios = {
        "sound": (raw_df, raw_df),
        "unstaged": (raw_df, None),
        "streamed": (None, raw_df),
        "narrow": (raw_df, raw_df.drop("name")),
        "old": (raw_df, make_raw_df(spark, old_rows)),
        "idless": (raw_df.drop("id"), raw_df),
        "undated": [make_raw_df(spark, old_rows).drop("systemmodstamp", "_etl_run_id")]
        * 2,
        "damaged": (raw_df, raw_df),
    }
    run = warehouse.new_run()

    def write_layers(name: str) -> None:
        history_df, staging_source_df = scenarios[name]
        if history_df:
            warehouse.raw(name).replace(history_df, run)
        if staging_source_df:
            Staging(warehouse, name).rebuild(staging_source_df, run)

    run_in_parallel(spark, write_layers, scenarios)
    for file in tmp_path.glob("warehouse/raw/damaged/*/*/*.parquet"):
        file.write_bytes(b"no longer Parquet")
    audit = {
        name: tuple(rest)
        for name, *rest in rows_of(audit_stored_layers(warehouse, ["absent"]))
    }
    assert audit.pop("damaged")[-2] == "ERROR"
    assert audit == {
        "absent": (
            *[None] * 7,
            "ERROR",
            "there is no staging table; there is no raw table",
        ),
        "idless": (6, 4, 3, 4, None, None, None, "ERROR", "the raw table has no id"),
        "narrow": (6, 5, 3, 4, 0, 0, 0, "WARNING", "staging lacks name"),
        "old": (
            6,
            5,
            3,
            5,
            1,
            1,
            1,
            "WARNING",
            "1 missing keys; 1 surplus keys; 1 stale keys",
        ),
        "sound": (6, 5, 3, 5, 0, 0, 0, "PASS", "staging matches the raw table"),
        "streamed": (None, None, 3, *[None] * 4, "ERROR", "there is no raw table"),
        "undated": (
            *(3, 3, 3, 3, 0, 0, 0, "WARNING"),
            "the raw table has no systemmodstamp; the raw table has no _etl_run_id",
        ),
        "unstaged": (6, 5, *[None] * 5, "ERROR", "there is no staging table"),
    }


def test_health_report_is_point_in_time_and_read_only(spark, warehouse, tmp_path):
    runner = Checker(
        warehouse,
        "gift",
        [NAMED, Rule("gift", "SET", LOW, checks.not_null("name"), rule_id=2)],
    )
    for day_no, names in ((1, ("", None)), (5, ("x", "x"))):
        staged_df = current(
            make_raw_df(
                spark, [version(n, day_no, name=name) for n, name in enumerate(names)]
            )
        )
        runner.full_scan(staged_df, warehouse.new_run(day(day_no)))
    alerts = AlertTable(
        warehouse,
        "gift",
        [AlertRule("LISTED", LOW, "Has a name", checks.report_values("name"))],
    )
    alerts.refresh(staged_df, warehouse.new_run(day(5)))
    for day_no in (1, 2, 4, 5):
        with pytest.raises(OSError), warehouse.logged(
            warehouse.new_run(day(day_no)), "gift", "Refresh"
        ):
            raise OSError("disk full")

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "warehouse").rglob("*")
    }
    summary_df = write_health_report(
        warehouse, day(4), str(tmp_path / "out"), severities={1: CRITICAL}
    )
    assert rows_of(summary_df) == [("gift", 3, 2, 2, make_record_id(1), 2, True)]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "warehouse").rglob("*")
    }

    def read_report(name: str, *columns: str) -> list:
        return rows_of(spark.read.parquet(str(tmp_path / "out" / name)), *columns)

    assert read_report("exceptions_by_rule", "check_name", "open_exceptions") == [
        ("NAMED", 2),
        ("SET", 1),
    ]
    assert read_report("exceptions_by_severity", "severity", "violations") == [
        ("(all)", 3),
        (CRITICAL, 2),
        (LOW, 1),
    ]
    assert read_report("worst_records", "record_rank", "failed_rules") == [
        (1, "NAMED, SET"),
        (2, "NAMED"),
    ]
    assert read_report("runs", "start_time") == [day(2), day(4)]
    assert read_report("alerts", "record_id") == [make_record_id(0), make_record_id(1)]


def test_compaction_drops_only_reingested_duplicates_and_validates_result(
    spark, warehouse, monkeypatch
):
    history = [
        *(
            version(1, 1, run, name="x", _etl_source_object=f"load {run}")
            for run in (None, 1, 3, 3)
        ),
        version(1, 1, 2, name="X"),
        *(version(None, "soon", run) for run in (1, 2)),
        version(2, 1, None, isdeleted="true"),
    ]
    table = warehouse.raw("gift")
    table.append(make_raw_df(spark, history), warehouse.new_run(), cursor=7)
    rows_before = rows_of(table.read())

    with monkeypatch.context() as patch, pytest.raises(
        maintenance.CompactionMismatchError
    ):
        patch.setattr(
            maintenance,
            "without_relandings",
            lambda df: without_relandings(df.filter("name = 'X'")),
        )
        maintenance.compact_history(warehouse, "gift", warehouse.new_run())
    assert rows_of(table.read()) == rows_before

    compacted_df = maintenance.compact_history(warehouse, "gift", warehouse.new_run())
    assert rows_of(compacted_df, "id", "_etl_run_id", "times_landed") == [
        (None, 2, 2),
        (make_record_id(1), 2, 1),
        (make_record_id(1), 3, 4),
        (make_record_id(2), None, 1),
    ]
    maintenance.compact_history(warehouse, "gift", warehouse.new_run())
    assert (
        set(rows_of(table.read())) < set(rows_before)
        and table.pointer.note["cursor"] == 7
    )
    run_log_df = warehouse.run_log().filter("status = 'Success'")
    assert rows_of(run_log_df, "run_id", "rows_extracted", "rows_loaded") == [
        (3, 8, 4),
        (4, 4, 4),
    ]
