"""Tests for clean tables, alerts, corrections, fixes and dimensions."""

from __future__ import annotations

import pytest

from sievehouse.crm import campaigns
from sievehouse.frames import create_local_df
from sievehouse.functions.numbers import as_integer
from sievehouse.operators import checks
from sievehouse.operators.checks import Check
from sievehouse.operators.cleaning import AlertRule, CleanSpec, cleaned
from sievehouse.operators.fixes import Fix
from sievehouse.operators.latest import with_key_and_version
from sievehouse.operators.rules import CRITICAL, Rule
from sievehouse.plans.alerts import AlertTable
from sievehouse.plans.checking import Checker
from sievehouse.plans.cleaning import CleanLayer, QualityGateError
from sievehouse.plans.dimension import Dimension
from sievehouse.plans.fixing import FixRunner
from tests.support import (
    CAMPAIGN_COLUMNS,
    day,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)

UNPARSEABLE_SIZE_ALERT = AlertRule(
    "SIZE", "HIGH", "Size is unreadable", checks.numeric("size"), column="size"
)
SPEC = CleanSpec(
    "gift",
    {"number": as_integer("size")},
    {"no size": "number IS NULL"},
    [UNPARSEABLE_SIZE_ALERT],
)


@pytest.fixture
def staged(spark):
    """Return a factory that builds a staged DataFrame from (record, day, size) tuples."""
    return lambda *rows: with_key_and_version(
        make_raw_df(spark, [version(r, d, size=s) for r, d, s in rows], ("size",))
    )


def test_normalizes_campaign_statuses(spark):
    expected = {
        None: ("Aborted", "CLEAN"),
        "  ": ("Aborted", "REVIEW"),
        " COMPLETED\t": ("Completed", "CLEAN"),
        "in \t  progress": ("In Progress", "CLEAN"),
        "in     progress": ("in  progress", "REVIEW"),
        "On Hold": ("on hold", "REVIEW"),
    }
    raw_df = make_raw_df(
        spark, [version(1, 1, name="x", status=s) for s in expected], CAMPAIGN_COLUMNS
    )
    clean_rows = rows_of(
        cleaned(raw_df, campaigns.CLEAN, day(1)), "status", "status_clean", "clean_flag"
    )
    assert {
        status: (normalized, flag) for status, normalized, flag in clean_rows
    } == expected
    assert set(
        rows_of(cleaned(raw_df, CleanSpec("bare", {}), day(1)), "clean_flag")
    ) == {"CLEAN"}


def test_failed_quality_gate_blocks_changes_and_deleted_records_remain_until_synced(
    warehouse, staged
):
    clean_layer = CleanLayer(warehouse, SPEC)
    initial_state = clean_layer.refresh(
        staged((1, 1, "x"), (2, 1, "y")), warehouse.new_run(), critical_open=0
    )
    updated_df = staged((1, 2, "5"), (3, 2, "6"))
    with pytest.raises(QualityGateError, match="2 open critical"):
        clean_layer.refresh(updated_df, warehouse.new_run(), critical_open=2)
    assert clean_layer.state == initial_state
    assert (
        clean_layer.refresh(
            updated_df, warehouse.new_run(), critical_open=0
        ).rows_merged
        == 2
    )
    assert rows_of(
        clean_layer.read(), "record_id", "number", "created_run", "updated_run"
    ) == [
        (make_record_id(1), 5, 1, 3),
        (make_record_id(2), None, 1, 1),
        (make_record_id(3), 6, 3, 3),
    ]
    assert rows_of(clean_layer.alerts.read(), "record_id") == [make_record_id(2)]
    clean_layer.refresh(
        updated_df, warehouse.new_run(), critical_open=0, sync_deletes=True
    )
    assert rows_of(clean_layer.read(), "record_id") == [
        make_record_id(1),
        make_record_id(3),
    ]
    assert clean_layer.alerts.read().isEmpty()


def test_held_records_are_removed_and_restored_without_a_new_version(warehouse, staged):
    clean_layer = CleanLayer(warehouse, SPEC)
    staged_df = staged((1, 1, "1"), (2, 1, "2"))
    for held_size, clean_size in ((1, 2), (2, 1)):
        runner = Checker(
            warehouse,
            "gift",
            [
                Rule(
                    "gift",
                    "HELD",
                    CRITICAL,
                    Check(f"size = {held_size}", "id"),
                    None,
                    1,
                )
            ],
        )
        runner.full_scan(staged_df, run := warehouse.new_run())
        clean_layer.refresh(staged_df, run, critical_open=0, hold=runner.gate())
        assert rows_of(clean_layer.read(), "number") == [clean_size]
    clean_layer.refresh(staged_df, warehouse.new_run(), critical_open=0)
    assert rows_of(clean_layer.read(), "number") == [1, 2]


def test_refresh_preserves_alerts_from_other_checks(warehouse, staged):
    listed_alerts = AlertTable(
        warehouse,
        "gift",
        [AlertRule("LISTED", "LOW", "Has a size", checks.report_values("size"))],
    )
    size_alerts = AlertTable(warehouse, "gift", [UNPARSEABLE_SIZE_ALERT])
    listed_alerts.refresh(staged((1, 1, "x")), warehouse.new_run())
    for day_no in (1, 2, 2):
        size_alerts.refresh(staged((1, day_no, "x")), warehouse.new_run())
    assert rows_of(size_alerts.read(), "check_name", "raised_run") == [
        ("LISTED", 1),
        ("SIZE", 3),
    ]


def test_corrections_are_logged_cleaned_and_idempotent(spark, warehouse, staged):
    clean_layer = CleanLayer(warehouse, SPEC)
    clean_layer.refresh(
        staged((1, 1, "x"), (2, 1, "y")), warehouse.new_run(), critical_open=0
    )
    corrections_df = spark.sql(
        f"""SELECT *, 'ana' approver, TIMESTAMP '2026-01-02' decided_at FROM VALUES
            (1, '{make_record_id(1)}', 'size', '7', 'Approved'), (2, '{make_record_id(1)}', ' Size', '8', 'approved'),
            (3, '{make_record_id(2)}', 'size', '9', 'Rejected'), (4, '{make_record_id(2)}', 'id', 'z', 'Approved')
            AS t(correction_id, record_id, field_name, new_value, status)"""
    )
    for _ in range(2):
        clean_layer.apply_corrections(corrections_df, ["size"], warehouse.new_run())
    assert rows_of(
        clean_layer.read(), "size", "number", "clean_flag", "updated_run"
    ) == [
        ("8", 8, "CLEAN", 2),
        ("y", None, "REVIEW", 1),
    ]
    assert rows_of(
        clean_layer.correction_log(), "old_value", "new_value", "approver"
    ) == [("x", "8", "ana")]
    assert rows_of(clean_layer.alerts.read(), "record_id", "alert_status") == [
        (make_record_id(1), "Resolved"),
        (make_record_id(2), "Open"),
    ]


def test_each_fix_is_applied_atomically(warehouse, staged):
    fixes = [
        Fix("THROWS", "size", "CAST(CAST(size AS INT) + 1 AS STRING)"),
        Fix("SOUND", "size", "upper(size)", when="size <> 'keep'"),
        Fix("INACTIVE", "size", "'lost'", active=False),
        Fix("NEVER_RUN", "size", "'lost'"),
    ]
    fix_runner = FixRunner(
        warehouse, "gift", fixes, completed={"THROWS", "SOUND", "INACTIVE"}
    )
    staged_df = staged((1, 1, "1"), (2, 1, "x"), (3, 1, "keep"))
    fix_runner.run(staged_df, warehouse.new_run())
    with pytest.raises(FileNotFoundError):
        fix_runner.read()
    fix_runner.run(staged_df, warehouse.new_run(), dry_run=False)
    assert rows_of(fix_runner.read(), "size") == ["1", "X", "keep"]
    assert rows_of(
        fix_runner.audit(), "run_id", "check_name", "outcome", "rows_affected"
    ) == [
        (1, "SOUND", "DRY_RUN", None),
        (1, "THROWS", "DRY_RUN", None),
        (2, "SOUND", "APPLIED", 1),
        (2, "THROWS", "ERROR", None),
    ]


def test_surrogate_keys_are_stable_across_upserts(spark, warehouse):
    dimension = Dimension(warehouse, "gift")

    def upsert_and_get_keys(**names_by_id: str | None) -> dict[str, int]:
        records = (
            {"record_id": record_id, "name": name}
            for record_id, name in names_by_id.items()
        )
        dimension.merge(
            create_local_df(spark, records, "record_id string, name string"),
            warehouse.new_run(),
        )
        return dict(rows_of(dimension.read(), "record_id", "surrogate_key"))

    first_keys = upsert_and_get_keys(a="x", b=None)
    second_keys = upsert_and_get_keys(b="y", c="z")
    assert first_keys.items() < second_keys.items() and second_keys["c"] > max(
        first_keys.values()
    )
    assert upsert_and_get_keys(b="y", c="z") == second_keys
    assert rows_of(dimension.read(), "name", "first_run") == [
        ("x", 1),
        ("y", 1),
        ("z", 2),
    ]
