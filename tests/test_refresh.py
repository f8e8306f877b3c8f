"""End-to-end tests for batch and streaming refreshes, including crash recovery."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from sievehouse.crm import campaigns
from sievehouse.operators import checks
from sievehouse.operators.checks import InvalidCheck
from sievehouse.operators.rules import HIGH, Rule, assign_rule_ids, get_rule_by_name
from sievehouse.plans.audits import SmokeTestError, run_smoke_tests
from sievehouse.plans.checking import read_all_exceptions, read_result_history
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.objects import GatePolicy, ObjectPlan
from sievehouse.plans.refresh import refresh
from sievehouse.plans.staging import Staging
from sievehouse.sources.tables import Table
from sievehouse.sources.warehouse import Warehouse
from sievehouse.streaming.jobs import read_raw_stream, stream_exports, stream_refinement
from tests.support import (
    CAMPAIGN_COLUMNS,
    SimulatedCrash,
    day,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)

RULES = assign_rule_ids(
    [*campaigns.GATE_RULES, get_rule_by_name(campaigns.RULES, "CAM-008")]
)
PLAN = ObjectPlan("campaign", RULES, campaigns.CLEAN)
POST_STAGING_OUTPUTS = (
    "exceptions/campaign/_published",
    "control/results",
    "control/rules",
    "clean/campaign/_published",
    "alerts/campaign/_published",
    "control/clean",
)


def campaign(record: int | str, day_no: int, won: str = "0", **values: str) -> dict:
    amount_fields = {
        campaigns.WON: won,
        campaigns.ALL: "1000",
        "currencyisocode": "gbp",
    }
    return version(record, day_no, name="Spring", **amount_fields, **values)


@pytest.fixture
def deliver(spark):
    def run_refresh(warehouse, run, *rows, plan=PLAN, **options):
        deliveries = {"campaign": make_raw_df(spark, list(rows), CAMPAIGN_COLUMNS)}
        return refresh(warehouse, [plan], run, deliveries=deliveries, **options)[0]

    return run_refresh


def test_latest_campaign_version_propagates_through_all_layers(warehouse, deliver):
    versions = campaign(1, 10, "900"), campaign(1, 29, "1200", status="completed")
    deliver(warehouse, warehouse.new_run(), *versions)
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    assert rows_of(read_all_exceptions(warehouse), "exception_value") == [
        "Won=1200;All=1000"
    ]
    assert rows_of(layer.read(), "status_clean", "currency_clean", "clean_flag") == [
        ("Completed", "GBP", "CLEAN")
    ]
    assert rows_of(
        layer.alerts.read(), "check_name", "current_value", "alert_status"
    ) == [
        ("CAM-006", "gbp", "Resolved"),
        ("CAM-008", "Won=1200; All=1000; Excess=200.00", "Open"),
    ]
    run_smoke_tests(warehouse, {"campaign": RULES}).raise_if_failed()


def test_retry_after_crash_at_each_stage_matches_uninterrupted_run(
    spark, tmp_path, deliver, cut_power
):
    first_batch = [campaign(1, 1, "2000"), campaign(2, 1), campaign(3, 1, "2000")]
    second_batch = [
        campaign(1, 2),
        campaign(2, 2, "2000"),
        campaign(3, 2, isdeleted="true"),
        campaign(4, 2),
    ]
    output_paths = (
        "raw/campaign/_published",
        "staging/campaign/_published",
        "control/staging",
        *POST_STAGING_OUTPUTS,
    )
    final_states = []
    for name, crash_points in (("calm", ()), ("stormy", output_paths)):
        warehouse = Warehouse(spark, str(tmp_path / name))
        deliver(warehouse, warehouse.new_run(day(1)), *first_batch)
        run = warehouse.new_run(day(2))
        for crash_point in crash_points:
            cut_power(crash_point)
            with pytest.raises(SimulatedCrash):
                deliver(warehouse, run, *second_batch)
        outcome = deliver(warehouse, run, *second_batch)
        layer = CleanLayer(warehouse, campaigns.CLEAN)
        tables = (
            warehouse.raw("campaign"),
            Staging(warehouse, "campaign"),
            layer,
            layer.alerts,
        )
        dfs = [
            *(table.read() for table in tables),
            read_all_exceptions(warehouse),
            read_result_history(warehouse),
        ]
        final_states.append([outcome, *map(rows_of, dfs)])
    assert final_states[0] == final_states[1]


def test_quality_gate_fails_run_until_full_rebuild_resolves_critical_exception(
    warehouse, deliver
):
    blocked = deliver(
        warehouse, warehouse.new_run(), campaign(1, 2), campaign("bad id", 2)
    )
    assert (blocked.status, blocked.open_critical) == ("Failed", 1)
    with pytest.raises(SmokeTestError, match="dq_zero_critical"):
        run_smoke_tests(warehouse, {"campaign": RULES}).raise_if_failed()
    deletion = campaign("bad id", 3, isdeleted="true")
    late_row = campaign(2, 1)
    rebuilt = deliver(
        warehouse, warehouse.new_run(), deletion, late_row, full_rebuild=True
    )
    assert (rebuilt.status, rebuilt.open_critical, rebuilt.rows_cleaned) == (
        "Success",
        0,
        2,
    )
    refresh_log_df = warehouse.run_log().filter("load_type = 'Refresh'")
    assert rows_of(refresh_log_df, "run_id", "status") == [
        (1, "Failed"),
        (2, "Success"),
    ]


def test_record_gate_holds_invalid_records_and_applies_late_rows_and_deletes(
    warehouse, deliver
):
    plan = replace(PLAN, gate=GatePolicy.RECORD, sync_deletes=True, by_arrival=True)
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    invalid_ids = ["bad 1", "bad 2", "bad 3"]
    deliver(
        warehouse,
        warehouse.new_run(),
        *(campaign(key, 5) for key in (1, 2, *invalid_ids)),
        plan=plan,
    )
    assert rows_of(layer.held(), "record_id") == invalid_ids
    deletions = (campaign(key, 6, isdeleted="true") for key in (1, "bad 1"))
    deliver(
        warehouse,
        warehouse.new_run(),
        *deletions,
        campaign(3, 1, "2000"),
        campaign(2, 1),
        plan=plan,
    )
    assert rows_of(layer.read(), "record_id", "updated_run") == [
        (make_record_id(2), 1),
        (make_record_id(3), 2),
    ]
    assert rows_of(layer.held(), "record_id") == invalid_ids[1:]
    open_exceptions_df = read_all_exceptions(warehouse).filter("resolved_run IS NULL")
    assert rows_of(open_exceptions_df, "record_id") == [
        *invalid_ids[1:],
        make_record_id(3),
    ]


def test_already_held_records_are_not_rewritten(warehouse, deliver):
    plan = replace(PLAN, gate=GatePolicy.RECORD, sync_deletes=True, by_arrival=True)
    held_table = warehouse.table("held/campaign")
    clean_table = warehouse.table("clean/campaign")
    deliver(
        warehouse,
        warehouse.new_run(),
        campaign(1, 1),
        *(campaign(f"bad {n}", 1) for n in range(9)),
        plan=plan,
    )
    deliver(warehouse, warehouse.new_run(), campaign(2, 2, "2000"), plan=plan)
    assert (held_table.pointer.step, rows_of(clean_table.read(after=1), "id")) == (
        1,
        [make_record_id(2)],
    )
    changes = (
        campaign("bad 0", 3, isdeleted="true"),
        campaign("bad 1", 3),
        campaign("worse", 3),
    )
    deliver(warehouse, warehouse.new_run(), *changes, plan=plan)
    assert rows_of(held_table.read(after=1), "record_id", "held_by") == [
        ("bad 0", None),
        ("worse", "CAM-002"),
    ]
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    assert (rows_of(layer.read(), "id"), layer.held().count()) == (
        [make_record_id(1), make_record_id(2)],
        9,
    )


def test_foreign_key_check_is_deferred_until_parent_loads_and_reruns_on_parent_change(
    spark, warehouse
):
    fk_check = checks.foreign_key("donor", "raw_contact", skip_if_parent_empty=True)
    plan = ObjectPlan(
        "gift", [Rule("gift", "LINKED", HIGH, fk_check, rule_id=1)], by_arrival=True
    )

    def run_refresh(gifts: list[dict], contacts: list[int], write=Table.append) -> None:
        run = warehouse.new_run()
        if contacts:
            write(
                warehouse.raw("contact"),
                make_raw_df(spark, [version(n, 1) for n in contacts]),
                run,
            )
        deliveries = {"gift": make_raw_df(spark, gifts, ("donor",))} if gifts else {}
        assert not refresh(warehouse, [plan], run, deliveries=deliveries)[0].error

    run_refresh([version(n, 1, donor=make_record_id(10 + n)) for n in range(1, 6)], [])
    run_refresh([], [11])
    run_refresh(
        [version(3, 2, donor=make_record_id(11)), version(4, 2, isdeleted="true")],
        [12, 14],
    )
    run_refresh([], [11, 15], Table.replace)
    statuses = [
        status
        for _, status in rows_of(
            read_result_history(warehouse), "run_id", "check_status"
        )
    ]
    assert statuses == ["DEFERRED", "FAIL", "FAIL", "FAIL"]
    assert rows_of(
        read_all_exceptions(warehouse),
        "record_id",
        "first_run",
        "resolved_run",
        "resolution",
    ) == [
        (make_record_id(2), 2, 3, "PARENT_ARRIVED"),
        (make_record_id(2), 4, None, None),
        (make_record_id(3), 2, 3, "LINK_CHANGED"),
        (make_record_id(4), 2, 3, "RECORD_GONE"),
        (make_record_id(5), 2, 4, "PARENT_ARRIVED"),
    ]


def test_strict_gate_blocks_refresh_when_critical_rule_cannot_run(warehouse, deliver):
    plan = replace(
        PLAN,
        rules=[replace(RULES[0], check=InvalidCheck("unmapped"))],
        gate=GatePolicy.STRICT,
    )
    assert (
        "not current"
        in deliver(warehouse, warehouse.new_run(), campaign(1, 1), plan=plan).error
    )


def test_failed_object_does_not_block_other_objects(spark, warehouse):
    plans = [ObjectPlan("never_landed"), ObjectPlan("gift")]
    deliveries = {"gift": make_raw_df(spark, [version(1, 1)])}
    outcomes = refresh(warehouse, plans, warehouse.new_run(), deliveries=deliveries)
    assert [(outcome.status, outcome.staged_rows) for outcome in outcomes] == [
        ("Failed", None),
        ("Success", 1),
    ]
    with pytest.raises(ValueError, match="unknown object"):
        refresh(warehouse, plans, warehouse.new_run(), only="gifts")


def test_stream_processes_held_and_late_rows_across_replays(
    spark, warehouse, tmp_path, cut_power
):
    input_dir = str(tmp_path / "inbox")

    def ingest_batch(*rows: dict, crash_points: tuple[str, ...] = ()) -> list:
        batch_df = make_raw_df(spark, list(rows), CAMPAIGN_COLUMNS)
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)

        def run_stream() -> None:
            stream_df = read_raw_stream(spark, input_dir, batch_df.schema)
            stream_refinement(
                warehouse, PLAN, stream_df, rewrite_every=2
            ).awaitTermination()

        for crash_point in crash_points:
            cut_power(crash_point, OSError)
            with pytest.raises(StreamingQueryException):
                run_stream()
        run_stream()
        return rows_of(
            CleanLayer(warehouse, campaigns.CLEAN).read(), "record_id", campaigns.WON
        )

    assert ingest_batch(campaign(1, 5, "2000"), campaign(3, 5, isdeleted="true")) == [
        (make_record_id(1), "2000")
    ]
    assert ingest_batch(
        campaign(1, 6, "10"), campaign(2, 1), campaign("bad id", 6)
    ) == [(make_record_id(1), "2000")]
    last_batch = [
        campaign("bad id", 7, isdeleted="true"),
        campaign(3, 1),
        campaign(1, 2, "2000"),
    ]
    crash_points = ("control/staging", "control/rules", "control/clean")
    assert ingest_batch(*last_batch, crash_points=crash_points) == [
        (make_record_id(1), "10"),
        (make_record_id(2), "0"),
    ]
    resolved = rows_of(read_all_exceptions(warehouse), "check_name", "resolved_run")
    assert resolved == [("CAM-002", 3), ("CAM-008", 2)]
    assert read_result_history(warehouse).count() == 3 * len(RULES)


def test_running_stream_reads_parent_rows_loaded_after_start(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    fk_rule = Rule(
        "gift", "LINKED", HIGH, checks.foreign_key("donor", "raw_contact"), rule_id=1
    )

    def write_contact_and_gift(record_no: int, donor: int):
        warehouse.raw("contact").append(
            make_raw_df(spark, [version(record_no, 1)]), warehouse.new_run()
        )
        gift_df = make_raw_df(
            spark, [version(record_no, 1, donor=make_record_id(donor))]
        )
        gift_df.coalesce(1).write.mode("append").parquet(input_dir)
        return gift_df.schema

    stream_df = read_raw_stream(spark, input_dir, write_contact_and_gift(1, donor=9))
    query = stream_refinement(
        warehouse, ObjectPlan("gift", [fk_rule]), stream_df, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_contact_and_gift(2, donor=2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(read_result_history(warehouse), "rows_checked", "failed_count") == [
        (1, 1),
        (2, 1),
    ]
    assert rows_of(read_all_exceptions(warehouse), "record_id") == [make_record_id(1)]


def test_each_export_file_is_loaded_exactly_once_using_its_own_header(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "exports" / "gift"
    export_dir.mkdir(parents=True)

    def run_stream() -> None:
        stream_exports(
            warehouse, str(export_dir.parent), "gift", files_per_batch=1
        ).awaitTermination()

    (export_dir / "first a+b.csv").write_text('id,note\n1,"two\nlines"\n')
    run_stream()
    # Delete the checkpoint's commit files so Spark treats the batch as incomplete and replays it.
    for commit_file in (
        tmp_path / "warehouse/checkpoints/landing/gift/commits"
    ).iterdir():
        commit_file.unlink()
    (export_dir / "second.csv").write_text("note,id\nx,2\n\n")
    run_stream()
    assert rows_of(
        warehouse.raw("gift").read(), "id", "note", "_etl_source_file", "_etl_run_id"
    ) == [
        (None, None, "second.csv", 2),
        ("1", "two\nlines", "first a+b.csv", 1),
        ("2", "x", "second.csv", 2),
    ]
