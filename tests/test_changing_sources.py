"""Tests that full reloads and schema changes propagate through every layer, in batch and streaming."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from sievehouse.crm.objects import CLEAN_SPECS
from sievehouse.functions.numbers import as_integer
from sievehouse.functions.times import as_of
from sievehouse.operators import checks
from sievehouse.operators.cleaning import (
    AlertRule,
    CleanSpec,
    standardize,
    flag_for_review,
)
from sievehouse.operators.latest import current
from sievehouse.operators.rules import CRITICAL, HIGH, Rule, assign_rule_ids
from sievehouse.plans import landing
from sievehouse.plans.checking import read_all_exceptions, read_result_history
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.maintenance import compact_history
from sievehouse.plans.objects import GatePolicy, ObjectPlan
from sievehouse.plans.refresh import refresh
from sievehouse.plans.staging import Staging
from sievehouse.sources.catalog import resolve_rules
from sievehouse.specs import TableSpec
from sievehouse.streaming.jobs import stream_exports, stream_from_raw, stream_inbox
from tests.support import (
    SimulatedCrash,
    day,
    export,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)

RULES = assign_rule_ids(
    [
        Rule("gift", "ID", CRITICAL, checks.valid_record_id("id")),
        Rule("gift", "SIZE", HIGH, checks.numeric("size")),
    ]
)
CLEAN = CleanSpec(
    "gift",
    {"number": as_integer("size"), "shade": "upper(colour)"},
    alerts=[AlertRule("SIZE", HIGH, "Size is unreadable", checks.numeric("size"))],
    inputs=["colour"],
)


def reload(warehouse, base_dir, run, header: str, *records: tuple) -> None:
    """Overwrite the raw table with the given (record, day, values...) tuples."""
    rows = (
        [
            make_record_id(key) if isinstance(key, int) else key,
            f"2026-01-{day_no:02d}",
            *values,
        ]
        for key, day_no, *values in records
    )
    csv_text = "".join(
        ",".join(row) + "\n" for row in [["id", "systemmodstamp", header], *rows]
    )
    landing.load_exports(warehouse, export(base_dir, "gift/all.csv", csv_text), run)


@pytest.mark.parametrize("by_arrival", [False, True])
def test_full_reload_propagates_deletes_and_schema_changes_to_every_layer(
    warehouse, tmp_path, by_arrival
):
    gate_policy = GatePolicy.RECORD if by_arrival else GatePolicy.OBJECT
    plan = ObjectPlan("gift", RULES, CLEAN, gate_policy, by_arrival=by_arrival)
    staging = Staging(warehouse, "gift")
    clean_layer = CleanLayer(warehouse, CLEAN)

    def load_and_refresh(header: str, *records: tuple) -> str:
        reload(warehouse, tmp_path, run := warehouse.new_run(), header, *records)
        (outcome,) = refresh(warehouse, [plan], run)
        expected_df = current(warehouse.raw("gift").read())
        assert set(staging.read().columns) == {*expected_df.columns, "staged_run"}
        assert rows_of(staging.read(), *expected_df.columns) == rows_of(expected_df)
        assert outcome.staged_rows == len(records)
        return outcome.status

    load_and_refresh("size", (1, 5, "1"), (2, 5, "big"), (3, 9, "3"), (4, 5, "4"))
    status = load_and_refresh(
        "size,colour",
        (1, 5, "1", ""),
        (3, 2, "30", ""),
        (4, 5, "4", "red"),
        ("bad", 1, "", ""),
    )
    assert status == ("Success" if by_arrival else "Failed")
    assert len(rows_of(clean_layer.read(), "id")) == (3 if by_arrival else 4)
    assert (
        load_and_refresh(
            "colour,size", (1, 5, "", "1"), (3, 2, "", "30"), (4, 5, "red", "4")
        )
        == "Success"
    )
    assert rows_of(clean_layer.read(), "number", "shade", "updated_run = 1") == [
        (1, None, True),
        (4, "RED", False),
        (30, None, False),
    ]
    assert rows_of(clean_layer.alerts.read()) == rows_of(clean_layer.held()) == []
    assert rows_of(read_all_exceptions(warehouse), "record_id", "resolved_run") == [
        ("bad", 3),
        (make_record_id(2), 2),
    ]

    load_and_refresh("size", (2, 1, "2"), (4, 5, "4"))
    assert rows_of(clean_layer.read(), "number", "shade") == [(2, None), (4, None)]
    assert rows_of(staging.key_moves()) == [(1, 4, 0), (2, 1, 1), (3, 0, 1), (4, 1, 2)]
    assert rows_of(landing.column_changes(warehouse), "run_id", "change") == [
        (2, "ADDED"),
        (4, "MISSING"),
    ]


def test_full_reload_recovers_from_crashes_and_resets_all_cursors(
    spark, warehouse, tmp_path, cut_power
):
    plan = ObjectPlan("gift", RULES, CLEAN)
    clean_layer = CleanLayer(warehouse, CLEAN)
    reload(
        warehouse,
        tmp_path,
        run := warehouse.new_run(),
        "size",
        (1, 20, "big"),
        (2, 3, "2"),
    )
    refresh(warehouse, [plan], run)
    reload(warehouse, tmp_path, run := warehouse.new_run(), "size", (2, 3, "2"))
    for crash_path in (
        "staging/gift/_pub",
        "control/results",
        "alerts/gift/_pub",
        "control/clean",
    ):
        cut_power(crash_path)
        with pytest.raises(SimulatedCrash):
            refresh(warehouse, [plan], run)
    refresh(warehouse, [plan], run)
    assert (
        rows_of(clean_layer.read(), "number"),
        rows_of(clean_layer.alerts.read()),
    ) == ([2], [])

    refresh(
        warehouse,
        [plan],
        warehouse.new_run(),
        deliveries={"gift": make_raw_df(spark, [version(1, 4, size="x")])},
    )
    assert rows_of(read_all_exceptions(warehouse), "first_run", "resolved_run") == [
        (1, 2),
        (3, None),
    ]
    assert rows_of(clean_layer.read(), "size") == ["2", "x"]

    compact_history(warehouse, "gift", warehouse.new_run())
    refresh(warehouse, [plan], warehouse.new_run())
    assert Staging(warehouse, "gift").state.reloaded_run == 2


@pytest.mark.parametrize("streamed", [False, True])
def test_rule_runs_once_its_column_exists_and_values_are_not_forward_filled(
    spark, warehouse, streamed
):
    catalog_entry = {
        "object_name": "gift",
        "check_name": "NOTE",
        "check_type": "NOT_NULL",
        "target_column": "note",
    }
    plan = ObjectPlan(
        "gift",
        resolve_rules(
            [Row(rule_id=1, severity=HIGH, description="", **catalog_entry)], {}
        )["gift"],
    )
    batches = [
        make_raw_df(spark, [version(1, 1, size="1"), version(2, 1, size="2")]),
        make_raw_df(spark, [version(2, 2, Note="new"), version(3, 2, Note="new")]),
        make_raw_df(spark, [version(3, 3, SIZE="3")]).select(
            "SIZE", "_etl_run_id", "systemmodstamp", "id"
        ),
    ]
    for batch_df in batches:
        landing.land_delivery(warehouse, "gift", batch_df, run := warehouse.new_run())
        (
            stream_from_raw(warehouse, plan).awaitTermination()
            if streamed
            else refresh(warehouse, [plan], run)
        )
    staging = Staging(warehouse, "gift")
    assert rows_of(staging.read(), "id", "size", "note") == [
        (make_record_id(1), "1", None),
        (make_record_id(2), None, "new"),
        (make_record_id(3), "3", None),
    ]
    assert warehouse.table("staging/gift").pointer.first_step == 1
    assert rows_of(
        read_all_exceptions(warehouse).filter("resolved_run IS NULL"), "record_id"
    ) == [make_record_id(1), make_record_id(3)]
    results = rows_of(
        read_result_history(warehouse),
        "run_id",
        "check_status",
        "rows_checked",
        "review_pending",
    )
    assert [result[1:] for result in results] == [
        ("ERROR", None, False),
        ("FAIL", 3, False),
        ("FAIL", 1, False),
    ]
    assert rows_of(landing.column_changes(warehouse), "change", "column_name") == [
        ("ADDED", "Note"),
        ("MISSING", "Note"),
        ("MISSING", "isdeleted"),
        ("MISSING", "size"),
    ]


def test_extract_adds_columns_only_when_enabled_and_type_changes_are_rejected(
    spark, warehouse
):
    source_df = make_raw_df(spark, [version(n, n, note="x") for n in (1, 2, 3)])
    raw_table = warehouse.raw("gift")
    landing.extract_and_land(
        warehouse, "gift", source_df.drop("note"), warehouse.new_run(day(1))
    )
    landing.extract_and_land(warehouse, "gift", source_df, warehouse.new_run(day(2)))
    landing.extract_and_land(
        warehouse, "gift", source_df, warehouse.new_run(day(3)), new_columns=True
    )
    assert rows_of(raw_table.read(), "note") == [None, None, "x"]
    with pytest.raises(ValueError, match="note:int"):
        landing.land_delivery(
            warehouse,
            "gift",
            source_df.selectExpr("id", "1 AS note"),
            warehouse.new_run(),
        )


def test_chained_streams_process_each_record_exactly_once(
    spark, warehouse, tmp_path, cut_power
):
    plan = ObjectPlan(
        "gift", RULES, spec=TableSpec(tie_breakers=("size",), later_load_wins=False)
    )
    staging = Staging(warehouse, "gift")
    raw_table = warehouse.raw("gift")

    def run_until_crash(crash_path: str, start_stream) -> None:
        cut_power(crash_path, OSError)
        with pytest.raises(StreamingQueryException):
            start_stream().awaitTermination()

    def start_landing_stream():
        return stream_exports(warehouse, exports_dir, "gift", files_per_batch=1)

    def start_staging_stream():
        return stream_from_raw(warehouse, plan, steps_per_batch=1)

    exports_dir = export(
        tmp_path,
        "gift/a.csv",
        f'id,size\n{make_record_id(1)},big\n{make_record_id(2)},7\n"broken\n',
    )
    run_until_crash("raw/gift/_published", start_landing_stream)
    start_staging_stream().awaitTermination()
    assert not staging.exists

    run_until_crash("control/landed", start_landing_stream)
    raw_table.draft(
        make_raw_df(spark, [version(9, 1, size="unpublished")]), warehouse.new_run()
    )
    run_until_crash("exceptions/gift/_published", start_staging_stream)
    export(
        tmp_path,
        "gift/b.csv",
        f"size,id,colour\n5,{make_record_id(2)},red\n3,{make_record_id(3)},blue\n",
    )
    start_landing_stream().awaitTermination()
    start_staging_stream().awaitTermination()

    assert rows_of(raw_table.read(), "size") == ["3", "5", "7", "big"]
    assert rows_of(staging.read(), "size", "colour") == [
        ("3", "blue"),
        ("7", None),
        ("big", None),
    ]
    assert rows_of(read_all_exceptions(warehouse), "record_id", "resolved_run") == [
        (make_record_id(1), None)
    ]
    assert rows_of(warehouse.table("quarantine/gift").read(), "text") == ['"broken']


def make_missing_column_rule(column: str, severity: str, rule_id: int) -> Rule:
    """Build a NOT_NULL catalog rule for a column that is not yet in the schema."""
    catalog_entry = {
        "object_name": "gift",
        "check_name": column.upper(),
        "check_type": "NOT_NULL",
        "target_column": column,
    }
    return resolve_rules(
        [Row(rule_id=rule_id, severity=severity, description="", **catalog_entry)], {}
    )["gift"][0]


@pytest.mark.parametrize("by_arrival", [False, True])
def test_dropped_column_resolves_exceptions_but_misspelled_column_does_not(
    warehouse, tmp_path, cut_power, by_arrival
):
    def make_plan(weight_column: str) -> ObjectPlan:
        rules = [
            Rule("gift", "WEIGHT", HIGH, checks.numeric(weight_column), rule_id=1),
            Rule("gift", "SIZE", CRITICAL, checks.numeric("SIZE"), rule_id=2),
            make_missing_column_rule("note", CRITICAL, 3),
        ]
        gate_policy = GatePolicy.RECORD if by_arrival else GatePolicy.OBJECT
        return ObjectPlan(
            "gift",
            rules,
            CleanSpec("gift", {"heft": "upper(weight)"}),
            gate_policy,
            by_arrival=by_arrival,
        )

    reload(
        warehouse,
        tmp_path,
        run := warehouse.new_run(),
        "weight,Size,note",
        (1, 1, "x", "x", ""),
        (2, 1, "", "x"),
    )
    refresh(warehouse, [make_plan("weight")], run)
    reload(warehouse, tmp_path, run := warehouse.new_run(), "weight", (1, 1, "x"))
    cut_power("control/results")
    with pytest.raises(SimulatedCrash):
        refresh(warehouse, [make_plan("wieght")], run)
    (outcome,) = refresh(warehouse, [make_plan("wieght")], run)

    assert (outcome.status, outcome.open_exceptions, outcome.open_critical) == (
        "Success",
        1,
        0,
    )
    assert rows_of(
        read_all_exceptions(warehouse), "check_name", "resolved_run", "resolution"
    ) == [
        *[("NOTE", 2, "COLUMN_DROPPED")] * 2,
        *[("SIZE", 2, "COLUMN_DROPPED")] * 2,
        ("WEIGHT", None, None),
    ]
    assert rows_of(
        CleanLayer(warehouse, make_plan("weight").clean).read(), "id", "heft"
    ) == [(make_record_id(1), "X")]


def test_running_inbox_stream_handles_schema_evolution(warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()

    def write_to_inbox(file_name: str, *rows: dict) -> None:
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / file_name)
        (tmp_path / file_name).rename(inbox / file_name)

    write_to_inbox("a.parquet", version(1, 1, size="1"))
    write_to_inbox("b [1].parquet", version(2, 1, size="2", colour="red"))
    query = stream_inbox(
        warehouse,
        ObjectPlan("gift", [make_missing_column_rule("note", HIGH, 1)]),
        str(inbox),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        write_to_inbox("c.parquet", version(3, 2, note="new"))
        query.processAllAvailable()
        write_to_inbox("d.parquet", version(4, 3, size=4))
        with pytest.raises(StreamingQueryException, match="size:bigint"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(
        Staging(warehouse, "gift").read(), "id", "size", "colour", "note"
    ) == [
        (make_record_id(1), "1", None, None),
        (make_record_id(2), "2", "red", None),
        (make_record_id(3), None, None, "new"),
    ]
    assert rows_of(read_all_exceptions(warehouse), "record_id") == [
        make_record_id(1),
        make_record_id(2),
    ]


@pytest.mark.parametrize("name", CLEAN_SPECS)
def test_clean_spec_declares_its_optional_input_columns(spark, name):
    spec = CLEAN_SPECS[name]
    flagged_df = flag_for_review(
        standardize(make_raw_df(spark, [version(1, 1)], spec.inputs), spec),
        spec.reviews,
        day(1),
    )
    alert_exprs = [
        as_of(expr, day(1))
        for alert in spec.alerts
        for expr in (alert.check.fails, alert.check.evidence)
    ]
    assert flagged_df.selectExpr("id", *alert_exprs).first().id == make_record_id(1)
