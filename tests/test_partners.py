"""Test that incremental runs of cross-record rules produce the same exceptions as a full scan."""

from __future__ import annotations

import random

import pytest

from sievehouse import scratch
from sievehouse.operators import checks
from sievehouse.operators.latest import current
from sievehouse.operators.rules import HIGH, Rule, assign_rule_ids
from sievehouse.plans.checking import Checker, read_all_exceptions, read_result_history
from sievehouse.plans.landing import land_delivery
from sievehouse.plans.maintenance import compact_tables
from sievehouse.plans.objects import ObjectPlan
from sievehouse.plans.refresh import refresh, require_success
from sievehouse.plans.staging import Staging
from sievehouse.sources.folder import LandedTables
from sievehouse.streaming.jobs import stream_from_raw
from tests.support import SimulatedCrash, make_raw_df, make_record_id, rows_of, version

RULES = assign_rule_ids(
    [
        Rule("fund", "SHARED", HIGH, checks.unique("code")),
        Rule("fund", "ORPHAN", HIGH, checks.parent_exists("parent")),
        Rule("fund", "GONE", HIGH, checks.parent_not_deleted("donor", "raw_donor")),
    ]
)
COLUMNS = ("code", "parent", "donor")


def reference_failures(funds: list[dict], donors: list[dict]) -> list[tuple]:
    latest_by_id = {
        row["id"]: row
        for row in sorted(
            funds, key=lambda row: (row["systemmodstamp"], row["_etl_run_id"])
        )
    }
    active_by_id = {
        key: row for key, row in latest_by_id.items() if row["isdeleted"] == "false"
    }
    codes = [row["code"].strip().upper() for row in active_by_id.values()]
    deleted_donor_ids = {row["id"] for row in donors if row["isdeleted"] == "true"}
    failures = []
    for (key, row), code in zip(active_by_id.items(), codes):
        if code and codes.count(code) > 1:
            failures.append(
                ("SHARED", key, f"Value={row['code']};Count={codes.count(code)}")
            )
        if row["parent"].strip() not in active_by_id:
            failures.append(("ORPHAN", key, row["parent"]))
        if row["donor"] in deleted_donor_ids:
            failures.append(("GONE", key, row["donor"]))
    return sorted(failures)


def open_entries(warehouse) -> list[tuple]:
    open_exceptions_df = read_all_exceptions(warehouse).filter("resolved_run IS NULL")
    return rows_of(open_exceptions_df, "check_name", "record_id", "exception_value")


@pytest.mark.parametrize("way", ["by arrival", "by version", "streamed"])
def test_open_exceptions_match_full_scan_after_each_random_batch(
    spark, warehouse, monkeypatch, way
):
    if way == "by arrival":
        monkeypatch.setattr(scratch, "BROADCAST_KEYS", 0)
    rng, funds, donors = random.Random(way), [], []
    plan = ObjectPlan("fund", RULES, by_arrival=way != "by version")
    for batch_number, batch_size in enumerate((14, 4, 0, 5), 1):
        fund_batch = [
            version(
                record,
                (
                    batch_number
                    if way == "by version"
                    else rng.randint(batch_number, batch_number + 2)
                ),
                batch_number,
                isdeleted=rng.choices(["false", "true"], [3, 1])[0],
                code=rng.choice(["a", " A", "b", "c", "d", "e", "f", "g", " "]),
                parent=f" {make_record_id(rng.randrange(18))}",
                donor=make_record_id(rng.randrange(6)),
            )
            for record in rng.sample(range(18), batch_size)
        ]
        donor_batch = [
            version(batch_number, batch_number, isdeleted="true"),
            version(batch_number - 1, batch_number),
        ]
        funds = funds + fund_batch
        donors = donors + donor_batch
        run = warehouse.new_run()
        land_delivery(warehouse, "donor", make_raw_df(spark, donor_batch), run)
        land_delivery(warehouse, "fund", make_raw_df(spark, fund_batch, COLUMNS), run)
        if way == "streamed":
            stream_from_raw(warehouse, plan, rewrite_every=1).awaitTermination()
        else:
            require_success(refresh(warehouse, [plan], run))
        assert open_entries(warehouse) == reference_failures(funds, donors)
    run_kinds = rows_of(read_result_history(warehouse), "run_id", "run_kind")
    assert [kind for _, kind in run_kinds] == ["FULL"] * 3 + ["CHANGES"] * 9


@pytest.fixture
def deliver(spark, warehouse):
    plan = ObjectPlan("fund", RULES[:1], by_arrival=True)
    return lambda *rows: refresh(
        warehouse,
        [plan],
        warehouse.new_run(),
        deliveries={"fund": make_raw_df(spark, [*rows])},
    )


def test_related_records_are_rechecked_only_when_shared_value_changes(
    warehouse, deliver
):
    deliver(*(version(n, 1, code="hot" if n < 20 else f"own {n}") for n in range(50)))
    deliver(version(0, 2, code=" HOT"))
    deliver(version(30, 3, code="own 31"))
    assert rows_of(read_result_history(warehouse), "run_id", "rows_checked") == [
        (1, 50),
        (2, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("compacted", [False, True])
def test_transient_duplicate_across_crashed_runs_leaves_no_open_exceptions(
    warehouse, deliver, cut_power, compacted
):
    deliver(version(1, 1, code="a"), version(2, 1, code="b"))
    for day_number, code, crash_path in (
        (2, "a", "control/rules"),
        (3, "b", "exceptions/fund/_published"),
    ):
        cut_power(crash_path)
        with pytest.raises(SimulatedCrash):
            deliver(version(2, day_number, code=code))
    assert len(open_entries(warehouse)) == 2
    if compacted:
        compact_tables(warehouse, warehouse.new_run(), "fund", "staging")
    deliver(version(3, 4, code="c"))
    assert open_entries(warehouse) == []


def fund(
    record: int, day_number: int, run: int, code: str, parent: int = 1, **fields
) -> dict:
    return version(
        record,
        day_number,
        run,
        code=code,
        parent=make_record_id(parent),
        donor=make_record_id(record),
        **fields,
    )


def test_batched_checks_match_full_scan_when_staging_changes_between_batches(
    spark, warehouse
):
    staging = Staging(warehouse, "fund")
    funds = []
    donors = []

    def load_and_check(
        fund_batch: list[dict], donor_batch: list[dict], drain: bool
    ) -> None:
        funds.extend(fund_batch)
        donors.extend(donor_batch)
        land_delivery(
            warehouse,
            "donor",
            make_raw_df(spark, donor_batch),
            run := warehouse.new_run(),
        )
        staging.absorb(make_raw_df(spark, fund_batch), run)
        Checker(warehouse, "fund", RULES, LandedTables(warehouse)).follow_in_batches(
            staging, run, 5, drain=drain
        )

    initial_funds = [
        fund(1, 1, 1, "a"),
        fund(2, 1, 1, "a"),
        fund(3, 2, 1, "b", 4),
        fund(4, 2, 1, "c"),
        fund(5, 3, 1, "d", 7),
    ]
    load_and_check([*initial_funds, fund(6, 9, 1, "e")], [version(5, 1)], drain=False)
    assert [entry[:2] for entry in open_entries(warehouse)] == [
        ("ORPHAN", make_record_id(5)),
        ("SHARED", make_record_id(1)),
        ("SHARED", make_record_id(2)),
    ]
    corrected = fund(2, 4, 2, "f")
    deleted = fund(4, 4, 2, "c", isdeleted="true")
    late_arriving = fund(7, 1, 2, "b")
    load_and_check(
        [corrected, deleted, late_arriving],
        [version(5, 2, isdeleted="true")],
        drain=True,
    )
    assert (
        open_entries(warehouse) == reference_failures(funds, donors)
        and len(open_entries(warehouse)) == 4
    )
    assert set(rows_of(read_result_history(warehouse), "run_kind")) == {
        "INCREMENTAL",
        "CHANGES",
    }


def test_snapshot_and_history_runs_open_and_resolve_exceptions_for_unchanged_duplicates(
    spark, warehouse
):
    runner = Checker(warehouse, "fund", RULES[:1])
    funds = [fund(1, 1, 1, "a"), fund(2, 2, 2, "a"), fund(2, 3, 3, "b")]
    runner.follow_history(make_raw_df(spark, funds[:1]), warehouse.new_run())
    runner.incremental(current(make_raw_df(spark, funds[:2])), warehouse.new_run())
    assert open_entries(warehouse) == reference_failures(funds[:2], []) != []
    runner.follow_history(make_raw_df(spark, funds), warehouse.new_run())
    assert open_entries(warehouse) == []
