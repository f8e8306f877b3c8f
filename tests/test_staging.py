"""Tests for deduplicating to the latest row per record and for maintaining staging tables."""

from __future__ import annotations

import random
from itertools import batched

import pytest

from sievehouse.functions.sql import micros
from sievehouse.operators.latest import (
    DuplicateKeysError,
    current,
    with_key_and_version,
    require_unique_keys,
)
from sievehouse.operators.technical import run_technical_checks
from sievehouse.plans.staging import Staging
from tests.support import (
    SimulatedCrash,
    day,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)


def generate_random_history(size: int) -> list[dict]:
    rng = random.Random(5)
    delete_flags = ["false", "false", None, "maybe", " Y "]
    return [
        version(
            rng.choice([None, "", *range(12)]),
            1 + n // 4,
            n,
            isdeleted=rng.choice(delete_flags),
        )
        for n in range(size)
    ]


def get_active_run_ids(history: list[dict]) -> list[int]:
    latest_by_id = {
        row["id"]: row for row in sorted(history, key=lambda row: row["_etl_run_id"])
    }
    latest_by_id.pop(None, None)
    return sorted(
        row["_etl_run_id"] for row in latest_by_id.values() if row["isdeleted"] != " Y "
    )


def test_current_keeps_latest_row_per_key_and_drops_deleted_records(spark):
    history = [
        version(1, 1, note="older than its deletion"),
        version(1, 2, isdeleted="true"),
        version(2, 1, isdeleted="1"),
        version(2, 2, note="revived"),
        version(3, 1, run=2, note="later load"),
        version(3, 1, run=1),
        version(3, 1, run=None),
        version(4, "soon", run=9),
        version(4, 1, note="parsed"),
        version(4, 1, note="parsed"),
        version(make_record_id(5) + "x", 2, note="overlong id"),
        version(5, 1),
        version(make_record_id(5).upper(), 1, note="other case"),
        version("", 1, note="empty key"),
        version(None, 1, note="no key"),
    ]
    staged_df = current(make_raw_df(spark, history))
    expected_notes = [
        "empty key",
        "later load",
        "other case",
        "overlong id",
        "parsed",
        "revived",
    ]
    assert (
        rows_of(staged_df, "note")
        == rows_of(current(staged_df), "note")
        == expected_notes
    )


def test_tables_missing_standard_columns(spark):
    raw_df = make_raw_df(
        spark, [version(1, 2, note="new"), version(1, 1, note="old", isdeleted="true")]
    )
    last_modified_df = raw_df.selectExpr(
        "id AS Id", "systemmodstamp AS LastModifiedDate", "note"
    )
    assert rows_of(current(last_modified_df), "note") == ["new"]
    unversioned_df = raw_df.select("id", "note")
    assert rows_of(current(unversioned_df), "note") == rows_of(
        current(unversioned_df.orderBy("note", ascending=False)), "note"
    )
    assert rows_of(run_technical_checks(unversioned_df), "rule_code") == [
        "ID_NOT_NULL",
        "ID_VALID_FORMAT",
    ]
    assert set(
        rows_of(
            run_technical_checks(raw_df.limit(0)), "result_status", "pass_percentage"
        )
    ) == {("WARNING", None)}
    with pytest.raises(ValueError, match="no 'id' column"):
        current(raw_df.drop("id"))
    with pytest.raises(DuplicateKeysError):
        require_unique_keys(with_key_and_version(raw_df))


def test_incremental_refresh_by_version_matches_rebuild_for_in_order_rows(
    spark, warehouse
):
    history = generate_random_history(60)
    staging = Staging(warehouse, "gift")
    for row_count in (20, 40, 60, 60):
        state = staging.refresh(
            make_raw_df(spark, history[:row_count]), warehouse.new_run()
        )
        assert rows_of(staging.read(), "_etl_run_id") == get_active_run_ids(
            history[:row_count]
        )
        assert (state.staged_rows, state.cursor) == (
            len(get_active_run_ids(history[:row_count])),
            micros(day(row_count // 4)),
        )
    assert (state.rows_inserted, state.rows_deleted) == (0, 0)


def test_late_row_is_skipped_until_rebuild_but_included_in_version_count(
    spark, warehouse
):
    staging = Staging(warehouse, "gift", columns=(), count_versions=True)
    history = [version(1, 5), version(2, 3), version(1, 1), version(1, 6)]
    staging.refresh(make_raw_df(spark, history[:1]), warehouse.new_run())
    staging.refresh(make_raw_df(spark, history), warehouse.new_run())
    assert rows_of(staging.read(), "id", "staging_duplicate_count") == [
        (make_record_id(1), 3)
    ]
    staging.rebuild(make_raw_df(spark, history), warehouse.new_run())
    assert rows_of(staging.read(), "id", "staging_duplicate_count") == [
        (make_record_id(1), 3),
        (make_record_id(2), 0),
    ]


def test_incremental_refresh_by_arrival_matches_rebuild_for_out_of_order_rows(
    spark, warehouse
):
    history = generate_random_history(60)
    staging = Staging(warehouse, "gift")
    received = []
    random.Random(6).shuffle(history)
    for batch in batched(history + history[:20], 20):
        received += batch
        state = staging.absorb(make_raw_df(spark, list(batch)), warehouse.new_run())
        assert rows_of(staging.read(), "_etl_run_id") == get_active_run_ids(received)
        assert state.staged_rows == len(get_active_run_ids(received))


@pytest.mark.parametrize("step", [Staging.refresh, Staging.absorb])
def test_retry_after_crash_during_publish_is_idempotent(
    spark, warehouse, cut_power, step
):
    staging = Staging(warehouse, "gift")
    step(
        staging, make_raw_df(spark, [version(1, 1), version(2, 1)]), warehouse.new_run()
    )
    changes_df = make_raw_df(
        spark, [version(1, 2), version(2, 2, isdeleted="true"), version(3, 2)]
    )
    run = warehouse.new_run()
    for crash_point in ("staging/gift/_published", "control/staging"):
        cut_power(crash_point)
        with pytest.raises(SimulatedCrash):
            step(staging, changes_df, run)
    resumed_state = step(staging, changes_df, run)
    assert (
        resumed_state.changed_keys,
        resumed_state.rows_deleted,
        resumed_state.rows_inserted,
    ) == (3, 2, 2)
    assert step(staging, changes_df, run) == resumed_state
    assert rows_of(staging.read(), "id", "staged_run") == [
        (make_record_id(1), 2),
        (make_record_id(3), 2),
    ]
    assert rows_of(staging.runs(), "run_id", "staged_rows") == [(1, 2), (2, 2)]
