"""Test SCD Type 2 validity periods against a pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from sievehouse.plans.record_history import RecordHistory, history_builds
from tests.support import day, make_raw_df, make_record_id, rows_of, version

COLUMNS = (
    "record_id",
    "valid_from",
    "valid_to",
    "is_deleted",
    "versions",
    "changed_columns",
    "a",
    "`b c`",
)


def to_period_tuples(rows: list[dict]) -> list[tuple]:
    latest_by_version = {
        (row["id"], row["systemmodstamp"]): row
        for row in sorted(rows, key=lambda row: row["_etl_run_id"])
    }
    periods, previous_row = [], None
    for (key, modstamp), row in sorted(latest_by_version.items()):
        valid_from, is_same_record = (
            day(int(modstamp[-2:])),
            previous_row is not None and previous_row["id"] == key,
        )
        changed_columns = [
            name
            for name in ("a", "b c")
            if is_same_record and previous_row[name] != row[name]
        ]
        if (
            is_same_record
            and not changed_columns
            and previous_row["isdeleted"] == row["isdeleted"]
        ):
            periods[-1][4] += 1
        else:
            if is_same_record:
                periods[-1][2] = valid_from
            is_deleted = row["isdeleted"] == "true"
            periods.append(
                [
                    key,
                    valid_from,
                    None,
                    is_deleted,
                    1,
                    "; ".join(changed_columns) or None,
                    row["a"],
                    row["b c"],
                ]
            )
        previous_row = row
    return list(map(tuple, periods))


@pytest.mark.parametrize("rows_per_task", [1000, 6])
def test_periods_are_independent_of_skewed_key_partitioning(
    spark, warehouse, rows_per_task
):
    rng, rows = random.Random(2), []
    for run_id in range(160):
        values = {
            "a": rng.choices(["x", "x ", None], [12, 1, 1])[0],
            "b c": rng.choices([None, ""], [9, 1])[0],
            "isdeleted": rng.choices(["false", "true"], [15, 1])[0],
        }
        rows.append(
            version(
                rng.choice([1, 1, 2, rng.randint(3, 30)]),
                rng.randint(1, 31),
                run_id,
                **values,
            )
        )
    rows += [
        version(99, day_number, a="same", **{"b c": None})
        for day_number in range(1, 31)
    ] + rows[:9]
    invalid_rows = [version(None, 1), version(None, "soon"), version(1, "soon")]
    history = RecordHistory(warehouse, "gift")
    history.build(
        make_raw_df(spark, rows + invalid_rows), warehouse.new_run(), rows_per_task
    )
    assert rows_of(history.read(), *COLUMNS) == to_period_tuples(rows)
    assert rows_of(history_builds(warehouse), "without_id", "without_version") == [
        (2, 1)
    ]


def test_as_of_returns_records_active_at_given_time(spark, warehouse):
    rows = [
        version(1, 2, a="old"),
        version(1, 4, a="new"),
        version(1, 6, a="new", isdeleted="Y"),
        version(2, 4),
    ]
    history = RecordHistory(warehouse, "gift")
    history.build(make_raw_df(spark, rows), warehouse.new_run())
    assert [
        rows_of(history.as_of(day(day_number)), "record_id", "a")
        for day_number in (1, 3, 4, 6)
    ] == [
        [],
        [(make_record_id(1), "old")],
        [(make_record_id(1), "new"), (make_record_id(2), None)],
        [(make_record_id(2), None)],
    ]
    assert history.build(make_raw_df(spark, []), warehouse.new_run()) == 0
