"""Tests for warehouse tables, control files and the run log."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from sievehouse import scratch
from sievehouse.frames import create_local_df
from sievehouse.plans.maintenance import compact_logs, compact_tables
from sievehouse.plans.upserts import KeyedTable, with_change_type
from sievehouse.session import SPARK_ERRORS, get_checkpoint_dir
from sievehouse.sources import control
from sievehouse.sources.tables import RunAlreadyAppended
from sievehouse.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, day, rows_of


@pytest.mark.parametrize("broadcast_keys", [1000, 4])
def test_merge_matches_dict_semantics_across_compaction(
    spark, warehouse, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(scratch, "BROADCAST_KEYS", broadcast_keys)
    table, expected, rng = KeyedTable(warehouse, "layer/t", ["k"]), {}, random.Random(1)
    for value in range(5):
        changes = [
            {
                "k": key,
                "v": value,
                "stored": key in expected,
                "gone": rng.random() < 0.3,
            }
            for key in rng.sample(range(8), 5)
        ]
        df = create_local_df(
            spark, changes, "k int, v int, stored boolean, gone boolean"
        )
        changes_df = with_change_type(df, stored="stored", delete="gone").drop(
            "stored", "gone"
        )
        table.merge(changes_df, warehouse.new_run())
        expected |= {change["k"]: value for change in changes}
        for change in changes:
            if change["gone"]:
                del expected[change["k"]]
        if value == 2:
            assert not table.unused_folders()
            assert [
                compact_tables(warehouse, warehouse.new_run()) for _ in range(2)
            ] == [["layer/t"], []]
            assert (
                rows_of(table.read(after=3)) == [] and len(table.unused_folders()) == 1
            )
    assert rows_of(table.read()) == sorted(expected.items())
    assert rows_of(table.read(after=3)) == sorted(
        item for item in expected.items() if item[1] >= 3
    )


def test_keyed_table_avoids_shuffling_base_data_and_prunes_buckets_on_lookup(
    spark, warehouse, monkeypatch, configure
):
    monkeypatch.setattr(scratch, "BROADCAST_KEYS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = KeyedTable(warehouse, "layer/a table", ["rule", "record_id"])
    df = spark.range(200).selectExpr(
        "id % 2 AS rule", "string(id DIV 2) AS record_id", "'old' AS payload"
    )
    table.replace(df, warehouse.new_run())
    table.merge(
        with_change_type(df.limit(1).replace("old", "new"), stored="true"),
        warehouse.new_run(),
    )
    assert Counter(rows_of(table.read(), "payload")) == {"old": 199, "new": 1}
    plan_lines = (
        table.read()._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    bucketed_scan_index = next(
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    assert not any("Exchange" in line for line in plan_lines[:bucketed_scan_index])

    lookup_keys = scratch.CountedFrame(df.limit(1), 1)
    (bucket_id,) = rows_of(lookup_keys.rows, "pmod(hash(record_id), 8)")
    for file in Path(warehouse.root).glob("layer/*/*/_step=1/part-*"):
        if f"_{bucket_id:05d}." not in file.name:
            file.write_bytes(b"x" * file.stat().st_size)
    assert rows_of(table.matching(lookup_keys), "rule", "payload") == [
        (0, "new"),
        (1, "old"),
    ]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_compacted_run_log_prunes_old_days_but_includes_unfinished_runs(warehouse):
    runs = [warehouse.new_run(day(day_number)) for day_number in (1, 2, 20)]
    with pytest.raises(SimulatedCrash), warehouse.logged(runs[0], "gift", "Refresh"):
        raise SimulatedCrash
    for run in runs[1:]:
        with warehouse.logged(run, "gift", "Refresh"):
            pass

    def get_statuses(since=None) -> list:
        return rows_of(warehouse.run_log(since), "run_id", "status")

    compact_logs(warehouse)
    assert get_statuses(since=day(18)) == [(1, "Running"), (3, "Success")]
    with warehouse.logged(runs[0], "gift", "Refresh"):
        pass
    assert get_statuses(since=day(18)) == [(1, "Success"), (3, "Success")]
    compact_logs(warehouse)
    assert get_statuses(since=day(18)) == [(3, "Success")]
    assert len(get_statuses()) == len(warehouse.run_log().inputFiles()) == 3


def test_journal_is_unaffected_by_failed_compaction_or_duplicate_entry(
    warehouse, monkeypatch
):
    journal = warehouse.dated_journal("j", "at timestamp, n int", "at")
    entry = {"at": day(1), "n": 1}
    journal.append([entry])
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(control, "writer", None)
        journal.compact()
    journal.append([entry | {"n": 2}])
    journal.compact()
    journal.append([entry])
    assert rows_of(journal.read(), "n") == [1, 2]


def test_append_is_idempotent_per_run_and_supports_incremental_reads(spark, warehouse):
    table = warehouse.table("t")
    first_run = warehouse.new_run()
    second_run = warehouse.new_run()
    assert [table.append(spark.range(2), first_run) for _ in range(2)] == [2, 2]
    with pytest.raises(RunAlreadyAppended):
        table.append(spark.range(5, 7), first_run)
    assert [
        table.append(spark.range(2, end), second_run, delivery="named")
        for end in (3, 2)
    ] == [1, 1]
    for run in (first_run, second_run):
        with pytest.raises(RunAlreadyAppended):
            table.append(spark.range(2, 3), run, delivery="another")
    assert [rows_of(table.read(after=step)) for step in range(3)] == [
        [0, 1, 2],
        [2],
        [],
    ]


def test_failed_uncommitted_and_schema_mismatched_writes_are_not_visible(
    spark, warehouse, cut_power
):
    table = warehouse.table("t")
    table.replace(spark.range(1), warehouse.new_run())
    with pytest.raises(SPARK_ERRORS):
        table.append(
            spark.range(9).selectExpr("1 DIV (8 - id) AS id"), warehouse.new_run()
        )
    cut_power("t/_published")
    with pytest.raises(SimulatedCrash):
        table.append(spark.range(7, 9), warehouse.new_run())
    table.draft(spark.range(5), warehouse.new_run(), whole=True)
    with pytest.raises(ValueError, match="columns differ"):
        table.append(spark.range(1).toDF("other"), warehouse.new_run())
    assert rows_of(table.read()) == [0]
    table.append(spark.range(1, 2), warehouse.new_run())
    assert (rows_of(table.read()), rows_of(table.read(after=1))) == ([0, 1], [1])


def test_control_files_do_not_grow_across_runs(spark, warehouse):
    table, sizes = warehouse.table("t"), set()
    for i in range(4):
        table.append(spark.range(1), warehouse.new_run(), delivery="one row")
        Warehouse(spark, warehouse.root).document("d").save({"n": i})
        sizes.add(
            tuple(
                sorted(
                    (path, path.stat().st_size)
                    for path in Path(warehouse.root).rglob("*.json")
                )
            )
        )
    assert len(sizes) == 1 and warehouse.document("d").load() == {"n": 3}


def test_save_replaces_file_when_rename_cannot_overwrite(warehouse, monkeypatch):
    document = warehouse.document("d")
    hadoop_fs = warehouse.files._fs
    document.save({"n": 1})
    fs_methods = {
        name: getattr(hadoop_fs, name)
        for name in ("create", "exists", "open", "getUri")
    }
    monkeypatch.setattr(
        warehouse.files,
        "_fs",
        SimpleNamespace(**fs_methods, rename=lambda *paths: False),
    )
    document.save({"n": 2})
    assert document.load() == {"n": 2}


def test_run_id_is_not_reused_when_counter_save_fails(warehouse, cut_power):
    cut_power("last_run")
    with pytest.raises(SimulatedCrash):
        warehouse.new_run()
    assert warehouse.new_run().id == 2


def test_run_log_returns_latest_status_per_run(warehouse):
    with warehouse.logged(warehouse.new_run(day(1)), "gift", "Refresh") as counts:
        assert rows_of(warehouse.run_log(), "status", "end_time") == [("Running", None)]
        counts.rows_loaded = 3
    with pytest.raises(OSError), warehouse.logged(
        warehouse.new_run(day(2)), "gift", "Refresh"
    ):
        raise OSError("disk full\nwith details")
    assert rows_of(
        warehouse.run_log(), "start_time", "status", "rows_loaded", "error_message"
    ) == [
        (day(1), "Success", 3, None),
        (day(2), "Failed", None, "disk full"),
    ]
    assert warehouse.run(2).at == day(2)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
