"""Tests for loading malformed CSV files. All corrupt data is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sievehouse.plans import landing
from sievehouse.plans.quarantine import Quarantine, file_loads, read_lines_with_lineage
from sievehouse.sources import csv_lines
from sievehouse.sources.csv_exports import ExportFolder
from tests.plain_csv import reference_parse_lines
from tests.support import export, rows_of

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("split_bytes", ["128m", "150"])
def test_parsing_randomly_malformed_csv_matches_reference_parser(
    warehouse, tmp_path, configure, split_bytes
):
    configure({MAX_PARTITION_BYTES_KEY: split_bytes})
    rng, expected = random.Random(5), []
    tokens = ['"', '""', ",", "\n", '"\n', ',"', '",', "x", "é "]
    for file_no in range(8):
        weights = [rng.random() ** 3 for _ in tokens]
        body = ['"\n'] * 301 if file_no == 0 else rng.choices(tokens, weights, k=500)
        export_dir = export(
            tmp_path, f"gift/{file_no}.csv", text := "id,a,b\n" + "".join(body) + "\n"
        )
        expected += [
            (f"{file_no}.csv", *row[:3], *row[3], row[4])
            for row in reference_parse_lines(text)
        ]
    rows = ExportFolder(warehouse.spark, export_dir)
    rows = (
        rows.read_files("gift", rows.files("gift"))
        .select("*", "_reading.*")
        .filter("line_no > 1")
    )
    assert (
        rows_of(
            rows,
            "file_name",
            "line_no",
            "line_count",
            "field_count",
            "id",
            "a",
            "b",
            "outcome",
        )
        == expected
    )
    assert {row[-1] for row in expected} == {"OK", "PADDED", "CUT", "BROKEN"}


def test_unbalanced_quote_drops_one_line_and_all_malformed_records_are_quarantined(
    warehouse, tmp_path
):
    wide_line = "8," + "," * 30_000
    text = f'id,v\n1,"oops\n2,x\n3,"l1\nl2"\n4,torn\nin two\n5,"a"b\n6,y,"extra\nfield"\n{wide_line}\n7,"cut of'
    (load,) = landing.load_exports(
        warehouse, export(tmp_path, "gift/a.csv", text), warehouse.new_run()
    )
    assert (
        load.rows_loaded,
        load.padded_records,
        load.cut_records,
        load.broken_lines,
    ) == (6, 1, 2, 3)
    raw_df = warehouse.raw("gift").read()
    expected = [
        ("2", "x"),
        ("3", "l1\nl2"),
        ("4", "torn"),
        ("6", "y"),
        ("8", None),
        ("in two", None),
    ]
    assert rows_of(raw_df, "id", "v") == expected and len(raw_df.columns) == 5
    assert rows_of(
        Quarantine(warehouse, "gift").read(), "line_no", "outcome", "text"
    ) == [
        (2, "BROKEN", '1,"oops'),
        (7, "PADDED", "in two"),
        (8, "BROKEN", '5,"a"b'),
        (9, "CUT", '6,y,"extra\nfield"'),
        (11, "CUT", wide_line),
        (12, "BROKEN", '7,"cut of'),
    ]
    assert rows_of(file_loads(warehouse)) == [(1, "gift", "a.csv", 12, 12, 3, 1, 2, 3)]
    assert rows_of(
        read_lines_with_lineage(warehouse, "gift").filter("id = '3'"),
        "_reading.line_no",
    ) == [4]


def test_load_with_line_count_mismatch_is_not_published(
    warehouse, tmp_path, monkeypatch
):
    original_records = csv_lines.records
    monkeypatch.setattr(
        csv_lines,
        "records",
        lambda *args: original_records(*args).filter("line_no <> 3"),
    )
    (load,) = landing.load_exports(
        warehouse, export(tmp_path, "gift/a.csv", "id\n1\n2\n3\n"), warehouse.new_run()
    )
    assert (
        load.error == "a.csv has 4 lines, but 3 were read"
        and not warehouse.raw("gift").exists
    )


def test_unclosed_quote_does_not_cause_partition_skew(spark, tmp_path, configure):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: "2000",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    export_dir = export(
        tmp_path,
        "gift/a.csv",
        'id,v\n0,"open\n' + "".join(f"{n},x\n" for n in range(1, 8001)),
    )
    partition_sizes = Counter(
        rows_of(ExportFolder(spark, export_dir).read("gift"), "spark_partition_id()")
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 2000


def test_equal_size_splits_produce_balanced_partitions(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "2000"})
    export_dir = export(
        tmp_path,
        "gift/a.csv",
        "id,amount\n" + "".join(f"{n:07},x\n" for n in range(1, 2400)),
    )
    partition_sizes = Counter(
        rows_of(ExportFolder(spark, export_dir).read("gift"), "spark_partition_id()")
    )
    assert (partition_sizes.total(), len(partition_sizes)) == (2399, 12) and max(
        partition_sizes.values()
    ) <= 201
