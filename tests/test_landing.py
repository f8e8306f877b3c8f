"""Tests for CSV ingestion, windowed extracts and resumed loads. The malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from sievehouse.functions.sql import micros
from sievehouse.plans import landing
from sievehouse.sources.csv_exports import ExportFolder
from tests.support import (
    SimulatedCrash,
    day,
    export,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_csv_values_round_trip_across_input_splits(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "700"})
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "é😀",
        "null",
        "x",
    ]
    records = [
        [
            f"r{n}",
            *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(n % 5)),
        ]
        for n in range(400)
    ]
    records.insert(200, ["long", "a line\n" * 400, "x" * 3000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    export_dir = export(
        tmp_path, "gift/a.csv", '\ufeff"id", a ,b\n' + buffer.getvalue()
    )

    df = ExportFolder(spark, export_dir).read("gift")
    assert df.columns == ["id", "a", "b"]
    expected = Counter(
        tuple(field or None for field in [*record, "", ""][:3]) for record in records
    )
    assert Counter(rows_of(df)) == expected


@pytest.mark.parametrize("split_bytes", ["128m", "7"])
def test_csv_edge_cases_parse_identically_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({MAX_PARTITION_BYTES_KEY: split_bytes})
    files = {
        "crlf[1].csv": ('id,v\r\n1,x\r\n2,"a\r\nb"\r\n', [("1", "x"), ("2", "a\r\nb")]),
        "cr.csv": ('id,v\r3,x\r4,"a\rb\nc"\r', [("3", "x"), ("4", "a\rb\nc")]),
        "inches.csv": (
            'id,v\n5,5" disk\n6,"a\n""b"""\n#7,8" disk',
            [("5", '5" disk'), ("6", 'a\n"b"'), ("#7", '8" disk')],
        ),
        "empty_record.csv": (
            "id,v\n8,x\n\n \n",
            [("8", "x"), (None, None), (" ", None)],
        ),
        "parts/reordered.csv.gz": ("v,id\ny,9\n", [("9", "y")]),
        "header_only.csv": ("id,v\n", []),
    }
    export_dirs = [
        export(tmp_path, f"gift/{name}", text) for name, (text, _) in files.items()
    ]
    df = ExportFolder(spark, export_dirs[0]).read("gift")
    assert Counter(rows_of(df, "id", "v")) == Counter(
        row for _, rows in files.values() for row in rows
    )


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    export_dir = export(
        tmp_path, "gift/a.csv", 'id,v\n1,"open\n2,x\n3,"a,b"\n4,"open again\n5,y\n'
    )
    exports = ExportFolder(spark, export_dir)
    assert rows_of(exports.read("gift")) == [("2", "x"), ("3", "a,b"), ("5", "y")]
    malformed_df = exports.read_files("gift", exports.files("gift")).filter(
        "_reading.outcome = 'BROKEN'"
    )
    assert rows_of(malformed_df, "_reading.text") == ['1,"open', '4,"open again']


def test_unreadable_file_fails_load_and_leaves_raw_table_unchanged(warehouse, tmp_path):
    export_dir = export(tmp_path, "gift/a.csv", "id\n1\n")
    landing.load_exports(warehouse, export_dir, warehouse.new_run())
    for content in (
        "id\ncafé\n".encode("latin-1"),
        "id\n2\n".encode("utf-16"),
        b'"id\n2\n',
    ):
        Path(export_dir, "gift/b.csv").write_bytes(content)
        (report,) = landing.load_exports(warehouse, export_dir, warehouse.new_run())
        assert report.error
    assert rows_of(warehouse.raw("gift").read(), "id") == ["1"]


def test_load_overwrites_validates_and_continues_after_failure(warehouse, tmp_path):
    export(tmp_path, "broken/a.csv", "id,id\n1,2\n")
    export_dir = export(
        tmp_path, "gift/a.csv", "Id,SystemModstamp\n1,2026-01-02\n1,soon\n,\n,\n"
    )
    for _ in range(2):
        broken_report, gift_report = landing.load_exports(
            warehouse, export_dir, warehouse.new_run(), None, {"gift": 5}
        )
    assert "repeated column" in broken_report.error
    assert gift_report == landing.LoadReport(
        "gift", 1, 2, 4, 5, True, 2, 2, micros(day(2))
    )
    assert (
        rows_of(warehouse.raw("gift").read(), "_etl_run_id", "_etl_source_object")
        == [(2, "gift")] * 4
    )
    assert landing.get_landing_cursor(warehouse, "gift") == micros(day(2))
    assert set(rows_of(warehouse.run_log(), "object_name", "status")) == {
        ("broken", "Failed"),
        ("gift", "Success"),
    }


@pytest.mark.parametrize("place", ["raw/gift/_published", "control/run_log"])
def test_extract_lands_rows_exactly_once_after_crash(
    spark, warehouse, cut_power, place
):
    source_df = make_raw_df(
        spark, [*(version(n, n) for n in range(1, 7)), version(9, "soon")]
    )
    landing.extract_and_land(warehouse, "gift", source_df, warehouse.new_run(day(2)))
    cut_power(place)
    with pytest.raises(SimulatedCrash):
        landing.extract_and_land(
            warehouse, "gift", source_df, warehouse.new_run(day(4))
        )
    landing.extract_and_land(warehouse, "gift", source_df, warehouse.new_run(day(5)))
    assert rows_of(warehouse.raw("gift").read(), "id") == [
        make_record_id(n) for n in range(1, 6)
    ]
    assert landing.get_landing_cursor(warehouse, "gift") == micros(day(5))


def test_resume_load_appends_only_missing_keys_and_is_idempotent(spark, warehouse):
    partial_df = make_raw_df(spark, [version(1, 1), version(None, 1)])
    full_df = make_raw_df(spark, [version(1, 2), version(2, 2), version("", 2)])
    landed_counts = [
        landing.resume_load(warehouse, "gift", source_df, warehouse.new_run())
        for source_df in (partial_df, full_df, full_df)
    ]
    assert landed_counts == [1, 2, 0]
    assert rows_of(warehouse.raw("gift").read(), "id", "_etl_run_id") == [
        ("", 2),
        (make_record_id(1), 1),
        (make_record_id(2), 2),
    ]
