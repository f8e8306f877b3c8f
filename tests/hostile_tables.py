"""Generate a fuzzed copy of the sample tables with far more bad data than any real extract.

All corrupted values are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "\t",
    "é😀",
    "a,b",
    " x ",
    "line\nbreak",
    "it's",
    "back\\slash",
]
FLAGS = ["TRUE", " true ", "1", "y", "Yes", "no", " N", "0", "False", "t", "2"]
NUMBERS = [
    *(
        "0",
        "-0.004",
        "-0.005",
        "0.005",
        ".5",
        "5.",
        "+7",
        " 12.345 ",
        "3.0",
        "32",
        "8",
        "2026",
    ),
    *("1.2E7", "1e-3", "-5E-3", "1E16", "1e400", "NaN", "1,000", "1\n", "٣", ".", "-"),
    *(
        "9999999999999999.99",
        "-9999999999999999.99",
        "9999999999999999.995",
        "9223372036854775808",
    ),
]
TIMES = [
    *(
        "2026-08-01",
        " 2026-07-01 ",
        "2026-07-01T00:00:00.000001Z",
        "2026-08-01 11:59:59",
    ),
    *(
        "2026-07-31T23:30:00-02:00",
        "2026-07-01T01:00:00+05:30",
        "2026-06-30T22:00:00-03:00",
    ),
    *("1969-12-31T23:59:59.9999999Z", "0001-01-01", "1582-10-10", "2024-02-29"),
    *(
        "0000-01-01",
        "2026-02-30",
        "2026-06-01T24:00:00",
        "2026-06-01T10:00",
        "2026-06-01\n",
        "2026-6-1",
    ),
]
WORDS = [
    *(
        "ACTIVE",
        " closed ",
        "Inactive",
        "in\tprogress",
        "In    Progress",
        "In     Progress",
    ),
    *(
        "completed\t",
        "gbp",
        " Usd ",
        "EURO",
        "Credit CARD",
        "fixed",
        "TICKET",
        "WWW.example.org",
    ),
]
ARRIVAL_TIMES = [
    None,
    *(datetime(2026, month, day, tzinfo=UTC) for month in (5, 6, 7) for day in (1, 20)),
]


def write_fuzzed_copy(source: str, target: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    fuzzers = {"rule_catalog": _fuzz_catalog, "campaign_correction": _fuzz_corrections}
    for path in sorted(Path(source).glob("*.parquet")):
        name = path.stem
        if name.startswith("raw_") or name in (
            *fuzzers,
            "field_mapping",
            "etl_run_log",
            "csv_export",
        ):
            table = pq.read_table(path)
            rows = table.to_pylist()
            if name.startswith("raw_"):
                rows = _fuzz_history(rows, rng, keep_ids=name == "raw_campaign")
            elif name in fuzzers:
                rows = fuzzers[name](rows, rng)
            pq.write_table(pa.Table.from_pylist(rows, table.schema), target / path.name)
    return str(target)


def _fuzz_history(
    rows: list[dict], chance: random.Random, keep_ids: bool
) -> list[dict]:
    """Add fuzzed versions of existing rows. Campaign IDs are preserved so that the quality gate still passes."""
    ids = [row["id"] for row in rows]
    valid_id_rows = [
        row
        for row in rows
        if row["id"] and len(row["id"]) == 18 and row["id"].isalnum()
    ]
    fuzzed_rows = []
    for original in chance.choices(
        valid_id_rows if keep_ids else rows, k=2 * len(rows)
    ):
        row = dict(original)
        for column in row:
            if (
                not column.startswith("_etl_")
                and column != "id"
                and chance.random() < 0.3
            ):
                row[column] = chance.choice(
                    chance.choice(
                        [EDGE_CASE_STRINGS, *[_get_value_pool(column, ids)] * 3]
                    )
                )
        row["systemmodstamp"] = chance.choice(
            [*TIMES[1:3], *TIMES[5:], *[original["systemmodstamp"]] * 20]
        )
        row["_etl_run_id"] = chance.choice([None, 7, 900, 901])
        row["_etl_extracted_at_utc"] = chance.choice(ARRIVAL_TIMES)
        if row["id"] and not keep_ids and chance.random() < 0.1:
            row["id"] = chance.choice(
                [None, "", " " + row["id"], row["id"] + "x", row["id"].upper()]
            )
        fuzzed_rows.append(row)
    # Make rows with the same load run, ID and version exact duplicates.
    first_by_key: dict[tuple, dict] = {}
    return [
        first_by_key.setdefault((r["_etl_run_id"], r["id"], r["systemmodstamp"]), r)
        for r in rows + fuzzed_rows
    ]


def _get_value_pool(column: str, ids: list[str | None]) -> list:
    keyword_pools = (
        (("parentid", "external_id", "email"), ids),
        (("date",), TIMES),
        (("amount", "total", "cost", "number", "year", "month", "revenue"), NUMBERS),
        (("active", "deleted", "allow", "is_", "gift_aid"), FLAGS),
    )
    return next(
        (
            pool
            for keywords, pool in keyword_pools
            if any(keyword in column for keyword in keywords)
        ),
        WORDS,
    )


def _fuzz_case_and_padding(text: str | None, chance: random.Random) -> str | None:
    return text and chance.choice([text, text, text.lower(), f" {text} ", text.upper()])


def _fuzz_catalog(rows: list[dict], chance: random.Random) -> list[dict]:
    for row in rows:
        for column in ("check_type", "severity", "target_column"):
            row[column] = _fuzz_case_and_padding(row[column], chance)
    lineage_rule = {
        "check_type": "NOT_NULL",
        "target_column": "_ETL_run_id",
        "severity": "LOW",
    }
    return [*rows, rows[0] | lineage_rule | {"rule_id": 1000, "check_name": "it's odd"}]


def _fuzz_corrections(rows: list[dict], chance: random.Random) -> list[dict]:
    conflicting_corrections = [
        row
        | {
            "correction_id": 1000 + index,
            "status": _fuzz_case_and_padding("Approved", chance),
            "field_name": _fuzz_case_and_padding(row["field_name"], chance),
            "new_value": chance.choice(EDGE_CASE_STRINGS + NUMBERS + TIMES),
            "decided_at": chance.choice([None, row["decided_at"]]),
        }
        for index, row in enumerate(chance.choices(rows, k=3 * len(rows)))
    ]
    return rows + conflicting_corrections
