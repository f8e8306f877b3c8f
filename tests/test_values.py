"""Tests for parsing dirty string values. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sievehouse.frames import create_local_df
from sievehouse.functions.numbers import (
    as_amount,
    as_double,
    as_integer,
    exponent_as_amount,
)
from sievehouse.functions.sql import literal, percentage
from sievehouse.functions.text import as_boolean, blank, malformed_id, utf16_length
from sievehouse.functions.times import as_date, as_time
from tests.support import rows_of


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def nothing(*inputs: str | None) -> dict:
    return dict.fromkeys(inputs)


PARSING_CASES = {
    blank: {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\u00a0": False,
        " x ": False,
    },
    as_boolean: {" TRUE ": True, "y": True, "0": False, "No": False}
    | nothing(None, "", "t", "2"),
    malformed_id: {
        None: False,
        " ": False,
        " " + "a" * 15: False,
        "A1" * 9: False,
        "a" * 16: True,
        "a" * 17 + "-": True,
        "a" * 17 + "é": True,
        "a" * 18 + "\n": True,
    },
    utf16_length: {"abc": 3, "é": 1, "a😀": 3},
    as_amount: {
        " 12.5 ": Decimal("12.50"),
        ".5": Decimal("0.50"),
        "+5.": Decimal("5.00"),
        "-0.004": Decimal("0.00"),
        "-0.005": Decimal("-0.01"),
        "0" * 60 + "1." + "4" * 60: Decimal("1.44"),
    }
    | nothing(
        "", ".", "1.2E7", "1,000", "NaN", "1\n", "\t1", "٣", "9999999999999999.995"
    ),
    as_integer: {" -07 ": -7, "9223372036854775807": 2**63 - 1}
    | nothing("1.0", "", "9223372036854775808"),
    as_double: {"1.2E7": 1.2e7, "-.5": -0.5, "1e-400": 0.0}
    | nothing("1e400", "NaN", "Infinity", "1d", "0x10"),
    exponent_as_amount: {
        " 1.2E7 ": Decimal("12000000.00"),
        "-5e-3": Decimal("-0.01"),
        "1.234567890123456789e15": Decimal("1234567890123456.79"),
        "0E999": Decimal("0.00"),
        "1E-99999999999": Decimal("0.00"),
    }
    | nothing("12", "1E16", "1E99999999999", "1E", "E7", "1e2.5"),
    as_time: {
        " 2026-07-28 ": utc_datetime(2026, 7, 28),
        "2026-03-08 02:30:00": utc_datetime(2026, 3, 8, 2, 30),
        "2026-07-28T09:03:12.1234569Z": utc_datetime(2026, 7, 28, 9, 3, 12, 123456),
        "2026-07-28T09:03:12+02:00": utc_datetime(2026, 7, 28, 7, 3, 12),
        "0001-01-01": utc_datetime(1, 1, 1),
    }
    | nothing(
        "2026", "07/28/2026", "2026-02-30", "0000-01-01", "2026-07-28Z", "2026-07-28\n"
    )
    | nothing(
        "2026-07-28T24:00:00", "2026-07-28T23:59:60", "2026-07-28T09:03", "soon", None
    ),
    as_date: {
        "2026-07-31T23:30:00-02:00": date(2026, 8, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        "2026-01-01": date(2026, 1, 1),
    },
}


@pytest.fixture(autouse=True)
def zone_with_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(spark, read):
    df = create_local_df(
        spark, ({"text": text} for text in PARSING_CASES[read]), "text string"
    )
    assert dict(rows_of(df, "text", read("text"))) == PARSING_CASES[read]


def plain_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def plain_time(text: str) -> datetime | None:
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        timestamp = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    timestamp = timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return (
        timestamp
        if timestamp and abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


@pytest.mark.parametrize(
    ("read", "plainly", "seeds"),
    [
        (as_amount, plain_amount, ["-12.345", "9999999999999999.99", ".5", "+0"]),
        (
            as_time,
            plain_time,
            ["2024-02-29", "1582-10-09 23:59:59.1234567Z", "2026-11-01T01:30:00+05:30"],
        ),
    ],
    ids=["amounts", "times"],
)
def test_parsers_match_python_reference_on_fuzzed_input(spark, read, plainly, seeds):
    rng, inputs = random.Random(0), set()
    for text in rng.choices(seeds, k=20_000):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            typo = rng.choice([*"0123456789" * 2, *" +-.:TZe\t", ""])
            text = (
                text[:position] + typo + text[position + rng.choice([0, 1, 1, 1, 99]) :]
            )
        inputs.add(text)
    df = create_local_df(spark, ({"text": text} for text in inputs), "text string")
    assert dict(rows_of(df, "text", read("text"))) == {
        text: plainly(text.strip(" ")) for text in inputs
    }


def test_literal_round_trips_quotes_and_backslashes(spark):
    values = (
        "it's",
        "a\\'b\\",
        "line\nbreak",
        "😀",
        7,
        True,
        utc_datetime(2026, 1, 1, 0, 0, 0, 1),
    )
    assert rows_of(spark.range(1), *map(literal, values)) == [values]


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    percentage_exprs = (
        percentage("1", "16", 4, 1),
        percentage("2", "3"),
        percentage("0", "0"),
    )
    assert rows_of(spark.range(1), *percentage_exprs) == [
        (Decimal("6.3"), Decimal("66.6667"), None)
    ]
