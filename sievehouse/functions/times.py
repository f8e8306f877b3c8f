"""Parse ISO 8601 date and timestamp strings. Values without an offset are treated as UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from sievehouse.functions.sql import literal
from sievehouse.functions.text import matches

# Placeholder for the run timestamp, so a rule's SQL stays the same across runs.
NOW = "{{NOW}}"

# Validates the format only. The cast rejects invalid dates and times, and offsets beyond 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)? *\z"
)


def as_time(text: str, formats: Sequence[str] = ()) -> str:
    """Parse a timestamp, treating a date-only value as midnight. Returns null for invalid input.

    Locale-specific formats such as ``dd/MM/yyyy`` are ambiguous, so they must be listed in ``formats``.
    """
    value = f"trim({text})"
    with_offset = (
        f"CASE WHEN endswith({value}, 'Z') THEN {value} "
        f"WHEN length({value}) = 10 THEN concat({value}, 'T00:00:00Z') "
        f"WHEN substr({value}, -6, 1) IN ('+', '-') THEN {value} "
        f"ELSE concat({value}, 'Z') END"
    )
    parsed_iso = f"IF({matches(text, _ISO_TIMESTAMP_PATTERN)}, try_cast({with_offset} AS TIMESTAMP), NULL)"
    fallbacks = [
        f"try_to_timestamp(concat({value}, ' Z'), {literal(fmt + ' X')})"
        for fmt in formats
    ]
    return (
        f"coalesce({', '.join([parsed_iso, *fallbacks])})" if fallbacks else parsed_iso
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def as_date(text: str) -> str:
    return utc_date(as_time(text))


TODAY = utc_date(NOW)


def as_of(expression: str, now: datetime) -> str:
    """Replace the ``NOW`` placeholder in an expression with the timestamp literal for ``now``."""
    return expression.replace(NOW, literal(now))
