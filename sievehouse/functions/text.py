"""String expressions for blank checks, matching, booleans and record IDs. Trimming removes spaces, not tabs."""

from __future__ import annotations

from sievehouse.functions.sql import is_in, literal

# Boolean representations produced by the CRM.
TRUE_TOKENS = ("true", "1", "yes", "y")
FALSE_TOKENS = ("false", "0", "no", "n")

# Placeholder for missing values in reports.
BLANK_LABEL = "<NULL/BLANK>"

# A record ID is 15 or 18 ASCII alphanumeric characters.
_RECORD_ID_PATTERN = r"^ *[0-9A-Za-z]{15}(?:[0-9A-Za-z]{3})? *\z"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces. Like ``present``, it never evaluates to null."""
    return f"({text} IS NULL OR trim({text}) = '')"


def present(text: str) -> str:
    return f"({text} IS NOT NULL AND trim({text}) <> '')"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"IF(trim({text}) = '', NULL, trim({text}))"


def upper_trimmed(text: str) -> str:
    return f"upper({trimmed(text)})"


def lower_trimmed(text: str) -> str:
    return f"lower({trimmed(text)})"


def or_blank_label(text: str) -> str:
    return f"coalesce({text}, {literal(BLANK_LABEL)})"


def equals_any_ignore_case(text: str, *values: str) -> str:
    """Check whether the trimmed string is in ``values``, ignoring case. False for null, so it is safe to negate."""
    return f"coalesce({is_in(f'lower(trim({text}))', [value.lower() for value in values])}, false)"


def as_boolean(text: str) -> str:
    """Parse a boolean, returning null for unrecognized tokens."""
    token = f"lower(trim({text}))"
    return (
        f"CASE WHEN {is_in(token, TRUE_TOKENS)} THEN true "
        f"WHEN {is_in(token, FALSE_TOKENS)} THEN false END"
    )


def malformed_id(text: str) -> str:
    """Check whether a non-blank value is an invalid record ID. The 18-character form's checksum is not verified."""
    return f"({present(text)} AND NOT {matches(text, _RECORD_ID_PATTERN)})"


def is_unparseable(text: str, parsed: str) -> str:
    """Check whether a non-blank value was parsed to null."""
    return f"({present(text)} AND ({parsed}) IS NULL)"


def utf16_length(text: str) -> str:
    """Return the length in UTF-16 code units, which is how the CRM measures field lengths."""
    return (
        f"IF(octet_length({text}) = length({text}), octet_length({text}), "
        f"CAST(octet_length(encode({text}, 'UTF-16LE')) / 2 AS INT))"
    )


def format_key_values(separator: str = ";", /, **values: str) -> str:
    """Format expressions as delimited key-value pairs, such as ``Won=12;All=NULL``."""
    pairs = (
        f"concat({literal(key + '=')}, coalesce(CAST({value} AS STRING), 'NULL'))"
        for key, value in values.items()
    )
    return f"concat_ws({literal(separator)}, {', '.join(pairs)})"
