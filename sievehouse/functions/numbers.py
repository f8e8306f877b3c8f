"""Parse numbers from strings. The patterns are stricter than Spark's casts, which accept ``1e3`` and NaN."""

from __future__ import annotations

from sievehouse.functions.text import matches

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = rf"^ *{pattern} *\z"
    return (
        f"IF({matches(text, anchored_pattern)}, try_cast({text} AS {data_type}), NULL)"
    )


def as_amount(text: str, precision: int = 18, scale: int = 2) -> str:
    """Parse a plain decimal, rounding half away from zero. Returns null on invalid input or overflow."""
    return _cast_if_matches(text, _MANTISSA, f"DECIMAL({precision}, {scale})")


def as_integer(text: str) -> str:
    """Parse a 64-bit integer with an optional sign. Decimals such as ``1.0`` return null."""
    return _cast_if_matches(text, r"[+-]?\d++", "BIGINT")


def as_double(text: str) -> str:
    """Parse a finite double, with or without an exponent."""
    parsed = _cast_if_matches(text, f"{_MANTISSA}(?:{_EXPONENT})?", "DOUBLE")
    return f"IF(abs({parsed}) < double('Infinity'), try_cast({text} AS DOUBLE), NULL)"


def exponent_as_amount(text: str) -> str:
    """Parse scientific notation such as ``1.2E7`` as an exact decimal amount. Returns null for any other input."""
    mantissa = f"substring_index(upper({text}), 'E', 1)"
    exponent = f"try_cast(substring_index(upper({text}), 'E', -1) AS DOUBLE)"
    is_scientific = matches(text, rf"^ *{_MANTISSA}{_EXPONENT} *\z")
    # Handle zero and underflow first: the cast would reject 0E999 and take minutes on 1E-99999999.
    rounds_to_zero = (
        f"NOT {matches(mantissa, '[1-9]')} OR {exponent} + length({mantissa}) < -2"
    )
    return f"IF({is_scientific}, try_cast(IF({rounds_to_zero}, '0', {text}) AS DECIMAL(18, 2)), NULL)"


def exact_sum(amount: str) -> str:
    """Build an exact decimal sum aggregate that returns 0 when there are no non-null amounts."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))"
