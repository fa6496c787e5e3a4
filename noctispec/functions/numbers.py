"""Strict number parsing and finiteness checks. Each function takes and returns SQL expression strings.

Spark's casts accept more than these formats allow (``1d``, ``inf``, tabs), so values are validated
against a regex before casting.
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _parse(expr: str, pattern: str, sql_type: str) -> str:
    return rf"try_cast(regexp_extract({expr}, r'\A *({pattern}) *\z', 1) AS {sql_type})"


def parse_integer(expr: str) -> str:
    """Parse a signed integer, ignoring surrounding spaces. Invalid input returns null."""
    return _parse(expr, INTEGER_PATTERN, "int")


def parse_decimal(expr: str) -> str:
    """Parse decimal or scientific notation as a double, ignoring surrounding spaces. Invalid input returns null."""
    return _parse(expr, DECIMAL_PATTERN, "double")


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return f"(abs({value}) < double('Infinity'))"


def all_finite(values: str) -> str:
    """Check that an array contains no NaN or infinite values."""
    return (
        f"({is_finite(f'array_max({values})')} AND {is_finite(f'array_min({values})')})"
    )
