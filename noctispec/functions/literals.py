"""Formatting of Python values as SQL literals for interpolation into expressions."""

import json
from collections.abc import Iterable


def text(value: str) -> str:
    """Return a string literal with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal."""
    return f"array({', '.join(map(text, values))})"


def double(value: float) -> str:
    """Return a full-precision double literal for a finite value."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    """Return an ``array<double>`` constant that is a single plan node regardless of its length."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def long_array(values: Iterable[int]) -> str:
    """Return an ``array<bigint>`` constant that is a single plan node regardless of its length."""
    return (
        f"from_json('{json.dumps([int(value) for value in values])}', 'array<bigint>')"
    )
