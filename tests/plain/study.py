"""Helpers for loading a study's tables as Python rows and comparing query results with expected rows."""

import math
from dataclasses import dataclass
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

CHANNELS = ("EEG", "ECG", "EMG")


@dataclass(frozen=True)
class Study:
    folder: str


@cache
def rows_of(study, table):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{study.folder}/{table}.parquet").to_pylist()
    ]


def grouped(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


@dataclass(frozen=True, slots=True)
class ExpectedRange:
    """An inclusive range of accepted values for a numeric result."""

    low: float
    high: float


def within_tolerance(value, tolerance):
    return (
        ExpectedRange(value - tolerance, value + tolerance)
        if value is not None and math.isfinite(value)
        else value
    )


def _matches_expected(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, ExpectedRange):
        return expected.low <= actual <= expected.high
    if isinstance(expected, (list, np.ndarray)):
        return np.array_equal(actual, expected, equal_nan=True)
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(actual, expected, n_keys):
    """Assert that an Arrow table matches the expected rows, using the first ``n_keys`` columns as a unique key."""
    actual_rows = list(zip(*(column.to_pylist() for column in actual.columns)))
    expected_by_key = {tuple(row[:n_keys]): row for row in expected}
    unmatched = {row[:n_keys] for row in actual_rows} ^ set(expected_by_key)
    assert (
        not unmatched
    ), f"{len(unmatched)} keys are on one side only, such as {list(unmatched)[:5]}"
    assert len(actual_rows) == len(expected_by_key), "keys repeat"
    for row in actual_rows:
        expected_row = expected_by_key[row[:n_keys]]
        assert len(row) == len(expected_row) and all(
            map(_matches_expected, row, expected_row)
        ), f"got {row}, expected {expected_row}"
