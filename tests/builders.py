"""Builders for small test inputs. All recordings, subjects and diagnoses are synthetic."""

from dataclasses import dataclass

import numpy as np

from noctispec.plans.arrow import create_local_df
from noctispec.sources.study import SCHEMAS


@dataclass
class Signal:
    label: str
    digital: np.ndarray
    per_record: int = 125
    physical: tuple = (-125, 125)
    bounds: tuple = (-32768, 32767)


def make_edf_bytes(signals, declared=None, seconds="1"):
    """Serialise the signals as an EDF file. Header values accept any text so that tests can build malformed files."""

    def encode_fields(values, width):
        return b"".join(str(value).ljust(width).encode("latin-1") for value in values)

    n_signals = len(signals)
    n_records = len(signals[0].digital) // signals[0].per_record
    header = (
        encode_fields(["0"], 236)
        + encode_fields([n_records if declared is None else declared, seconds], 8)
        + encode_fields([n_signals], 4)
    )
    header += encode_fields([s.label for s in signals], 16) + b" " * 88 * n_signals
    for range_attr in ("physical", "bounds"):
        header += encode_fields(
            [getattr(s, range_attr)[i] for i in (0, 1) for s in signals], 8
        )
    header += (
        b" " * 80 * n_signals
        + encode_fields([s.per_record for s in signals], 8)
        + b" " * 32 * n_signals
    )
    return (
        header
        + np.hstack([np.reshape(s.digital, (n_records, s.per_record)) for s in signals])
        .astype("<i2")
        .tobytes()
    )


def make_noise(n, seed):
    return np.random.default_rng(seed).integers(-3000, 3000, n)


def make_sleep_signals(seconds, seed, labels=("EEG", "ECG", "EMG")):
    return [
        Signal(label, make_noise(125 * seconds, [seed, i]))
        for i, label in enumerate(labels)
    ]


def make_spectrum_text(seed, n=250):
    return ",".join(map(repr, np.random.default_rng(seed).normal(10, 2, n).tolist()))


def table(spark, name, rows):
    """Create a DataFrame from ``rows`` with the schema of the named study table."""
    return create_local_df(spark, rows, SCHEMAS[name])
