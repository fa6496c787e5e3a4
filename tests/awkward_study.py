"""A test study with deliberately malformed and edge-case rows, all of them synthetic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    Signal,
    make_edf_bytes,
    make_noise,
    make_sleep_signals,
    make_spectrum_text,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def edf_files():
    eeg, ecg, emg = make_sleep_signals(4, 1)
    valid_edf = make_edf_bytes([eeg, ecg, emg])
    flat_emg = Signal("EMG", np.zeros(500), physical=(-128, 128), bounds=(-128, 128))
    stuck_eeg = replace(
        eeg,
        digital=np.r_[make_noise(100, 2), np.full(300, 200), make_noise(100, 3)],
        bounds=(200, -200),
    )
    content_by_path = {
        "data/_first-800001.edf": valid_edf,
        "data/.dotted-800002.edf": valid_edf,
        "data/a:b [c] 100%-800003.edf": valid_edf,
        "data/étude-800004.edf.edf": valid_edf,
        "data/.edf": valid_edf,
        "data/deeper/v-800005.edf": valid_edf,
        "elsewhere/v-800006.edf": valid_edf,
        "data/empty-800007.edf": b"",
        "data/text-800008.edf": b"not a recording " * 40,
        "data/cuthead-800009.edf": valid_edf[:700],
        "data/cutbody-800010.edf": valid_edf[:-1],
        "data/unknown-800011.edf": make_edf_bytes([eeg, ecg, emg], declared=-1)[:-9],
        "data/fewer-800012.edf": make_edf_bytes(
            [eeg, ecg, emg], declared="      +3", seconds=".4"
        ),
        "data/none-800013.edf": make_edf_bytes(
            [eeg, ecg, emg], declared=0, seconds="2,5"
        ),
        "data/below-800014.edf": make_edf_bytes([eeg, ecg, emg], declared=-2),
        "data/newline-800015.edf": make_edf_bytes(
            [eeg, ecg, emg], declared="      4\n"
        ),
        "data/lower-800016.edf": make_edf_bytes(
            [replace(eeg, label="eeg"), ecg, replace(emg, label="")]
        ),
        "data/equal-800017.edf": make_edf_bytes(
            [replace(emg, bounds=(5, 5)), replace(eeg, bounds=(0, 0)), ecg, eeg]
        ),
        "data/twice-800018.edf": make_edf_bytes(
            [emg, stuck_eeg, replace(eeg, bounds=(0, 0)), ecg], seconds="0"
        ),
        "data/flat-800019.edf": make_edf_bytes([eeg, ecg, flat_emg]),
        "data/wide-800020.edf": make_edf_bytes(
            [
                Signal(
                    "Temp °C sixteen!", make_noise(4, 4), 1, ("-1.25E+2", "125.0000")
                ),
                eeg,
                ecg,
                emg,
            ]
        ),
        "data/suffix-800021.edf": make_edf_bytes(
            [replace(eeg, physical=("1d", 5)), ecg, emg]
        ),
        "data/tie-800022.edf": valid_edf,
        "data/older-800023.edf": valid_edf,
        "data/resent/tie-800022.edf": make_edf_bytes(make_sleep_signals(3, 5)),
        "data/resent/cutbody-800010.edf": make_edf_bytes(make_sleep_signals(1, 6)),
        "data/resent/flat-800019.edf": valid_edf[:300],
    }
    older_row = (
        "data/resent/older-800023.edf",
        NOON - timedelta(microseconds=1),
        make_edf_bytes(make_sleep_signals(2, 7)),
    )
    return [(path, NOON, content) for path, content in content_by_path.items()] + [
        older_row
    ]


def signal_samples():
    rng = np.random.default_rng(0)
    sample_indices = {
        **{f"length-{n}": np.arange(n) for n in (1, 2, 125, 250, 251, 375, 376)},
        "just-past-a-tile": np.arange(29_700, 30_100),
        "gap-at-a-tile": np.r_[29_800:29_900, 90_010:90_020],
        "late": np.r_[1000:1010],
        "far-apart": np.r_[5:70, 10**7 + 3 : 10**7 + 200, 10**12],
    }
    rows = [
        (name, "EEG", int(t), float(rng.normal()))
        for name, ts in sample_indices.items()
        for t in ts
    ]
    rows += [("zeros", "ECG", t, 0.0) for t in range(300)]
    rows += [
        ("unusable", "EMG", t, [None, NAN, INF, -INF][t % 4]) for t in range(3, 300)
    ]
    rows += [
        (
            "holes",
            "SaO2",
            t,
            None if t % 64 in (0, 63) or t > 195 else float(rng.normal()),
        )
        for t in range(200)
    ]
    rows += [
        ("between-frames", "ECG", 70, 1.5),
        ("padded", "EEG ", 1, 2.0),
        ("", "", 0, 1.0),
    ]
    return rows + rows[::7]


def channel_headers():
    default_calibration = ("uV", -125.0, 125.0, -3000, 3000)
    rows = [
        ("up", 0, "EEG", *default_calibration, 125, 1.0),
        ("up", 1, "ECG", *default_calibration, 375, 1.0),
        ("up", 2, "EMG", "uV", 5.0, -5.0, 2_000_000_000, -2_000_000_000, 25, 0.1),
        ("up", 3, "SaO2", *default_calibration, 2, 0.4),
        ("up", 4, "EEG", *default_calibration, 125, 1.0),
        ("bad", 0, "EEG", "uV", NAN, 1.0, 0, 1, 125, INF),
        ("bad", 1, "EEG", *default_calibration, 125, NAN),
        ("bad", 2, "ECG", "uV", 0.0, 1.0, 7, 7, 125, 0.0),
        ("bad", 3, None, *default_calibration, 0, 1.0),
        ("bad", 4, "EMG", *default_calibration, 256, None),
    ]
    return rows + rows[:2]


def signal_blocks():
    block_sizes = {
        ("up", 0): 125,
        ("up", 1): 375,
        ("up", 2): 25,
        ("up", 3): 2,
        ("up", 4): 125,
        ("headless", 0): 5,
    }
    block_sizes |= {
        ("bad", 0): 125,
        ("bad", 1): 125,
        ("bad", 2): 125,
        ("bad", 3): 0,
        ("bad", 4): 256,
    }
    blocks = [
        (*signal, record, n)
        for signal, n in block_sizes.items()
        for record in (0, 1, 2, 6, 59, 60, 239, 240)
    ]
    blocks += [
        ("up", 0, 1, 125),
        ("up", 0, 2, 124),
        ("up", 0, 6, None),
        ("up", 1, 900, 3),
        ("up", 0, 60, 125),
    ]
    return [
        (
            10**15 + i,
            name,
            idx,
            record,
            NOON - timedelta(hours=i),
            None if n is None else make_noise(n, i).tolist(),
        )
        for i, (name, idx, record, n) in enumerate(blocks)
    ]


def spectrum_lines():
    def make_channel_lines(name, seed):
        return [
            (channel, make_spectrum_text([seed, i]), name)
            for i, channel in enumerate(("EMG", "EEG", "ECG"))
        ]

    names = [
        "v-700001",
        "w-700001",
        "v-0700002-b",
        "v-700003",
        "v-700004",
        "v-700005",
        "v-700006",
        "v-700007",
    ]
    names += [
        "nosubject",
        "v-1234567890123456789",
        'say "hi", \\ -700008',
        "two\nlines-700008",
        " #é\r-700008 ",
    ]
    lines = [
        line
        for seed, name in enumerate(names)
        for line in make_channel_lines(name, seed)
    ]
    lines += [
        ("EEG", make_spectrum_text(50), "v-700001"),
        ("EEG", "1,2,", "v-700001"),
        ("ECG", make_spectrum_text(51, 100), "v-700003"),
        ("EEG", "NaN," + make_spectrum_text(52, 249), "v-700004"),
        ("EMG", make_spectrum_text(53, 249) + ",-Infinity", "v-700004"),
        ("EEG", make_spectrum_text(54, 20_000), "long"),
        ("EEG ", "+1.,.5,-0.0,4.0E-4,1e999,Infinity,5e-324", "spelling"),
    ]
    malformed = [
        "",
        None,
        " 1",
        "1\n",
        "1, 2",
        "1,,2",
        "#ERR",
        "inf",
        "+Infinity",
        "1d",
        "0x10",
        "1e",
        ".",
        "١",
    ]
    lines += [("EEG", value, "only-malformed") for value in malformed]
    lines += [
        ("", "1", "no-channel"),
        (None, "1", "no-channel"),
        ("EEG", "1", ""),
        ("Channel", "value", "id"),
    ]
    rows = [(10**15 + i, [3, -1, 40][i % 3], *line) for i, line in enumerate(lines)]
    return [*rows, (2 * 10**15, 99, None, None, None)]


def outcome_lines():
    outcomes = [
        ("700001", "1"),
        (" 700001 ", "0.0"),
        ("700001", "NA"),
        ("700002", " 1.0"),
        ("700003", "0"),
    ]
    outcomes += [
        ("700004", "1"),
        ("700005", None),
        ("700007\t", "1"),
        ("+700007", "1"),
        ("700008", "0"),
        (None, "1"),
    ]
    outcomes += [("800001", "1"), ("800019", "0")]
    comment = 'said "no",\nthen \\"yes\\"'
    return [
        (10**15 + i, None, subject, "", None, label, comment)
        for i, (subject, label) in enumerate(outcomes)
    ]


def risk_scores():
    rng = np.random.default_rng(1)
    scores_by_run = {
        9001: [(1.0, p) for p in (0.0, -0.0, 0.5, 1.0)],
        9002: [(float(i % 2), 0.5) for i in range(6)],
        9003: [(float(i < 40), i / 100) for i in range(100)],
        9004: [(float(rng.random() < i / 400), 0.25 + i * 1e-15) for i in range(400)],
        9005: [
            (None, 0.5),
            (NAN, 0.5),
            (9.0, 0.5),
            (0.5, 0.5),
            (1.0, None),
            (1.0, NAN),
            (1.0, 1.01),
            (0.0, -0.01),
        ],
        9006: [(label, i / 50) for i in range(50) for label in (-0.0, 1.0)],
    }
    rows = [
        (run, "same", "TEST", *pair)
        for run, pairs in scores_by_run.items()
        for pair in pairs
    ]
    return rows + [
        (9007, "x", split, 1.0, 0.9)
        for split in ("Train", "test ", "holdout", None, "")
    ]


def window_settings():
    return [(90, "EEG", 2, 1, 1.0, 2), (91, "EEG", 7, 11, 0.5, 5)]


def write_edge_case_study(source_dir, output_dir):
    """Copy the study from ``source_dir`` to ``output_dir``, adding the edge-case rows and randomising row order."""
    factories = [edf_files, signal_samples, channel_headers, signal_blocks]
    factories += [spectrum_lines, outcome_lines, risk_scores, window_settings]
    rows_by_table = {
        "nominal_rates": [],
        "saved_models": [],
        **{factory.__name__: factory() for factory in factories},
    }
    for name, rows in rows_by_table.items():
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(original.column_names, row)) for row in rows], original.schema
        )
        combined = pa.concat_tables([original, edge_cases])
        pq.write_table(
            combined.take(np.random.default_rng(2).permutation(len(combined))),
            f"{output_dir}/{name}.parquet",
        )
