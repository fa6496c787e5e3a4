"""Reference implementations of the queries over EDF files."""

import re
from fractions import Fraction
from functools import cache
from itertools import groupby
from types import SimpleNamespace

import numpy as np

from tests.plain import cohort, transforms
from tests.plain.study import CHANNELS, grouped, within_tolerance, rows_of


def _parse_integer(text):
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) else None


def _parse_decimal(text):
    return float(text) if re.fullmatch(cohort.DECIMAL, text) else None


def _parse_edf_file(row):
    data = row.content
    folder, _, name = row.path.rpartition("/")
    file = SimpleNamespace(
        **vars(row), id=name[:-4], folder=folder if name.endswith(".edf") else None
    )
    file.declared = file.seconds = file.n = file.n_records = None
    file.state, file.signals = "bad_header", []

    def read_field(offset, width):
        return data[offset : offset + width].decode("latin-1").strip(" ")

    if len(data) >= 256:
        file.declared, file.seconds, file.n = (
            _parse_integer(read_field(236, 8)),
            _parse_decimal(read_field(244, 8)),
            _parse_integer(read_field(252, 4)),
        )
    n_signals = file.n
    if (
        file.declared is None
        or file.declared < -1
        or n_signals is None
        or n_signals < 1
        or len(data) < 256 * (1 + n_signals)
    ):
        return file
    field_specs = (
        (0, 16, str),
        (104, 8, _parse_decimal),
        (112, 8, _parse_decimal),
        (120, 8, _parse_integer),
        (128, 8, _parse_integer),
    )
    headers = [
        [
            parse(read_field(256 + base * n_signals + width * signal_idx, width))
            for base, width, parse in (*field_specs, (216, 8, _parse_integer))
        ]
        for signal_idx in range(n_signals)
    ]
    if any(None in header or header[5] < 1 for header in headers):
        return file
    samples_per_record = sum(header[5] for header in headers)
    n_complete_records = (len(data) - 256 * (1 + n_signals)) // (2 * samples_per_record)
    if n_complete_records < file.declared:
        file.state = "truncated"
        return file

    file.state, file.n_records = "readable", (
        n_complete_records if file.declared == -1 else file.declared
    )
    body = np.frombuffer(
        data, "<i2", file.n_records * samples_per_record, 256 * (1 + n_signals)
    ).reshape(-1, samples_per_record)
    for header, digital in zip(
        headers, np.split(body, np.cumsum([header[5] for header in headers]), axis=1)
    ):
        physical_min, physical_max, digital_min, digital_max = map(
            np.float32, header[1:5]
        )
        physical = None
        if digital_min != digital_max:
            physical = (digital.astype(np.float32) - digital_min) / (
                digital_max - digital_min
            ) * (physical_max - physical_min) + physical_min
        file.signals.append(
            SimpleNamespace(
                header=header, label=header[0], digital=digital, physical=physical
            )
        )
    return file


@cache
def _read_files(study):
    return [_parse_edf_file(row) for row in rows_of(study, "edf_files")]


def _read_data_files(study):
    return [file for file in _read_files(study) if file.folder == "data"]


def _find_signal(file, label):
    return next((signal for signal in file.signals if signal.label == label), None)


def _validate_file(file):
    if file.state != "readable":
        return file.state, None
    if file.n_records == 0:
        return "no_records", None
    if missing := [label for label in CHANNELS if not _find_signal(file, label)]:
        return "missing_channel", ",".join(missing)
    if uncalibrated := [
        label for label in CHANNELS if _find_signal(file, label).physical is None
    ]:
        return "bad_calibration", ",".join(uncalibrated)
    return "ok", None


def _get_valid_files(study, folder="data"):
    return [
        file
        for file in _read_files(study)
        if file.folder == folder and _validate_file(file)[0] == "ok"
    ]


def _get_physical_series(file, label):
    return dict(enumerate(_find_signal(file, label).physical.ravel().tolist()))


def _spectrum_rows(file):
    for label in CHANNELS:
        values = transforms.resample_to_standard_grid(
            transforms.expected_log_powers(
                transforms.log_power(_get_physical_series(file, label))
            )
        )
        yield from ((label, pos, value) for pos, value in enumerate(values))


def features(study):
    return {
        file.id: np.ravel(
            [
                transforms.resample_to_standard_grid(
                    transforms.log_power(_get_physical_series(file, label))
                )
                for label in CHANNELS
            ]
        )
        for file in _get_valid_files(study)
    }


def wide_features(study):
    return {
        file.id: np.ravel(
            [
                transforms.log_power(_get_physical_series(file, label), 2048, 1024)[
                    :1024
                ]
                for label in CHANNELS
            ]
        )
        for file in _get_valid_files(study)
    }


def scan_recordings(study):
    return [
        (file.path, file.id, cohort.subject(file.id), len(file.content))
        for file in _read_data_files(study)
    ]


def recording_catalog(study):
    return [
        (f.id, f.declared, f.seconds, f.n, f.state, f.n_records)
        for f in _read_data_files(study)
    ]


def channel_catalog(study):
    return [
        (file.id, signal_idx, *signal.header)
        for file in _read_data_files(study)
        for signal_idx, signal in enumerate(file.signals)
    ]


def channel_census(study):
    nominal_rates = {
        row.channel: row.rate_hz for row in rows_of(study, "nominal_rates")
    }
    pairs = [
        (file, signal) for file in _read_data_files(study) for signal in file.signals
    ]
    for label, group in grouped(pairs, lambda pair: pair[1].label).items():
        rates = [
            signal.header[5] / file.seconds
            for file, signal in group
            if (file.seconds or 0) > 0
        ]
        counts = (
            len(group),
            len({file.id for file, _ in group}),
            sum(signal.digital.size for _, signal in group),
        )
        yield label, *counts, min(rates, default=None), max(
            rates, default=None
        ), nominal_rates.get(label)


def validate_recordings(study):
    return [
        (
            file.path,
            *(_validate_file(file) if file.folder == "data" else ("ignored", None)),
        )
        for file in _read_files(study)
    ]


def decode_signals(study):
    for file in _read_data_files(study):
        for signal_idx, signal in enumerate(file.signals):
            for record_idx, digital in enumerate(signal.digital):
                physical = (
                    None if signal.physical is None else signal.physical[record_idx]
                )
                yield file.id, signal_idx, record_idx, signal.label, record_idx * len(
                    digital
                ), digital, physical


def signal_quality(study):
    for file in _get_valid_files(study):
        for label in CHANNELS:
            signal = _find_signal(file, label)
            digital, physical = (
                signal.digital.ravel().tolist(),
                signal.physical.ravel().astype(float),
            )
            digital_min, digital_max = sorted(signal.header[3:5])
            stats = [
                within_tolerance(value, 1e-9)
                for value in (
                    physical.min(),
                    physical.max(),
                    physical.mean(),
                    physical.std(),
                )
            ]
            n_saturated = sum(
                not digital_min < sample < digital_max for sample in digital
            )
            yield file.id, label, len(physical), *stats, n_saturated, max(
                len(list(run)) for _, run in groupby(digital)
            )


def extract_features(study):
    return [
        (file.id, *row)
        for file in _get_valid_files(study)
        for row in _spectrum_rows(file)
    ]


def extract_downsampled_features(study):
    nominal_rates = {
        row.channel: row.rate_hz for row in rows_of(study, "nominal_rates")
    }
    for file in _get_valid_files(study):
        for label in CHANNELS:
            series, factor = _get_physical_series(file, label), 1
            if (file.seconds or 0) > 0 and label in nominal_rates:
                factor = max(
                    1,
                    _find_signal(file, label).header[5]
                    / Fraction(str(file.seconds))
                    / nominal_rates[label],
                )
            if factor > 1:
                series = transforms.downsample(series, factor)
            values = transforms.resample_to_standard_grid(
                transforms.expected_log_powers(transforms.log_power(series))
            )
            yield from (
                (file.id, label, pos, float(factor), value)
                for pos, value in enumerate(values)
            )


def recording_periodogram_sweep(study):
    for file in _get_valid_files(study):
        for setting in rows_of(study, "window_settings"):
            if setting.channel in CHANNELS:
                rows = transforms.sample_log_power_sweep(
                    _get_physical_series(file, setting.channel), setting
                )
                yield from (
                    (setting.setting_id, file.id, setting.channel, *row) for row in rows
                )


def recording_epoch_band_power(study):
    for file in _read_data_files(study):
        if (
            file.n_records
            and (eeg := _find_signal(file, "EEG"))
            and eeg.physical is not None
        ):
            spectra = transforms.spectra(_get_physical_series(file, "EEG"))
            for epoch, frame_indices in grouped(spectra, lambda j: j // 30).items():
                yield from (
                    (file.id, epoch, *row)
                    for row in transforms.band_powers(spectra[j] for j in frame_indices)
                )


def extract_welch_features(study):
    for file in _get_valid_files(study):
        for label in CHANNELS:
            spectra = transforms.spectra(_get_physical_series(file, label)).values()
            for k, psd in enumerate(transforms.expected_psd(spectra)):
                yield file.id, label, k, len(spectra), psd


def merge_resent_recordings(study):
    latest_by_id = {file.id: file for file in _get_valid_files(study)}
    for file in _get_valid_files(study, "data/resent"):
        if (
            file.id not in latest_by_id
            or file.modified_at >= latest_by_id[file.id].modified_at
        ):
            latest_by_id[file.id] = file
    return [
        (f.id, label, pos, f.path, value)
        for f in latest_by_id.values()
        for label, pos, value in _spectrum_rows(f)
    ]


def score_new_recordings(study):
    return cohort.scores(study, features(study), 1e-6)


def union_spectra(study):
    for file in _get_valid_files(study):
        yield from (
            (file.path, label, pos, file.id, value)
            for label, pos, value in _spectrum_rows(file)
        )
    for line in cohort.valid_lines(study):
        yield from (
            (f"line:{line.line_no}", line.channel, pos, line.id, x)
            for pos, x in enumerate(line.spectrum)
        )
