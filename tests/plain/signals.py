"""Reference implementations of the queries over signal sample tables."""

import math
from functools import cache

import numpy as np

from tests.plain import transforms
from tests.plain.study import (
    CHANNELS,
    ExpectedRange,
    grouped,
    within_tolerance,
    rows_of,
)
from tests.plain.transforms import is_finite


@cache
def series(study, channels=None):
    groups = grouped(
        rows_of(study, "signal_samples"), lambda row: (row.id, row.channel)
    )
    return {
        key: {row.t: row.value for row in rows}
        for key, rows in groups.items()
        if not channels or key[1] in channels
    }


def _read_nominal_rates(study):
    return {row.channel: row.rate_hz for row in rows_of(study, "nominal_rates")}


def _complex_bins(spectrum):
    tolerance = 1e-9 * np.abs(spectrum).max()
    return [
        (
            k,
            within_tolerance(z.real, tolerance),
            0 if k in (0, 125) else within_tolerance(z.imag, tolerance),
        )
        for k, z in enumerate(spectrum)
    ]


def frame_signals(study):
    for key, samples in series(study).items():
        for j, frame in transforms.frames(samples).items():
            yield *key, j, sum(
                is_finite(samples.get(125 * j + i)) for i in range(250)
            ), frame


def tukey_taper(study):
    weights = transforms.tukey_window().tolist()
    for *key, _, frame in frame_signals(study):
        yield from (
            (*key, i, within_tolerance(w, 1e-12), within_tolerance(w * frame[i], 1e-12))
            for i, w in enumerate(weights)
        )


def frame_spectra(study):
    for key, samples in series(study).items():
        for j, spectrum in transforms.spectra(samples).items():
            yield from ((*key, j, *row) for row in _complex_bins(spectrum))


def coherent_sum(study):
    for key, samples in series(study).items():
        spectra = transforms.spectra(samples).values()
        yield from (
            (*key, k, len(spectra), re, im) for k, re, im in _complex_bins(sum(spectra))
        )


def log_power_by_frequency(study):
    for key, samples in series(study).items():
        log_powers = transforms.expected_log_powers(transforms.log_power(samples))
        rate = _read_nominal_rates(study).get(key[1])
        for k, normalized_freq in enumerate(np.fft.fftfreq(250).tolist()):
            yield *key, k, rate and normalized_freq * rate, log_powers[min(k, 250 - k)]


def periodogram(study):
    for key, samples in series(study, CHANNELS).items():
        log_powers = transforms.expected_log_powers(transforms.log_power(samples))
        yield from (
            (*key, pos, pos * 124 // 99, log_powers[pos * 124 // 99])
            for pos in range(100)
        )


def periodogram_sweep(study):
    for setting in rows_of(study, "window_settings"):
        for key, samples in series(study, (setting.channel,)).items():
            yield from (
                (setting.setting_id, *key, *row)
                for row in transforms.sample_log_power_sweep(samples, setting)
            )


def stream_periodogram(study):
    for key, samples in series(study, CHANNELS).items():
        log_powers = transforms.resample_to_standard_grid(
            transforms.expected_log_powers(transforms.log_power(samples))
        )
        yield from (
            (*key, pos, len(samples), value) for pos, value in enumerate(log_powers)
        )


def _interpolate_spectra(study, interpolate):
    grid = np.arange(250) * 62 / 250
    for key, samples in series(study, CHANNELS).items():
        log_powers = transforms.log_power(samples)
        values = (
            interpolate(grid, log_powers).tolist()
            if np.isfinite(log_powers).all()
            else [None] * 250
        )
        yield from (
            (*key, pos, grid[pos], within_tolerance(value, 1e-6))
            for pos, value in enumerate(values)
        )


def interpolate_spectrum_linear(study):
    return _interpolate_spectra(
        study, lambda grid, log_powers: np.interp(grid, np.arange(126) / 2, log_powers)
    )


def cubic_interpolated_spectrum(study):
    def evaluate_spline(grid, log_powers):
        """Evaluate a natural cubic spline in Hermite form, solving for the knot slopes by Jacobi iteration."""
        y = log_powers[np.abs(np.arange(-125, 125))]
        slopes = np.zeros(250)
        for _ in range(80):
            first_slope = (3 * (y[1] - y[0]) - slopes[1]) / 2
            last_slope = (3 * (y[-1] - y[-2]) - slopes[-2]) / 2
            slopes = np.r_[
                first_slope,
                (3 * (y[2:] - y[:-2]) - slopes[2:] - slopes[:-2]) / 4,
                last_slope,
            ]
        i, u = (2 * grid).astype(int) + 125, 2 * grid % 1
        correction = (slopes[i] - y[i + 1] + y[i]) * (1 - u) - (
            slopes[i + 1] - y[i + 1] + y[i]
        ) * u
        return (1 - u) * y[i] + u * y[i + 1] + u * (1 - u) * correction

    return _interpolate_spectra(study, evaluate_spline)


def welch_psd(study):
    for key, samples in series(study, tuple(_read_nominal_rates(study))).items():
        spectra = transforms.spectra(samples).values()
        rate = _read_nominal_rates(study)[key[1]]
        for k, psd in enumerate(transforms.expected_psd(spectra, rate)):
            yield *key, k, len(spectra), k * rate / 250, psd


def coherent_power_loss(study):
    for key, samples in series(study, CHANNELS).items():
        spectra = np.array(list(transforms.spectra(samples).values()))
        mean_powers = np.mean(np.abs(spectra) ** 2, axis=0)
        coherent_powers = np.abs(spectra.mean(axis=0)) ** 2
        for k, power in enumerate(mean_powers):
            yield *key, k, len(spectra), within_tolerance(power, 1e-9 * power), (
                within_tolerance(1 - coherent_powers[k] / power, 1e-9)
                if power
                else None
            )


def epoch_spectrogram(study):
    for key, samples in series(study, CHANNELS).items():
        spectra = transforms.spectra(samples)
        for epoch, frame_indices in grouped(spectra, lambda j: j // 30).items():
            for k, psd in enumerate(
                transforms.expected_psd(spectra[j] for j in frame_indices)
            ):
                yield *key, epoch, k, len(frame_indices), psd


def eeg_band_power(study):
    for (recording_id, _), samples in series(study, ("EEG",)).items():
        yield from (
            (recording_id, *row)
            for row in transforms.band_powers(transforms.spectra(samples).values())
        )


def series_gaps(study):
    for key, samples in series(study).items():
        boundaries = [
            -1,
            *sorted(t for t in samples if is_finite(samples[t])),
            max(samples) + 1,
        ]
        invalid_indices = [t for t in samples if not is_finite(samples[t])]
        for prev_t, next_t in zip(boundaries, boundaries[1:]):
            if gap_length := next_t - prev_t - 1:
                yield *key, prev_t + 1, gap_length, gap_length - sum(
                    prev_t < t < next_t for t in invalid_indices
                )


def expected_percentile_rows(values, percentiles):
    """Yield each percentile with the value count and the range accepted under a 1% rank error."""
    sorted_values, n = sorted(values), len(values)
    for pct in percentiles:
        min_rank = max(math.ceil(n * (pct - 1) / 100) - 1, 0)
        max_rank = min(n * (pct + 1) // 100, n - 1)
        yield pct, n, ExpectedRange(sorted_values[min_rank], sorted_values[max_rank])


def approx_amplitude_quantiles(study):
    for key, samples in series(study).items():
        if values := list(filter(is_finite, samples.values())):
            yield from (
                (*key, *row)
                for row in expected_percentile_rows(values, (1, 25, 50, 75, 99))
            )
