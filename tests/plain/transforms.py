"""Reference frame-by-frame spectral transforms for a single series, given as a mapping from sample index to value."""

import math

import numpy as np

from tests.plain.study import ExpectedRange, within_tolerance


def is_finite(value):
    return value is not None and math.isfinite(value)


def downsample(values, factor):
    """Downsample ``values`` by a fractional ``factor``, averaging over windows of that width.

    Each sample is treated as a unit-width step and weighted by its overlap with the window.
    """
    series = {}
    for t in range(math.ceil(len(values) / factor)):
        start, end = t * factor, min((t + 1) * factor, len(values))
        source_indices = range(math.floor(start), math.ceil(end))
        series[t] = sum(
            values[s] * ((min(s + 1, end) - max(s, start)) / (end - start))
            for s in source_indices
        )
    return series


def frames(series, length=250, hop=125):
    n_samples = max(series) + 1
    n_frames = min(-(-n_samples // hop), 1 + -(-max(n_samples - length, 0) // hop))
    frame_indices = {
        j
        for t in series
        for j in range(max(0, -(-(t - length + 1) // hop)), min(n_frames, t // hop + 1))
    }
    return {
        j: np.array(
            [
                series[t] if is_finite(series.get(t)) else 0.0
                for t in range(j * hop, j * hop + length)
            ]
        )
        for j in sorted(frame_indices)
    }


def tukey_window(length=250, taper_ratio=0.25):
    edge_distances = [min(i, length - i) / length for i in range(length)]
    return np.array(
        [
            (
                (1 - math.cos(2 * math.pi * d / taper_ratio)) / 2
                if d < taper_ratio / 2
                else 1.0
            )
            for d in edge_distances
        ]
    )


def spectra(series, length=250, hop=125, taper_ratio=0.25):
    weights = tukey_window(length, taper_ratio)
    return {
        j: np.fft.fft(frame * weights)[: length // 2 + 1]
        for j, frame in frames(series, length, hop).items()
    }


def log_power(series, length=250, hop=125, taper_ratio=0.25):
    coherent_sum = sum(
        spectra(series, length, hop, taper_ratio).values(), np.zeros(length // 2 + 1)
    )
    with np.errstate(divide="ignore"):
        return np.log(np.abs(coherent_sum) ** 2)


def expected_log_powers(log_powers):
    """Return the accepted values for each log power.

    Bins below the numerical noise floor, set relative to the peak, only need to stay at or below that floor.
    """
    noise_floor = log_powers.max() + math.log(1e-12)
    return [
        (
            ExpectedRange(-math.inf, noise_floor)
            if value < noise_floor
            else within_tolerance(value, 1e-6)
        )
        for value in log_powers.tolist()
    ]


def resample_to_standard_grid(values):
    return [values[pos * 124 // 249] for pos in range(250)]


def power_spectral_density(frame_spectra, rate=125):
    psd = np.mean(np.abs(list(frame_spectra)) ** 2, axis=0) / (
        rate * (tukey_window() ** 2).sum()
    )
    psd[1:125] *= 2
    return psd


def expected_psd(frame_spectra, rate=125):
    psd = power_spectral_density(frame_spectra, rate)
    tolerance = 1e-12 * psd.max()
    return [within_tolerance(value, tolerance) for value in psd.tolist()]


def sample_log_power_sweep(series, setting):
    step = (setting.frame_length // 2 - 1) / (setting.resolution - 1)
    log_powers = expected_log_powers(
        log_power(series, setting.frame_length, setting.hop, setting.taper_ratio)
    )
    return [
        (pos, int(step * pos), log_powers[int(step * pos)])
        for pos in range(setting.resolution)
    ]


def band_powers(frame_spectra):
    band_bins = {
        "delta": (1, 8),
        "theta": (8, 16),
        "alpha": (16, 24),
        "sigma": (24, 30),
        "beta": (30, 60),
    }
    psd = power_spectral_density(frame_spectra)
    for band, (low, high) in band_bins.items():
        power = psd[low:high].sum() / 2
        total = psd[1:60].sum() / 2
        yield band, within_tolerance(power, 1e-12 * total), (
            within_tolerance(power / total, 1e-12) if total else None
        )
