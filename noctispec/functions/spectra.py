"""Expressions for spectra stored as arrays. Each function takes and returns SQL expression strings."""


def log_power(real: str, imag: str) -> str:
    """Compute the natural log of each bin's squared magnitude. Zero power returns ``-Infinity``, not null."""
    return f"zip_with({real}, {imag}, (a, b) -> coalesce(ln(a * a + b * b), double('-Infinity')))"


def resampled_bin_index(position: str, n_bins: str | int, resolution: str | int) -> str:
    """Map an output position to its source bin when resampling all but the highest bin to ``resolution`` values.

    The step is rounded to a double before the multiplication, which affects the last position at
    some resolutions. Stored spectra and trained models depend on this rounding.
    """
    return f"int(floor((double({n_bins} - 2) / ({resolution} - 1)) * {position}))"


def resample_bins(spectrum: str, resolution: str | int) -> str:
    """Resample a one-sided spectrum to ``resolution`` values by repeating or skipping bins."""
    bin_index = resampled_bin_index("position", f"size({spectrum})", resolution)
    return (
        f"transform(sequence(0, {resolution} - 1), position -> {spectrum}[{bin_index}])"
    )


def signed_frequency(bin_index: str, length: int, rate_hz: str) -> str:
    """Compute a bin's frequency in a two-sided spectrum, where the upper half holds the negative frequencies."""
    return f"if({bin_index} < {(length + 1) // 2}, {bin_index}, {bin_index} - {length}) * double({rate_hz}) / {length}"
