"""Queries over calibrated signals stored one sample per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from noctispec.functions.arrays import elements
from noctispec.functions.spectra import resampled_bin_index
from noctispec.operators import framing, interpolation, quality, welch
from noctispec.operators import periodogram as coherent
from noctispec.operators.channels import join_rates
from noctispec.operators.signals import SERIES_KEYS, SampledSignals
from noctispec.queries.common import explode_by_bin, explode_by_position, explode_sweep
from noctispec.settings import CHANNELS, FRAMING
from noctispec.sources.study import read_table


def _read_signals(
    spark: SparkSession, study: str, channels: Sequence[str] | None = None
) -> SampledSignals:
    return SampledSignals.from_samples(
        read_table(spark, study, "signal_samples"), channels
    )


def _compute_log_spectra(
    spark: SparkSession, study: str, channels: Sequence[str] | None = None
) -> DataFrame:
    return coherent.log_spectra(
        coherent.coherent_sums(_read_signals(spark, study, channels))
    ).drop("n_frames")


def _explode_complex_bins(spectra_df: DataFrame) -> DataFrame:
    exploded_df = spectra_df.selectExpr("* EXCEPT (re)", elements("re", "bin", "re"))
    return exploded_df.selectExpr("* EXCEPT (im)", "im[bin] AS im")


def frame_signals(spark: SparkSession, study: str) -> DataFrame:
    """Split every signal into 250-sample frames with 50% overlap."""
    return framing.frame_signals(_read_signals(spark, study))


def tukey_taper(spark: SparkSession, study: str) -> DataFrame:
    """Apply a Tukey window to every frame to limit spectral leakage."""
    return framing.tukey_taper(frame_signals(spark, study)).drop("n_given")


def frame_spectra(spark: SparkSession, study: str) -> DataFrame:
    """Compute the complex spectrum of every tapered frame."""
    return _explode_complex_bins(framing.frame_spectra(_read_signals(spark, study)))


def coherent_sum(spark: SparkSession, study: str) -> DataFrame:
    """Sum each signal's complex frame spectra per bin, preserving phase."""
    sums_df = coherent.coherent_sums(_read_signals(spark, study))
    return _explode_complex_bins(sums_df).select(
        "id", "channel", "bin", "n_frames", "re", "im"
    )


def log_power_by_frequency(spark: SparkSession, study: str) -> DataFrame:
    """Return each signal's two-sided log spectrum on its nominal frequency axis."""
    log_power_df = coherent.log_power_by_frequency(
        _compute_log_spectra(spark, study), read_table(spark, study, "nominal_rates")
    )
    return log_power_df.select("id", "channel", "bin", "hz", "log_power")


def periodogram(spark: SparkSession, study: str) -> DataFrame:
    """Reduce each EEG, ECG and EMG signal to 100 log-power values, each with its source bin."""
    spectra_df = coherent.periodogram(_read_signals(spark, study, CHANNELS))
    bin_expr = resampled_bin_index("pos", FRAMING.bins, coherent.DEFAULT_RESOLUTION)
    return explode_by_position(spectra_df, "*").selectExpr(
        "id", "channel", "pos", f"{bin_expr} AS bin", "log_power"
    )


def periodogram_sweep(spark: SparkSession, study: str) -> DataFrame:
    """Compute log spectra for all of the study's window settings in one query."""
    settings = coherent.read_settings(read_table(spark, study, "window_settings"))
    signals = _read_signals(
        spark, study, sorted({setting.channel for setting in settings})
    )
    return explode_sweep(coherent.periodogram_sweep(signals, settings))


def interpolate_spectrum_linear(spark: SparkSession, study: str) -> DataFrame:
    """Resample EEG, ECG and EMG log spectra onto a uniform 250-point grid using linear interpolation."""
    return interpolation.interpolate_linear(
        _compute_log_spectra(spark, study, CHANNELS)
    )


def interpolate_spectrum_cubic(spark: SparkSession, study: str) -> DataFrame:
    """Resample EEG, ECG and EMG log spectra onto a uniform 250-point grid using a natural cubic spline."""
    return interpolation.interpolate_cubic(_compute_log_spectra(spark, study, CHANNELS))


def welch_psd(spark: SparkSession, study: str) -> DataFrame:
    """Compute the Welch power spectral density (PSD) of every signal whose label has a nominal rate."""
    runs_with_rates_df = join_rates(
        _read_signals(spark, study).runs,
        read_table(spark, study, "nominal_rates"),
        "inner",
    )
    psd_df = welch.welch_psd(
        SampledSignals(runs_with_rates_df, (*SERIES_KEYS, "nominal_hz")),
        rate_hz="nominal_hz",
    )
    return explode_by_bin(psd_df).selectExpr(
        "id",
        "channel",
        "bin",
        "n_frames",
        f"bin * double(nominal_hz) / {FRAMING.length} AS hz",
        "psd",
    )


def sampled_welch_psd(spark: SparkSession, study: str) -> DataFrame:
    """Estimate the PSD of each EEG, ECG and EMG signal from 32 randomly sampled frames."""
    psd_df = welch.sampled_welch_psd(_read_signals(spark, study, CHANNELS))
    return explode_by_bin(psd_df).select(
        "id", "channel", "bin", "n_frames", "frames", "psd"
    )


def coherent_power_loss(spark: SparkSession, study: str) -> DataFrame:
    """Measure the power the standard features lose to phase cancellation, per EEG, ECG and EMG signal and bin."""
    return welch.coherent_power_loss(_read_signals(spark, study, CHANNELS))


def epoch_spectrogram(spark: SparkSession, study: str) -> DataFrame:
    """Compute EEG, ECG and EMG PSDs for each 30-second epoch."""
    psd_df = welch.epoch_spectrogram(_read_signals(spark, study, CHANNELS))
    return explode_by_bin(psd_df).selectExpr(
        "id", "channel", "epoch", "bin", "int(n_frames) AS n_frames", "psd"
    )


def eeg_band_power(spark: SparkSession, study: str) -> DataFrame:
    """Compute each recording's absolute and relative EEG power in the standard sleep bands."""
    return welch.band_power(
        welch.welch_psd(_read_signals(spark, study, ["EEG"])), ["id"]
    )


def series_gaps(spark: SparkSession, study: str) -> DataFrame:
    """Find the ranges with no usable samples, which are zero-filled when computing spectra."""
    return quality.find_series_gaps(read_table(spark, study, "signal_samples"))


def approx_amplitude_quantiles(spark: SparkSession, study: str) -> DataFrame:
    """Compute each signal's approximate amplitude percentiles to detect incorrect gains and offsets."""
    return quality.amplitude_quantiles(read_table(spark, study, "signal_samples"))
