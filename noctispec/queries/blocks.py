"""Queries over recordings that were uploaded record by record."""

from pyspark.sql import DataFrame, SparkSession

from noctispec.operators import calibration, channels
from noctispec.operators.periodogram import periodogram
from noctispec.operators.signals import SERIES_KEYS
from noctispec.queries.common import explode_by_position
from noctispec.settings import RESOLUTION
from noctispec.sources.study import read_table


def _read_all_runs(spark: SparkSession, study: str) -> DataFrame:
    headers = read_table(spark, study, "channel_headers")
    return calibration.get_latest_blocks(
        read_table(spark, study, "signal_blocks"), headers
    )


def _read_feature_channel_runs(spark: SparkSession, study: str) -> DataFrame:
    selected_headers = channels.chosen_headers(
        read_table(spark, study, "channel_headers")
    )
    return calibration.get_latest_blocks(
        read_table(spark, study, "signal_blocks"), selected_headers
    )


def select_channels(spark: SparkSession, study: str) -> DataFrame:
    """Locate each recording's EEG, ECG and EMG channels and report which are missing."""
    return channels.select_channels(read_table(spark, study, "channel_headers"))


def with_nominal_rate(spark: SparkSession, study: str) -> DataFrame:
    """Return each signal's nominal sampling rate, falling back to the header rate if its label is not listed."""
    headers = read_table(spark, study, "channel_headers")
    distinct_headers = headers.select(
        "id", "channel_idx", "channel", "samples_per_record", "record_seconds"
    ).distinct()
    rates_df = channels.with_nominal_rate(
        distinct_headers, read_table(spark, study, "nominal_rates")
    )
    return rates_df.select(
        "id", "channel_idx", "channel", "header_hz", "nominal_hz", "rate_hz"
    )


def damaged_blocks(spark: SparkSession, study: str) -> DataFrame:
    """Return the uploaded blocks that fail validation, with their ``fault``, so they can be requested again."""
    headers = read_table(spark, study, "channel_headers")
    validated_df = calibration.validate_blocks(
        read_table(spark, study, "signal_blocks"), headers
    )
    return validated_df.filter("fault IS NOT NULL").select(
        "block_no", *calibration.RECORD_KEYS, "fault"
    )


def calibrate(spark: SparkSession, study: str) -> DataFrame:
    """Return every sample in physical units, using the latest valid upload of each record."""
    return calibration.calibrate(_read_all_runs(spark, study))


def downsample(spark: SparkSession, study: str) -> DataFrame:
    """Return every sample after downsampling oversampled signals to their nominal rate."""
    downsampled_df = calibration.downsample(
        _read_all_runs(spark, study), read_table(spark, study, "nominal_rates")
    )
    samples = calibration.calibrate(downsampled_df, ["id", "channel_idx", "factor"])
    return samples.select("id", "channel_idx", "t", "factor", "value")


def periodogram_from_blocks(spark: SparkSession, study: str) -> DataFrame:
    """Compute the standard log spectra of the uploaded EEG, ECG and EMG signals."""
    signals = calibration.DigitalSignals(_read_feature_channel_runs(spark, study))
    return explode_by_position(
        periodogram(signals, resolution=RESOLUTION), "id", "channel", "pos", "log_power"
    )


def downsampled_periodogram(spark: SparkSession, study: str) -> DataFrame:
    """Compute log spectra after downsampling, so that each position maps to the same frequency for every recorder."""
    rates_df = read_table(spark, study, "nominal_rates")
    downsampled_df = calibration.downsample(
        _read_feature_channel_runs(spark, study), rates_df, SERIES_KEYS
    )
    spectra = periodogram(
        calibration.DigitalSignals(downsampled_df, (*SERIES_KEYS, "factor")),
        resolution=RESOLUTION,
    )
    return explode_by_position(spectra, "id", "channel", "pos", "factor", "log_power")
