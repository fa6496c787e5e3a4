"""Queries over the study's EDF files."""

from pyspark.sql import DataFrame, SparkSession

from noctispec.functions.identifiers import is_recording_file
from noctispec.jobs import extraction
from noctispec.jobs.spectra_store import INPUT_SUBFOLDERS, RecordingSpectra
from noctispec.operators import periodogram, quality, recordings, welch
from noctispec.operators.channels import listed_rates
from noctispec.operators.spectra import count_and_preview
from noctispec.plans.arrow import create_local_df
from noctispec.plans.workspace import new_scratch_path, materialize
from noctispec.queries.common import (
    explode_by_bin,
    explode_by_position,
    explode_sweep,
    read_archived_files,
    create_job_output,
    read_validated_files,
)
from noctispec.settings import FeatureSpec
from noctispec.sources import csv_files, edf_body
from noctispec.sources.edf_header import parse_headers
from noctispec.sources.keyed_table import KeyedTable
from noctispec.sources.recording_files import list_folder, unpack_archive
from noctispec.sources.spectrum_text import parse_spectra
from noctispec.sources.study import read_table
from noctispec.sources.watched_folder import WatchedFolder


def _restore_input_folder(spark: SparkSession, study: str) -> str:
    folder = new_scratch_path(spark, "recordings")
    unpack_archive(read_table(spark, study, "edf_files"), folder)
    return folder


def _read_output_spectra(
    spark: SparkSession, result: extraction.ExtractionResult
) -> DataFrame:
    return parse_spectra(
        csv_files.read_spectrum_lines(spark, result.csv_folder)
    ).fillna("", ["id"])


def scan_recordings(spark: SparkSession, study: str) -> DataFrame:
    """List the recording files in the restored input folder, with their id, subject and size."""
    files_df = list_folder(spark, _restore_input_folder(spark, study))
    return recordings.filter_recording_files(files_df).select(
        "path", "id", "subject_id", "n_bytes"
    )


def watch_recordings(spark: SparkSession, study: str) -> DataFrame:
    """Poll the input folder before and after restoring the resent files, and return which poll detected each recording."""
    archive_df = read_table(spark, study, "edf_files")
    folder = new_scratch_path(spark, "recordings")
    watcher = WatchedFolder(spark, folder, new_scratch_path(spark, "seen-paths"))
    arrivals_table = KeyedTable(
        spark, new_scratch_path(spark, "arrivals"), ["path"], ["tick"]
    )

    def poll_folder(tick: int) -> None:
        columns = "path", f"{tick} AS tick", "n_bytes"
        watcher.poll(
            tick,
            lambda new_files_df, batch_id: arrivals_table.upsert(
                new_files_df.selectExpr(*columns), batch_id
            ),
        )

    resent_subfolder = INPUT_SUBFOLDERS[-1]
    is_resent = f"startswith(path, '{resent_subfolder}/')"
    relative_path = f"substring(path, {len(resent_subfolder) + 2}) AS path"
    unpack_archive(archive_df.filter(f"NOT {is_resent}"), folder)
    poll_folder(0)
    unpack_archive(
        archive_df.filter(is_resent).selectExpr(relative_path, "content"),
        f"{folder}/{resent_subfolder}",
        subfolder="",
    )
    poll_folder(1)
    return (
        arrivals_table.history()
        if arrivals_table.exists()
        else create_local_df(spark, [], "path string, tick int, n_bytes bigint")
    )


def recording_catalog(spark: SparkSession, study: str) -> DataFrame:
    """Return each recording's header fields and whether its body can be decoded."""
    headers_df = parse_headers(
        recordings.filter_recording_files(read_archived_files(spark, study))
    )
    return headers_df.select(
        "id", "declared_records", "record_seconds", "n_signals", "state", "n_records"
    )


def channel_catalog(spark: SparkSession, study: str) -> DataFrame:
    """Return the label, calibration bounds and samples per record of each signal in the readable recordings."""
    return recordings.build_channel_catalog(
        recordings.filter_readable_recordings(read_archived_files(spark, study))
    )


def channel_census(spark: SparkSession, study: str) -> DataFrame:
    """Summarise the recordings' channel labels and sampling rates alongside the nominal rates."""
    readable_df = recordings.filter_readable_recordings(
        read_archived_files(spark, study)
    )
    return recordings.summarize_channels(
        readable_df, read_table(spark, study, "nominal_rates")
    )


def validate_recordings(spark: SparkSession, study: str) -> DataFrame:
    """Check that each input file can produce EEG, ECG and EMG spectra, and quarantine those that cannot."""
    status_df = extraction.check_recordings(
        read_archived_files(spark, study), create_job_output(spark, "validation")
    )
    return status_df.select("path", "status", "channels")


def decode_signals(spark: SparkSession, study: str) -> DataFrame:
    """Decode every record of every signal into raw digital values and physical units."""
    return edf_body.decode_signals(
        recordings.filter_readable_recordings(read_archived_files(spark, study))
    )


def signal_quality(spark: SparkSession, study: str) -> DataFrame:
    """Profile each recording's EEG, ECG and EMG to detect flat or saturated signals."""
    return quality.signal_quality(read_validated_files(spark, study))


def extract_features(spark: SparkSession, study: str) -> DataFrame:
    """Run the extraction job on the restored input folder and read its CSV back as one row per spectrum value."""
    result = extraction.extract_features(
        spark, _restore_input_folder(spark, study), new_scratch_path(spark, "features")
    )
    return explode_by_position(
        _read_output_spectra(spark, result), "id", "channel", "pos", "log_power"
    )


def extract_downsampled_features(spark: SparkSession, study: str) -> DataFrame:
    """Extract features after downsampling oversampled signals to their nominal rate, and include the ``factor`` used."""
    spec = FeatureSpec(rates=listed_rates(read_table(spark, study, "nominal_rates")))
    result = extraction.extract_features(
        spark,
        _restore_input_folder(spark, study),
        new_scratch_path(spark, "features"),
        spec=spec,
    )
    spectra_df = _read_output_spectra(spark, result).join(
        result.factors, ["id", "channel"]
    )
    return explode_by_position(
        spectra_df, "id", "channel", "pos", "factor", "log_power"
    )


def spectra_preview(spark: SparkSession, study: str) -> DataFrame:
    """Return the first twenty extracted spectra and the total count, for manual inspection."""
    return count_and_preview(
        materialize(
            extraction.spectra_of(read_validated_files(spark, study)), "spectra"
        )
    )


def recording_periodogram_sweep(spark: SparkSession, study: str) -> DataFrame:
    """Compute EEG, ECG and EMG log spectra for every window setting, decoding the raw recordings only once."""
    settings = periodogram.read_settings(read_table(spark, study, "window_settings"))
    return explode_sweep(
        periodogram.periodogram_sweep(
            edf_body.EdfSignals(read_validated_files(spark, study)), settings
        )
    )


def recording_epoch_band_power(spark: SparkSession, study: str) -> DataFrame:
    """Compute EEG power per sleep band and 30-second epoch for every raw recording with a usable EEG."""
    eeg_signals = edf_body.EdfSignals(
        recordings.validate_recordings(read_archived_files(spark, study), ["EEG"])
    )
    return welch.band_power(welch.epoch_spectrogram(eeg_signals), ["id", "epoch"])


def extract_welch_features(spark: SparkSession, study: str) -> DataFrame:
    """Extract, store and return each recording's Welch PSDs, an alternative to the standard features."""
    psd_df = extraction.extract_welch_features(
        read_validated_files(spark, study), create_job_output(spark, "welch-features")
    )
    return explode_by_bin(psd_df).select("id", "channel", "bin", "n_frames", "psd")


def merge_resent_recordings(spark: SparkSession, study: str) -> DataFrame:
    """Merge the initial batch and then the resent files into the spectra store, and return the stored spectra."""
    store = RecordingSpectra(spark, new_scratch_path(spark, "recording-spectra"))
    archive_df = read_archived_files(spark, study)
    for batch_id, subfolder in enumerate(INPUT_SUBFOLDERS):
        store.merge(archive_df.filter(is_recording_file("path", subfolder)), batch_id)
    return explode_by_position(
        store.spectra.read(), "id", "channel", "pos", "path", "log_power"
    )


def score_new_recordings(spark: SparkSession, study: str) -> DataFrame:
    """Score each raw recording with each saved model and return the stored scores. No labels are required."""
    models_df = read_table(spark, study, "saved_models")
    scores_df = extraction.screen_recordings(
        read_validated_files(spark, study),
        models_df,
        create_job_output(spark, "screening"),
    )
    return scores_df.select("model_id", "id", "margin", "probability", "prediction")
