"""Queries that backfill a streaming job from the study's tables and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.workspace import new_scratch_path
from noctispec.queries.common import explode_by_bin, explode_by_position
from noctispec.sources.recording_files import read_archive
from noctispec.sources.study import SCHEMAS, read_table, table_path
from noctispec.streaming.cohort import (
    StreamingCohort,
    StreamingFeatures,
    StreamingScores,
)
from noctispec.streaming.metrics import StreamingConfusionMatrix
from noctispec.streaming.recordings import (
    StreamingBlockStore,
    StreamingRecordingSpectra,
)
from noctispec.streaming.runtime import replay_as_stream, run_until_idle
from noctispec.streaming.signals import (
    create_streaming_periodogram,
    create_streaming_welch_psd,
    runs_from_blocks,
    runs_from_samples,
)


def _replay_table(spark: SparkSession, study: str, table_name: str) -> DataFrame:
    return replay_as_stream(spark, table_path(study, table_name), SCHEMAS[table_name])


def stream_extract_features(spark: SparkSession, study: str) -> DataFrame:
    """Return the spectra of the latest usable file for each recording."""
    job = StreamingRecordingSpectra(spark, new_scratch_path(spark, "live-recordings"))
    run_until_idle(job.writer(read_archive(_replay_table(spark, study, "edf_files"))))
    return explode_by_position(
        job.spectra.read(), "id", "channel", "pos", "path", "log_power"
    )


def stream_block_store(spark: SparkSession, study: str) -> DataFrame:
    """Return a summary of each signal in the calibrated block store."""
    job = StreamingBlockStore(spark, new_scratch_path(spark, "live-blocks"))
    run_until_idle(
        job.writer(
            _replay_table(spark, study, "signal_blocks"),
            read_table(spark, study, "channel_headers"),
        )
    )
    return job.describe()


def stream_periodogram(spark: SparkSession, study: str) -> DataFrame:
    """Compute EEG, ECG and EMG log spectra incrementally from a stream of samples."""
    job = create_streaming_periodogram(
        spark, new_scratch_path(spark, "live-periodogram")
    )
    run_until_idle(
        job.writer(runs_from_samples(_replay_table(spark, study, "signal_samples")))
    )
    return explode_by_position(
        job.table.read(), "id", "channel", "pos", "n_samples", "log_power"
    )


def stream_welch_psd(spark: SparkSession, study: str) -> DataFrame:
    """Compute EEG, ECG and EMG PSDs incrementally, handling late, duplicate and corrected blocks."""
    job = create_streaming_welch_psd(spark, new_scratch_path(spark, "live-densities"))
    runs_df = runs_from_blocks(
        _replay_table(spark, study, "signal_blocks"),
        read_table(spark, study, "channel_headers"),
    )
    run_until_idle(job.writer(runs_df))
    return explode_by_bin(job.table.read()).select(
        "id", "channel", "bin", "n_frames", "psd"
    )


def stream_assemble_features(spark: SparkSession, study: str) -> DataFrame:
    """Return each recording's feature row, or the number of ready channels if it is incomplete."""
    job = StreamingFeatures(spark, new_scratch_path(spark, "live-features"))
    run_until_idle(job.writer(_replay_table(spark, study, "spectrum_lines")))
    return job.table.read().select("id", "n_ready", "features")


def stream_predict(spark: SparkSession, study: str) -> DataFrame:
    """Return each saved model's score for every recording whose latest spectra are complete."""
    job = StreamingScores(spark, new_scratch_path(spark, "live-scores"))
    run_until_idle(
        job.writer(
            _replay_table(spark, study, "spectrum_lines"),
            read_table(spark, study, "saved_models"),
        )
    )
    return job.table.read().select(
        "model_id", "id", "margin", "probability", "prediction"
    )


def stream_join_outcomes(spark: SparkSession, study: str) -> DataFrame:
    """Build the labelled cohort by joining a stream of spectra with a stream of diagnoses."""
    job = StreamingCohort(spark, new_scratch_path(spark, "live-cohort"))
    streams = run_concurrently(
        spark,
        lambda: _replay_table(spark, study, "spectrum_lines"),
        lambda: _replay_table(spark, study, "outcome_lines"),
    )
    run_until_idle(job.writer(*streams))
    return job.table.read().select(
        "id", "outcome_line", "subject_id", "label", "features"
    )


def stream_confusion_matrix(spark: SparkSession, study: str) -> DataFrame:
    """Return the confusion counts and accuracy per run and split."""
    job = StreamingConfusionMatrix(spark, new_scratch_path(spark, "live-confusion"))
    run_until_idle(job.writer(_replay_table(spark, study, "risk_scores")))
    return job.table.read().select(
        "run_id", "split", "tn", "fp", "fn", "tp", "accuracy"
    )
