"""Catalogue and validate EDF files using only their headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import identifiers, literals
from noctispec.plans.partitioning import with_computed_once
from noctispec.settings import CHANNELS
from noctispec.sources.edf_header import parse_headers


def filter_recording_files(files: DataFrame, subfolder: str = "data") -> DataFrame:
    """Return the ``.edf`` files directly in ``subfolder``, with ``id`` and ``subject_id`` parsed from the file name."""
    return (
        files.filter(identifiers.is_recording_file("path", subfolder))
        .selectExpr("*", f"{identifiers.extract_recording_id('path')} AS id")
        .selectExpr("*", f"{identifiers.subject_id('id')} AS subject_id")
    )


def filter_readable_recordings(files: DataFrame, subfolder: str = "data") -> DataFrame:
    """Return the recording files whose bodies can be decoded, with parsed headers."""
    return parse_headers(filter_recording_files(files, subfolder)).filter(
        "state = 'readable'"
    )


def build_channel_catalog(recordings: DataFrame) -> DataFrame:
    """Return one row per signal in the readable ``recordings``, with its raw header fields."""
    return recordings.selectExpr("id", "inline(signals)")


def summarize_channels(recordings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return signal, recording and sample counts and sampling rates for each channel label."""
    signals = recordings.selectExpr(
        "id", "n_records", "record_seconds", "inline(signals)"
    ).selectExpr(
        "*",
        "if(record_seconds > 0, samples_per_record / record_seconds, NULL) AS header_hz",
    )
    channel_stats = signals.groupBy("channel").agg(
        F.expr("count(*) AS n_signals"),
        F.expr("count(DISTINCT id) AS n_recordings"),
        F.expr("sum(n_records * samples_per_record) AS n_samples"),
        F.expr("min(header_hz) AS min_hz"),
        F.expr("max(header_hz) AS max_hz"),
    )
    return channel_stats.join(
        rates.selectExpr("channel", "rate_hz AS nominal_hz"), "channel", "left"
    )


def validate_recordings(
    files: DataFrame,
    channels: Sequence[str] = CHANNELS,
    subfolders: Sequence[str] = ("data",),
) -> DataFrame:
    """Validate each file against the required ``channels``, adding its ``id``, parsed headers and ``status``.

    The status is the first match among ``ignored`` (not a recording file in ``subfolders``),
    ``bad_header``, ``truncated``, ``no_records``, ``missing_channel``, ``bad_calibration`` (equal
    digital bounds) and ``ok``. The ``channels`` column lists the labels that failed validation, and
    ``chosen`` holds the index of the first signal with each requested label.
    """
    labels = [literals.text(channel) for channel in channels]

    def concat_matching_labels(condition: str) -> str:
        exprs = ", ".join(
            f"if({condition.format(f'chosen[{i}]')}, {label}, NULL)"
            for i, label in enumerate(labels)
        )
        return f"concat_ws(',', {exprs})"

    is_recording = " OR ".join(
        identifiers.is_recording_file("path", subfolder) for subfolder in subfolders
    )
    signal_indices = ", ".join(
        f"int(array_position(signals.channel, {label})) - 1" for label in labels
    )
    checked_df = with_computed_once(
        with_computed_once(parse_headers(files), chosen=f"array({signal_indices})"),
        missing=concat_matching_labels("{0} < 0"),
        uncalibrated=concat_matching_labels(
            "get(signals, {0}).dig_min = get(signals, {0}).dig_max"
        ),
    )
    return checked_df.selectExpr(
        "*",
        f"{identifiers.extract_recording_id('path')} AS id",
        f"""CASE WHEN NOT ({is_recording}) THEN 'ignored'
                 WHEN state <> 'readable' THEN state
                 WHEN n_records = 0 THEN 'no_records'
                 WHEN missing <> '' THEN 'missing_channel'
                 WHEN uncalibrated <> '' THEN 'bad_calibration'
                 ELSE 'ok' END AS status""",
    ).selectExpr(
        "* EXCEPT (missing, uncalibrated)",
        "CASE status WHEN 'missing_channel' THEN missing WHEN 'bad_calibration' THEN uncalibrated END AS channels",
    )


def get_rejected_recordings(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return quarantine table rows for the recording files that failed validation, with the reason."""
    rejected = validated.filter("status NOT IN ('ok', 'ignored')")
    return rejected.selectExpr(
        "path", "id", "status AS reason", "channels", *extra_columns
    )
