"""Build the cohort by joining recordings to diagnoses, and report the excluded recordings.

A *member* of the cohort is a recording with finite features joined to one labelled outcome line
of its subject. Its key is ``id`` and ``outcome_line``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import identifiers, literals
from noctispec.functions.numbers import all_finite
from noctispec.operators.spectra import (
    pivot_channels,
    parse_lines,
    filter_valid_spectra,
)
from noctispec.plans.partitioning import hash_salt_expr, lookup_join, many_to_many_join
from noctispec.plans.workspace import materialize
from noctispec.settings import CHANNELS, RESOLUTION
from noctispec.sources.csv_files import DIAGNOSIS_COLUMN, SUBJECT_COLUMN

MEMBER_KEYS = ("id", "outcome_line")


def parse_outcomes(lines: DataFrame) -> DataFrame:
    """Parse outcome lines into ``line_no``, ``subject_id`` and ``label`` (0 or 1). Invalid values become null."""
    return lines.selectExpr(
        "line_no",
        f"{identifiers.parse_subject_id(f'trim({SUBJECT_COLUMN})')} AS subject_id",
        f"""CASE WHEN trim({DIAGNOSIS_COLUMN}) IN ('0', '0.0') THEN 0
                 WHEN trim({DIAGNOSIS_COLUMN}) IN ('1', '1.0') THEN 1 END AS label""",
    )


def filter_labelled(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have both a subject and a label, with ``line_no`` renamed to ``outcome_line``."""
    labelled = outcomes.filter("subject_id IS NOT NULL AND label IS NOT NULL")
    return labelled.selectExpr("line_no AS outcome_line", "subject_id", "label")


def join_by_subject(recordings: DataFrame, lines: DataFrame) -> DataFrame:
    """Join recordings to lines on ``subject_id``. The join is salted to handle skewed subjects on either side."""
    return many_to_many_join(
        recordings,
        lines,
        ["subject_id"],
        hash_salt_expr(recordings.sparkSession, ["id"]),
    )


def join_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return cohort members with their raw features, one per combination of a subject's recordings and outcomes."""
    joined = join_by_subject(
        features.filter(all_finite("features")), filter_labelled(outcomes)
    )
    return joined.select(*MEMBER_KEYS, "subject_id", "label", "features")


def _count_lines_per_subject(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("subject_id").agg(
        F.expr("count_if(label IS NULL) AS n_unlabelled"),
        F.expr("count(label) AS n_labelled"),
    )


def find_unlabelled_subjects(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find recorded subjects with no outcome line (``no_outcome``) or with an unlabelled one (``null_label``)."""
    recording_counts = (
        features.filter("subject_id IS NOT NULL")
        .groupBy("subject_id")
        .agg(F.expr("count(*) AS n_recordings"))
    )
    return (
        recording_counts.join(_count_lines_per_subject(outcomes), "subject_id", "left")
        .filter("NOT n_unlabelled <=> 0")
        .selectExpr(
            "subject_id",
            "if(n_unlabelled IS NULL, 'no_outcome', 'null_label') AS reason",
            "n_recordings",
            "coalesce(n_unlabelled, 0) AS n_unlabelled",
            "coalesce(n_labelled, 0) AS n_labelled",
        )
    )


def pivot_all_recordings(
    lines: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Apply ``pivot_channels`` to every recording in ``lines``, including those with no valid line.

    ``first_line`` and ``first_channel`` come from the recording's earliest valid line across all channels.
    """
    parsed = parse_lines(lines.filter("id <> ''")).withColumn(
        "line_no", F.expr("if(status = 'ok', line_no, NULL)")
    )
    return pivot_channels(
        parsed,
        channels,
        first_line="min(line_no)",
        first_channel="min_by(channel, line_no)",
    )


def get_first_resolution(pivoted: DataFrame, lines: DataFrame) -> int | None:
    """Return the length of the latest spectrum for the recording and channel of the earliest valid line."""
    first = (
        pivoted.select("first_line", "id", "first_channel")
        .dropna()
        .orderBy("first_line")
        .first()
    )
    if first is None:
        return None
    spectra = filter_valid_spectra(
        lines.filter(
            (F.col("id") == first.id) & (F.col("channel") == first.first_channel)
        )
    )
    return spectra.agg(F.expr("max_by(size(spectrum), line_no)")).first()[0]


def find_excluded_recordings(
    pivoted: DataFrame,
    outcomes: DataFrame,
    channels: Sequence[str] = CHANNELS,
    resolution: int | None = RESOLUTION,
) -> DataFrame:
    """Find recordings excluded from the cohort, with the first applicable ``reason`` and the failing ``channels``.

    If ``resolution`` is None, spectrum lengths are checked against the recording's first channel.
    """
    failure_conditions = {
        "missing_channel": "spectra[i] IS NULL",
        "wrong_length": f"size(spectra[i]) <> {resolution or 'size(spectra[0])'}",
        "not_finite": f"NOT {all_finite('spectra[i]')}",
    }
    failed_channel_exprs = [
        f"nullif(array_join(filter({literals.string_array(channels)}, (label, i) -> {condition}), ','), '') AS {reason}"
        for reason, condition in failure_conditions.items()
    ]
    spectrum_cases = " ".join(
        f"WHEN {reason} IS NOT NULL THEN '{reason}'" for reason in failure_conditions
    )
    checked = materialize(
        pivoted.selectExpr("id", "subject_id", *failed_channel_exprs),
        "recording-faults",
    )
    salt = hash_salt_expr(pivoted.sparkSession, ["id"])
    return (
        lookup_join(
            checked, _count_lines_per_subject(outcomes), ["subject_id"], salt, "left"
        )
        .selectExpr(
            "id",
            f"""CASE {spectrum_cases}
                     WHEN subject_id IS NULL THEN 'no_subject'
                     WHEN n_labelled IS NULL THEN 'no_outcome'
                     WHEN n_labelled = 0 THEN 'null_label' END AS reason""",
            f"coalesce({', '.join(failure_conditions)}) AS channels",
        )
        .filter("reason IS NOT NULL")
    )
