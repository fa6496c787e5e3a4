"""Cohort job: join spectra with outcome labels, standardise the features and split into train and test sets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.jobs.intake import take_outcome_lines, take_spectrum_lines
from noctispec.jobs.output import JobOutput
from noctispec.operators.cohort import (
    MEMBER_KEYS,
    find_excluded_recordings,
    get_first_resolution,
    pivot_all_recordings,
    join_outcomes,
    parse_outcomes,
    find_unlabelled_subjects,
)
from noctispec.operators.scaling import (
    Scaler,
    fit_scaler,
    standardize,
    standardize_by_group,
)
from noctispec.operators.spectra import (
    select_complete_features,
    get_most_common_resolution,
)
from noctispec.operators.splits import (
    holdout_split,
    holdout_split_by_subject,
    holdout_split_within,
    select_split,
)
from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.workspace import drop_scratch_table, materialize
from noctispec.settings import CHANNELS, FEATURES, FeatureSpec


@dataclass(frozen=True)
class Cohort:
    """Cohort members with raw ``features``, ``label`` and ``split`` columns, and their fitted scaler.

    By default the scaler and balanced class weights are computed over all members. With
    ``train_only`` they are computed over the training set to avoid leakage from the test set.
    """

    members: DataFrame
    scaler: Scaler
    train_only: bool = False

    @property
    def train(self) -> DataFrame:
        return select_split(self.members, "train")

    @property
    def population(self) -> DataFrame:
        """The members used to compute statistics."""
        return self.train if self.train_only else self.members

    def features_and_label(self, split_name: str) -> DataFrame:
        """Return one split's standardised ``features`` vectors and ``label``, ready for any MLlib estimator."""
        scaled = standardize(select_split(self.members, split_name), self.scaler)
        return scaled.select(
            *MEMBER_KEYS, array_to_vector("standardized").alias("features"), "label"
        )


def prepare_cohort(
    members: DataFrame, by_subject: bool = False, train_only: bool = False
) -> Cohort:
    """Split the ``join_outcomes`` rows and fit a scaler. They are materialised first, as training rereads them."""
    materialized = materialize(members, "members")
    split_fn = holdout_split_by_subject if by_subject else holdout_split
    if train_only:
        split_df = split_fn(materialized)
        return Cohort(
            split_df,
            Scaler.from_table(fit_scaler(select_split(split_df, "train"))),
            train_only=True,
        )
    return Cohort(
        *run_concurrently(
            members.sparkSession,
            lambda: split_fn(materialized),
            lambda: Scaler.from_table(fit_scaler(materialized)),
        )
    )


def build_cohort(
    spark: SparkSession,
    spectra_folder: str,
    outcomes_file: str,
    output_folder: str,
    mode: str = "errorifexists",
    *,
    spec: FeatureSpec = FEATURES,
    infer_resolution: bool = False,
    strict: bool = False,
) -> Cohort:
    """Build the cohort from the spectra and outcomes CSVs, and write it along with exclusion reports.

    With ``infer_resolution``, spectra must match the most common recording resolution instead of ``spec.resolution``.
    Malformed CSV lines are quarantined, or raise an error if ``strict`` is set.
    """
    output = JobOutput(
        spark,
        output_folder,
        mode,
        (spectra_folder, outcomes_file, spec, infer_resolution),
    )
    return store_cohort(
        *_read_input_lines(spectra_folder, outcomes_file, output, strict),
        output,
        spec,
        infer_resolution,
    )


def _read_input_lines(
    spectra_folder: str, outcomes_file: str, output: JobOutput, strict: bool
) -> list[DataFrame]:
    return run_concurrently(
        output.spark,
        lambda: take_spectrum_lines(spectra_folder, output, strict),
        lambda: take_outcome_lines(outcomes_file, output, strict),
    )


def _parse_inputs(
    spectrum_lines: DataFrame, outcome_lines: DataFrame, channels: Sequence[str]
) -> list[DataFrame]:
    return run_concurrently(
        spectrum_lines.sparkSession,
        lambda: materialize(
            pivot_all_recordings(spectrum_lines, channels), "recordings"
        ),
        lambda: materialize(parse_outcomes(outcome_lines), "outcomes"),
    )


def _write_exclusion_reports(
    recordings: DataFrame,
    outcomes: DataFrame,
    output: JobOutput,
    channels: Sequence[str],
    resolution: int | None,
) -> DataFrame:
    """Write the excluded recordings and unlabelled subjects tables, and return the excluded recordings."""
    features = select_complete_features(recordings, resolution)
    return run_concurrently(
        output.spark,
        lambda: output.table(
            "excluded_recordings",
            find_excluded_recordings(recordings, outcomes, channels, resolution),
        ),
        lambda: output.table(
            "unlabelled_subjects", find_unlabelled_subjects(features, outcomes)
        ),
    )[0]


def _assign_splits(
    members: DataFrame, split_fn: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised member metadata, and the members with a ``split`` column computed from it.

    The members are not materialised, so their features are written only after parsing and in the final output.
    """
    member_metadata = materialize(members.drop("features"), "roster")
    return member_metadata, split_fn(members, roster=member_metadata)


def store_cohort(
    spectrum_lines: DataFrame,
    outcome_lines: DataFrame,
    output: JobOutput,
    spec: FeatureSpec = FEATURES,
    infer_resolution: bool = False,
) -> Cohort:
    """Run the steps of ``build_cohort`` on input lines that have already been read.

    Writes ``members`` (with both ``features`` and ``standardized``), ``scaler``,
    ``unlabelled_subjects``, ``excluded_recordings`` and a summary of member and exclusion counts.
    """
    spark = output.spark
    if output.is_finished("members"):
        return load_cohort(spark, output.folder)
    recordings, outcomes = _parse_inputs(spectrum_lines, outcome_lines, spec.channels)
    if infer_resolution:
        spec = replace(
            spec, resolution=get_most_common_resolution(recordings) or spec.resolution
        )
    members = join_outcomes(
        select_complete_features(recordings, spec.resolution), outcomes
    )
    (member_metadata, split_df), scaler, excluded = run_concurrently(
        spark,
        lambda: _assign_splits(members, holdout_split),
        lambda: Scaler.from_table(output.table("scaler", fit_scaler(members))),
        lambda: _write_exclusion_reports(
            recordings, outcomes, output, spec.channels, spec.resolution
        ),
    )
    output.report("summary", _count_members_and_exclusions(member_metadata, excluded))
    result = output.table("members", standardize(split_df, scaler))
    drop_scratch_table(recordings)
    return Cohort(result, scaler)


def build_cohorts_by_resolution(
    spark: SparkSession,
    spectra_folder: str,
    outcomes_file: str,
    output_folder: str,
    mode: str = "errorifexists",
    *,
    channels: Sequence[str] = CHANNELS,
    strict: bool = False,
) -> DataFrame:
    """Build one cohort per spectrum resolution, sharing passes over the data, and return all their members.

    Each cohort is split and scaled as in ``build_cohort`` at that resolution, and the same tables are
    written. ``members`` and ``scaler`` also have a ``resolution`` column and an ``is_inferred`` flag that
    marks the resolution of the first recording. Use ``load_cohort`` to load a single cohort.
    """
    output = JobOutput(
        spark, output_folder, mode, (spectra_folder, outcomes_file, tuple(channels))
    )
    if output.is_finished("members"):
        return spark.read.parquet(output.path("members"))
    spectrum_lines, outcome_lines = _read_input_lines(
        spectra_folder, outcomes_file, output, strict
    )
    recordings, outcomes = _parse_inputs(spectrum_lines, outcome_lines, channels)
    inferred_resolution = get_first_resolution(recordings, spectrum_lines)
    is_inferred = (
        F.col("resolution").eqNullSafe(inferred_resolution).alias("is_inferred")
    )
    members = join_outcomes(
        select_complete_features(recordings, None), outcomes
    ).selectExpr("*", f"int(size(features) DIV {len(channels)}) AS resolution")
    (member_metadata, split_df), scaler_df, excluded = run_concurrently(
        spark,
        lambda: _assign_splits(
            members, partial(holdout_split_within, group="resolution")
        ),
        lambda: output.table(
            "scaler", fit_scaler(members, "resolution").select("*", is_inferred)
        ),
        lambda: _write_exclusion_reports(recordings, outcomes, output, channels, None),
    )
    output.report(
        "summary",
        {
            **_count_members_and_exclusions(member_metadata, excluded),
            "inferred_resolution": inferred_resolution,
        },
    )
    result = output.table(
        "members",
        standardize_by_group(split_df, scaler_df, "resolution").select(
            "*", is_inferred
        ),
    )
    drop_scratch_table(recordings)
    return result


def _count_members_and_exclusions(
    members: DataFrame, excluded: DataFrame
) -> dict[str, int]:
    """Count the members, and the excluded recordings by reason."""
    reasons = members.selectExpr("'members' AS reason").unionByName(
        excluded.select("reason")
    )
    return {"members": 0, **dict(sorted(reasons.groupBy("reason").count().collect()))}


def load_cohort(
    spark: SparkSession, folder: str, resolution: int | None = None
) -> Cohort:
    """Load a cohort from ``folder``. If there are several, select by ``resolution`` (default: the inferred one)."""
    members = spark.read.parquet(f"{folder}/members")
    scaler_df = spark.read.parquet(f"{folder}/scaler")
    if "resolution" in members.columns:
        cohort_filter = (
            F.col("is_inferred")
            if resolution is None
            else F.col("resolution") == resolution
        )
        members = members.filter(cohort_filter)
        scaler_df = scaler_df.filter(cohort_filter)
        if scaler_df.isEmpty():
            raise ValueError(
                f"{folder} holds no cohort at the resolution {resolution or 'of its first recording'}"
            )
    elif resolution is not None:
        raise ValueError(
            f"{folder} holds a single cohort, so there is no resolution to choose"
        )
    return Cohort(members, Scaler.from_table(scaler_df))
