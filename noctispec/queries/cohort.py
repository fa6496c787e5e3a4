"""Queries that build and describe the labelled cohort."""

from pyspark.sql import DataFrame, SparkSession

from noctispec.functions.arrays import elements
from noctispec.jobs import cohort as cohort_job
from noctispec.operators import class_weights as weights
from noctispec.operators import cohort, feature_stats, scaling, splits
from noctispec.operators.spectra import expand_feature_columns
from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.workspace import new_scratch_path, materialize
from noctispec.queries.common import (
    features,
    members,
    create_job_output,
    outcomes,
    restore_spectra_csv,
    spectrum_lines,
)
from noctispec.sources import csv_files
from noctispec.sources.study import read_table


def _restore_outcomes_csv(spark: SparkSession, study: str) -> str:
    folder = new_scratch_path(spark, "outcomes-csv")
    csv_files.write_csv(read_table(spark, study, "outcome_lines"), folder)
    return folder


def _restore_inputs(spark: SparkSession, study: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: restore_spectra_csv(spark, study),
        lambda: _restore_outcomes_csv(spark, study),
    )


def _materialize_members(spark: SparkSession, study: str) -> DataFrame:
    return materialize(members(spark, study).drop("features"), "roster")


def read_outcomes(spark: SparkSession, study: str) -> DataFrame:
    """Round-trip the outcome lines through CSV and return each line's validated subject and diagnosis."""
    return cohort.parse_outcomes(
        csv_files.read_outcome_lines(spark, _restore_outcomes_csv(spark, study))
    )


def join_outcomes(spark: SparkSession, study: str) -> DataFrame:
    """Return the cohort members: finite feature rows joined to their subject's labelled outcome lines."""
    return members(spark, study)


def feature_matrix(spark: SparkSession, study: str) -> DataFrame:
    """Return the cohort members with one column per raw feature, ``x0`` to ``x749``."""
    return expand_feature_columns(members(spark, study))


def unlabelled_subjects(spark: SparkSession, study: str) -> DataFrame:
    """Return recorded subjects that have a missing diagnosis or no outcome line."""
    return cohort.find_unlabelled_subjects(
        features(spark, study), outcomes(spark, study)
    )


def excluded_recordings(spark: SparkSession, study: str) -> DataFrame:
    """Return the archived recordings excluded from the cohort, with the exclusion reason."""
    pivoted_df = cohort.pivot_all_recordings(spectrum_lines(spark, study))
    return cohort.find_excluded_recordings(pivoted_df, outcomes(spark, study))


def build_cohort(spark: SparkSession, study: str) -> DataFrame:
    """Run the cohort job on the restored CSV files and return each stored member's standardised features."""
    result = cohort_job.build_cohort(
        spark, *_restore_inputs(spark, study), new_scratch_path(spark, "cohort")
    )
    exploded_df = result.members.selectExpr("*", elements("standardized", "pos", "z"))
    return exploded_df.select(
        "id", "outcome_line", "pos", "subject_id", "label", "split", "z"
    )


def build_cohorts_by_resolution(spark: SparkSession, study: str) -> DataFrame:
    """Build a cohort for each resolution in the spectra, flagging the resolution inferred from the first recording."""
    input_paths = _restore_inputs(spark, study)
    cohorts_df = cohort_job.build_cohorts_by_resolution(
        spark, *input_paths, new_scratch_path(spark, "cohorts")
    )
    exploded_df = cohorts_df.selectExpr("*", elements("standardized", "pos", "z"))
    return exploded_df.select(
        "id",
        "outcome_line",
        "pos",
        "resolution",
        "is_inferred",
        "subject_id",
        "label",
        "split",
        "z",
    )


def fit_scaler(spark: SparkSession, study: str) -> DataFrame:
    """Fit and store a scaler on the full cohort, and return each feature's mean and scale."""
    return (
        create_job_output(spark, "scaler")
        .table("scaler", scaling.fit_scaler(members(spark, study)))
        .drop("fingerprint")
    )


def standardize_train_only(spark: SparkSession, study: str) -> DataFrame:
    """Standardise every member's features using statistics from the training split only."""
    prepared_cohort = cohort_job.prepare_cohort(members(spark, study), train_only=True)
    exploded_df = scaling.standardize(
        prepared_cohort.members, prepared_cohort.scaler
    ).selectExpr("*", elements("features", "pos", "x"))
    return exploded_df.selectExpr(
        "id", "outcome_line", "pos", "split", "x", "standardized[pos] AS z"
    )


def holdout_split(spark: SparkSession, study: str) -> DataFrame:
    """Assign each member to a split, holding out exactly a quarter (rounded up) for testing."""
    return splits.holdout_split(_materialize_members(spark, study)).drop("subject_id")


def holdout_split_by_subject(spark: SparkSession, study: str) -> DataFrame:
    """Assign each member to a split, keeping all of a subject's rows in the same split."""
    return splits.holdout_split_by_subject(_materialize_members(spark, study))


def stratified_folds(spark: SparkSession, study: str) -> DataFrame:
    """Assign each member to a split, and each training member to one of ten stratified folds."""
    split_df = holdout_split(spark, study)
    folds_df = splits.stratified_folds(splits.select_split(split_df, "train"))
    return folds_df.unionByName(
        splits.select_split(split_df, "test"), allowMissingColumns=True
    )


def class_weights(spark: SparkSession, study: str) -> DataFrame:
    """Return each class's training weight under every weighting scheme."""
    return weights.class_weights(members(spark, study))


def feature_auc(spark: SparkSession, study: str) -> DataFrame:
    """Compute the univariate AUC of each feature."""
    return feature_stats.feature_auc(materialize(members(spark, study), "members"))


def mean_spectrum_by_outcome(spark: SparkSession, study: str) -> DataFrame:
    """Compute the mean log spectra of members with and without cardiovascular disease."""
    return feature_stats.mean_spectrum_by_outcome(members(spark, study))


def approx_feature_quantiles(spark: SparkSession, study: str) -> DataFrame:
    """Compute approximate percentiles of each feature per class."""
    return feature_stats.feature_quantiles(members(spark, study))


def duplicate_features(spark: SparkSession, study: str) -> DataFrame:
    """Return the features that duplicate another feature."""
    return feature_stats.find_duplicate_features(members(spark, study))
