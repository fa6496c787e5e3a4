"""Tests for train/test splits, cross-validation folds and standardisation."""

import math

import numpy as np
import pytest

from noctispec.jobs.cohort import prepare_cohort
from noctispec.operators import splits
from noctispec.operators.feature_stats import find_duplicate_features
from noctispec.operators.scaling import Scaler, fit_scaler, standardize
from noctispec.operators.spectra import expand_feature_columns
from noctispec.plans.arrow import create_local_df
from noctispec.queries import cohort
from tests.plain import cohort as plain
from tests.plain.logistic import standardized

MEMBER_KEY_COLUMNS = ["id", "outcome_line"]


def make_cohort_df(spark, n, num_partitions=3):
    return spark.range(0, n, 1, num_partitions).selectExpr(
        "concat('v-', id DIV 2) AS id",
        "id AS outcome_line",
        "id DIV 3 AS subject_id",
        "int(id % 7 < 2) AS label",
    )


def make_features_df(spark, feature_vectors):
    rows = [("v", line, features) for line, features in enumerate(feature_vectors)]
    return create_local_df(
        spark, rows, "id string, outcome_line bigint, features array<double>"
    )


@pytest.mark.parametrize("n", [0, 1, 4, 5, 1001])
def test_holdout_is_exactly_a_quarter_rounded_up(spark, n):
    assert splits.select_split(
        splits.holdout_split(make_cohort_df(spark, n)), "TEST"
    ).count() == math.ceil(n / 4)


def test_splits_are_independent_of_row_order_and_partitioning(spark, setting):
    def collect_assignments(cohort_df):
        return sorted(
            splits.stratified_folds(splits.holdout_split(cohort_df)).collect()
        )

    baseline = collect_assignments(make_cohort_df(spark, 600))
    setting("spark.sql.shuffle.partitions", 37)
    assert (
        collect_assignments(make_cohort_df(spark, 600, 7).orderBy("label", "id"))
        == baseline
    )
    first_half_is_test = [
        row.split == "test" for row in baseline if row.outcome_line < 300
    ]
    assert 0.15 < np.mean(first_half_is_test) < 0.35


def test_different_seeds_produce_different_splits(spark):
    cohort_df = make_cohort_df(spark, 100)
    assert (
        splits.holdout_split(cohort_df, seed=1).collect()
        != splits.holdout_split(cohort_df, seed=2).collect()
    )


@pytest.mark.parametrize(("n", "n_folds"), [(7, 10), (103, 10), (257, 100)])
def test_folds_are_balanced_overall_and_per_label(spark, n, n_folds):
    folds_pdf = splits.stratified_folds(make_cohort_df(spark, n), n_folds).toPandas()
    fold_sizes = np.bincount(folds_pdf.fold, minlength=n_folds)
    assert np.ptp(fold_sizes) <= 1 and (np.diff(fold_sizes) <= 0).all()
    for _, label_pdf in folds_pdf.groupby("label"):
        assert np.ptp(np.bincount(label_pdf.fold, minlength=n_folds)) <= 1


def test_subjects_do_not_leak_across_splits(spark, study):
    split_pdf = cohort.holdout_split_by_subject(spark, study.folder).toPandas()
    splits_by_subject = split_pdf.groupby("subject_id").split.agg(set)
    assert len(split_pdf) == len(plain.join_outcomes(study))
    assert (splits_by_subject.map(len) == 1).all()
    assert (splits_by_subject == {"test"}).sum() == math.ceil(
        len(splits_by_subject) / 4
    )


def test_queries_share_split_and_match_reference_standardization(spark, study):
    members = sorted(plain.join_outcomes(study), key=lambda member: member[:2])
    x = np.array([member[4] for member in members])
    folds_pdf = (
        cohort.stratified_folds(spark, study.folder)
        .toPandas()
        .sort_values(MEMBER_KEY_COLUMNS)
    )
    train_mask = (folds_pdf.split == "train").to_numpy()
    assert list(zip(folds_pdf.id, folds_pdf.outcome_line, folds_pdf.label)) == [
        (*member[:2], member[3]) for member in members
    ]
    assert (~train_mask).sum() == math.ceil(len(members) / 4)
    assert (folds_pdf.fold.notna() == train_mask).all()

    for query, reference in (
        (cohort.build_cohort, x),
        (cohort.standardize_train_only, x[train_mask]),
    ):
        result_pdf = (
            query(spark, study.folder)
            .toArrow()
            .to_pandas()
            .sort_values([*MEMBER_KEY_COLUMNS, "pos"])
        )
        assert list(result_pdf.split[::750]) == list(folds_pdf.split)
        np.testing.assert_allclose(
            result_pdf.z.to_numpy().reshape(x.shape),
            standardized(x, reference),
            rtol=0,
            atol=1e-9,
        )


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_multiple_cohorts_are_split_independently(spark, share):
    cohort_df = make_cohort_df(spark, 300).selectExpr(
        "*", "int(log10(1 + 9 * outcome_line)) AS cohort"
    )
    per_cohort_rows = [
        splits.holdout_split(cohort_df.where(f"cohort = {cohort_id}"), share).collect()
        for cohort_id in range(4)
    ]
    assert sorted(
        splits.holdout_split_within(cohort_df, "cohort", share)
        .select(*per_cohort_rows[0][0].asDict())
        .collect()
    ) == (sorted(row for rows in per_cohort_rows for row in rows))


def test_builds_separate_cohort_per_resolution(spark, study):
    result_pdf = (
        cohort.build_cohorts_by_resolution(spark, study.folder)
        .toArrow()
        .to_pandas()
        .sort_values([*MEMBER_KEY_COLUMNS, "pos"])
    )
    expected = plain.members_by_resolution(study)
    assert set(result_pdf.resolution) == set(expected)
    assert (
        result_pdf.is_inferred
        == (result_pdf.resolution == plain.first_resolution(study))
    ).all()
    for resolution, group_pdf in result_pdf.groupby("resolution"):
        x = np.array([member[4] for member in expected[resolution]])
        members_pdf = group_pdf[group_pdf.pos == 0]
        actual_members = members_pdf[
            [*MEMBER_KEY_COLUMNS, "subject_id", "label"]
        ].itertuples(index=False)
        assert list(actual_members) == [member[:4] for member in expected[resolution]]
        assert (members_pdf.split == "test").sum() == math.ceil(len(x) / 4)
        np.testing.assert_allclose(
            group_pdf.z.to_numpy().reshape(x.shape), standardized(x), rtol=0, atol=1e-9
        )
    baseline_pdf = (
        cohort.holdout_split(spark, study.folder)
        .toPandas()
        .sort_values(MEMBER_KEY_COLUMNS)
    )
    assert list(result_pdf.query("resolution == 250 and pos == 0").split) == list(
        baseline_pdf.split
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    features_df = make_features_df(spark, [[1, 0.1], [2, 0.1], [3, 0.1]])
    z = np.array(
        [
            row.standardized
            for row in standardize(
                features_df, Scaler.from_table(fit_scaler(features_df))
            ).collect()
        ]
    )
    assert z[:, 0] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert (z[:, 1] == 0).all()


def test_scaler_fitted_on_empty_input_returns_nulls(spark):
    features_df = make_features_df(spark, [[1, 2]])
    assert standardize(
        features_df, Scaler.from_table(fit_scaler(features_df.limit(0)))
    ).first().standardized == [None, None]


def test_features_with_same_values_in_different_rows_are_not_duplicates(spark):
    features_df = make_features_df(spark, [[1, 0.0, 1, -0.0], [0.0, 1, 0.0, 1]])
    assert sorted(find_duplicate_features(features_df).collect()) == [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (3, 1, 2),
    ]


def test_expands_feature_array_into_named_columns(spark):
    expanded_df = expand_feature_columns(make_features_df(spark, [[4, 5]]), 2)
    assert expanded_df.first().asDict() == {
        "id": "v",
        "outcome_line": 0,
        "x0": 4,
        "x1": 5,
    }


def test_prepared_split_has_standardized_mllib_vectors(spark):
    cohort_df = make_cohort_df(spark, 20).selectExpr(
        "*", "array(double(outcome_line), 7D) AS features"
    )
    prepared = prepare_cohort(cohort_df, train_only=True)
    vectors = np.array(
        [
            row.features.toArray()
            for row in prepared.features_and_label("Train").collect()
        ]
    )
    assert vectors.shape == (15, 2)
    assert [*vectors.mean(axis=0), *vectors.std(axis=0)] == pytest.approx([0, 0, 1, 0])
