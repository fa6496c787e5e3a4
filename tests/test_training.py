"""Tests for logistic regression, cross-validation and the training queries."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from noctispec.jobs.cohort import prepare_cohort
from noctispec.jobs.output import JobOutput
from noctispec.jobs.training import train_by_channel, train_classifier
from noctispec.operators.cross_validation import C_GRID, cross_validate, fit_logistic
from noctispec.operators.scaling import Scaler, fit_scaler
from noctispec.operators.scoring import Scorer
from noctispec.operators.splits import stratified_folds
from noctispec.plans.arrow import create_local_df
from noctispec.queries import cohort, common, models
from noctispec.sources.study import read_table
from tests.builders import table
from tests.plain import cohort as plain
from tests.plain import recordings as plain_recordings
from tests.plain import scores as plain_scores
from tests.plain.logistic import (
    assert_optimal_fit,
    cross_validated_margins,
    fold_margins,
    minimum_objective,
    sigmoid,
    standardized,
)
from tests.plain.study import Study, assert_rows, rows_of

MEMBER_KEY_COLUMNS = ["id", "outcome_line"]


def make_members_df(spark, x, labels, n_folds=1):
    rows = [
        (f"v-{i}", i, i, int(label), i % n_folds, list(row))
        for i, (row, label) in enumerate(zip(x, labels))
    ]
    schema = "id string, outcome_line bigint, subject_id bigint, label int, fold int, features array<double>"
    return create_local_df(spark, rows, schema)


def make_identity_scaler(n_features):
    return Scaler(np.zeros(n_features), np.ones(n_features))


def held_out_auc(scores):
    test_scores = scores[scores.split == "test"]
    assert (scores.prediction == (scores.probability > 0.5)).all()
    return plain_scores.auc(
        test_scores.label.to_numpy(), test_scores.probability.to_numpy()
    )


def get_fold_assignments(spark, scores, n_folds):
    """Return each scored member's fold, sorted by member key, with NaN for the test set."""
    train_df = spark.createDataFrame(
        scores[scores.split == "train"][[*MEMBER_KEY_COLUMNS, "label"]]
    )
    return (
        scores.merge(stratified_folds(train_df, n_folds).toPandas(), "left")
        .sort_values(MEMBER_KEY_COLUMNS)
        .fold
    )


def assert_cross_validated(scores, x_scaled, folds, class_weights=(1, 1)):
    scores = scores.sort_values(MEMBER_KEY_COLUMNS)
    margins = cross_validated_margins(
        x_scaled, scores.label.to_numpy(), folds.to_numpy(), class_weights
    )
    assert scores.probability.to_numpy() == pytest.approx(sigmoid(margins), abs=1e-4)


@pytest.fixture(scope="module")
def sample(spark, learnable_study):
    """Return the sample cohort's fold assignments, raw features and labels, sorted by member key."""
    members = sorted(
        plain.join_outcomes(learnable_study), key=lambda member: member[:2]
    )
    folds = (
        cohort.stratified_folds(spark, learnable_study.folder)
        .toPandas()
        .sort_values(MEMBER_KEY_COLUMNS)
    )
    return folds, np.array([member[4] for member in members]), folds.label.to_numpy()


@pytest.fixture(scope="module")
def result_of(run_all, learnable_study):
    queries = [
        models.train_and_evaluate_100_folds,
        models.recordings_to_diagnosis,
        models.train_on_wide_spectra,
        models.train_on_welch_features,
        models.train_classifier_weighted,
        models.train_without_leakage,
        models.train_by_channel,
        models.train_classifier,
        models.training_summary,
        models.average_fold_models,
        models.cross_validate,
        models.validation_curves,
        models.regularization_path,
        models.fit_logistic,
    ]
    futures = run_all(queries, learnable_study)
    return lambda query: futures[query].result().to_pandas()


def test_fit_matches_known_coefficients_for_each_class_weighting(spark):
    members_df = make_members_df(
        spark, np.c_[[-2, -1, -0.5, 0, 0.5, 1, 1.5, 2]], [0, 0, 0, 1, 0, 0, 1, 1]
    )
    fits = fit_logistic(
        members_df, make_identity_scaler(1), [None, "balanced", "favor_CVD"]
    ).collect()
    assert {fit.weighting: (*fit.coefficients, fit.intercept) for fit in fits} == {
        "None": pytest.approx((0.858949, -0.818610), abs=1e-6),
        "balanced": pytest.approx((0.870317, -0.363529), abs=1e-6),
        "favor_CVD": pytest.approx((0.760876, 1.430425), abs=1e-6),
    }


def test_fit_matches_mllib(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))[:, [0, 1, 1, 2, 3, 1]]
    members_df = make_members_df(spark, x, rng.random(200) < sigmoid(x[:, 0] - x[:, 1]))
    (fit,) = fit_logistic(members_df, make_identity_scaler(6), cs=[0.5]).collect()
    estimator = LogisticRegression(
        regParam=1 / (0.5 * 200), standardization=False, tol=1e-10
    )
    mllib_model = estimator.fit(
        members_df.withColumn("features", array_to_vector("features"))
    )
    assert [fit.intercept, *fit.coefficients] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_scaler_detects_duplicate_features_and_training_validates_them(spark):
    """Every row is duplicated, and the last feature is a permutation of the first."""
    x = np.random.default_rng(11).normal(size=(30, 2))
    x = np.tile(np.c_[x, x[:, 1], x[:, 0], x[::-1, 0]], (2, 1))
    labels = np.arange(60) % 2
    scaler = Scaler.from_table(fit_scaler(make_members_df(spark, x, labels)))
    assert list(scaler.first_twins()) == [0, 1, 1, 0, 4] and list(
        scaler[1:4].first_twins()
    ) == [0, 0, 2]
    (fit,) = fit_logistic(make_members_df(spark, x, labels), scaler).collect()
    assert_optimal_fit(
        standardized(x),
        labels,
        np.append(fit.intercept, fit.coefficients),
        1,
        objective=fit.objective,
    )
    x[7, 2] += 1
    with pytest.raises(Exception, match="fitted on other members"):
        fit_logistic(make_members_df(spark, x, labels), scaler)


def test_fit_supports_many_distinct_features(spark):
    x = np.random.default_rng(6).normal(size=(20, 3072))
    labels = (x[:, 0] > 0).astype(int)
    (fit,) = fit_logistic(
        make_members_df(spark, x, labels), make_identity_scaler(3072)
    ).collect()
    assert_optimal_fit(
        x,
        labels,
        np.append(fit.intercept, fit.coefficients),
        1,
        objective=fit.objective,
    )


def test_wide_spectra_training_uses_all_features(spark, result_of, learnable_study):
    members = plain.join_features_to_outcomes(
        learnable_study, plain_recordings.wide_features(learnable_study)
    )
    x_scaled = standardized(
        np.array(
            [member[4] for member in sorted(members, key=lambda member: member[:2])]
        )
    )
    scores = result_of(models.train_on_wide_spectra).sort_values(MEMBER_KEY_COLUMNS)
    assert x_scaled.shape == (len(scores), 3072)
    assert np.array_equal(
        scores.fold, get_fold_assignments(spark, scores, 10), equal_nan=True
    )
    assert scores[scores.split == "test"][["c", "objective"]].isna().all(axis=None)
    assert_cross_validated(scores, x_scaled, scores.fold)
    for fold, fold_scores in scores.groupby("fold"):
        train_mask = (scores.fold.notna() & (scores.fold != fold)).to_numpy()
        expected_objective = minimum_objective(
            x_scaled[train_mask],
            scores.label.to_numpy()[train_mask],
            fold_scores.c.max(),
        )
        assert fold_scores.objective.to_numpy() == pytest.approx(
            expected_objective, rel=1e-6
        )


def test_full_cohort_fits_minimize_objective(result_of, sample):
    _, x, labels = sample
    class_weights = {
        "None": (1, 1),
        "balanced": len(labels) / (2 * np.bincount(labels)),
        "favor_CVD": (0.25, 2.9),
    }
    fits = result_of(models.fit_logistic).sort_values("pos")
    assert set(fits.weighting) == set(class_weights)
    for weighting, fit in fits.groupby("weighting"):
        assert list(fit.pos) == list(range(-1, 750))
        assert_optimal_fit(
            standardized(x),
            labels,
            fit.coefficient.to_numpy(),
            1,
            class_weights[weighting],
            fit.objective.max(),
        )

    path_fits = result_of(models.regularization_path).sort_values("pos")
    assert sorted(set(path_fits.c)) == pytest.approx(np.logspace(-4, 4, 10))
    for c, fit in path_fits.groupby("c"):
        assert_optimal_fit(
            standardized(x),
            labels,
            fit.coefficient.to_numpy(),
            c,
            objective=fit.objective.max(),
        )


def test_final_model_averages_best_model_from_each_fold(result_of, sample):
    folds, x, labels = sample
    x_scaled = standardized(x)
    cv_results = result_of(models.cross_validate).sort_values("c")
    coefficients = result_of(models.average_fold_models).sort_values("pos")
    fits = {
        fold: (fit.c.max(), fit.coefficient.to_numpy())
        for fold, fit in coefficients.groupby("fold")
    }

    for fold, candidates in cv_results.groupby("fold"):
        c, fit = fits[fold]
        best = candidates.loc[candidates.accuracy.idxmax()]
        held_out_mask = (folds.fold == fold).to_numpy()
        train_mask = folds.fold.notna().to_numpy() & ~held_out_mask
        assert list(candidates.c) == list(C_GRID) and list(
            candidates.c[candidates.is_best]
        ) == [best.c] == [c]
        assert best.n_held_out == held_out_mask.sum()
        assert (
            best.accuracy
            == (
                (fit[0] + x_scaled[held_out_mask] @ fit[1:] > 0)
                == labels[held_out_mask]
            ).mean()
        )
        assert_optimal_fit(
            x_scaled[train_mask], labels[train_mask], fit, c, objective=best.objective
        )

    mean_c, model = fits.pop(-1)
    assert len(fits) == 10 and mean_c == pytest.approx(
        np.mean([c for c, _ in fits.values()])
    )
    assert model == pytest.approx(np.mean([fit for _, fit in fits.values()], axis=0))

    scores = result_of(models.train_classifier).sort_values(MEMBER_KEY_COLUMNS)
    assert list(scores.split) == list(folds.split)
    assert scores.probability.to_numpy() == pytest.approx(
        sigmoid(model[0] + x_scaled @ model[1:]), abs=1e-9
    )
    assert held_out_auc(scores) >= 0.75


@pytest.mark.parametrize(
    ("weighting", "weights", "c_index"),
    [("None", (1, 1), 1), ("favor_CVD", (0.25, 2.9), 3)],
)
def test_validation_curves_score_every_member_with_every_fit(
    result_of, sample, weighting, weights, c_index
):
    folds, x, labels = sample
    curves = result_of(models.validation_curves).set_index(
        ["weighting", "c_index", "role"]
    )
    signed_margins = {"fitted": [], "held_out": [], "test": []}
    for fold, margins in fold_margins(
        standardized(x), labels, folds.fold.to_numpy(), C_GRID[c_index], weights
    ):
        for member_fold, margin in zip(folds.fold, margins * (2 * labels - 1)):
            signed_margins[
                (
                    "test"
                    if math.isnan(member_fold)
                    else "held_out" if member_fold == fold else "fitted"
                )
            ].append(margin)
    assert len(curves) == 3 * 10 * 3
    for role, margins in signed_margins.items():
        expected = (
            len(margins),
            np.mean(np.array(margins) > 0),
            np.logaddexp(0, -np.array(margins)).mean(),
        )
        actual = curves.loc[(weighting, c_index, role), ["n", "accuracy", "log_loss"]]
        assert tuple(actual) == pytest.approx(expected, rel=1e-4)


def test_training_summary_matches_confusion_matrix_of_scores(result_of):
    scores = result_of(models.train_classifier)
    summary = result_of(models.training_summary).set_index("split")
    for split, split_scores in scores.groupby("split"):
        row, cells = summary.loc[split], list(
            plain_scores.compute_confusion_cells(
                split_scores.label, split_scores.prediction
            )
        )
        assert list(row[["tn", "fp", "fn", "tp"]]) == [cell[3] for cell in cells]
        assert list(row[["tn_rate", "fp_rate", "fn_rate", "tp_rate"]]) == [
            cell[4] for cell in cells
        ]
        assert (row.n_positive, row.accuracy) == (
            split_scores.label.sum(),
            (split_scores.label == split_scores.prediction).mean(),
        )


def test_weighted_models_apply_class_weights(result_of, sample):
    folds, x, labels = sample
    scores = result_of(models.train_classifier_weighted)
    for weighting, class_weights in {
        "balanced": len(labels) / (2 * np.bincount(labels)),
        "favor_CVD": (0.25, 2.9),
    }.items():
        model_scores = scores[scores.weighting == weighting]
        assert (
            held_out_auc(model_scores) >= 0.75
            and model_scores.probability.mean() > model_scores.label.mean()
        )
        assert_cross_validated(model_scores, standardized(x), folds.fold, class_weights)


def test_per_channel_model_uses_only_that_channels_features(result_of, sample):
    folds, x, _ = sample
    scores = result_of(models.train_by_channel)
    assert set(scores.channel) == {"EEG", "ECG", "EMG"}
    for channel, x_scaled in zip(("EEG", "ECG", "EMG"), np.hsplit(standardized(x), 3)):
        assert held_out_auc(scores[scores.channel == channel]) >= 0.65
        assert_cross_validated(scores[scores.channel == channel], x_scaled, folds.fold)


def test_100_fold_evaluation_returns_roc_point_per_test_member(
    spark, result_of, sample
):
    scores = result_of(models.train_and_evaluate_100_folds)
    test_scores = scores[scores.split == "test"]
    assert held_out_auc(scores) >= 0.75
    assert scores[scores.split == "train"][["fpr", "tpr"]].isna().all(axis=None)
    for member in test_scores.itertuples():
        assert [member.fpr, member.tpr] == list(
            (test_scores.probability >= member.probability)
            .groupby(test_scores.label)
            .mean()
        )
    assert_cross_validated(
        scores, standardized(sample[1]), get_fold_assignments(spark, scores, 100)
    )


def test_subject_level_split_uses_only_training_set_statistics(
    spark, result_of, sample
):
    _, x, labels = sample
    scores = result_of(models.train_without_leakage).sort_values(MEMBER_KEY_COLUMNS)
    assert scores.groupby("subject_id").split.nunique().max() == 1
    assert held_out_auc(scores) >= 0.75
    train_mask = (scores.split == "train").to_numpy()
    class_weights = train_mask.sum() / (2 * np.bincount(labels[train_mask]))
    assert_cross_validated(
        scores,
        standardized(x, x[train_mask]),
        get_fold_assignments(spark, scores, 10),
        class_weights,
    )


def test_train_only_model_has_no_test_set_leakage(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 3))
    labels = (x[:, 0] + rng.normal(size=60) > 0.5).astype(int)

    def train(run_name):
        prepared_cohort = prepare_cohort(
            make_members_df(spark, x, labels).drop("fold"),
            by_subject=True,
            train_only=True,
        )
        return train_classifier(
            prepared_cohort,
            JobOutput(spark, str(tmp_path / run_name)),
            "balanced",
            n_folds=3,
        )

    baseline = train("before")
    test_subject_ids = [
        row.subject_id for row in baseline.scores.where("split = 'test'").collect()
    ]
    x[test_subject_ids], labels[test_subject_ids] = 100, 1
    baseline_model = baseline.models.first()
    retrained_model = train("after").models.first()
    for column in ("intercept", "coefficients", "means", "scales"):
        assert retrained_model[column] == pytest.approx(
            baseline_model[column], rel=1e-9
        )


def test_standard_and_welch_features_use_same_train_test_split(
    result_of, learnable_study
):
    expected = sorted(
        member[:2]
        for member in plain.join_features_to_outcomes(
            learnable_study, plain_recordings.features(learnable_study)
        )
    )
    standard_scores, welch_scores = (
        result_of(query).sort_values(MEMBER_KEY_COLUMNS)
        for query in (models.recordings_to_diagnosis, models.train_on_welch_features)
    )
    for scores in (standard_scores, welch_scores):
        train_scores = scores[scores.split == "train"]
        assert list(zip(scores.id, scores.outcome_line)) == expected
        assert len(scores) - len(train_scores) == math.ceil(len(scores) / 4)
        assert (
            plain_scores.auc(
                train_scores.label.to_numpy(), train_scores.probability.to_numpy()
            )
            > 0.9
        )
    assert list(standard_scores.split) == list(welch_scores.split)


def test_standard_and_welch_models_generalize_to_test_set(run_all, data_folder):
    queries = [models.recordings_to_diagnosis, models.train_on_welch_features]
    for future in run_all(queries, Study(f"{data_folder}/sf0.1")).values():
        scores = future.result().to_pandas()
        assert len(scores) >= 200 and held_out_auc(scores) >= 0.75


def test_saved_models_are_evaluated_on_train_and_test_splits(
    spark, learnable_study, sample
):
    folds, x, labels = sample
    expected_metrics, expected_curves = [], []
    for model in rows_of(learnable_study, "saved_models"):
        margins = model.intercept + (
            (x - model.means) / model.scales * model.coefficients
        ).sum(axis=1)
        overall_counts = [
            cell[3]
            for cell in plain_scores.compute_confusion_cells(labels, margins > 0)
        ]
        for split in ("train", "test"):
            split_mask = (folds.split == split).to_numpy()
            auc = plain_scores.auc(labels[split_mask], sigmoid(margins[split_mask]))
            cells = plain_scores.compute_confusion_cells(
                labels[split_mask], margins[split_mask] > 0
            )
            expected_metrics += [
                (model.model_id, split, *cell[:4], n, cell[4], auc)
                for cell, n in zip(cells, overall_counts)
            ]
            points = plain_scores.compute_roc_points(
                labels[split_mask], sigmoid(margins[split_mask])
            )
            expected_curves += [(model.model_id, split, *point) for point in points]
    assert_rows(
        models.evaluate_classifier(spark, learnable_study.folder).toArrow(),
        expected_metrics,
        4,
    )
    assert_rows(
        models.saved_model_roc_curves(spark, learnable_study.folder).toArrow(),
        expected_curves,
        3,
    )


def test_scores_match_reference_when_models_exceed_broadcast_limit(spark, study):
    scorer = Scorer(read_table(spark, study.folder, "saved_models"), max_broadcast=2)
    scores_df = scorer(common.features(spark, study.folder)).select(
        "model_id", "id", "margin", "probability", "prediction"
    )
    assert_rows(scores_df.toArrow(), plain.predict(study), 2)


@pytest.mark.parametrize("n_models", [3, 300])
def test_edge_case_features_score_consistently_across_model_counts(spark, n_models):
    models_df = table(
        spark,
        "saved_models",
        [(i, "None", 1.0, [9.0, -9.0], [0.0] * 2, [1.0] * 2) for i in range(n_models)],
    )
    expected = {
        (1.0, 1.0): (1, sigmoid(1), 1),
        (1e308, 0.0): (math.inf, 1, 1),
        (0.0, 1e308): (-math.inf, 0, 0),
        **dict.fromkeys(
            [(1e308, 1e308), (math.inf, 0.0), (math.nan, 0.0), (None, 0.0), None],
            (None, None, None),
        ),
    }
    scorer = Scorer(models_df)
    schema = "id bigint, features array<double>"
    expected_rows = [
        (i, model_id, *result)
        for i, result in enumerate(expected.values())
        for model_id in range(n_models)
    ]
    assert_rows(
        scorer(create_local_df(spark, enumerate(expected), schema)).toArrow(),
        expected_rows,
        2,
    )
    with pytest.raises(Exception, match="must hold 2 numbers"):
        scorer(create_local_df(spark, [(0, [1.0])], schema)).collect()


def test_blockwise_scoring_matches_broadcast_scoring_exactly(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = np.random.default_rng(9)
    model_rows = [
        (i, "None", rng.normal(), *rng.normal(size=(2, 40)), rng.random(40) + 0.5)
        for i in range(300)
    ]
    models_df = table(spark, "saved_models", model_rows)
    features_df = make_members_df(
        spark, rng.normal(size=(700, 40)), np.zeros(700)
    ).select("id", "features")
    blockwise_scores, broadcast_scores = (
        Scorer(models_df, max_broadcast)(features_df).toArrow()
        for max_broadcast in (256, 300)
    )
    sort_keys = [("id", "ascending"), ("model_id", "ascending")]
    assert blockwise_scores.num_rows == 700 * 300
    assert (
        blockwise_scores.sort_by(sort_keys)
        .to_pandas()
        .equals(broadcast_scores.sort_by(sort_keys).to_pandas())
    )
