"""Queries that train, apply and evaluate classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from noctispec.functions import literals
from noctispec.jobs import diagnosis, evaluation, training
from noctispec.jobs.cohort import Cohort, prepare_cohort
from noctispec.operators import comparison, cross_validation, scoring
from noctispec.operators.class_weights import WEIGHTINGS
from noctispec.operators.cohort import join_outcomes
from noctispec.operators.scaling import Scaler, fit_scaler
from noctispec.operators.spectra import assemble_features
from noctispec.operators.splits import SPLITS, holdout_split
from noctispec.operators.welch import to_log_spectra, welch_psd
from noctispec.plans.workspace import new_scratch_path, materialize
from noctispec.queries.common import (
    features,
    read_archived_files,
    members,
    create_job_output,
    outcomes,
    read_validated_files,
)
from noctispec.settings import CHANNELS, FEATURES, FRAMING, FeatureSpec, Framing
from noctispec.sources.edf_body import EdfSignals
from noctispec.sources.study import read_table

_SCORE_COLUMNS = ("id", "outcome_line", "label", "split", "probability", "prediction")


def _load_cohort(spark: SparkSession, study: str) -> Cohort:
    return prepare_cohort(members(spark, study))


def _get_named_scores(
    result: training.TrainingResult, name_column: str, model_names: Sequence[str]
) -> DataFrame:
    return result.scores.selectExpr(
        f"{literals.string_array(model_names)}[int(model_id) - 1] AS {name_column}",
        *_SCORE_COLUMNS,
    )


def _fit_full_cohort(
    spark: SparkSession,
    study: str,
    weightings: Sequence[str | None],
    c_values: Sequence[float],
) -> DataFrame:
    members_df = materialize(members(spark, study), "members")
    fits = cross_validation.fit_logistic(
        members_df, Scaler.from_table(fit_scaler(members_df)), weightings, c_values
    )
    return cross_validation.explode_coefficients(fits)


def fit_logistic(spark: SparkSession, study: str) -> DataFrame:
    """Fit one model per class weighting on the full cohort at C = 1 and return the coefficients."""
    return _fit_full_cohort(spark, study, WEIGHTINGS, [1.0]).select(
        "weighting", "pos", "coefficient", "objective"
    )


def regularization_path(spark: SparkSession, study: str) -> DataFrame:
    """Return the unweighted model's coefficients at each value of C in the grid."""
    path_df = _fit_full_cohort(spark, study, [None], cross_validation.C_GRID)
    return path_df.select("c_index", "pos", "c", "coefficient", "objective")


def cross_validate(spark: SparkSession, study: str) -> DataFrame:
    """Return the validation accuracy for every value of C on each of ten folds."""
    cohort = _load_cohort(spark, study)
    cv_results = cross_validation.cross_validate(cohort.train, cohort.scaler)
    return cross_validation.fold_scores(spark, cv_results).drop("model_id")


def validation_curves(spark: SparkSession, study: str) -> DataFrame:
    """Evaluate all 300 fits of three cross-validations on training, validation and test data to detect overfitting."""
    return training.validation_curves(_load_cohort(spark, study))


def average_fold_models(spark: SparkSession, study: str) -> DataFrame:
    """Return the coefficients of each fold's best model and of their average, the stored final model (fold -1)."""
    result = training.train_classifier(
        _load_cohort(spark, study), create_job_output(spark, "training")
    )
    return cross_validation.explode_coefficients(result.fold_winners).select(
        "fold", "pos", "c", "coefficient"
    )


def train_classifier(spark: SparkSession, study: str) -> DataFrame:
    """Run the unweighted, ten-fold training job and return every member's score."""
    result = training.train_classifier(
        _load_cohort(spark, study), create_job_output(spark, "training")
    )
    return result.scores.select(*_SCORE_COLUMNS)


def training_summary(spark: SparkSession, study: str) -> DataFrame:
    """Return the default training job's class counts, accuracy, and confusion counts and rates per split."""
    return training.train_classifier(
        _load_cohort(spark, study), create_job_output(spark, "training")
    ).summary.drop("model_id")


def train_classifier_weighted(spark: SparkSession, study: str) -> DataFrame:
    """Train models that upweight the positive class and return every member's scores."""
    weightings = ("balanced", "favor_CVD")
    result = training.train_classifier(
        _load_cohort(spark, study), create_job_output(spark, "training"), weightings
    )
    return _get_named_scores(result, "weighting", weightings)


def train_and_evaluate_100_folds(spark: SparkSession, study: str) -> DataFrame:
    """Train a 100-fold model and return every member's score, with the ROC point of each test member."""
    output = create_job_output(spark, "training")
    result = training.train_classifier(
        _load_cohort(spark, study), output, "None", n_folds=100
    )
    test_evaluation = evaluation.evaluate_scores(
        result.scores, result.models, output.part("evaluation"), thin=False
    )
    return evaluation.with_roc_points(result.scores, test_evaluation.roc).select(
        *_SCORE_COLUMNS, "fpr", "tpr"
    )


def train_without_leakage(spark: SparkSession, study: str) -> DataFrame:
    """Return scores from a model trained with a subject-level split and train-only scaling to prevent data leakage."""
    cohort = prepare_cohort(members(spark, study), by_subject=True, train_only=True)
    result = training.train_classifier(
        cohort, create_job_output(spark, "training"), "balanced"
    )
    return result.scores.select(
        "id",
        "outcome_line",
        "subject_id",
        "label",
        "split",
        "probability",
        "prediction",
    )


def train_by_channel(spark: SparkSession, study: str) -> DataFrame:
    """Return scores from one model per channel, to compare the channels' predictive power."""
    result = training.train_by_channel(
        _load_cohort(spark, study), create_job_output(spark, "training")
    )
    return _get_named_scores(result, "channel", CHANNELS)


def train_on_welch_features(spark: SparkSession, study: str) -> DataFrame:
    """Return scores from a model trained on the log Welch PSDs of the raw recordings."""
    log_spectra_df = to_log_spectra(
        welch_psd(EdfSignals(read_validated_files(spark, study)))
    )
    members_df = join_outcomes(
        assemble_features(log_spectra_df, resolution=FRAMING.bins),
        outcomes(spark, study),
    )
    result = training.train_classifier(
        prepare_cohort(members_df), create_job_output(spark, "training")
    )
    return result.scores.select(*_SCORE_COLUMNS)


def _train_on_recordings(
    spark: SparkSession, study: str, spec: FeatureSpec
) -> training.TrainingResult:
    inputs = read_archived_files(spark, study), read_table(
        spark, study, "outcome_lines"
    )
    return diagnosis.recordings_to_diagnosis(
        *inputs, new_scratch_path(spark, "diagnosis"), spec=spec
    ).training


def recordings_to_diagnosis(spark: SparkSession, study: str) -> DataFrame:
    """Run feature extraction and training end to end, and predict a diagnosis for every labelled raw recording."""
    return _train_on_recordings(spark, study, FEATURES).scores.select(*_SCORE_COLUMNS)


def train_on_wide_spectra(spark: SparkSession, study: str) -> DataFrame:
    """Train end to end on 3,072 distinct high-resolution features and return scores with each member's fold and its best fit."""
    spec = FeatureSpec(framing=Framing(length=2048, hop=1024), resolution=1024)
    scores_df = training.scores_with_folds(_train_on_recordings(spark, study, spec))
    return scores_df.select(
        "id",
        "outcome_line",
        "label",
        "split",
        "fold",
        "c",
        "objective",
        "probability",
        "prediction",
    )


def predict(spark: SparkSession, study: str) -> DataFrame:
    """Score every archived recording, labelled or not, with each saved model."""
    scores_df = scoring.predict(
        features(spark, study), read_table(spark, study, "saved_models")
    )
    return scores_df.select("model_id", "id", "margin", "probability", "prediction")


def compare_models(spark: SparkSession, study: str) -> DataFrame:
    """Compute the AUC difference and paired standard error for each pair of saved models on the full cohort."""
    return comparison.compare_models(
        members(spark, study), read_table(spark, study, "saved_models")
    )


def _evaluate_saved_models(spark: SparkSession, study: str) -> evaluation.Evaluation:
    split_df = holdout_split(materialize(members(spark, study), "members"))
    models_df = read_table(spark, study, "saved_models")
    return evaluation.evaluate_classifier(
        split_df, models_df, create_job_output(spark, "evaluation"), SPLITS
    )


def saved_model_roc_curves(spark: SparkSession, study: str) -> DataFrame:
    """Return each saved model's ROC curve on the train and test splits, ready to plot."""
    return _evaluate_saved_models(spark, study).roc


def evaluate_classifier(spark: SparkSession, study: str) -> DataFrame:
    """Return each saved model's confusion matrix and AUC on both splits. The job also stores the ROC points."""
    result = _evaluate_saved_models(spark, study)
    return result.confusion.join(
        result.auc.drop("n"), ["model_id", "split"], "left"
    ).selectExpr(
        "model_id",
        "split",
        "label",
        "prediction",
        "class_name",
        "n",
        "sum(n) OVER (PARTITION BY model_id, label, prediction) AS n_both",
        "rate",
        "auc",
    )
