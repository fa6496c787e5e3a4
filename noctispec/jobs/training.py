"""Training job: cross-validate, average each fold's best model, then save and summarise the result."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.jobs.cohort import Cohort
from noctispec.jobs.output import JobOutput
from noctispec.operators import metrics
from noctispec.operators.class_weights import WEIGHTINGS, weight_pairs, weighting_name
from noctispec.operators.cohort import MEMBER_KEYS
from noctispec.operators.cross_validation import (
    CrossValidationResult,
    cross_validate,
    build_fold_models,
    fold_scores,
    fold_winners,
)
from noctispec.operators.logistic import TOLERANCE
from noctispec.operators.scoring import MODEL_SCHEMA, predict
from noctispec.operators.splits import SPLITS, select_split, stratified_folds
from noctispec.plans.arrow import create_local_df
from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.partitioning import collect_at_most, hash_salt_expr, lookup_join
from noctispec.settings import CHANNELS


@dataclass(frozen=True)
class TrainingResult:
    """Output tables of a training job. Model IDs start at 1 and follow the requested order.

    All tables are empty if a class has fewer than two training samples.
    """

    models: DataFrame
    fold_scores: DataFrame
    fold_winners: DataFrame
    scores: DataFrame
    summary: DataFrame


def train_classifier(
    cohort: Cohort,
    output: JobOutput,
    weighting: str | None | Sequence[str | None] = None,
    n_folds: int = 10,
    tolerance: float = TOLERANCE,
) -> TrainingResult:
    """Train a cross-validated logistic regression on the cohort's training set and score the whole cohort.

    ``weighting`` is ``None``, ``'balanced'`` or ``'favor_CVD'``. Pass a sequence to train one model per
    weighting in the same passes over the data. A fit converges when the expected improvement is below
    ``tolerance`` times its objective for two consecutive steps.
    """
    weightings = (
        [weighting] if weighting is None or isinstance(weighting, str) else weighting
    )
    weighting_names = [weighting_name(scheme) for scheme in weightings]

    def run_cv() -> list[CrossValidationResult]:
        class_weights = weight_pairs(cohort.population, weighting_names)
        return cross_validate(
            cohort.train, cohort.scaler, class_weights, n_folds, tolerance=tolerance
        )

    return _train_and_store(cohort, output, weighting_names, run_cv)


def train_by_channel(
    cohort: Cohort,
    output: JobOutput,
    channels: Sequence[str] = CHANNELS,
    n_folds: int = 10,
) -> TrainingResult:
    """Train one unweighted model per channel. Each has zero coefficients for the other channels' features."""
    n_features = len(cohort.scaler.means)
    channel_width = n_features // len(channels)

    def run_channel_cv(start: int) -> list[CrossValidationResult]:
        channel_slice = slice(start, start + channel_width)
        train_df = cohort.train.withColumn(
            "features", F.slice("features", start + 1, channel_width)
        )
        pad_indices = np.repeat(
            [1, 1 + channel_width], [start, n_features - channel_slice.stop]
        )
        return [
            replace(
                result,
                coefficients=np.insert(result.coefficients, pad_indices, 0, axis=-1),
            )
            for result in cross_validate(
                train_df, cohort.scaler[channel_slice], n_folds=n_folds
            )
        ]

    def run_cv() -> list[CrossValidationResult]:
        jobs = [
            partial(run_channel_cv, i * channel_width) for i in range(len(channels))
        ]
        return [
            result
            for channel_results in run_concurrently(output.spark, *jobs)
            for result in channel_results
        ]

    return _train_and_store(
        cohort, output, [weighting_name(None)] * len(channels), run_cv
    )


def _train_and_store(
    cohort: Cohort,
    output: JobOutput,
    weightings: Sequence[str],
    run_cv: Callable[[], list[CrossValidationResult]],
) -> TrainingResult:
    spark = output.spark
    scaler = cohort.scaler
    get_cv_results = cache(run_cv)

    def build_models_df() -> DataFrame:
        rows = [
            (
                model_id,
                weighting,
                result.model[0],
                result.model[1:],
                scaler.means,
                scaler.scales,
            )
            for model_id, (weighting, result) in enumerate(
                zip(weightings, get_cv_results()), 1
            )
        ]
        return create_local_df(spark, rows, MODEL_SCHEMA)

    members_df = cohort.members.select(
        *MEMBER_KEYS, "subject_id", "label", "split", "features"
    )
    builders = {
        "models": build_models_df,
        "fold_scores": lambda: fold_scores(spark, get_cv_results()),
        "fold_winners": lambda: fold_winners(spark, get_cv_results()),
        "scores": lambda: predict(members_df, build_models_df()),
    }
    if not all(map(output.is_finished, builders)):
        get_cv_results()
    stored_dfs = run_concurrently(
        spark, *[partial(output.table, name, build) for name, build in builders.items()]
    )

    confusion_df = metrics.confusion_counts(stored_dfs[-1], ["model_id", "split"])
    summary_df = metrics.with_rates(
        metrics.with_accuracy(metrics.with_class_counts(confusion_df))
    )
    rows = sorted(
        collect_at_most(summary_df, len(weightings) * len(SPLITS), "summary rows")
    )
    output.report(
        "summary",
        [{"weighting": weightings[row.model_id - 1], **row.asDict()} for row in rows],
    )
    return TrainingResult(*stored_dfs, summary_df)


def scores_with_folds(result: TrainingResult, n_folds: int = 10) -> DataFrame:
    """Return the scores with each sample's ``fold`` and the ``c`` and ``objective`` of that fold's best model.

    ``n_folds`` must match the training job. All three columns are null for test samples.
    """
    train_df = (
        select_split(result.scores, "train")
        .filter("model_id = 1")
        .select(*MEMBER_KEYS, "label")
    )
    scores_df = result.scores.join(
        stratified_folds(train_df, n_folds).drop("label"), list(MEMBER_KEYS), "left"
    )
    best_df = result.fold_scores.filter("is_best").select(
        "model_id", "fold", "c", "objective"
    )
    return lookup_join(
        scores_df,
        best_df,
        ["model_id", "fold"],
        hash_salt_expr(train_df.sparkSession, MEMBER_KEYS),
        "left",
    )


def validation_curves(
    cohort: Cohort, weightings: Sequence[str | None] = WEIGHTINGS, n_folds: int = 10
) -> DataFrame:
    """Compute ``accuracy`` and mean ``log_loss`` across folds for each weighting and C, to diagnose overfitting.

    Every fold model scores every sample. The sample's ``role`` for that model is ``fitted``, ``held_out`` or ``test``.
    The result is empty if a class has fewer than two training samples.
    """
    spark = cohort.members.sparkSession
    weighting_names = [weighting_name(scheme) for scheme in weightings]
    cv_results = cross_validate(
        cohort.train,
        cohort.scaler,
        weight_pairs(cohort.population, weighting_names),
        n_folds,
    )
    models_df = build_fold_models(spark, cv_results, weighting_names, cohort.scaler)
    train_df = stratified_folds(cohort.train, n_folds)
    test_df = select_split(cohort.members, "test")
    scores_df = predict(
        train_df.unionByName(test_df, allowMissingColumns=True).select(
            "label", "fold", "features"
        ),
        models_df,
    )
    role_expr = "CASE WHEN fold IS NULL THEN 'test' WHEN fold = left_out THEN 'held_out' ELSE 'fitted' END AS role"
    return (
        scores_df.join(
            F.broadcast(
                models_df.select("model_id", "weighting", "left_out", "c_index", "c")
            ),
            "model_id",
        )
        .groupBy("weighting", "c_index", F.expr(role_expr), "c")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(int(prediction = label)) AS accuracy"),
            F.expr(
                "avg(log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin) AS log_loss"
            ),
        )
    )


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load the models and scalers that a training job saved to ``folder``."""
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{folder}/models")
