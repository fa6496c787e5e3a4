"""Cross-validated selection of the regularization strength, and logistic regression fits on a full cohort."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.operators.class_weights import weight_pairs, weighting_name
from noctispec.operators.cohort import MEMBER_KEYS
from noctispec.operators.logistic import TOLERANCE, Path, fit_paths
from noctispec.operators.scaling import Scaler
from noctispec.operators.scoring import MODEL_SCHEMA
from noctispec.operators.splits import assign_folds_with_counts
from noctispec.plans.arrow import create_local_df

# Inverse regularization strengths, evenly spaced on a log scale from 1e-4 to 1e4.
C_GRID = tuple(10 ** (-4 + 8 * index / 9) for index in range(10))


@dataclass(frozen=True)
class CrossValidationResult:
    """All fits from one cross-validation, indexed by non-empty fold and C. Coefficient 0 is the intercept."""

    cs: np.ndarray
    n_held_out: np.ndarray
    coefficients: np.ndarray
    objective: np.ndarray
    n_correct: np.ndarray

    @property
    def winners(self) -> np.ndarray:
        """Index of the most accurate C for each fold. Ties resolve to the smallest C."""
        return self.n_correct.argmax(axis=1)

    @property
    def winning_coefficients(self) -> np.ndarray:
        return self.coefficients[np.arange(len(self.winners)), self.winners]

    @property
    def model(self) -> np.ndarray:
        """Final model coefficients: the unweighted mean of each fold's best fit, without refitting."""
        return self.winning_coefficients.mean(axis=0)


def cross_validate(
    train: DataFrame,
    scaler: Scaler,
    class_weights: Sequence[tuple[float, float]] = ((1.0, 1.0),),
    n_folds: int = 10,
    cs: Sequence[float] = C_GRID,
    tolerance: float = TOLERANCE,
) -> list[CrossValidationResult]:
    """Run one cross-validation per pair of class weights, sharing the passes over ``train``.

    Folds are stratified and scored by unweighted accuracy. Returns an empty list if a class has fewer
    than two members, since at least one fold could then not be fitted.
    """
    fold_assignments, class_sizes = assign_folds_with_counts(
        train.select(*MEMBER_KEYS, "label"), n_folds
    )
    if min(class_sizes) < 2:
        return []
    n_members, cs = sum(class_sizes), np.sort(cs)
    folds = np.arange(min(n_folds, n_members))
    paths = [Path(pair, fold) for pair in class_weights for fold in folds]
    solution = fit_paths(
        train, n_members, scaler, paths, cs, tolerance=tolerance, folds=fold_assignments
    )
    fold_sizes = n_members // n_folds + (folds < n_members % n_folds)
    per_weighting = zip(*(np.split(array, len(class_weights)) for array in solution))
    return [CrossValidationResult(cs, fold_sizes, *arrays) for arrays in per_weighting]


def fold_scores(
    spark: SparkSession, cv_results: Sequence[CrossValidationResult]
) -> DataFrame:
    """Return one row per model, fold and C with the fit's objective, held-out accuracy and ``is_best`` flag."""
    rows = [
        (
            model_id,
            fold,
            index,
            c,
            size,
            cv.objective[fold, index],
            cv.n_correct[fold, index] / size,
            index == best_index,
        )
        for model_id, cv in enumerate(cv_results, 1)
        for fold, (size, best_index) in enumerate(
            zip(cv.n_held_out.tolist(), cv.winners.tolist())
        )
        for index, c in enumerate(cv.cs)
    ]
    schema = """model_id bigint, fold int, c_index int, c double,
                n_held_out bigint, objective double, accuracy double, is_best boolean"""
    return create_local_df(spark, rows, schema)


def fold_winners(
    spark: SparkSession, cv_results: Sequence[CrossValidationResult]
) -> DataFrame:
    """Return each fold's best ``c``, ``intercept`` and ``coefficients``, with their means as fold -1."""
    rows = []
    for model_id, cv in enumerate(cv_results, 1):
        fits = [
            (cv.cs[cv.winners].mean(), cv.model),
            *zip(cv.cs[cv.winners], cv.winning_coefficients),
        ]
        rows += [
            (model_id, fold, c, fit[0], fit[1:])
            for fold, (c, fit) in enumerate(fits, -1)
        ]
    return create_local_df(
        spark,
        rows,
        "model_id bigint, fold int, c double, intercept double, coefficients array<double>",
    )


def build_fold_models(
    spark: SparkSession,
    cv_results: Sequence[CrossValidationResult],
    weightings: Sequence[str],
    scaler: Scaler,
) -> DataFrame:
    """Return every fit in the saved model schema, plus its held-out fold (``left_out``), ``c_index`` and ``c``."""
    fits = [
        (
            weighting,
            fit[0],
            fit[1:],
            scaler.means,
            scaler.scales,
            fold,
            index,
            cv.cs[index],
        )
        for weighting, cv in zip(weightings, cv_results)
        for fold, path in enumerate(cv.coefficients)
        for index, fit in enumerate(path)
    ]
    rows = [(model_id, *fit) for model_id, fit in enumerate(fits, 1)]
    return create_local_df(
        spark, rows, f"{MODEL_SCHEMA}, left_out int, c_index int, c double"
    )


def fit_logistic(
    members: DataFrame,
    scaler: Scaler,
    weightings: Sequence[str | None] = (None,),
    cs: Sequence[float] = (1.0,),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit one model on all members per weighting and C, with its ``objective``. Returns no rows if a class is absent."""
    names, cs = [weighting_name(weighting) for weighting in weightings], sorted(cs)
    (class_sizes,) = members.agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    ).collect()
    rows = []
    if min(class_sizes):
        paths = [Path(pair) for pair in weight_pairs(members, names)]
        coefficients, objectives, _ = fit_paths(
            members, sum(class_sizes), scaler, paths, cs, tolerance=tolerance
        )
        rows = [
            (
                name,
                index,
                c,
                objectives[path, index],
                coefficients[path, index, 0],
                coefficients[path, index, 1:],
            )
            for path, name in enumerate(names)
            for index, c in enumerate(cs)
        ]
    schema = "weighting string, c_index int, c double, objective double, intercept double, coefficients array<double>"
    return create_local_df(members.sparkSession, rows, schema)


def explode_coefficients(fits: DataFrame) -> DataFrame:
    """Explode each fit into one row per ``coefficient``, indexed by feature ``pos``, with the intercept at -1."""
    exploded = fits.selectExpr(
        "* EXCEPT (intercept, coefficients)",
        "posexplode(array_prepend(coefficients, intercept)) AS (pos, coefficient)",
    )
    return exploded.withColumn("pos", F.expr("pos - 1"))
