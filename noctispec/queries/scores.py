"""Queries that evaluate scoring runs on external cohorts, per run and split."""

from pyspark.sql import DataFrame, SparkSession

from noctispec.operators import metrics, roc, thresholds
from noctispec.operators.splits import select_split
from noctispec.plans.workspace import materialize
from noctispec.sources.study import read_table

_KEYS = ("run_id", "split")


def _read_valid_scores(spark: SparkSession, study: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, study, "risk_scores"))


def _compute_confusion_counts(spark: SparkSession, study: str) -> DataFrame:
    return metrics.confusion_counts(_read_valid_scores(spark, study), _KEYS)


def class_counts(spark: SparkSession, study: str) -> DataFrame:
    """Count the negative and positive rows."""
    return metrics.with_class_counts(_compute_confusion_counts(spark, study)).select(
        *_KEYS, "n_negative", "n_positive"
    )


def accuracy(spark: SparkSession, study: str) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return metrics.with_accuracy(_compute_confusion_counts(spark, study)).select(
        *_KEYS, "n", "n_correct", "accuracy"
    )


def confusion_matrix(spark: SparkSession, study: str) -> DataFrame:
    """Compute the confusion matrix as counts and as rates normalised by true class."""
    return metrics.confusion_matrix(_compute_confusion_counts(spark, study))


def roc_curve(spark: SparkSession, study: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return roc.roc_curve(_read_valid_scores(spark, study), _KEYS)


def roc_auc(spark: SparkSession, study: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return roc.roc_auc(_read_valid_scores(spark, study), _KEYS)


def roc_by_class(spark: SparkSession, study: str, set_name: str = "test") -> DataFrame:
    """Compute two ROC curves per run on one split, treating each class in turn as positive."""
    return roc.roc_by_class(
        select_split(_read_valid_scores(spark, study), set_name), ["run_id"]
    ).drop("fp", "tp")


def choose_threshold(spark: SparkSession, study: str) -> DataFrame:
    """Select each run's best threshold on its training split and report sensitivity and specificity on both splits."""
    scores_df = _read_valid_scores(spark, study)
    thresholds_df = materialize(
        thresholds.best_thresholds(select_split(scores_df, "train"), ["run_id"]),
        "thresholds",
    )
    return thresholds.rates_at_thresholds(scores_df, thresholds_df, _KEYS)


def approx_roc_auc(spark: SparkSession, study: str) -> DataFrame:
    """Estimate the area under the ROC curve in a single pass."""
    return roc.approx_roc_auc(_read_valid_scores(spark, study), _KEYS)


def approx_roc_curve(spark: SparkSession, study: str) -> DataFrame:
    """Approximate the ROC curve with 101 points for plotting."""
    return roc.approx_roc_curve(_read_valid_scores(spark, study), _KEYS)
