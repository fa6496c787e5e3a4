"""Select and evaluate the probability threshold for a positive diagnosis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.operators.metrics import confusion_counts
from noctispec.operators.roc import running_counts
from noctispec.plans.partitioning import hash_salt_expr, lookup_join


def best_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``threshold`` that maximizes sensitivity plus specificity (Youden's index) for each group.

    Groups without both classes are omitted. The candidates are the group's distinct probabilities,
    and ties go to the highest. The index is compared in integer arithmetic, since rounded rates
    would break ties arbitrarily.
    """
    youden_expr = "cast(tp AS decimal(18)) * all_negatives - cast(fp AS decimal(18)) * all_positives"
    candidates = running_counts(scored_df, keys).filter(
        "all_negatives > 0 AND all_positives > 0"
    )
    return candidates.groupBy(*keys).agg(
        F.expr(f"max(struct({youden_expr}, threshold)).threshold AS threshold")
    )


def rates_at_thresholds(
    scored_df: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the confusion counts, ``sensitivity`` and ``specificity`` of each group at its threshold.

    Rows at or above the threshold are predicted positive. ``thresholds`` is a materialized table with
    ``threshold`` and a subset of the keys. Groups with no matching threshold get nulls.
    """
    join_keys = [key for key in keys if key in thresholds.columns]
    joined_df = lookup_join(
        scored_df, thresholds, join_keys, hash_salt_expr(scored_df.sparkSession), "left"
    )
    counts = confusion_counts(
        joined_df.withColumn("prediction", F.expr("int(probability >= threshold)")),
        [*keys, "threshold"],
    )
    count_exprs = [
        f"if(threshold IS NULL, NULL, {name}) AS {name}"
        for name in ("tp", "fn", "fp", "tn")
    ]
    return counts.selectExpr(*keys, "threshold", *count_exprs).selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
    )
