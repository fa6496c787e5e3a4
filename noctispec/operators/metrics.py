"""Binary classification metrics, all derived from a single aggregation, ``confusion_counts``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.settings import CLASS_NAMES

# Confusion matrix cell names, keyed by (true label, prediction).
CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}

_OTHER_COLUMNS = f"* EXCEPT ({', '.join(CELLS.values())})"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the valid scored rows, with a lowercase ``split`` and integer ``label`` and ``prediction``.

    A valid row has label 0 or 1, a probability in [0, 1], and split ``train`` or ``test``
    (case-insensitive). A probability of exactly 0.5 predicts 0.
    """
    valid_df = scores.filter(
        "label IN (0, 1) AND probability BETWEEN 0 AND 1 AND lower(split) IN ('train', 'test')"
    )
    return valid_df.selectExpr(
        "* EXCEPT (split, label)",
        "lower(split) AS split",
        "int(label) AS label",
        "int(probability > 0.5) AS prediction",
    )


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Also supports streaming DataFrames."""
    return predictions.groupBy(*keys).agg(
        *[
            F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
            for (label, prediction), cell in CELLS.items()
        ]
    )


def with_class_counts(counts: DataFrame) -> DataFrame:
    """Add ``n_negative`` and ``n_positive`` to confusion counts."""
    return counts.selectExpr("*", "tn + fp AS n_negative", "fn + tp AS n_positive")


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``n_correct`` and the unweighted ``accuracy`` to confusion counts."""
    totals = counts.selectExpr("*", "tn + fp + fn + tp AS n", "tn + tp AS n_correct")
    return totals.selectExpr("*", "try_divide(n_correct, n) AS accuracy")


def _rate_expr(label: int, prediction: int) -> str:
    return f"coalesce(try_divide({CELLS[label, prediction]}, {CELLS[label, 0]} + {CELLS[label, 1]}), 0D)"


def with_rates(counts: DataFrame) -> DataFrame:
    """Add each cell's count normalised by true class (``tn_rate`` etc.), or 0 if the class is absent."""
    return counts.selectExpr(
        "*",
        *[
            f"{_rate_expr(*cell_key)} AS {cell}_rate"
            for cell_key, cell in CELLS.items()
        ],
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including empty cells, with ``n`` and per-class ``rate``."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {literals.text(CLASS_NAMES[label])}, {cell}, {_rate_expr(label, prediction)}"
        for (label, prediction), cell in CELLS.items()
    )
    return counts.selectExpr(
        _OTHER_COLUMNS,
        f"stack(4, {stack_args}) AS (label, prediction, class_name, n, rate)",
    )
