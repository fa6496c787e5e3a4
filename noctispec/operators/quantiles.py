"""Approximate percentiles computed with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.arrays import elements


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return one row per group and percentile ``pct``, with the exact count ``n`` and the approximate ``value``.

    Each result is an observed value whose relative rank is within ``rank_error`` of the requested one.
    """
    quantiles = literals.double_array(pct / 100 for pct in percentiles)
    aggregated_df = df.groupBy(*keys).agg(
        F.expr("count(value) AS n"),
        F.expr(
            f"percentile_approx(value, {quantiles}, {round(1 / rank_error)}) AS values"
        ),
    )
    return aggregated_df.selectExpr(
        *keys, "n", elements("values", "i", "value")
    ).selectExpr(
        *keys, f"int({literals.long_array(percentiles)}[i]) AS pct", "n", "value"
    )
