"""Per-feature descriptive statistics for the cohort's raw features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.arrays import elements
from noctispec.functions.spectra import resampled_bin_index
from noctispec.operators.cohort import MEMBER_KEYS
from noctispec.operators.quantiles import approx_percentiles
from noctispec.operators.roc import roc_auc, score_cuts
from noctispec.settings import CHANNELS, FRAMING, RATE_HZ, RESOLUTION, Framing


def _explode_features(cohort_df: DataFrame) -> DataFrame:
    return cohort_df.selectExpr("label", elements("features", "pos", "value"))


def _channel_expr(channels: Sequence[str], resolution: int) -> str:
    return f"{literals.string_array(channels)}[int(pos DIV {resolution})] AS channel"


def feature_auc(
    cohort_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Return the ``channel`` and univariate ROC ``auc`` for each feature ``pos``."""
    sampled_df = cohort_df.selectExpr(
        f"features[pmod(hash({', '.join(MEMBER_KEYS)}), size(features))] AS value"
    )
    auc_df = roc_auc(
        _explode_features(cohort_df), ["pos"], "value", score_cuts(sampled_df, "value")
    )
    return auc_df.selectExpr("pos", _channel_expr(channels, resolution), "auc")


def mean_spectrum_by_outcome(
    cohort_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    resolution: int = RESOLUTION,
    framing: Framing = FRAMING,
    rate_hz: float = RATE_HZ,
) -> DataFrame:
    """Return ``hz`` and the log power count, mean and standard deviation per label, channel and spectrum position."""
    stats_df = (
        _explode_features(cohort_df)
        .groupBy("label", "pos")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS sd"),
        )
    )
    pos_expr = f"(pos % {resolution})"
    hz = f"{resampled_bin_index(pos_expr, framing.bins, resolution)} * {literals.double(rate_hz / framing.length)}"
    return stats_df.selectExpr(
        "label",
        _channel_expr(channels, resolution),
        f"{pos_expr} AS pos",
        f"{hz} AS hz",
        "n",
        "mean",
        "sd",
    )


def feature_quantiles(
    cohort_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of each feature by class."""
    return approx_percentiles(
        _explode_features(cohort_df), ["label", "pos"], percentiles
    )


def find_duplicate_features(
    cohort_df: DataFrame, keys: Sequence[str] = MEMBER_KEYS
) -> DataFrame:
    """Find features that are identical in every row.

    For each feature ``pos``, return the lowest position (``first_pos``) and the size (``n_identical``)
    of its duplicate group. Features are compared by a 128-bit fingerprint of their (row key, value)
    pairs, so a single aggregation replaces a pairwise comparison. Rows must be unique on ``keys``.
    """
    key_list = ", ".join(keys)
    hashed = cohort_df.selectExpr(
        f"xxhash64(1, {key_list}) AS tag_a",
        f"xxhash64(2, {key_list}) AS tag_b",
        "features",
    )
    fingerprints = (
        hashed.selectExpr("tag_a", "tag_b", elements("features", "pos", "value"))
        .groupBy("pos")
        .agg(
            F.expr("bit_xor(xxhash64(tag_a, value)) AS a"),
            F.expr("bit_xor(xxhash64(tag_b, value)) AS b"),
        )
    )
    return fingerprints.selectExpr(
        "pos",
        "min(pos) OVER (PARTITION BY a, b) AS first_pos",
        "int(count(*) OVER (PARTITION BY a, b)) AS n_identical",
    )
