"""Feature standardisation using the mean and population standard deviation."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.arrays import elements
from noctispec.plans.partitioning import collect_at_most, hash_salt_expr, lookup_join
from noctispec.plans.workspace import materialize

MAX_FEATURES = 100_000


def fit_scaler(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``scale`` for each feature ``pos``, optionally by group.

    Constant features get a scale of 1. The same pass computes a ``fingerprint`` of each feature's
    (row, value) pairs. Features that are equal in every row share a fingerprint, which lets training
    deduplicate them.
    """
    return (
        df.selectExpr(*group_cols, "xxhash64(features) AS row_hash", "features")
        .selectExpr(*group_cols, "row_hash", elements("features", "pos", "x"))
        .selectExpr("*", "xxhash64(row_hash, x) AS cell_hash")
        .groupBy(*group_cols, "pos")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("if(min(x) = max(x), min(x), avg(x)) AS mean"),
            F.expr(
                "if(min(x) = max(x) OR stddev_pop(x) = 0, 1D, stddev_pop(x)) AS scale"
            ),
            # Duplicate rows cancel out in the XOR, so include the sum as well.
            F.expr(
                "xxhash64(bit_xor(cell_hash), try_sum(shiftright(cell_hash, 32)), min(x), max(x)) AS fingerprint"
            ),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted means, scales and optional fingerprints in feature order; empty if fitted on no rows."""

    means: np.ndarray
    scales: np.ndarray
    fingerprints: np.ndarray | None = None

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Build a scaler from the output of ``fit_scaler``."""
        columns = [
            name
            for name in ("mean", "scale", "fingerprint")
            if name in stats_df.columns
        ]
        rows = sorted(
            collect_at_most(stats_df.select("pos", *columns), MAX_FEATURES, "features")
        )
        return cls(*(np.array([row[name] for row in rows]) for name in columns))

    def __getitem__(self, feature_slice: slice) -> "Scaler":
        return Scaler(
            self.means[feature_slice],
            self.scales[feature_slice],
            self.first_twins()[feature_slice],
        )

    def first_twins(self) -> np.ndarray:
        """Map each feature to the index of the first feature known to be identical in the fitted data."""
        if self.fingerprints is None:
            return np.arange(len(self.means))
        _, first_indices, inverse = np.unique(
            self.fingerprints, return_index=True, return_inverse=True
        )
        return first_indices[inverse]


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add a ``standardized`` column of feature z-scores. An empty scaler yields nulls."""
    means = literals.double_array(scaler.means)
    scales = literals.double_array(scaler.scales)
    z_scores = (
        f"transform(features, (x, i) -> (x - get({means}, i)) / get({scales}, i))"
    )
    return df.withColumn("standardized", F.expr(z_scores))


def standardize_by_group(df: DataFrame, stats_df: DataFrame, group: str) -> DataFrame:
    """Like ``standardize``, but use per-group means and scales from the output of ``fit_scaler``."""
    scalers = stats_df.groupBy(group).agg(
        F.expr("sort_array(collect_list(struct(pos, mean, scale))) AS scaler")
    )
    joined_df = lookup_join(
        df, materialize(scalers, "scalers"), [group], hash_salt_expr(df.sparkSession)
    )
    z_scores = "zip_with(features, scaler, (x, fit) -> (x - fit.mean) / fit.scale)"
    return joined_df.selectExpr("* EXCEPT (scaler)", f"{z_scores} AS standardized")
