"""Helpers for materializing an operator's intermediate results as scratch tables and joining against them."""

from pyspark.sql import DataFrame

from noctispec.plans.partitioning import fits_broadcast
from noctispec.plans.session import SHUFFLE_CLEANUP_CONF, scoped_defaults
from noctispec.plans.workspace import materialize


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result in the shared directory and clean up its shuffle files."""
    with scoped_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Otherwise the join uses a shuffle."""
    return lookup_df.hint("broadcast") if fits_broadcast(lookup_df) else lookup_df
