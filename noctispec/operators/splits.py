"""Seeded train/test splits and cross-validation folds of exact sizes.

Assignment depends only on the keys and the seed, never on row order or cluster size. These
operators scan their input more than once, so pass a materialized table, or a materialized
``roster`` of the same members to sample from.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from noctispec.operators.cohort import MEMBER_KEYS
from noctispec.plans.lottery import SeededShuffle, compute_sample_cutoffs, ticket
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.workspace import materialize
from noctispec.settings import SEED, TEST_FRACTION

SPLITS = ("train", "test")


def normalize_split_name(name: str) -> str:
    """Lowercase a split name, raising ``ValueError`` unless it is ``train`` or ``test``."""
    if not isinstance(name, str) or name.lower() not in SPLITS:
        raise ValueError(f"the set must be 'train' or 'test', not {name!r}")
    return name.lower()


def select_split(df: DataFrame, name: str = "test") -> DataFrame:
    """Return the rows of the named split."""
    return df.filter(f"split = '{normalize_split_name(name)}'")


def _to_exact_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie within 0..1, got {test_share}")
    return Fraction(str(test_share))


def _assign_split(
    members: DataFrame,
    population_df: DataFrame,
    keys: Sequence[str],
    test_share: float,
    seed: int,
) -> DataFrame:
    fraction = _to_exact_fraction(test_share)
    is_test = SeededShuffle(population_df, keys, seed).is_among_first(
        lambda n: math.ceil(n * fraction)
    )
    return members.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def holdout_split(
    members: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    keys: Sequence[str] = MEMBER_KEYS,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_share`` of the members, rounded up, and ``train`` for the rest."""
    return _assign_split(
        members, members if roster is None else roster, keys, test_share, seed
    )


def holdout_split_by_subject(
    members: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Like ``holdout_split``, but sample by subject so that no subject's visits appear in both splits."""
    return _assign_split(
        members,
        members.select("subject_id").distinct(),
        ["subject_id"],
        test_share,
        seed,
    )


def holdout_split_within(
    members: DataFrame,
    group: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Apply ``holdout_split`` to several cohorts at once, identified by the non-null column ``group``."""
    population_df = members if roster is None else roster
    cutoffs_df = materialize(
        compute_sample_cutoffs(
            population_df, group, MEMBER_KEYS, seed, _to_exact_fraction(test_share)
        ),
        "last-tickets",
    )
    joined_df = lookup_join(
        members,
        cutoffs_df,
        [group],
        hash_salt_expr(members.sparkSession, MEMBER_KEYS),
        "left",
    )
    is_test = f"{ticket(MEMBER_KEYS, seed)} <= last_ticket"
    return joined_df.selectExpr(
        "* EXCEPT (last_ticket)", f"if({is_test}, 'test', 'train') AS split"
    )


def stratified_folds(
    members: DataFrame,
    n_folds: int = 10,
    seed: int = SEED,
    keys: Sequence[str] = MEMBER_KEYS,
) -> DataFrame:
    """Add ``fold`` by assigning the shuffled members round-robin, label 0 first and then label 1.

    Fold sizes therefore differ by at most one, both overall and within each label.
    """
    return assign_folds_with_counts(members, n_folds, seed, keys)[0]


def assign_folds_with_counts(
    members: DataFrame,
    n_folds: int,
    seed: int = SEED,
    keys: Sequence[str] = MEMBER_KEYS,
) -> tuple[DataFrame, list[int]]:
    """Return the result of ``stratified_folds`` and the number of members per label."""
    if n_folds < 2:
        raise ValueError(f"need at least 2 folds, got {n_folds}")
    shuffle = SeededShuffle(members, keys, seed, stratum="label", n_strata=2)
    return (
        members.selectExpr("*", f"int({shuffle.position()} % {n_folds}) AS fold"),
        shuffle.stratum_sizes,
    )
