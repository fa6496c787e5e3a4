"""Tests for threshold selection and model comparison."""

import pytest

from noctispec.operators import comparison, thresholds
from noctispec.plans import partitioning
from noctispec.plans.arrow import create_local_df
from noctispec.queries import models, scores
from tests.builders import table
from tests.plain import cohort as plain_cohort
from tests.plain import scores as plain_scores
from tests.plain.study import assert_rows


def test_exact_tie_selects_higher_threshold(spark):
    """Floating-point rounding must not break the tie: in double precision, 0.8 - 0.6 exceeds 0.3 - 0.1."""
    counts = {
        (1, 0.9): 3,
        (0, 0.9): 1,
        (1, 0.5): 5,
        (0, 0.5): 5,
        (1, 0.1): 2,
        (0, 0.1): 4,
    }
    rows = [(7, *row) for row, n in counts.items() for _ in range(n)]
    scored_df = create_local_df(
        spark, [*rows, (8, 1, 0.5)], "run_id bigint, label int, probability double"
    )
    assert thresholds.best_thresholds(scored_df, ["run_id"]).collect() == [(7, 0.9)]


@pytest.mark.parametrize(
    ("cohort", "expected"),
    [
        ([], (0, 0, None, None, None, None)),
        ([(1, 1), (1, 2)], (2, 0, None, None, None, None)),
        ([(0, 1), (0, 2)], (0, 2, None, None, None, None)),
        ([(1, 2), (0, 1), (0, 2)], (1, 2, 0.75, 0.25, 0.5, None)),
        ([(1, 2), (1, 3), (0, 1), (0, 2)], (2, 2, 0.875, 0.125, 0.75, 0.125**0.5)),
    ],
    ids=["nobody", "no negative", "no positive", "one positive", "with a tie"],
)
def test_compares_models_with_negated_coefficients(spark, cohort, expected):
    models_df = table(
        spark,
        "saved_models",
        [
            (model_id, "None", 0.0, [sign], [0.0], [1.0])
            for model_id, sign in ((9, -1.0), (4, 1.0))
        ],
    )
    rows = [("v-1", line, label, [x]) for line, (label, x) in enumerate(cohort)]
    cohort_df = create_local_df(
        spark, rows, "id string, outcome_line bigint, label int, features array<double>"
    )
    assert_rows(
        comparison.compare_models(cohort_df, models_df).toArrow(),
        [(4, 9, *expected)],
        2,
    )


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (scores.choose_threshold, plain_scores.choose_threshold),
        (models.compare_models, plain_cohort.compare_models),
    ],
    ids=["choose_threshold", "compare_models"],
)
def test_results_match_reference_without_broadcast(
    spark, study, monkeypatch, query, plain
):
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda lookup: False)
    assert_rows(query(spark, study.folder).toArrow(), plain(study), 2)
