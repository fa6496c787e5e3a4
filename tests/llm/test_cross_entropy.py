import pytest
from pyspark.sql import functions as F

from noctispec.llm.cross_entropy import cross_entropy_difference
from noctispec.llm.queries import cross_entropy_scores
from tests.llm import plain
from tests.llm.made_up import (
    TINY_SIZING,
    documents,
    make_edge_case_rows,
    make_random_text,
)

ROWS = [
    (i, make_random_text(i, 5 + i, vocabulary=12 if i % 3 == 0 else 40))
    for i in range(120)
] + make_edge_case_rows()
SETTINGS = {"bigrams": (2, 2, 1000.0), "trigrams": (3, 1, 5.0)}


@pytest.fixture(scope="module")
def results(spark, compute, corpus):
    docs_df = documents(spark, ROWS)
    in_target = F.expr("doc_id % 3 = 0")
    return compute(
        bigrams=lambda: cross_entropy_difference(docs_df, in_target),
        trigrams=lambda: cross_entropy_difference(
            docs_df, in_target, *SETTINGS["trigrams"], sizing=TINY_SIZING
        ),
        no_target=lambda: cross_entropy_difference(docs_df, F.lit(None), order=1),
        empty=lambda: cross_entropy_difference(docs_df.limit(0), in_target),
        query=lambda: cross_entropy_scores(spark, corpus),
    )


@pytest.mark.parametrize("model", SETTINGS)
def test_losses_match_leave_one_out_reference(results, model):
    flagged_texts = [
        (text, doc_id is not None and doc_id % 3 == 0) for doc_id, text in ROWS
    ]
    losses = plain.cross_entropies(flagged_texts, *SETTINGS[model])
    expected = [
        (str(doc_id), a or 0, b or 0) for (doc_id, _), (a, b) in zip(ROWS, losses)
    ]
    actual = [
        (str(r["doc_id"]), r["target_bits"] or 0, r["background_bits"] or 0)
        for r in results[model]
    ]
    # Rows with the same id can differ only by floating-point error, so round the sort key to keep both lists aligned.
    actual, expected = (
        sorted(rows, key=lambda r: (r[0], round(r[1], 6), r[2]))
        for rows in (actual, expected)
    )
    assert actual == [
        (doc_id, pytest.approx(a, rel=1e-9), pytest.approx(b, rel=1e-9))
        for doc_id, a, b in expected
    ]
    for row in results[model]:
        assert row["score"] == (
            pytest.approx(row["target_bits"] - row["background_bits"])
            if row["n_words"]
            else None
        )


def test_scores_are_zero_or_null_without_target_documents(results):
    assert {row["score"] for row in results["no_target"]} == {0, None}
    assert all(row["n_unknown"] == row["n_words"] for row in results["no_target"])


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


def test_low_quality_documents_score_worse(results, stored):
    score_by_id = {row["doc_id"]: row["score"] for row in results["query"]}
    assert len(score_by_id) == len(stored("documents"))
    assert (
        plain.auc(
            [(-score_by_id[row["doc_id"]], row["quality"]) for row in stored("labels")]
        )
        > 0.8
    )
