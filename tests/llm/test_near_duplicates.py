from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from noctispec.llm import near_duplicates as module
from noctispec.llm.near_duplicates import drop_near_duplicates, near_duplicates
from noctispec.llm.sketches import Resemblance
from tests.llm import plain
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    TINY_SIZING,
    count_rows_by,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)


def templated_texts(n):
    """Generate near-duplicate pairs that all share a template, which is too short to link different pairs."""
    template = make_random_text("template", 140)
    return [
        f"{template} {replace_random_words(make_random_text(f'own {i // 2}', 60, 10**6), i, i % 2)}"
        for i in range(n)
    ]


def chained_texts(n):
    """Generate templated pairs that share half their non-template words with the previous pair and half with the next."""
    template = make_random_text("template", 140)
    halves = [make_random_text(f"half {i}", 30, 10**6) for i in range(n // 2 + 1)]
    return [
        f"{template} {halves[i // 2]} {halves[i // 2 + 1]} end{i}" for i in range(n)
    ]


def make_near_duplicate_rows():
    """Generate variants above and below the similarity threshold, a transitive chain, and texts dominated by a shared passage."""
    original = make_random_text("original", 200)
    passage = make_random_text("passage", 100)
    chain_words = make_random_text("scroll", 400).split()
    variant = replace_random_words(original, "cousin", 8)
    texts = [
        *(replace_random_words(original, i, i % 9) for i in range(60)),
        *(replace_random_words(variant, 100 + i, i % 2) for i in range(14)),
        *(f"{passage} {make_random_text(i, 6 + i)}" for i in range(50)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 20)),
        *templated_texts(40),
        *chained_texts(30),
        *(make_random_text(f"lone {i}", 60) for i in range(30)),
    ]
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


ROWS = make_near_duplicate_rows() + make_edge_case_rows()
COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


@pytest.fixture(scope="module")
def results(spark, compute):
    docs_df = documents(spark, ROWS)
    return compute(
        crowded=lambda: near_duplicates(
            docs_df, shingle_words=4, block_shingles=4096, sizing=TINY_SIZING
        ),
        roomy=lambda: near_duplicates(docs_df, shingle_words=4),
        dropped=lambda: drop_near_duplicates(docs_df),
        empty=lambda: near_duplicates(docs_df.limit(0)),
    )


@pytest.mark.parametrize("memory", ["roomy", "crowded"])
def test_components_match_all_pairs_reference(results, memory):
    assert count_rows_by(results[memory], *COLUMNS) == Counter(
        plain.near_duplicates(ROWS, 4)
    )


def test_deduplication_keeps_first_row_of_each_component_unchanged(results):
    expected = [
        row
        for row, (*_, is_kept) in zip(ROWS, plain.near_duplicates(ROWS, 5))
        if is_kept
    ]
    assert count_rows_by(results["dropped"], "doc_id", "text") == Counter(expected)
    assert list(results["dropped"][0]) == ["doc_id", "text", *CONFLICTING_COLUMNS]


@pytest.mark.parametrize("texts", [templated_texts, chained_texts])
def test_comparisons_scale_linearly_for_templated_texts(spark, monkeypatch, texts):
    original_links = module._links
    candidate_counts = []

    def links_spy(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return original_links(candidates_df, *args)

    monkeypatch.setattr(module, "_links", links_spy)
    for n in (2000, 4000):
        candidate_counts.append(0)
        result_df = near_duplicates(
            documents(spark, enumerate(texts(n))), shingle_words=4
        )
        assert dict(result_df.select("doc_id", "component_id").collect()) == {
            i: i - i % 2 for i in range(n)
        }
    assert candidate_counts[1] <= 2.3 * candidate_counts[0]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


@pytest.mark.parametrize("union", [5, 10, 125, 130, 1000, 20_000])
def test_links_pair_at_threshold_but_not_below(union):
    resemblance = Resemblance.missing_at_most(1e-9, 1, 0.8, 128)
    for trial in range(5):
        words = [f"{trial}x{i}" for i in range(union)]
        for n_common, expected in (
            (union * 4 // 5, [1, 1]),
            (union * 4 // 5 - 1, [1, 2]),
        ):
            offset = (union - n_common) * trial // 4
            shingle_sets = resemblance.shingle_sets(
                pa.array(
                    [" ".join(words[: offset + n_common]), " ".join(words[offset:])]
                )
            )
            assert resemblance.link(np.array([1, 2]), shingle_sets).tolist() == expected


def test_rejects_sketch_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="miss more than"):
        Resemblance.missing_at_most(1e-9, 5, 0.8, 4)
