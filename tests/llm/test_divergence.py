import random
from collections import Counter

import pyarrow as pa
import pytest

from noctispec.llm import term_counts
from noctispec.llm.divergence import TilingConfig, source_divergence
from noctispec.llm.term_counts import count_terms
from noctispec.llm.words import Words
from tests.llm import plain
from tests.llm.made_up import TINY_SIZING, count_rows_by, documents, make_edge_case_rows

# Synthetic chunks covering multiple terms, no terms, ASCII and non-ASCII uppercase, and characters that sort differently in UTF-16.
TEXT_FRAGMENTS = [
    "la",
    "La,",
    "la-la",
    "LA's",
    "42",
    "...",
    "été",
    "Été",
    "a b",
    "x_y",
    "～",
    "😀",
    "\x00z",
    "q[r]",
]


def make_source_text(seed, marker_weight, n_chunks=60):
    rng = random.Random(seed)
    choices = [
        *TEXT_FRAGMENTS,
        *(f"{a}{b}" for a in "bcdfg" for b in "aeiou"),
        *[f"own{'x' * marker_weight}"] * marker_weight,
    ]
    return "".join(rng.choice(choices) + rng.choice(" \n\t") for _ in range(n_chunks))


ROWS = [
    *(
        (make_source_text(i, i % 7), "many", "hot" if i % 3 == 0 else f"source {i % 7}")
        for i in range(200)
    ),
    *(
        (make_source_text(i, 1), (None, "")[i % 2], (None, "", "named")[i % 3])
        for i in range(30)
    ),
    *[
        ("～ 😀 b a", "ties", "all"),
        ("c c c c", "ties", "other"),
        ("c c c c", "ties", "twin"),
    ]
    * 10,
    *[("nine nine nine", "edge", "a")] * 9,
    *[("ten", "edge", "a"), ("Ten ten. Ten!", "edge", "b")] * 5,
    *[
        ("rare", "no vocabulary", "a"),
        ("words", "no vocabulary", "b"),
        ("la", "alone", "a"),
    ],
    *[
        (None, "many", "silent"),
        ("12 + 34", "many", "digits"),
        (make_source_text(0, 3, 40_000), "many", "long"),
    ],
    *(
        (text, "odd", f"source {i % 2}")
        for i, (_, text) in enumerate(make_edge_case_rows())
    ),
]


@pytest.fixture(scope="module")
def results(spark, compute):
    docs_df = documents(
        spark, ROWS, "text string, lang string, source string"
    ).selectExpr("*", "1 AS term", "2 AS value")

    def run_divergence(df, **kwargs):
        result = source_divergence(df, **kwargs)
        return result.pairs.unionByName(result.terms, allowMissingColumns=True)

    return compute(
        roomy=lambda: run_divergence(docs_df),
        crowded=lambda: run_divergence(
            docs_df,
            sizing=TINY_SIZING,
            tiling=TilingConfig(band_sources=3, tile_shares=20),
        ),
        unsmoothed=lambda: run_divergence(
            docs_df, min_documents=1, smoothing=0, top_terms=2
        ),
        beyond_64_bits=lambda: run_divergence(docs_df, smoothing=10**10),
        only_digits=lambda: run_divergence(
            docs_df.filter("source IN ('digits', 'silent')")
        ),
        empty=lambda: run_divergence(docs_df.limit(0)),
        counts=lambda: count_terms(docs_df, sizing=TINY_SIZING),
    )


@pytest.mark.parametrize(
    ("case", "rule"),
    [
        ("roomy", (10, 2, 10)),
        ("crowded", (10, 2, 10)),
        ("unsmoothed", (1, 0, 2)),
        ("beyond_64_bits", (10, 10**10, 10)),
    ],
)
def test_rankings_match_dense_reference(results, case, rule):
    for column, expected in zip(
        ("other", "term"), plain.source_divergence(ROWS, *rule)
    ):
        actual = [row for row in results[case] if row[column] is not None]
        assert count_rows_by(
            actual, "lang", "source", column, "value", "rank"
        ) == Counter(expected)


def test_ties_break_by_byte_order_and_empty_vocabulary_gives_zero_distance(results):
    tied_terms = sorted(
        (row["rank"], row["term"])
        for row in results["roomy"]
        if row["source"] == "all" and row["term"]
    )
    assert [term for _, term in tied_terms] == ["a", "b", "～", "😀"]
    no_vocabulary_rows = [
        row for row in results["roomy"] if row["lang"] in ("no vocabulary", "alone")
    ]
    assert count_rows_by(no_vocabulary_rows, "source", "other", "value") == Counter(
        [("a", "b", 0), ("b", "a", 0)]
    )


def test_document_frequency_counts_term_once_across_chunks(results):
    tokenized_docs = [
        (lang or "", source or "", plain.terms(text)) for text, lang, source in ROWS
    ]
    n_documents = Counter(
        (lang, source, term)
        for lang, source, terms in tokenized_docs
        for term in set(terms)
    )
    n_occurrences = Counter(
        (lang, source, term) for lang, source, terms in tokenized_docs for term in terms
    )
    expected = Counter((*key, n, n_occurrences[key]) for key, n in n_documents.items())
    assert (
        count_rows_by(
            results["counts"], "lang", "source", "term", "n_documents", "n_occurrences"
        )
        == expected
    )


def test_empty_input_returns_no_rows_and_input_without_terms_returns_only_pairs(
    results,
):
    assert results["empty"] == []
    assert count_rows_by(results["only_digits"], "other", "value") == Counter(
        [("digits", 0), ("silent", 0)]
    )


def test_shard_tokenizes_each_distinct_chunk_once(monkeypatch):
    tokenized_chunks = []

    def words_spy(chunks, *args, **kwargs):
        tokenized_chunks.extend(chunks.to_pylist())
        return Words(chunks, *args, **kwargs)

    monkeypatch.setattr(term_counts, "Words", words_spy)
    requests = [["A-b\n7", "7\nc"], ["c\nd.\nA-b", "7"]]
    responses = term_counts._tokenize(
        pa.record_batch({"address": [1, 2], "shard": [0, 0], "lines": x})
        for x in requests
    )
    assert [batch["lines"].to_pylist() for batch in responses] == [
        ["a b\n", "\nc"],
        ["c\nd\na b", ""],
    ]
    assert tokenized_chunks == ["A-b", "7", "c", "d."]
