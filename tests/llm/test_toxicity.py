import random
import zlib
from functools import reduce

import numpy as np
import pytest

from noctispec.llm.arrays import mix64
from noctispec.llm.queries import toxicity_scores
from noctispec.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm import plain
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    count_rows_by,
    documents,
    collect_dicts,
)


def make_sentences(seed, n):
    rng = random.Random(seed)
    return [
        " ".join("".join(rng.choices("abcde", k=rng.randint(2, 4))) for _ in range(8))
        for _ in range(n)
    ]


def text(seed, toxic_word=None, n=6):
    """Generate synthetic sentences. Words starting with "grux" are placeholders for toxic words."""
    sentences = make_sentences(seed, n)
    if toxic_word:
        sentences[seed % n] = f"abc {toxic_word} dea"
    return ". ".join(sentences) + "."


TRAINING_ROWS = [
    (i, text(i, f"grux{'aeiou'[i % 5]}" if i % 4 == 0 else None)) for i in range(200)
] + [(200, None)]
LABELS = [(i, int(i % 4 == 0)) for i in range(201)] + [
    (0, 1),
    (4, 0),
    (1, None),
    (None, 1),
    (2, 9),
    (5000, 1),
]
TOXIC_ROWS = [
    (1, text(1001, "gruxa")),
    (1, text(1001, "gruxa")),
    (None, f"Étées 😀!\n{text(1002, 'GRUXING')}"),
    (3, text(4999, "“gruxo”", n=5000)),
]
CLEAN_ROWS = [
    (4, text(1004)),
    (5, text(1005, n=5000)),
    (6, None),
    (7, ""),
    (8, "?!"),
    (9, "agruxa"),
]


def make_unspaced_text(seed, alphabet, marker, min_length):
    """Generate synthetic sentences without spaces. Odd seeds embed the marker, a placeholder toxic word, in one sentence."""
    rng = random.Random(f"{marker}{seed}")
    halves = [
        [
            "".join(rng.choices(alphabet, k=rng.randint(min_length, 20)))
            for _ in range(2)
        ]
        for _ in range(4)
    ]
    return "。".join(
        (marker if seed % 2 and i == 2 else "").join(pair)
        for i, pair in enumerate(halves)
    )


# A short run of Latin letters is treated as a word, so Latin sentences must be longer to count as unspaced.
SCRIPTS = [
    ("abcdefghij", "grux", 7),
    ([chr(0x4E00 + i) for i in range(500)], "龘靐", 1),
]
UNSPACED_ROWS = [(i, make_unspaced_text(i, *SCRIPTS[i // 2 % 2])) for i in range(600)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def results(spark, compute, corpus, altered_corpus):
    train_df = documents(spark, TRAINING_ROWS)
    labels_df = documents(spark, LABELS, "doc_id bigint, toxic int")
    docs_df = documents(spark, TOXIC_ROWS + CLEAN_ROWS)
    model = train_toxicity_model(train_df, labels_df)
    flipped_corpus = altered_corpus(
        "labels",
        lambda row: {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else {},
    )
    unspaced_df = documents(spark, UNSPACED_ROWS).selectExpr("*", "doc_id % 2 AS toxic")
    return compute(
        flipped=lambda: toxicity_scores(spark, flipped_corpus),
        unspaced=lambda: score_toxicity(
            unspaced_df,
            train_toxicity_model(unspaced_df, unspaced_df.filter("doc_id < 400")),
        ),
        query=lambda: toxicity_scores(spark, corpus),
        no_labels=lambda: score_toxicity(
            docs_df, train_toxicity_model(train_df, labels_df.limit(0))
        ),
        one_class=lambda: score_toxicity(
            docs_df, train_toxicity_model(train_df, labels_df.filter("toxic = 0"))
        ),
        scored=lambda: score_toxicity(docs_df, model),
        dropped=lambda: drop_toxic(docs_df, model),
        empty=lambda: score_toxicity(docs_df.limit(0), model),
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(results):
    toxic_rows = [row for row in results["scored"] if row["predicted"]]
    assert sorted(row["text"] for row in toxic_rows) == sorted(
        text for _, text in TOXIC_ROWS
    )
    for row in toxic_rows:
        (span,) = row["offending"]
        first, toxic_word, last = row["text"][span["start"] : span["end"]].split()
        assert (first, last) == ("abc", "dea") and "grux" in toxic_word.lower()
        assert 0.5 <= span["score"] <= row["score"] <= 1


def test_clean_text_of_any_length_scores_same_as_empty_text(results):
    clean_rows = [row for row in results["scored"] if not row["predicted"]]
    assert len(clean_rows) == len(CLEAN_ROWS) and not any(
        row["offending"] for row in clean_rows
    )
    (score,) = {row["score"] for row in clean_rows}
    assert 0 < score < 0.05


def test_drop_toxic_keeps_clean_rows_unchanged(results):
    assert set(count_rows_by(results["dropped"], "doc_id", "text")) == set(CLEAN_ROWS)
    assert (
        list(results["dropped"][0]) == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and results["dropped"][0]["score"] == "mine"
    )


def test_predicts_non_toxic_without_positive_examples(results):
    for case in ("no_labels", "one_class"):
        assert [row["predicted"] for row in results[case]] == [0] * len(
            TOXIC_ROWS + CLEAN_ROWS
        )
    assert results["empty"] == []


def test_held_out_auc_and_accuracy_exceed_thresholds(results, stored):
    scored_by_id = {row["doc_id"]: row for row in results["query"]}
    assert len(scored_by_id) == len(stored("documents"))
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in scored_by_id.items()
    )
    held_out = [
        (scored_by_id[row["doc_id"]], row["toxic"])
        for row in stored("labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    assert plain.auc([(row["score"], label) for row, label in held_out]) > 0.85
    assert sum(row["predicted"] == label for row, label in held_out) > 0.95 * len(
        held_out
    )


def test_held_out_labels_do_not_leak_into_scores(results):
    assert count_rows_by(results["flipped"], "doc_id", "score") == count_rows_by(
        results["query"], "doc_id", "score"
    )


def test_detects_marker_in_unseen_unspaced_text(results):
    unseen_rows = [row for row in results["unspaced"] if row["doc_id"] >= 400]
    assert len(unseen_rows) == 200 and all(
        row["predicted"] == row["toxic"] for row in unseen_rows
    )


def test_scores_match_noisy_or_reference(spark):
    def hash_ngram(ngram):
        return reduce(
            lambda acc, char: mix64(acc + ord(char)),
            ngram.replace(" ", "\0"),
            np.zeros(1, int),
        )[0]

    weights = {
        "gru": 1.0,
        "gruxa ": 2.0,
        "abc": 0.01,
        "étées ": 0.5,
        "龘靐": 3.0,
        "ja ": 0.2,
    }
    ngrams = sorted(weights, key=hash_ngram)
    model = ToxicityModel(
        np.array(list(map(hash_ngram, ngrams))),
        np.array([weights[ngram] for ngram in ngrams]),
        leak=0.02,
    )
    scored_rows = collect_dicts(
        score_toxicity(documents(spark, TOXIC_ROWS + CLEAN_ROWS + UNSPACED_ROWS), model)
    )
    expected = [plain.toxicity(row["text"], weights, model.leak) for row in scored_rows]
    assert [row["score"] for row in scored_rows] == pytest.approx(expected)


def test_duplicate_training_texts_do_not_change_model(spark):
    train_df = documents(spark, TRAINING_ROWS).selectExpr(
        "doc_id", "text", "int(doc_id % 4 = 0) AS toxic"
    )
    duplicated_df = train_df.union(
        spark.range(1000, 61_000).selectExpr("id", f"'{TRAINING_ROWS[1][1]}'", "0")
    )
    before, after = (
        train_toxicity_model(df, df, max_rows=150) for df in (train_df, duplicated_df)
    )
    assert len(before.cues) and np.array_equal(before.cues, after.cues)
    assert np.array_equal(before.weights, after.weights)
