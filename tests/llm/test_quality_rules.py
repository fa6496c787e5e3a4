import re
from collections import Counter

import pytest

from noctispec.llm.corpus import read_table
from noctispec.llm.queries import quality_report
from noctispec.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm import plain
from tests.llm.made_up import (
    count_rows_by,
    documents,
    make_edge_case_rows,
    make_random_text,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def make_lines(template, n_lines=12):
    return "\n".join(template.format(make_random_text(i, 4)) for i in range(n_lines))


PASSING_TEXT = make_lines("The {} of")

# Maps each default rule to a text that fails only that rule.
FAILING_TEXTS = {
    "length": make_lines("The {} of", 8),
    "word_length": f"{PASSING_TEXT} {'x' * 600}",
    "symbols": make_lines("The {}# of"),
    "letters": make_lines("The {} 12 34"),
    "stop_words": make_lines("Some {} more"),
    "repeated_phrases": f"{PASSING_TEXT} {PASSING_TEXT}".replace("\n", " "),
    "duplicate_lines": make_lines("The {} of", 12).replace("of\nThe", "\nthe\n"),
    "bullet_lines": make_lines("-a {} of"),
    "ellipsis_lines": make_lines("The {} and..."),
}
ROWS = [
    *enumerate(
        [
            PASSING_TEXT,
            *FAILING_TEXTS.values(),
            "a a a a",
            "a a a",
            "a b c a b c",
            "x\n \n \nx\r\nx\n",
            "#*$%&|<> @",
        ]
    ),
    *((i, make_random_text(i, 40, vocabulary=4)) for i in range(100, 130)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def results(spark, compute, corpus):
    docs_df = documents(spark, ROWS)
    custom_rules = [
        ("few", "n_words", None, 3),
        QualityRule("mostly_a", "stop_word_ratio", at_least=1),
    ]
    return compute(
        standard=lambda: apply_quality_rules(docs_df),
        own_rules=lambda: apply_quality_rules(
            docs_df, custom_rules, stop_words=["a"]
        ).filter("kept"),
        no_rules=lambda: apply_quality_rules(docs_df, []),
        empty=lambda: apply_quality_rules(docs_df.limit(0)),
        query=lambda: quality_report(spark, corpus),
    )


def test_counts_match_reference(results):
    assert count_rows_by(results["standard"], "doc_id", *COUNT_COLUMNS) == Counter(
        (i, *plain.quality_counts(text)) for i, text in ROWS
    )


def test_each_rule_flags_only_its_own_violation(results):
    failed_rules = {row["text"]: row["failed_rules"] for row in results["standard"]}
    assert {name: failed_rules[text] for name, text in FAILING_TEXTS.items()} == {
        name: [name] for name in FAILING_TEXTS
    }
    assert (
        failed_rules[PASSING_TEXT] == []
        and "length" in failed_rules[None]
        and failed_rules[None] == failed_rules[""]
    )
    assert all(
        row["kept"] == (not row["failed_rules"]) and row["a.b"] == "mine"
        for row in results["standard"]
    )


def test_custom_rules_override_defaults(results):
    assert [row["text"] for row in results["own_rules"]] == ["a a a"]
    assert all(row["kept"] for row in results["no_rules"])
    assert results["empty"] == []


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(documents(spark, []), [QualityRule("typo", "n_wrods", 1)])


def test_filter_runs_in_single_pass_without_python_udf_or_shuffle(spark, corpus):
    filtered_df = (
        apply_quality_rules(read_table(spark, corpus, "documents"))
        .filter("kept")
        .select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce(text") == 1


def test_report_matches_reference_counts_and_quality_labels(results, stored):
    expected = Counter(
        (row["doc_id"], *plain.quality_counts(row["text"]))
        for row in stored("documents")
    )
    assert count_rows_by(results["query"], "doc_id", *COUNT_COLUMNS) == expected
    assert not any(row["kept"] and row["base_failed"] for row in results["query"])
    kept_by_id = {
        row["doc_id"]: row["kept"] for row in results["query"] if row["n_words"] >= 50
    }
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in stored("labels")
        if row["doc_id"] in kept_by_id
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )
