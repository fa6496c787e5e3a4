"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Requires no UDFs or shuffles. The default thresholds follow Rae et al. (2021).
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctispec.llm.columns import let, with_struct_fields
from noctispec.llm.words import WHITESPACE_TOKEN_PATTERN, split_words

SYMBOLS = "#*$%&|<>"

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this at are from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec il à",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}


class QualityRule(NamedTuple):
    """Inclusive bounds on a ``measure``. A document outside the bounds fails the rule; None means unbounded."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


# Maps each measure to its (numerator, denominator) counts. The denominator is None for a plain count.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

DEFAULT_RULES = (
    QualityRule("length", "n_words", 50, 100_000),
    QualityRule("word_length", "mean_word_length", 3, 10),
    QualityRule("symbols", "symbol_ratio", at_most=0.1),
    QualityRule("letters", "letter_word_ratio", at_least=0.8),
    QualityRule("stop_words", "stop_word_ratio", at_least=0.06),
    QualityRule("repeated_phrases", "repeat_word_ratio", at_most=0.5),
    QualityRule("duplicate_lines", "duplicate_line_ratio", at_most=0.3),
    QualityRule("bullet_lines", "bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_ratio", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Iterable[Sequence] = DEFAULT_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add the counts used by ``MEASURES``, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    ``rules`` are ``QualityRule`` instances or rows with the same four fields. Words are whitespace-delimited,
    and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. Stop words default to all of ``STOP_WORDS``.

    A null text is treated as empty, so its counts are zero. A ratio with a zero denominator is zero. Each row is
    evaluated independently on its full text, and empty input returns no rows. Other columns are preserved
    unless their names collide with the added columns.
    """
    quality_rules = [QualityRule(*rule) for rule in rules]
    if unknown_measures := sorted(
        {rule.measure for rule in quality_rules} - MEASURES.keys()
    ):
        raise ValueError(
            f"unknown measures {unknown_measures}; choose from {list(MEASURES)}"
        )
    stop_words = sorted(
        set(" ".join(STOP_WORDS.values()).split() if stop_words is None else stop_words)
    )

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *[F.when(_violates_rule(rule, counts), rule.name) for rule in quality_rules]
        ).cast("array<string>")
        failed_rules = F.array_compact(violations)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN),
    )
    tokenized = F.struct(split_words("text").alias("words"), lines.alias("lines"))
    return with_struct_fields(
        docs,
        let(
            let(
                tokenized,
                lambda doc: _compute_text_stats(doc["words"], doc["lines"], stop_words),
            ),
            evaluate_rules,
        ),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = MEASURES[rule.measure]
    value = (
        F.coalesce(F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0))
        if denominator
        else counts[numerator]
    )
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _compute_text_stats(words: Column, lines: Column, stop_words: list[str]) -> Column:
    def count_if(elements: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(elements, predicate))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(F.concat_ws("", words), F.lit(f"[{SYMBOLS}]")),
        "n_letter_words": count_if(words, lambda word: word.rlike(r"\p{L}")),
        "n_stop_words": count_if(words, lambda word: F.lower(word).isin(stop_words)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]")),
        "n_ellipsis_lines": count_if(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$")),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicates adjacent, in O(n log n) for any length."""

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *[words[start + i] for i in range(3)]).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(trigrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (trigram["text"] == prev_text) | (trigram["text"] == next_text)

        spans = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)
