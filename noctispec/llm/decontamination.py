"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

For both documents and benchmark items, the k-gram with the smallest hash in each window of words is
selected as a fingerprint. The selection depends only on the window, so two texts that share a window
also share its fingerprint. Joining on fingerprints therefore has no false negatives, and extending
each match over the surrounding words gives the exact extent of the overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    to_list_array,
    concat_ranges,
    rolling_hashes,
    to_struct_list_array,
)
from noctispec.llm.batches import Columns, with_text_columns
from noctispec.llm.columns import document_key
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.llm.words import ALPHANUMERIC_TOKEN_PATTERN, Words
from noctispec.plans.partitioning import hash_salt_expr, lookup_join

# ``before`` holds the words preceding the k-gram in reverse order, and ``onward`` starts at the k-gram.
# Together they cover every window that contains it.
_WINNOWED_SCHEMA = (
    "n_words bigint, seeds array<struct<"
    "window: bigint, fingerprint: bigint, position: bigint, before: array<string>, onward: array<string>>>"
)

_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report the words of each document that are covered by a matching window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Text is split on ASCII punctuation and spaces, with A
    to Z lowercased. A window is ``window`` consecutive words of an item, or the whole item if it is
    shorter. ``gram`` is the length of the hashed k-grams and does not affect results. Returns, for every
    row, ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (half-open ranges of word positions), ``item_ids``
    and ``contaminated``.

    Null document or item text is treated as empty. Rows with null or duplicate ids are each checked
    using their own text. A duplicate item is listed once; an item with a null id matches but is not listed.
    Empty ``docs`` returns no rows, an empty ``benchmark`` yields no matches, and other columns are not read.
    """
    doc_lengths, matches = _find_matches(docs, benchmark, window, gram)
    matches_by_doc = matches.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions_expr = "sort_array(array_distinct(flatten(transform(coalesce(hits, array()), h -> sequence(h.start, h.end - 1)))))"
    span_starts_expr = "filter(words, (word, i) -> NOT get(words, i - 1) <=> word - 1)"
    span_ends_expr = "filter(words, (word, i) -> NOT get(words, i + 1) <=> word + 1)"
    return (
        doc_lengths.join(matches_by_doc, "document", "left")
        .selectExpr(
            "document.doc_id",
            "n_words",
            f"{positions_expr} AS words",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(words)) AS n_hit",
            f"zip_with({span_starts_expr}, {span_ends_expr}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans",
            "item_ids",
            "size(words) > 0 AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    _, matches = _find_matches(docs, benchmark, window, gram)
    contaminated_keys = store(matches.select("document").distinct(), "contaminated")
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == contaminated_keys["document"],
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every ``document``, and the word ranges (``start``, ``end``) that match an item."""
    if window < 1 or gram < 1:
        raise ValueError("windows and k-grams have at least one word")

    def winnow_items(texts: pa.Array) -> Columns:
        winnower = _Winnower(texts, gram)
        item_windows = np.minimum(winnower.words.counts, window)
        for window_size in np.unique(item_windows[item_windows > 0]).tolist():
            text_indices, word_indices, fingerprints = winnower.minima(window_size)
            winnower.keep(
                window_size,
                *(
                    column[item_windows[text_indices] == window_size]
                    for column in (text_indices, word_indices, fingerprints)
                ),
            )
        return winnower.columns()

    winnowed_items = with_text_columns(
        benchmark.select("item_id", "text"), winnow_items, _WINNOWED_SCHEMA
    )
    item_fingerprints = store(
        winnowed_items.selectExpr("item_id", "inline(seeds)")
        .drop("position")
        .distinct(),
        "item-fingerprints",
    )
    n_fingerprints, window_sizes = item_fingerprints.agg(
        F.count("*"), F.collect_set("window")
    ).first()
    prefilter = _FingerprintFilter(item_fingerprints, n_fingerprints)

    def winnow_documents(texts: pa.Array) -> Columns:
        winnower = _Winnower(texts, gram)
        for window_size in sorted(window_sizes):
            minima = winnower.minima(window_size)
            is_candidate = prefilter.passes(minima[-1])
            winnower.keep(window_size, *(column[is_candidate] for column in minima))
        return winnower.columns()

    keyed_docs = docs.select(document_key().alias("document"), "text")
    winnowed_docs = store(
        with_text_columns(keyed_docs, winnow_documents, _WINNOWED_SCHEMA).drop("text"),
        "document-fingerprints",
    )
    seed_matches = lookup_join(
        winnowed_docs.selectExpr("document", "inline(seeds)"),
        item_fingerprints.withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        ),
        ["window", "fingerprint"],
        hash_salt_expr(docs.sparkSession, ["document"]),
    )
    extended_matches = seed_matches.select(
        "document",
        "item_id",
        "window",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("onward", "item_onward")).alias(
            "end"
        ),
    )
    return winnowed_docs.drop("seeds"), extended_matches.filter("end - start >= window")


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    equal_expr = f"zip_with({left_col}, {right_col}, (a, b) -> a <=> b)"
    return F.expr(f"array_position(array_append({equal_expr}, false), false) - 1")


class _FingerprintFilter:
    """A bitmap of the benchmark's fingerprints (at most 32 MB) that filters out non-matching ones before the join.

    It has no false negatives. A fuller bitmap only increases the false positive rate.
    """

    def __init__(self, item_fingerprints: DataFrame, n_fingerprints: int):
        self._n_bits = min(
            _FILTER_BITS_PER_FINGERPRINT << n_fingerprints.bit_length(),
            _MAX_FILTER_BITS,
        )
        bit_indices = item_fingerprints.selectExpr(
            f"fingerprint & {self._n_bits - 1} AS bit"
        )
        cells = bit_indices.groupBy(F.expr("bit div 64 AS cell")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        nonzero_cells = cells.toArrow()
        self._cells = np.zeros(self._n_bits // 64, np.int64)
        self._cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints & (self._n_bits - 1)
        return (self._cells[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1


class _Winnower:
    """Selects fingerprints for a batch of texts and collects the retained ones into ``_WINNOWED_SCHEMA`` columns."""

    def __init__(self, texts: pa.Array, gram: int):
        self.words = Words(texts, ALPHANUMERIC_TOKEN_PATTERN, lower=True)
        self._hashes = self.words.hashes()
        self._gram = gram
        self._kept = [np.empty((4, 0), np.int64)]

    def minima(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each window's minimum k-gram (rightmost on ties)."""
        k = min(self._gram, window)
        kgram_hashes = rolling_hashes(self._hashes, k)
        text_indices, window_starts = self.words.windows(window)
        min_indices = window_starts
        min_hashes = kgram_hashes[window_starts]
        for offset in range(1, window - k + 1):
            candidates = kgram_hashes[window_starts + offset]
            min_indices = np.where(
                candidates <= min_hashes, window_starts + offset, min_indices
            )
            min_hashes = np.minimum(candidates, min_hashes)
        is_run_start = mark_run_starts(min_indices)
        return (
            text_indices[is_run_start],
            min_indices[is_run_start],
            min_hashes[is_run_start],
        )

    def keep(
        self,
        window: int,
        text_indices: np.ndarray,
        word_indices: np.ndarray,
        fingerprints: np.ndarray,
    ) -> None:
        self._kept.append(
            np.stack(
                [
                    text_indices,
                    word_indices,
                    fingerprints,
                    np.full(len(text_indices), window),
                ]
            )
        )

    def columns(self) -> Columns:
        words = self.words
        seeds = np.concatenate(self._kept, axis=1)
        text_indices, word_indices, fingerprints, window_sizes = seeds[
            :, np.argsort(seeds[0], kind="stable")
        ]
        positions = word_indices - words.bounds[text_indices]
        n_before = np.minimum(np.maximum(window_sizes - self._gram, 0), positions)
        n_onward = np.minimum(window_sizes, words.counts[text_indices] - positions)
        before = to_list_array(
            sizes_to_offsets(n_before),
            words.strings(-concat_ranges(1 - word_indices, n_before)),
        )
        onward = to_list_array(
            sizes_to_offsets(n_onward),
            words.strings(concat_ranges(word_indices, n_onward)),
        )
        fields = {
            "window": window_sizes,
            "fingerprint": fingerprints,
            "position": positions,
        }
        return [
            words.counts,
            to_struct_list_array(
                text_indices, len(words.counts), **fields, before=before, onward=onward
            ),
        ]
