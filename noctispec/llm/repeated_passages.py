"""Remove passages that already appear in an earlier document, using sharded Aho-Corasick automata.

1. Word windows are grouped by fingerprint to find duplicates, and adjacent duplicate windows are
   merged into phrases.
2. The text of each phrase is fetched from the earlier document.
3. Documents are partitioned into shards. A shard's automaton holds only the phrases whose fingerprints
   occur in its documents, so it stays small and each document is scanned by a single automaton. The
   scan verifies each phrase word for word and locates every occurrence.
"""

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noctispec.llm.arrays import (
    mark_run_starts,
    mix64,
    sizes_to_segment_ids,
    segment_sums,
    runs,
    rolling_hashes,
    to_struct_list_array,
)
from noctispec.llm.batches import iter_group_slices, rebatch_by_text_size
from noctispec.llm.columns import let, columns_except
from noctispec.llm.parcels import PAYLOAD_SCHEMA, Route, SizingConfig
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.llm.words import Words, split_words

_ADDED_COLUMNS_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"

# Longer passages are split into overlapping phrases to bound the automaton's depth.
_WINDOWS_PER_PHRASE = 256
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a document with a smaller id.

    Words are whitespace-delimited and compared verbatim, and all windows are evaluated on the original
    input. Each word is removed with its trailing whitespace; everything else is unchanged. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed``, the half-open ranges of word indices.
    Nothing is removed on a hash match alone; only a 64-bit fingerprint collision can hide a duplicate.

    Every row is returned. A null text stays null and has zero words. Duplicates within a document, or
    between rows with the same id, are kept. A row with a null id is neither earlier nor later than any other.
    Empty input returns no rows. Other columns are preserved unless their names collide with the added columns.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = F.lit(2 * n_bytes // sizing.block_bytes + 1)
    shard = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), n_shards)

    candidates = _find_repeated_phrases(
        texts.dropna(), window, n_bytes // _BYTES_PER_WORD, sizing
    )
    phrase_spans = store(
        candidates.select(
            shard.alias("shard"), "source_id", "start", "length"
        ).distinct(),
        "phrases",
    )
    phrases = phrase_spans.join(
        _extract_phrase_texts(phrase_spans, texts), ["source_id", "start", "length"]
    ).selectExpr("shard", "false AS is_document", "source_id AS doc_id", "text")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    documents = docs.select(
        F.when(F.isnull("doc_id"), F.pmod(F.xxhash64("text"), n_shards))
        .otherwise(shard)
        .alias("shard"),
        F.lit(True).alias("is_document"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").alias("text"),
        F.struct(*columns_except(docs, added_schema.names)).alias("rest"),
    )
    shards = documents.unionByName(phrases, allowMissingColumns=True).repartition(
        "shard"
    )
    deduplicated = shards.sortWithinPartitions("shard", "is_document").mapInArrow(
        _process_shards, StructType([shards.schema["rest"], *added_schema])
    )
    return deduplicated.select("rest.*", *added_schema.names).select(
        *columns_except(docs, added_schema.names[1:]), *added_schema.names[1:]
    )


def _find_repeated_phrases(
    texts: DataFrame, window: int, n_windows: int, sizing: SizingConfig
) -> DataFrame:
    """Find fingerprint matches between ``doc_id`` and ``length`` words from ``start`` in an earlier ``source_id``."""
    by_fingerprint = by_document = Route.for_entries(4, n_windows, sizing)

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, sizing.block_bytes):
            entries = _fingerprint_windows(block, window)
            yield from by_fingerprint.send(
                by_fingerprint.shard(entries[0]), entries
            ).to_batches()

    def match_first_occurrences(group: pa.Table) -> pa.Table:
        key, doc_id, segment_id, position = by_fingerprint.receive(group)
        dup_idx, first_idx = _find_duplicate_keys(key, doc_id)
        # Windows can only be merged if they match the same pair of segments at the same relative offset.
        alignment_id = (
            mix64(
                mix64(mix64(segment_id[dup_idx]) + segment_id[first_idx])
                + position[dup_idx]
                - position[first_idx]
            )
            & 0xFFFFFFFF
        )
        matches = [
            doc_id[dup_idx],
            doc_id[first_idx],
            alignment_id,
            position[first_idx],
        ]
        return by_document.send(by_document.shard(mix64(matches[0])), matches)

    def merge_adjacent_windows(group: pa.Table) -> pa.Table:
        matches = by_document.receive(group)
        doc_id, source_id, alignment_id, start = matches[:, np.lexsort(matches[::-1])]
        run_key = start - np.arange(len(start))
        run_starts, run_lengths = runs(
            mark_run_starts(
                doc_id, source_id, alignment_id, run_key, start // _WINDOWS_PER_PHRASE
            )
        )
        return pa.table(
            {
                "doc_id": doc_id[run_starts],
                "source_id": source_id[run_starts],
                "start": start[run_starts],
                "length": run_lengths + window - 1,
            }
        )

    # Sort the input so that a retried task produces the same blocks.
    payloads = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_fingerprints, PAYLOAD_SCHEMA
    )
    matches = by_fingerprint.grouped(payloads).applyInArrow(
        match_first_occurrences, PAYLOAD_SCHEMA
    )
    schema = "doc_id bigint, source_id bigint, start bigint, length bigint"
    return by_document.grouped(matches).applyInArrow(merge_adjacent_windows, schema)


def _fingerprint_windows(block: pa.RecordBatch, window: int) -> list[np.ndarray]:
    """Return the key, document id, segment id and position of the windows in a sorted block's distinct rows.

    Only the block's first document containing a window emits it under the plain fingerprint. The others
    match that document under a key salted per block, so even the most common passage adds only one entry
    per block to its group. A phrase stays within one segment, and rows with the same id get different segments.
    """
    block = block.filter(
        mark_run_starts(
            block["doc_id"].to_numpy(),
            block["text"].dictionary_encode().indices.to_numpy(),
        )
    )
    words = Words(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    salt = (
        xxhash.xxh3_64_intdigest(
            words.data, xxhash.xxh3_64_intdigest(doc_ids.tobytes())
        )
        >> 2
    )
    row, word_idx = words.windows(window)
    key = rolling_hashes(words.hashes(), window)[word_idx]

    # One entry per text is enough, since the automaton finds the other occurrences. This requires that
    # no phrase cross either end of a span repeated within the text, so the segment id changes there.
    repeat_idx, original_idx = _find_duplicate_keys(key + row, word_idx)
    run_starts, run_lengths = runs(
        mark_run_starts(
            repeat_idx - original_idx, repeat_idx - np.arange(len(repeat_idx))
        )
    )
    is_boundary = np.zeros(len(key) + 1, bool)
    is_boundary[original_idx[run_starts]] = is_boundary[
        original_idx[run_starts] + run_lengths
    ] = True
    version = np.arange(len(doc_ids)) - np.searchsorted(doc_ids, doc_ids)
    segment_id = salt + 2 * version[row] + np.cumsum(is_boundary[:-1]) % 2
    key, row, word_idx, segment_id = (
        np.delete(column, repeat_idx) for column in (key, row, word_idx, segment_id)
    )

    dup_idx, first_idx = _find_duplicate_keys(key, doc_ids[row])
    n_copies = np.ones(len(key), np.int64)
    n_copies[first_idx] = 2
    entry_idx = sizes_to_segment_ids(n_copies)
    is_salted = ~mark_run_starts(entry_idx)
    is_salted[np.searchsorted(entry_idx, dup_idx)] = True
    key, row, word_idx = key[entry_idx], row[entry_idx], word_idx[entry_idx]
    key[is_salted] = mix64(key[is_salted] + salt)
    return [key, doc_ids[row], segment_id[entry_idx], word_idx - words.bounds[row]]


def _find_duplicate_keys(
    key: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices whose key also occurs with a lower rank, and the lowest-ranked match for each."""
    order = np.argsort(key)
    is_first = mark_run_starts(key[order])
    order = order[~(is_first & np.append(is_first[1:], True))]
    order = order[np.lexsort((order, rank[order], key[order]))]
    run_starts, run_lengths = runs(mark_run_starts(key[order]))
    first_idx = np.arange(len(key))
    first_idx[order] = np.repeat(order[run_starts], run_lengths)
    dup_idx = np.flatnonzero(rank > rank[first_idx])
    return dup_idx, first_idx[dup_idx]


def _extract_phrase_texts(phrase_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` of each phrase. A source is tokenized once, however many phrases it supplies."""
    spans = phrase_spans.groupBy("source_id").agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )
    source_ids = broadcast_if_small(phrase_spans.select("source_id").distinct())
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        source_ids, "source_id", "left_semi"
    )

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "words", F.slice(words, span.start + 1, span.length)
            ),
        )

    phrases = (
        sources.distinct()
        .join(spans, "source_id")
        .select("source_id", F.inline(let(split_words("text"), slice_spans)))
    )
    complete_phrases = phrases.filter("size(words) = length").selectExpr(
        "* EXCEPT (words)", "array_join(words, ' ') AS text"
    )
    return store(complete_phrases, "phrase-texts")


class _PhraseAutomaton:
    """A word-level Aho-Corasick automaton that maps each phrase to its earliest known source document."""

    def __init__(self, rows: list[pa.RecordBatch]):
        self._automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        if not rows:
            return
        latest_first = pa.Table.from_batches(rows).sort_by([("doc_id", "descending")])
        words = Words(latest_first["text"])
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        for source_id, start, end in zip(
            latest_first["doc_id"].to_pylist(), words.bounds, words.bounds[1:]
        ):
            self._automaton.add_word(
                tuple(token_ids[start:end].tolist()), (source_id, int(end - start))
            )
        self._automaton.make_automaton()

    def cover(self, words: Words, doc_ids: list[int | None]) -> np.ndarray:
        """Return a mask of the words inside any occurrence of a phrase from an earlier document."""
        covered = np.zeros(len(words), bool)
        if not len(self._automaton):
            return covered
        token_ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        for doc_id, start, end in zip(
            doc_ids, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            for last_idx, (source_id, length) in self._automaton.iter(
                tuple(token_ids[start:end].tolist())
            ):
                if doc_id is not None and source_id < doc_id:
                    covered[start + last_idx + 1 - length : start + last_idx + 1] = True
        return covered


def _process_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an automaton from each shard's phrases, which are sorted first, and apply it to the shard's documents."""
    current_shard = None
    phrase_batches = []
    automaton = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_document = batch["is_document"].to_numpy(zero_copy_only=False)
        for group_slice in iter_group_slices(shards, is_document):
            if shards[group_slice.start] != current_shard:
                current_shard = shards[group_slice.start]
                phrase_batches = []
                automaton = None
            if not is_document[group_slice.start]:
                phrase_batches.append(batch[group_slice].select(["doc_id", "text"]))
                continue
            automaton = automaton or _PhraseAutomaton(phrase_batches)
            for documents in rebatch_by_text_size([batch[group_slice]]):
                yield _remove_phrases(documents, automaton)


def _remove_phrases(
    documents: pa.RecordBatch, automaton: _PhraseAutomaton
) -> pa.RecordBatch:
    words = Words(documents["text"])
    covered = automaton.cover(words, documents["doc_id"].to_pylist())
    row = sizes_to_segment_ids(words.counts)
    run_starts, run_lengths = runs(mark_run_starts(covered, row))
    run_starts, run_ends = (
        run_starts[covered[run_starts]],
        (run_starts + run_lengths)[covered[run_starts]],
    )
    row = row[run_starts]

    text_ends = words.text_starts[1:] - 1
    cursors = words.text_starts[:-1].copy()
    parts: list[list[bytes]] = [[] for _ in range(len(documents))]
    for i, gap_start, gap_end in zip(
        row,
        words.starts[run_starts],
        np.append(words.starts, len(words.data))[run_ends],
    ):
        parts[i].append(words.data[cursors[i] : gap_start])
        cursors[i] = gap_end
    retained_texts = [
        b"".join([*doc_parts, words.data[start:stop]])
        for doc_parts, start, stop in zip(parts, cursors, text_ends)
    ]
    return pa.record_batch(
        {
            "rest": documents["rest"],
            "text": pa.array(
                retained_texts,
                documents["text"].type,
                mask=documents["text"].is_null().to_numpy(False),
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(covered, words.bounds),
            "removed": to_struct_list_array(
                row,
                len(documents),
                start=run_starts - words.bounds[row],
                end=run_ends - words.bounds[row],
            ),
        }
    )
