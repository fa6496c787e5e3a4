"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are estimated: one on the target documents, one on all documents. They share the same
vocabulary, order and smoothing, and the background counts are scaled to the target's size so that
smoothing affects both equally. With ``V`` the vocabulary size and ``c`` a scaled count,

    P(word)           = (c(word) + 1) / (c(any word) + V)
    P(word | context) = (c(context, word) + prior * P(word | shorter context)) / (c(context) + prior)

Both models stay distributed: each block of documents fetches only the counts of its own n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
    runs,
    stable_argsort,
)
from noctispec.llm.batches import rebatch_by_text_size
from noctispec.llm.corpus_totals import (
    BLOCK_SCHEMA,
    Block,
    make_block_row,
    store_blocks,
    with_corpus_totals,
)
from noctispec.llm.parcels import SizingConfig
from noctispec.llm.words import Words
from noctispec.plans.workspace import drop_scratch_table

_SCORES_SCHEMA = (
    "doc_id bigint, in_target boolean, n_words bigint, n_unknown bigint,"
    " target_bits double, background_bits double, score double"
)

# Arbitrary sentinel hashes for the out-of-vocabulary token and the document boundary token.
_UNKNOWN = 0x3C6EF372FE94F82B
_EDGE = 0x510E527FADE682D1


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Score each document by how much more it resembles the ``in_target`` documents than the whole corpus.

    Returns ``doc_id``, ``in_target``, ``n_words``, ``n_unknown``, each model's mean loss per token
    (``target_bits``, ``background_bits``) and their difference, ``score``. Lower scores are closer to the
    target. Tokens are space-delimited words, with A to Z lowercased, plus an end-of-document token.
    The vocabulary contains words that occur at least ``min_count`` times in the target; all others map
    to one unknown token. Scoring is leave-one-out: a document's own counts are excluded from both
    models, so target documents get no advantage.

    Every row is counted and scored, including those with null or duplicate ids. Null or blank text yields
    null losses and a null score. A null ``in_target`` is treated as false. If the target is empty, every
    score is zero. Empty input returns no rows, and other columns are not read.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    flagged_docs = docs.select(
        "doc_id", "text", F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    blocks = _encode_with_shared_vocabulary(flagged_docs, order, min_count, sizing)
    totals = blocks.agg(
        F.sum("n_new_words"), F.sum("n_target_tokens"), F.sum("n_tokens")
    ).first()
    n_vocab_words, n_target_tokens, n_tokens = (total or 0 for total in totals)
    models = _NgramModels(order, prior, n_vocab_words + 2, n_target_tokens, n_tokens)
    return with_corpus_totals(
        blocks, models.tally, [np.add, np.add], models.score, _SCORES_SCHEMA, sizing
    )


def _encode_with_shared_vocabulary(
    docs: DataFrame, order: int, min_count: int, sizing: SizingConfig
) -> DataFrame:
    """Encode documents as blocks of target flags, document lengths, a word dictionary and dictionary codes."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, sizing.block_bytes):
            words = Words(batch["text"], lower=True)
            hashes, codes = _dictionary_encode_by_frequency(words.hashes())
            in_target = batch["in_target"].to_numpy(zero_copy_only=False)
            yield make_block_row(
                batch["doc_id"], [in_target, words.counts, hashes, codes], len(hashes)
            )

    def count_target_words(block: Block) -> list[np.ndarray]:
        in_target, n_words, hashes, codes = block.arrays
        block_counts = np.bincount(
            codes[np.repeat(in_target > 0, n_words)], minlength=len(hashes)
        )
        return [hashes, block_counts, np.full(len(hashes), block.address)]

    def apply_vocabulary(
        block: Block, target_counts: np.ndarray, min_address: np.ndarray
    ) -> pa.RecordBatch:
        in_target, n_words, hashes, codes = block.arrays
        in_vocab = target_counts >= min_count
        n_tokens = n_words + (n_words > 0)
        return make_block_row(
            block.doc_ids,
            [
                in_target,
                n_words,
                np.append(_UNKNOWN, hashes[in_vocab]),
                (np.cumsum(in_vocab) * in_vocab)[codes],
            ],
            in_vocab.sum() + (order - 1) * n_tokens.sum() + 2,
            n_new_words=(in_vocab & (min_address == block.address)).sum(),
            n_target_tokens=(n_tokens * in_target).sum(),
            n_tokens=n_tokens.sum(),
        )

    word_blocks = store_blocks(docs.mapInArrow(encode_blocks, BLOCK_SCHEMA), "words")
    schema = (
        f"{BLOCK_SCHEMA}, n_new_words bigint, n_target_tokens bigint, n_tokens bigint"
    )
    token_blocks = store_blocks(
        with_corpus_totals(
            word_blocks,
            count_target_words,
            [np.add, np.minimum],
            apply_vocabulary,
            schema,
            sizing,
        ),
        "tokens",
    )
    drop_scratch_table(word_blocks)
    return token_blocks


def _dictionary_encode_by_frequency(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary and the encoded values. Frequent values get small codes, which compress well."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = stable_argsort(len(codes) - np.bincount(codes))
    return encoded.dictionary.to_numpy()[order], stable_argsort(order)[codes]


class _Ngrams(NamedTuple):
    """A block's n-grams of one order. Occurrences of ``keys[i]`` are in the slice ``bounds[i]:bounds[i + 1]``."""

    keys: np.ndarray
    bounds: np.ndarray
    doc: np.ndarray
    last_token: np.ndarray


@dataclass(frozen=True)
class _NgramModels:
    order: int
    prior: float
    vocabulary_size: int
    n_target_tokens: int
    n_tokens: int

    def _ngrams(self, block: Block) -> Iterator[_Ngrams]:
        """Yield the n-grams of each order. Each document is padded with a boundary token at both ends."""
        _, n_words, hashes, codes = block.arrays
        doc_offsets = sizes_to_offsets(n_words + 2)
        doc_indices = sizes_to_segment_ids(n_words + 2)
        hashes = np.append(hashes, _EDGE)
        tokens = np.full(len(doc_indices), len(hashes) - 1)
        tokens[concat_ranges(doc_offsets[:-1] + 1, n_words)] = codes
        # Build each n-gram by appending a token to an (n-1)-gram.
        keys = np.zeros(1, np.int64)
        ngram_id_by_end = np.zeros(len(doc_indices), np.int64)
        for n in range(1, self.order + 1):
            first_end = max(n - 1, 1)
            ends = concat_ranges(
                doc_offsets[:-1] + first_end,
                np.maximum(n_words + 2 - first_end, 0) * (n_words > 0),
            )
            pair_codes = ngram_id_by_end[ends - 1] * len(hashes) + tokens[ends]
            sort_order = stable_argsort(pair_codes)
            ends, (run_starts, counts) = ends[sort_order], runs(
                mark_run_starts(pair_codes[sort_order])
            )
            keys = mix64(
                keys[ngram_id_by_end[ends[run_starts] - 1]]
                + hashes[tokens[ends[run_starts]]]
            )
            ngram_id_by_end[ends] = sizes_to_segment_ids(counts)
            ngram_id_by_end[doc_offsets[:-1]] = ngram_id_by_end[doc_offsets[1:] - 1]
            yield _Ngrams(keys, sizes_to_offsets(counts), doc_indices[ends], ends)

    def tally(self, block: Block) -> list[np.ndarray]:
        """Return the block's n-gram keys with their partial target and background counts."""
        in_target = block.arrays[0]
        entries_by_order = [
            (g.keys, segment_sums(in_target[g.doc], g.bounds), np.diff(g.bounds))
            for g in self._ngrams(block)
        ]
        return [np.concatenate(column) for column in zip(*entries_by_order)]

    def _mean_loss(
        self,
        ngrams_by_order: list[_Ngrams],
        n_words: np.ndarray,
        counts: np.ndarray,
        n_model_tokens: int,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return each document's leave-one-out bits per token under a model of ``n_model_tokens`` tokens."""
        doc_offsets = sizes_to_offsets(n_words + 2)
        scale = self.n_target_tokens / max(n_model_tokens, 1)
        probability = np.ones(doc_offsets[-1])
        context_count = np.zeros(doc_offsets[-1])
        for n, (keys, bounds, doc_indices, ends) in enumerate(ngrams_by_order, 1):
            ngram_ids = sizes_to_segment_ids(np.diff(bounds))
            run_starts, doc_counts = runs(mark_run_starts(ngram_ids, doc_indices))
            leave_one_out_counts = np.repeat(
                scale
                * (
                    counts[ngram_ids[run_starts]]
                    - doc_counts * in_model[doc_indices[run_starts]]
                ),
                doc_counts,
            )
            if n == 1:
                unigram_total = scale * (n_model_tokens - (n_words + 1) * in_model)
                probability[ends] = (leave_one_out_counts + 1) / (
                    unigram_total + self.vocabulary_size
                )[doc_indices]
            else:
                smoothed_counts = leave_one_out_counts + self.prior * probability[ends]
                probability[ends] = smoothed_counts / (
                    context_count[ends - 1] + self.prior
                )
            context_count[ends] = leave_one_out_counts
            # Start and end boundaries occur equally often, so reuse the end count for the start.
            context_count[doc_offsets[:-1]] = context_count[doc_offsets[1:] - 1]
            counts = counts[len(keys) :]
        return segment_sums(-np.log2(probability), doc_offsets, np.float64) / (
            n_words + 1
        )

    def score(
        self, block: Block, target_counts: np.ndarray, background_counts: np.ndarray
    ) -> pa.RecordBatch:
        in_target, n_words, _, codes = block.arrays
        ngrams_by_order = list(self._ngrams(block))
        target_bits = self._mean_loss(
            ngrams_by_order, n_words, target_counts, self.n_target_tokens, in_target
        )
        background_bits = self._mean_loss(
            ngrams_by_order,
            n_words,
            background_counts,
            self.n_tokens,
            np.ones_like(in_target),
        )
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "in_target": in_target > 0,
                "n_words": n_words,
                "n_unknown": segment_sums(codes == 0, sizes_to_offsets(n_words)),
                "target_bits": pa.array(target_bits, mask=n_words == 0),
                "background_bits": pa.array(background_bits, mask=n_words == 0),
                "score": pa.array(target_bits - background_bits, mask=n_words == 0),
            }
        )
