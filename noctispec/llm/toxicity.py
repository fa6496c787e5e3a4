"""Toxicity detection with multiple-instance learning: train on document labels, locate toxic sentences.

A document is toxic if any of its sentences is (a noisy-or):

    P(document is toxic) = 1 - (1 - leak) * product of (1 - P(sentence is toxic))

A sentence's probability is logistic in the weights of its features (``cues``): whole words, and word
prefixes, which match stems with unseen suffixes. It is shifted to be zero when no feature matches, and
weights are non-negative, so length alone never makes a document toxic and padding never hides an insult.

Where word boundaries are unavailable, in scripts without spaces or in letter runs longer than the maximum
feature length, character n-grams are extracted at every position, so every letter is covered.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    mark_run_starts,
    distinct,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    to_struct_list_array,
)
from noctispec.llm.batches import Columns, rebatch_by_text_size, with_text_columns
from noctispec.llm.letters import CodePointBatch
from noctispec.llm.sampling import ticket, sample_training_data
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.workspace import drop_scratch_table

_SHORTEST_CUE = 3
_LONGEST_INNER_CUE = 6
_LONGEST_CUE = 12

# Thai is the first script in Unicode written without spaces. From the CJK blocks on, bigrams are also features.
_FIRST_UNSPACED, _FIRST_IDEOGRAPH = 0x0E00, 0x2E80

_SENTENCE_ENDS = np.array([ord(mark) for mark in ".!?\n。！？"], np.uint32)

# Logit of a sentence with no features. If it were much lower, gradients would vanish for weights that reach zero.
_BIAS = -1.5

# Feature selection thresholds: the minimum lift in a document's probability of being toxic, and the
# minimum log-likelihood ratio (G statistic), for significance at 2.5%.
_LEAST_LIFT, _LEAST_EVIDENCE = 2.0, 5.0

# L1 penalties for the two training passes: feature selection, then a refit on the selected features.
_L1_PENALTIES = 3.0, 0.3
_STEPS, _STEP_SIZE = 300, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their ``weights``, and the score of a document with no features (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 96 << 20,
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a sample of untruncated texts, capped at ``max_rows`` and ``max_bytes``, and every feature
    that is significant in it. Null texts and labels are ignored, labelled texts are deduplicated, and a
    document with conflicting labels is treated as toxic. Unless both classes are present, every sentence
    scores zero; with no examples, nothing is predicted toxic. Other columns are not read.
    """
    toxic = F.col("toxic").cast("int")
    doc_labels = store(
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label")),
        "labels",
    )
    texts = docs.filter("text IS NOT NULL").selectExpr(
        "doc_id", "text", "xxhash64(text) AS digest"
    )
    # Sample by digest first, so that only the sampled texts are materialized or shuffled.
    labelled_digests = lookup_join(
        texts.drop("text"),
        doc_labels,
        ["doc_id"],
        hash_salt_expr(docs.sparkSession, ["digest"]),
    )
    examples = store(
        labelled_digests.groupBy("digest", "label").agg(
            F.min("doc_id").alias("doc_id")
        ),
        "examples",
    )
    sampled_examples = examples.filter(
        f"{ticket('digest', 'label')} * {examples.count()} < {max_rows}"
    )
    labelled_texts = store(
        texts.join(broadcast_if_small(sampled_examples), ["doc_id", "digest"]),
        "labelled",
    )
    sample = sample_training_data(labelled_texts, max_rows, max_bytes)
    drop_scratch_table(labelled_texts)
    features = _select_features(sample)

    def match_features(texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.sightings(features)
        return [
            to_struct_list_array(
                sentences.text[sentence_idx],
                len(texts),
                sentence=sentence_idx,
                cue=feature_idx,
            )
        ]

    schema = "sightings array<struct<sentence: int, cue: int>>"
    bags = _Bags.of(
        with_text_columns(sample, match_features, schema)
        .drop("text")
        .toArrow()
        .sort_by("ticket")
    )
    weights = np.full(len(features), 0.5)
    leak_hazard = 0.01
    for penalty in _L1_PENALTIES:
        weights, leak_hazard = _fit(
            bags.only(weights > 0), weights, leak_hazard, penalty
        )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], float(-np.expm1(-leak_hazard))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each document's ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``offending``.

    ``offending`` lists the sentences that reach the threshold and always includes a toxic document's
    top-scoring one. Each has its ``score`` and the half-open code point range from its first letter to its last.
    A null or empty text scores ``model.leak``. Scores depend only on the row's text, and empty input
    returns no rows. Other columns are preserved unless they share a name with an output column.
    """

    def score_batch(texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.sightings(model.cues)
        hazard = _hazard(
            np.bincount(sentence_idx, model.weights[feature_idx], len(sentences.text))
        )
        text_score = 1 - (1 - model.leak) * np.exp(
            -np.bincount(sentences.text, hazard, len(texts))
        )
        sentence_score = -np.expm1(-hazard)
        max_score = np.zeros(len(texts))
        np.maximum.at(max_score, sentences.text, sentence_score)
        cutoff = np.where(
            text_score >= threshold, np.minimum(max_score, threshold), threshold
        )
        is_offending = (sentence_score > 0) & (sentence_score >= cutoff[sentences.text])
        spans = {
            "start": sentences.start[is_offending],
            "end": sentences.end[is_offending],
            "score": sentence_score[is_offending],
        }
        return [
            text_score,
            text_score >= threshold,
            to_struct_list_array(sentences.text[is_offending], len(texts), **spans),
        ]

    schema = "score double, predicted int, offending array<struct<start: bigint, end: bigint, score: double>>"
    return with_text_columns(docs, score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(wrapped, model, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


class _Sentences:
    """Sentences in a batch of texts, each with its ``text`` index and ``start`` and ``end`` offsets in that text."""

    def __init__(self, texts: pa.Array):
        code_points = CodePointBatch(texts)
        self._folded = code_points.folded
        word_boundaries = np.flatnonzero(np.diff(code_points.folded > 0)) + 1
        self._word_starts = word_boundaries[::2]
        self._word_ends = word_boundaries[1::2]
        is_first_word = mark_run_starts(
            np.searchsorted(
                np.flatnonzero(np.isin(code_points.points, _SENTENCE_ENDS)),
                self._word_starts,
            )
        )
        self._sentence_of_word = np.cumsum(is_first_word) - 1
        self.text = (
            np.searchsorted(
                code_points.text_starts, self._word_starts[is_first_word], "right"
            )
            - 1
        )
        self.start = (
            self._word_starts[is_first_word] - code_points.text_starts[self.text]
        )
        self.end = (
            self._word_ends[np.roll(is_first_word, -1)]
            - code_points.text_starts[self.text]
        )

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence indices and feature hashes per n-gram length. A word's end boundary counts as a character."""
        n_letters = self._word_ends - self._word_starts
        is_unspaced = (
            np.maximum.reduceat(self._folded, self._word_starts) >= _FIRST_UNSPACED
        )
        n_starts = np.where(is_unspaced | (n_letters > _LONGEST_CUE), n_letters, 1)
        word_idx = sizes_to_segment_ids(n_starts)
        starts = concat_ranges(self._word_starts, n_starts)
        hashes = np.zeros(len(word_idx), np.int64)
        for length in range(1, _LONGEST_CUE + 1):
            letter = self._folded[starts + length - 1]
            hashes = mix64(hashes + letter)
            if length >= _SHORTEST_CUE:
                yield self._sentence_of_word[word_idx], hashes
            elif length == _SHORTEST_CUE - 1:
                yield self._sentence_of_word[
                    word_idx[letter >= _FIRST_IDEOGRAPH]
                ], hashes[letter >= _FIRST_IDEOGRAPH]
            can_extend = letter > 0
            if length == _LONGEST_INNER_CUE:
                can_extend &= starts == self._word_starts[word_idx]
            word_idx = word_idx[can_extend]
            starts = starts[can_extend]
            hashes = hashes[can_extend]

    def sightings(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of ``features``, sorted by sentence."""
        prefilter = np.zeros(1 << 20, bool)
        prefilter[features & 0xFFFFF] = True
        matches = []
        for sentence_idx, hashes in self.cues():
            candidates = np.flatnonzero(prefilter[hashes & 0xFFFFF])
            feature_idx = np.searchsorted(features[:-1], hashes[candidates])
            matches.append(
                np.stack([sentence_idx[candidates], feature_idx])[
                    :, features[feature_idx] == hashes[candidates]
                ]
            )
        sentence_idx, feature_idx = np.concatenate(matches, axis=1)
        order = np.argsort(sentence_idx, kind="stable")
        return sentence_idx[order], feature_idx[order]


def _select_features(sample: DataFrame) -> np.ndarray:
    """Select features associated with the toxic label by a document-level G-test. The sample size bounds their count."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sentences, is_toxic = (
                _Sentences(batch["text"]),
                batch["label"].to_numpy() == 1,
            )
            for sentence_idx, hashes in sentences.cues():
                features, feature_idx = np.unique(hashes, return_inverse=True)
                feature_idx, text_idx = np.divmod(
                    distinct(feature_idx * len(batch) + sentences.text[sentence_idx]),
                    len(batch),
                )
                toxic, clean = (
                    np.bincount(
                        feature_idx[is_toxic[text_idx] == label],
                        minlength=len(features),
                    )
                    for label in (True, False)
                )
                yield pa.record_batch({"cue": features, "toxic": toxic, "clean": clean})

    def log_likelihood(toxic: str | int, clean: str | int) -> str:
        """Build the SQL expression for the log-likelihood of these document counts at their observed toxic rate."""
        return " + ".join(
            f"if({n} > 0, ({n}) * ln(({n}) / ({toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )

    absent_counts = f"{n_toxic} - toxic", f"{n_clean} - clean"
    selected = (
        sample.mapInArrow(count_documents, "cue bigint, toxic bigint, clean bigint")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            f"toxic * ({absent_counts[0]} + {absent_counts[1]}) > {_LEAST_LIFT} * ({absent_counts[0]}) * (toxic + clean)"
        )
        .selectExpr(
            "cue",
            f"2 * ({log_likelihood('toxic', 'clean')} + {log_likelihood(*absent_counts)} - ({log_likelihood(n_toxic, n_clean)})) AS evidence",
        )
        .filter(f"evidence >= {_LEAST_EVIDENCE}")
        .select("cue")
    )
    return np.sort(store(selected, "cues").toArrow()["cue"].to_numpy())


class _Bags(NamedTuple):
    """Labelled documents as bags of sentences. Only sentences with at least one feature are included."""

    is_toxic: np.ndarray
    bag_of_sentence: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Bags":
        matches = table["sightings"].combine_chunks()
        bag_idx = sizes_to_segment_ids(matches.value_lengths().to_numpy())
        sentence_idx, feature_idx = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        is_new_sentence = mark_run_starts(bag_idx, sentence_idx)
        return cls(
            table["label"].to_numpy() == 1,
            bag_idx[is_new_sentence],
            np.cumsum(is_new_sentence) - 1,
            feature_idx,
        )

    def only(self, feature_mask: np.ndarray) -> "_Bags":
        """Return the bags restricted to the features selected by ``feature_mask``."""
        match_mask = feature_mask[self.cue]
        sentences, sentence_idx = np.unique(
            self.sentence[match_mask], return_inverse=True
        )
        return self._replace(
            bag_of_sentence=self.bag_of_sentence[sentences],
            sentence=sentence_idx,
            cue=self.cue[match_mask],
        )


def _hazard(weight_sum: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - P(sentence is toxic))`` from a sentence's summed weights. It is additive over a document."""
    return np.logaddexp(0, _BIAS + weight_sum) - np.logaddexp(0, _BIAS)


def _fit(
    bags: _Bags, weights: np.ndarray, leak_hazard: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus ``penalty`` times the sum of the weights (L1), using projected Adam."""
    params = np.append(weights, np.log(leak_hazard))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        weight_sum = np.bincount(bags.sentence, params[bags.cue])
        leak_hazard = np.exp(params[-1])
        hazard = leak_hazard + np.bincount(
            bags.bag_of_sentence, _hazard(weight_sum), len(bags.is_toxic)
        )
        hazard_grad = np.where(bags.is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        sentence_grad = hazard_grad[bags.bag_of_sentence] / (
            1 + np.exp(-_BIAS - weight_sum)
        )
        feature_grad = np.bincount(bags.cue, sentence_grad[bags.sentence], len(weights))
        # Regularize the leak with a pseudo-count of one clean document.
        gradient = np.append(
            feature_grad + penalty, (hazard_grad.sum() + 1) * leak_hazard
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params -= _STEP_SIZE * min(1, 2 - 2 * step / _STEPS) * direction
        params = np.append(
            np.maximum(params[:-1], 0), max(params[-1], -np.log(len(bags.is_toxic) + 2))
        )
    return params[:-1], float(np.exp(params[-1]))
