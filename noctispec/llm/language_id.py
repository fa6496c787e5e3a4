"""Language identification from averaged subword embeddings (based on Joulin et al., 2016).

A subword is a character n-gram of length one to four within a word, including its two boundaries. A text
is represented by the mean embedding of its hashed subwords and classified with a linear softmax layer.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import sizes_to_offsets, distinct, segment_sums
from noctispec.llm.batches import Columns, pieces, with_text_columns
from noctispec.llm.letters import CodePointBatch
from noctispec.llm.sampling import sample_training_data

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Range of span sizes, in subwords. Training splits texts into spans so the model also handles short texts.
_SPAN_SIZES = 32, 2048
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    The output layer is linear, so it is premultiplied into the embeddings: ``logits`` has a row
    per language and a column per hash bucket. A text of ``n`` subwords has its mean logits scaled by
    ``sharpness * n / (n + half_evidence)``, and is rejected if its top probability is below ``threshold``.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.5

    def mean_logits(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of mean logits for each segment of subwords delimited by ``offsets``."""
        sums = np.column_stack(
            [segment_sums(row[buckets], offsets, np.float64) for row in self.logits]
        )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def probabilities(
        self, mean_logits: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language for each row."""
        scale = (
            self.sharpness * n_subwords / np.maximum(n_subwords + self.half_evidence, 1)
        )
        return _softmax(mean_logits * scale[:, None])


def train_language_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    dimensions: int = 16,
    steps: int = 20_000,
    epochs: int = 50,
    learning_rate: float = 1.0,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, using a sample of at most ``max_rows`` texts and ``max_bytes``.

    Four fifths of the sample train the model by stochastic gradient descent, in whole epochs, until
    it reaches ``steps`` updates or ``epochs`` epochs, whichever comes first. The holdout set is used to
    calibrate the probabilities and pick the lowest threshold at which accepted texts reach ``precision``.

    Rows with a null are ignored, as is any text that would take up over a quarter of the sample. Duplicate
    rows count once. Empty input returns a model with no languages. Other columns are not read.
    """
    examples = labelled.select(
        "text", F.col("lang").cast("string").alias("label")
    ).filter(F.col("text").rlike(r"\p{L}"))
    sample = (
        sample_training_data(examples, max_rows, max_bytes, balanced=True)
        .toArrow()
        .sort_by("ticket")
    )
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True

    rng = np.random.default_rng(seed)
    output_weights = rng.standard_normal((len(languages), dimensions), np.float32)
    logits = _run_sgd(
        texts.filter(~is_holdout),
        labels[~is_holdout],
        output_weights,
        steps,
        epochs,
        learning_rate,
        rng,
    )
    model = LanguageModel(tuple(languages), logits)
    return (
        _calibrate_model(
            model, texts.filter(is_holdout), labels[is_holdout], precision, rng
        )
        if is_holdout.any()
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language (``lang_pred``), its probability (``score``) and a ``rejected`` flag.

    A rejected text keeps its top prediction, which is unreliable. A text that is null or has no letters
    is labelled ``und`` with score 0 and rejected, as is every text if the model has no languages. Ties go
    to the first language in code point order. Each row is classified from its text alone, and empty
    input returns no rows. Other columns are preserved unless their names collide with the added ones.
    """

    def predict(texts: pa.Array) -> Columns:
        if not model.languages:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        buckets, offsets = _hash_subwords(texts)
        probabilities = model.probabilities(
            model.mean_logits(buckets, offsets), np.diff(offsets)
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(model.languages)
        )
        scores = probabilities.max(axis=1) * has_letter
        return [
            pa.array([*model.languages, UNDETERMINED]).take(predictions),
            scores,
            scores < model.threshold,
        ]

    return with_text_columns(
        docs, predict, "lang_pred string, score double, rejected boolean"
    )


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all subwords in text order, and each text's offset into them."""
    code_points = CodePointBatch(texts)
    n = len(code_points.folded)
    folded = np.append(code_points.folded, np.zeros(_MAX_SUBWORD_LENGTH, np.uint32))
    is_letter = folded > 0
    buckets = np.empty((n, _MAX_SUBWORD_LENGTH), np.uint32)
    is_valid = np.empty((n, _MAX_SUBWORD_LENGTH), bool)
    hashes = np.ones(n, np.uint32)
    n_valid = np.zeros(n, np.uint8)
    has_letter = np.zeros(n, bool)
    within_word = np.ones(n, bool)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + folded[shift : shift + n]) * _HASH_MULTIPLIER
        has_letter |= is_letter[shift : shift + n]
        buckets[:, shift], is_valid[:, shift] = (
            hashes >> (32 - _BUCKET_BITS),
            has_letter & within_word,
        )
        n_valid += has_letter & within_word
        if shift:
            within_word &= is_letter[shift : shift + n]
    return buckets.ravel()[is_valid.ravel()].astype(np.intp), sizes_to_offsets(
        segment_sums(n_valid, code_points.text_starts - 1)
    )


def _split_random_spans(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into randomly sized spans, returning the span offsets and each span's text index."""
    sizes = np.exp(
        rng.uniform(*np.log(_SPAN_SIZES), offsets[-1] // _SPAN_SIZES[0])
    ).astype(np.int64)
    span_offsets = distinct(
        np.concatenate([offsets, np.minimum(np.cumsum(sizes), offsets[-1])])
    )
    return span_offsets, np.searchsorted(offsets, span_offsets[:-1], "right") - 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    output_weights: np.ndarray,
    steps: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize the log loss by SGD, one span at a time, with a learning rate that decays linearly to zero."""
    # Initialize embeddings to zero so that subwords unseen in training favour no language.
    embeddings = np.zeros((1 << _BUCKET_BITS, output_weights.shape[1]), np.float32)
    chunks = list(pieces(texts))
    spans_per_epoch = sum(
        len(_split_random_spans(_hash_subwords(texts[chunk])[1], rng)[1])
        for chunk in chunks
    )
    n_epochs = min(math.ceil(steps / max(spans_per_epoch, 1)), epochs)
    schedule = chunks * n_epochs
    for chunk_index, chunk in enumerate(schedule):
        buckets, offsets = _hash_subwords(texts[chunk])
        span_offsets, text_indices = _split_random_spans(offsets, rng)
        span_labels = labels[chunk][text_indices]
        step_sizes = learning_rate * (
            1
            - np.linspace(
                chunk_index, chunk_index + 1, len(text_indices), False, dtype=np.float32
            )
            / len(schedule)
        )
        for span, step_size in zip(rng.permutation(len(text_indices)), step_sizes):
            subwords, counts = np.unique(
                buckets[span_offsets[span] : span_offsets[span + 1]], return_counts=True
            )
            frequencies = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings[subwords]
            mean_embedding = frequencies @ vectors
            error = _softmax(output_weights @ mean_embedding)
            error[span_labels[span]] -= 1
            embeddings[subwords] = vectors - np.outer(
                frequencies, step_size * error @ output_weights
            )
            output_weights -= np.outer(step_size * error, mean_embedding)
    return np.einsum("ld,bd->lb", output_weights, embeddings)


def _calibrate_model(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the logit scale on holdout texts and their spans, then fit the threshold on the full texts."""
    text_examples, span_examples = [], []
    for chunk in pieces(texts):
        buckets, offsets = _hash_subwords(texts[chunk])
        span_offsets, text_indices = _split_random_spans(offsets, rng)
        text_examples.append(
            (model.mean_logits(buckets, offsets), np.diff(offsets), labels[chunk])
        )
        span_examples.append(
            (
                model.mean_logits(buckets, span_offsets),
                np.diff(span_offsets),
                labels[chunk][text_indices],
            )
        )
    logits, n_subwords, true_labels = map(
        np.concatenate, zip(*text_examples, *span_examples)
    )

    def log_loss(candidate: LanguageModel) -> float:
        """Return the log loss, with one pseudo-example of label smoothing to avoid overconfidence on error-free samples."""
        losses = -np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        return losses[np.arange(len(true_labels)), true_labels].sum() + losses.mean()

    grid = product(2 ** np.arange(-2, 3.1, 0.25), (0, 8, 32, 128, 512))
    model = min(
        (replace(model, sharpness=float(a), half_evidence=b) for a, b in grid),
        key=log_loss,
    )

    probabilities = model.probabilities(
        logits[: len(labels)], n_subwords[: len(labels)]
    )
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    n_accepted = np.flatnonzero(
        np.append(0, np.cumsum(is_correct))
        >= precision * np.arange(len(is_correct) + 1)
    )[-1]
    max_rejected_score = np.append(probabilities.max(axis=1)[confidence_order], 0)[
        n_accepted
    ]
    return replace(
        model, threshold=max(model.threshold, math.nextafter(max_rejected_score, 2))
    )
