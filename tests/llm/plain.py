"""Single-machine reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations

import xxhash


def words(text, lower=False, pattern=r"[^\x20\x09-\x0D]+"):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def windows(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def to_ranges(positions):
    """Collapse a set of integers into half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return tuple(zip(starts, ends))


def near_duplicates(rows, shingle_words, threshold_percent=80):
    """Return each row's ID, shingle count, component and keep flag, using all-pairs Jaccard similarity."""
    tokenised = [words(text, lower=True) for _, text in rows]
    shingle_sets = [
        set(windows(tokens, min(shingle_words, len(tokens)))) if tokens else set()
        for tokens in tokenised
    ]
    component = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if doc_id is not None and shingles
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        overlap = len(a & b)
        if (
            100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
            and component[id_a] != component[id_b]
        ):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (i, len(shingles), component[i], component[i] == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def repeated_passages(rows, window):
    """Return each row's ID, word count, removed ranges and remaining words after passage deduplication."""
    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(words(text), window):
            first_doc_id.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, window))
            if doc_id is not None and first_doc_id[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(window)}
        result.append(
            (
                doc_id,
                len(tokens),
                to_ranges(removed),
                tuple(w for i, w in enumerate(tokens) if i not in removed),
            )
        )
    return result


def repeated_bytes(rows, length):
    """Return each row's ID, byte count, removed ranges and remaining bytes after substring deduplication."""

    def sort_key(row):
        return row[0], int.from_bytes(
            xxhash.xxh64_digest(row[1].encode(), seed=42), signed=True
        )

    seen, duplicate_offsets = set(), defaultdict(set)
    for row in sorted({row for row in rows if None not in row}, key=sort_key):
        data = row[1].encode()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_offsets[row].update(range(start, start + length))
            seen.add(data[start : start + length])
    encoded = [
        (row[0], (row[1] or "").encode(), duplicate_offsets[row]) for row in rows
    ]
    return [
        (
            doc_id,
            len(data),
            to_ranges(removed),
            bytes(byte for i, byte in enumerate(data) if i not in removed),
        )
        for doc_id, data, removed in encoded
    ]


def terms(text):
    return words(text, True, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def source_divergence(rows, min_documents, smoothing, top_terms):
    """Rank source pairs and overrepresented terms for (text, language, source) rows, using dense term distributions."""

    def term_distribution(counts, vocabulary):
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + smoothing) // max(total, 1)
            for term in vocabulary
        }

    def chi_square(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_descending(scores):
        sorted_names = sorted(scores, key=lambda name: (-scores[name], name.encode()))
        return [(name, scores[name], rank) for rank, name in enumerate(sorted_names, 1)]

    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        doc_freqs[lang or ""].update(set(terms(text)))
        counts[lang or ""][source or ""].update(terms(text))
    ranked_pairs, ranked_terms = [], []
    for lang, counts_by_source in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = term_distribution(sum(counts_by_source.values(), Counter()), vocabulary)
        distributions = {
            source: term_distribution(term_counts, vocabulary)
            for source, term_counts in counts_by_source.items()
        }
        for source, p in distributions.items():
            divergences = {
                other: sum(
                    chi_square(p[t], distributions[other][t]) for t in vocabulary
                )
                for other in distributions
                if other != source
            }
            term_scores = {
                t: chi_square(p[t], q[t])
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > q[t]
            }
            ranked_pairs += [
                (lang, source, *entry) for entry in rank_descending(divergences)
            ]
            ranked_terms += [
                (lang, source, *entry)
                for entry in rank_descending(term_scores)[:top_terms]
            ]
    return ranked_pairs, ranked_terms


def find_nearest_centroid(vector, centroids):
    """Return the squared distance to the nearest centroid and its index."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def k_means(rows, n_clusters, dimensions, n_iterations, scale, seed):
    """Run brute-force k-means. Return each valid row's ID, squared distance and cluster, plus the centroids."""
    vectors = [
        (vec_id, [math.floor(scale * x) for x in embedding])
        for vec_id, embedding in rows
        if len(embedding or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled = sorted(
        (i is None, hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), vector)
        for i, vector in vectors
    )
    centroids = [vector for *_, vector in shuffled[:n_clusters]]
    for _ in range(n_iterations):
        clusters = defaultdict(list)
        for _, vector in vectors:
            clusters[find_nearest_centroid(vector, centroids)[1]].append(vector)
        for cluster, members in clusters.items():
            centroids[cluster] = [
                sum(component) // len(members) for component in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in vectors
    ], centroids


def contamination(rows, benchmark_items, window=10):
    """Return each row's ID, word count, contaminated ranges and matching benchmark item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in benchmark_items:
        tokens = words(text, True, pattern)
        for ngram in windows(tokens, min(window, len(tokens))) if tokens else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, text in rows:
        tokens = words(text, True, pattern)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        result.append(
            (
                doc_id,
                len(tokens),
                to_ranges(matched_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return result


def cross_entropies(rows, order, min_count, prior):
    """Return the leave-one-out cross-entropy of each (text, is_target) row under the target and background models."""
    tokenised = [words(text, lower=True) for text, _ in rows]
    target_counts = Counter(
        word
        for tokens, (_, is_target) in zip(tokenised, rows)
        if is_target
        for word in tokens
    )
    vocabulary = {word for word, count in target_counts.items() if count >= min_count}
    sequences = [
        (
            ["<s>", *(w if w in vocabulary else "<?>" for w in tokens), "</s>"]
            if tokens
            else []
        )
        for tokens in tokenised
    ]

    def extract_ngrams(tokens):
        return [
            (tuple(tokens[i - n : i]), tokens[i])
            for i in range(1, len(tokens))
            for n in range(min(order, i + 1))
        ]

    def count_ngrams(docs):
        ngrams = [ngram for tokens in docs for ngram in extract_ngrams(tokens)]
        return Counter(ngrams), Counter(context for context, _ in ngrams)

    target = count_ngrams(
        tokens for tokens, (_, is_target) in zip(sequences, rows) if is_target
    )
    background = count_ngrams(sequences)

    def cross_entropy(tokens, model, held_out, scale):
        bits = 0
        for i in range(1, len(tokens)):
            probability = 1 / (len(vocabulary) + 2)
            for n in range(min(order, i + 1)):
                context = tuple(tokens[i - n : i])
                prior_weight = prior if n else len(vocabulary) + 2
                ngram_count = scale * (
                    model[0][context, tokens[i]] - held_out[0][context, tokens[i]]
                )
                context_count = scale * (model[1][context] - held_out[1][context])
                probability = (ngram_count + prior_weight * probability) / (
                    context_count + prior_weight
                )
            bits -= math.log2(probability)
        return bits / (len(tokens) - 1) if tokens else None

    scale = target[1][()] / max(background[1][()], 1)
    return [
        (
            cross_entropy(
                tokens, target, count_ngrams([tokens] if is_target else []), 1
            ),
            cross_entropy(tokens, background, count_ngrams([tokens]), scale),
        )
        for tokens, (_, is_target) in zip(sequences, rows)
    ]


def mix_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget to sources by weight, redistributing any excess until no source exceeds its cap."""
    targets = dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        remaining = budget * sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped
        )
        shares = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        targets |= {
            source: min(share, max_epochs * sizes[source])
            for source, share in shares.items()
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        }
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


def quality_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated = {
        start + i
        for start, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def folded(text):
    """Lowercase the text and replace every character that is not a letter or combining mark with a space."""
    return "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )


def language_probabilities(text, model):
    """Return the probability of each of the model's languages, hashing one subword at a time."""
    buckets = []
    for word in folded(text).split():
        code_points = [0, *map(ord, word), 0]
        for subword in (
            ngram
            for length in range(1, 5)
            for ngram in windows(code_points, length)
            if any(ngram)
        ):
            buckets.append(
                reduce(
                    lambda acc, code_point: (acc + code_point) * 0x9E3779B1 % 2**32,
                    subword,
                    1,
                )
                >> 15
            )
    scale = model.sharpness / (len(buckets) + model.half_evidence)
    logits = [scale * math.fsum(row[buckets].tolist()) for row in model.logits]
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return {
        language: value / sum(exp_logits)
        for language, value in zip(model.languages, exp_logits)
    }


def toxicity(text, cue_weights, leak):
    """Score a text as a noisy-OR over its sentences, given cue weights. A space in a cue matches the end of a word."""
    p_non_toxic = 1 - leak
    for sentence in re.split("[.!?\n。！？]", text or ""):
        score = 0
        for word in folded(sentence).split():
            for start in range(
                len(word) if len(word) > 12 or max(word) >= "\u0e00" else 1
            ):
                score += sum(
                    weight
                    for cue, weight in cue_weights.items()
                    if f"{word} ".startswith(cue, start)
                )
        p_non_toxic *= (1 + math.exp(-1.5)) / (1 + math.exp(score - 1.5))
    return 1 - p_non_toxic


def auc(scores_and_labels):
    """Return the ROC AUC: the probability that a positive example scores above a negative one."""
    positive, negative = (
        [s for s, label in scores_and_labels if label == cls] for cls in (1, 0)
    )
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (
        len(positive) * len(negative)
    )
