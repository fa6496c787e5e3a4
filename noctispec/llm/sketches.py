"""Shingle sets, bottom-k sketches, and pairwise comparison of a bounded number of sets within a task."""

import math
import sys
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from noctispec.llm.arrays import (
    sizes_to_offsets,
    distinct,
    segment_sums,
    concat_ranges,
    rolling_hashes,
)
from noctispec.llm.words import Words


@dataclass(frozen=True)
class Resemblance:
    """Near-duplicate criterion: two texts' shingle sets have a Jaccard similarity of at least ``threshold``.

    A set's sketch is its ``sketch_size`` smallest hashes. The smallest hashes of two merged sketches are a
    sample of the sets' union; a pair is a candidate if at least ``min_agreement`` of those are in both.
    """

    shingle_words: int
    threshold: Fraction
    sketch_size: int
    min_agreement: int

    @classmethod
    def missing_at_most(
        cls,
        max_miss_rate: float,
        shingle_words: int,
        threshold: float,
        sketch_size: int,
    ) -> "Resemblance":
        """Build the strictest filter whose false negative rate at the threshold is at most ``max_miss_rate``."""
        if shingle_words < 1 or not 0 < threshold <= 1 or not 1 <= sketch_size <= 1024:
            raise ValueError(
                "shingles need a word, the threshold must be in (0, 1] and sketches hold 1 to 1024 values"
            )
        k, p = sketch_size, threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        min_agreement = sum(tail <= max_miss_rate for tail in binomial_cdf)
        if not min_agreement:
            raise ValueError(
                f"sketches of {k} values miss more than {max_miss_rate} of the pairs at similarity {p}"
            )
        return cls(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            sketch_size,
            min_agreement,
        )

    def unabridged(self) -> "Resemblance":
        """Return a copy for indexing, whose sketches retain every hash."""
        return replace(self, sketch_size=sys.maxsize, min_agreement=sys.maxsize)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, sorted. A text shorter than a shingle counts as one shingle."""
        words = Words(texts, lower=True)
        hashes, n = words.hashes(), self.shingle_words
        shingles = rolling_hashes(hashes, n)
        return [
            (
                distinct(shingles[start : end - n + 1])
                if end - start >= n
                else rolling_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ]

    def is_reached(self, overlap, size_sum):
        """Check whether sets with this overlap and summed size meet the threshold. Accepts arrays or Spark columns."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def needed_agreement(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return how many sketch values each set must share with a candidate. Small sets are retained in full."""
        return np.minimum(
            self.min_agreement,
            -(-set_sizes * self.threshold.numerator // self.threshold.denominator),
        )

    def link(self, nodes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the smallest node in its connected component of near-duplicates.

        Sets must be non-empty. Sets with the same node start out connected, and connected sets are not compared.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        bounds = sizes_to_offsets(sizes)
        positions = np.arange(self.sketch_size)
        # Codes preserve hash order, and one extra code pads the sketches of small sets.
        values, codes, set_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        sketches = np.where(
            positions < sizes[:, None],
            codes.take(bounds[:-1, None] + positions, mode="clip"),
            len(values),
        )
        n_shared = segment_sums(set_counts[codes] > 1, bounds)
        min_matches = self.needed_agreement(sizes)
        in_current = np.zeros(len(values) + 1, bool)
        component = nodes.copy()
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
            candidates = candidates[
                self.is_reached(
                    np.minimum(n_shared[i], n_shared[candidates]),
                    sizes[i] + sizes[candidates],
                )
            ]
            if not len(candidates):
                continue
            current_codes = codes[bounds[i] : bounds[i + 1]]
            in_current[current_codes[: self.sketch_size]] = True
            in_both = in_current[sketches[candidates]]
            rank_in_union = (
                positions
                + np.searchsorted(sketches[i], sketches[candidates], "right")
                - in_both.cumsum(axis=1)
            )
            candidates = candidates[
                (in_both & (rank_in_union < self.sketch_size)).sum(axis=1)
                >= min_matches[i]
            ]

            in_current[current_codes] = True
            overlap = segment_sums(
                in_current[codes[concat_ranges(bounds[candidates], sizes[candidates])]],
                sizes_to_offsets(sizes[candidates]),
            )
            in_current[current_codes] = False
            linked = component[
                np.append(
                    candidates[self.is_reached(overlap, sizes[i] + sizes[candidates])],
                    i,
                )
            ]
            component[np.isin(component, linked)] = linked.min()
        return component
