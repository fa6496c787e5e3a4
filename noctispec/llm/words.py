"""Word tokenization, as a Spark expression and as a vectorized batch operation inside a task."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
)

# Both token patterns use only ASCII delimiters, so they also work on UTF-8 bytes.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LONG_WORD_BYTES = 32


def split_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. A null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(WHITESPACE_TOKEN_PATTERN), 0
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` begins at byte ``text_starts[j]``, is
    followed by one space, and contains the words from ``bounds[j]`` up to ``bounds[j + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array,
        pattern: str = WHITESPACE_TOKEN_PATTERN,
        lower: bool = False,
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that an 8-byte read at the start of any word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if lower else data
        word_byte_table = bytes(
            re.match(pattern, chr(byte)) is not None for byte in range(256)
        )
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        lengths = self.ends - self.starts
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        hashes = mix64(lengths)
        pending = np.arange(len(self))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            word_bytes = int64_view[self.starts[pending] + offset] << (
                8 * np.maximum(8 - remaining, 0)
            )
            hashes[pending] = mix64(hashes[pending] ^ word_bytes)
            pending = pending[remaining > 8]
        hashes.view(np.uint64)[pending] = np.array(
            [
                xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
                for i in pending
            ],
            np.uint64,
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return sizes_to_segment_ids(n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )
