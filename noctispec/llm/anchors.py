"""Content-defined anchors (minimizers; Roberts et al., 2004) for matching identical byte strings."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from noctispec.llm.arrays import mark_run_starts, mix64, runs

# Hash bytes in chunks that fit in the CPU cache.
_STRETCH_BYTES = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Parallel arrays describing the anchors of one chunk.

    ``part`` is the anchor's segment index and ``key`` is its hash. It is selected by ``n_windows``
    consecutive windows, starting at offset ``first`` in the segment. ``is_new`` is false if it was
    already emitted as the last anchor of the previous chunk.
    """

    part: np.ndarray
    key: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    is_new: np.ndarray


def find_anchors(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[Anchors]:
    """Yield the anchors of each segment of ``data`` in order, one chunk at a time.

    A window is ``window_bytes`` consecutive bytes of one segment. Its anchor is the substring of length
    ``anchor_bytes`` with the smallest hash (leftmost on ties), so identical windows have identical anchors.
    """
    position_mask = np.uint64((1 << (_STRETCH_BYTES + window_bytes).bit_length()) - 1)
    last_position = -1
    for offset in range(0, len(data) - window_bytes + 1, _STRETCH_BYTES):
        chunk = data[offset : offset + _STRETCH_BYTES + window_bytes - 1].astype(
            np.uint64
        )
        hashes = _sliding_reduce(_combine_hashes, chunk, anchor_bytes) * np.uint64(
            _HASH_BASE
        )
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            lambda left, right, _: np.minimum(left, right),
            packed,
            window_bytes - anchor_bytes + 1,
        )
        run_starts, run_lengths = runs(mark_run_starts(minimizers))
        positions = offset + (minimizers[run_starts] & position_mask).astype(np.int64)

        # Exclude windows that cross a segment boundary.
        segment_ids = np.searchsorted(bounds, positions, "right") - 1
        starts = np.maximum(offset + run_starts, bounds[segment_ids])
        ends = np.minimum(
            offset + run_starts + run_lengths,
            bounds[segment_ids + 1] - window_bytes + 1,
        )
        columns = (
            segment_ids,
            mix64(hashes[positions - offset]),
            starts - bounds[segment_ids],
            ends - starts,
            positions != last_position,
        )
        yield Anchors(*(column[starts < ends] for column in columns))
        last_position = positions[starts < ends].max(initial=-1)


def _combine_hashes(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, distance, 1 << 64)) + right


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    values: np.ndarray,
    length: int,
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeated doubling. The combined halves may overlap."""
    window_size = 1
    while window_size < length:
        distance = min(window_size, length - window_size)
        values = combine(values[:-distance], values[distance:], distance)
        window_size += distance
    return values
