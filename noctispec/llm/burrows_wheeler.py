"""Repeated substring detection within a shard, using the Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from noctispec.llm.arrays import (
    mark_run_starts,
    sizes_to_segment_ids,
    concat_ranges,
    runs,
    stable_argsort,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    rank, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_pairs = rank * (rank.max() + 1)
        rank_pairs[:-prefix_length] += rank[prefix_length:]
        order = stable_argsort(rank_pairs)
        is_new_rank = mark_run_starts(rank_pairs[order])
        if is_new_rank.all():
            return order
        rank[order] = np.cumsum(is_new_rank)
        prefix_length *= 2


class BurrowsWheelerTransform:
    """A Burrows-Wheeler transform: row ``i`` holds the symbol preceding the ``i``-th smallest suffix.

    Suffixes with a common prefix occupy a half-open *interval* of rows, ``[low, high)``.
    Duplicated text produces runs of equal symbols, so intervals are searched by run instead of by row.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_rows = len(symbols)
        self._one_longer = np.empty(self.n_rows, np.int64)
        self._one_longer[stable_argsort(symbols)] = np.arange(self.n_rows)

        is_run_start = mark_run_starts(symbols)
        self._run_of_row = np.cumsum(is_run_start) - 1
        self._run_bounds = np.append(np.flatnonzero(is_run_start), self.n_rows)
        run_symbols = symbols[is_run_start]
        run_order = stable_argsort(run_symbols)
        same_symbol = ~mark_run_starts(run_symbols[run_order])[1:]
        prev_runs = run_order[:-1][same_symbol]
        next_runs = run_order[1:][same_symbol]
        self._previous_alike = np.full(len(run_order), -1)
        self._next_alike = np.full(len(run_order), len(run_order))
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend_backward(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one backward search step to disjoint intervals, returning a new interval for each preceding symbol."""
        first_run = self._run_of_row[low]
        last_run = self._run_of_row[high - 1]
        interval = sizes_to_segment_ids(last_run - first_run + 1)
        run = concat_ranges(first_run, last_run - first_run + 1)
        is_first = self._previous_alike[run] < first_run[interval]
        is_last = self._next_alike[run] > last_run[interval]
        first_rows = np.maximum(
            self._run_bounds[run[is_first]], low[interval[is_first]]
        )
        last_rows = (
            np.minimum(self._run_bounds[run[is_last] + 1], high[interval[is_last]]) - 1
        )
        # The new intervals are also disjoint, so sorting starts and ends separately pairs them correctly.
        return (
            np.sort(self._one_longer[first_rows]),
            np.sort(self._one_longer[last_rows]) + 1,
        )

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, with values capped at ``limit``.

        Uses breadth-first search: step ``n`` holds the intervals of strings of length ``n + 1``. If an
        interval ends at an unvisited row, that row's LCP is ``n``. Only those intervals are extended,
        so each row is assigned once. Rows that are never visited have an LCP of at least ``limit``.
        """
        lcp = np.full(self.n_rows + 1, limit)
        lcp[0] = 0
        low, high = np.array([0]), np.array([self.n_rows])
        for length in range(limit):
            low, high = self.extend_backward(low, high)
            unvisited = lcp[high] == limit
            low, high = low[unvisited], high[unvisited]
            lcp[high] = length
        return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return a mask over each segment's sliding windows, true where the same bytes occur earlier in ``data``.

    Each segment must be at least ``window_bytes`` long. A unique sentinel is appended to each one,
    so matches cannot cross segment boundaries.
    """
    n_segments = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + n_segments, offsets[1:], np.arange(n_segments)
    )
    suffixes = suffix_array(symbols)
    starts, sizes = runs(
        BurrowsWheelerTransform(symbols[suffixes - 1]).common_prefixes(window_bytes)
        < window_bytes
    )
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffixes] = suffixes > np.repeat(
        np.minimum.reduceat(suffixes, starts), sizes
    )
    return is_repeat[
        concat_ranges(
            offsets[:-1] + np.arange(n_segments), np.diff(offsets) - window_bytes + 1
        )
    ]
