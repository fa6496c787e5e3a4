import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noctispec.llm import anchors, repeated_bytes
from noctispec.llm.arrays import sizes_to_offsets
from noctispec.llm.burrows_wheeler import (
    BurrowsWheelerTransform,
    find_repeated_windows,
    suffix_array,
)
from noctispec.llm.repeated_bytes import find_repeated_bytes, remove_repeated_bytes
from tests.llm import plain
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    TINY_SIZING,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, max_examples=300, derandomize=True
)


def make_repeated_byte_rows():
    """Generate repeats just below, at and above 100 bytes, within a document, across a document boundary and mid-character."""
    passage = make_random_text("passage", 80)
    line = make_random_text("line", 30)[:90]
    boundary_text = make_random_text("seam", 60)
    pairs = [
        f"{delimiter}{make_random_text(length, 40)[:length]}{delimiter}"
        for length in (99, 100, 101)
        for delimiter in "<>"
    ]
    texts = [
        *pairs,
        *(
            f"{make_random_text(i, 9)} {passage} {make_random_text(-i, 9)}"
            for i in range(60)
        ),
        *(
            f"{make_random_text(f'before {i}', 12)}{line}{make_random_text(f'after {i}', 12)}"
            for i in range(60)
        ),
        *(
            replace_random_words(make_random_text("original", 200), i, i % 5)
            for i in range(20)
        ),
        *(boundary_text[:60], boundary_text[60:120], boundary_text[:120]),
        *(
            f"{prefix}{make_random_text('cut', 30)}{suffix}"
            for prefix, suffix in ("éé", "ϩè")
        ),
        f"{make_random_text('echo', 30)} | {make_random_text('echo', 30)}",
        "ab" * 51,
    ]
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


ROWS = make_repeated_byte_rows() + make_edge_case_rows()


@pytest.fixture(scope="module")
def results(spark, compute):
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "'mine' AS text_hash", "'mine' AS start", "'mine' AS Removed"
    )
    return compute(
        crowded=lambda: remove_repeated_bytes(
            docs_df, shard_bytes=12_000, sizing=TINY_SIZING
        ),
        roomy=lambda: remove_repeated_bytes(docs_df),
        short=lambda: remove_repeated_bytes(docs_df, min_length=13),
        empty=lambda: remove_repeated_bytes(docs_df.limit(0)),
    )


@pytest.mark.parametrize(
    ("case", "length"), [("roomy", 100), ("crowded", 100), ("short", 13)]
)
def test_removed_bytes_match_brute_force_reference(results, case, length):
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in results[case]
    ]
    assert Counter(actual) == Counter(plain.repeated_bytes(ROWS, length))
    assert all(
        row["n_removed"] == row["n_bytes"] - len(row["kept_bytes"])
        for row in results[case]
    )


def test_output_text_drops_partial_utf8_characters(results):
    unchanged_rows = {
        (row["doc_id"], row["text"]) for row in results["roomy"] if not row["n_removed"]
    }
    assert unchanged_rows <= set(ROWS) and (None, None) in unchanged_rows
    (partial_char_row,) = [
        row
        for row in results["roomy"]
        if (row["text"] or "").encode() != row["kept_bytes"]
    ]
    assert (len(partial_char_row["kept_bytes"]), partial_char_row["text"]) == (2, "")


def test_preserves_other_columns_and_handles_empty_input(results):
    assert {
        results["roomy"][0][name]
        for name in [*CONFLICTING_COLUMNS, "text_hash", "start"]
    } == {"mine"}
    assert "Removed" not in results["roomy"][0] and results["empty"] == []


def test_text_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    passage = make_random_text("passage", 60)
    line = make_random_text("line", 30)[:80]
    rows = [
        (i, f"{make_random_text(i, 12)}{line}{make_random_text(-i, 12)} {passage}")
        for i in range(1, 3001)
    ]
    original_search = repeated_bytes._search
    max_shard_sizes = []

    def search_spy(sharded_df, window_bytes):
        sizes_df = (
            sharded_df.selectExpr("shard", "length(text) AS size")
            .groupBy("shard")
            .sum("size")
        )
        max_shard_sizes.append(max(size for _, size in sizes_df.collect()))
        return original_search(sharded_df, window_bytes)

    monkeypatch.setattr(repeated_bytes, "_search", search_spy)
    result_df = find_repeated_bytes(documents(spark, rows), shard_bytes=50_000)
    expected = {
        doc_id: list(removed)
        for doc_id, _, removed, _ in plain.repeated_bytes(rows, 100)
        if removed
    }
    assert dict(result_df.select("doc_id", "removed").collect()) == expected
    assert 2 <= len(max_shard_sizes) <= 3 and max(max_shard_sizes) < 2 * 50_000


def test_rejects_shard_size_too_small_for_min_length(spark):
    with pytest.raises(ValueError, match="a shard must hold"):
        find_repeated_bytes(documents(spark, []), min_length=100, shard_bytes=700)


@HYPOTHESIS_SETTINGS
@given(SHORT_BYTE_STRINGS, st.integers(1, 12))
def test_interval_expansion_computes_lcp_array_up_to_limit(data, limit):
    symbols = [*(byte + 1 for byte in data), 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_order = suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_order] == suffixes
    expected = [
        0,
        *(
            min(len(os.path.commonprefix(pair)), limit)
            for pair in zip(suffixes, suffixes[1:])
        ),
    ]
    assert (
        BurrowsWheelerTransform(np.array(symbols)[suffix_order - 1])
        .common_prefixes(limit)
        .tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=6), st.integers(1, 6))
def test_flags_windows_with_earlier_occurrence_in_shard(segments, length):
    segments = [segment.ljust(length, b"a") for segment in segments]
    windows = [
        window for segment in segments for window in plain.windows(segment, length)
    ]
    is_repeated = find_repeated_windows(
        np.frombuffer(b"".join(segments), np.uint8),
        sizes_to_offsets(list(map(len, segments))),
        length,
    )
    assert is_repeated.tolist() == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(SHORT_BYTE_STRINGS, max_size=6), st.integers(1, 5), st.integers(0, 5))
def test_each_window_has_one_anchor_and_duplicates_have_distinct_anchors_with_same_key(
    segments, anchor_bytes, extra_bytes
):
    data = np.frombuffer(b"".join(segments), np.uint8)
    length = anchor_bytes + extra_bytes
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_STRETCH_BYTES", 16)
        batches = list(
            anchors.find_anchors(
                data, sizes_to_offsets(list(map(len, segments))), length, anchor_bytes
            )
        )
    anchor_rows = [anchor for batch in batches for anchor in zip(*batch)]
    keyed_windows = [
        (window, key)
        for segment_idx, key, i, n, _ in anchor_rows
        for window in plain.windows(segments[segment_idx], length)[i : i + n]
    ]
    assert [window for window, _ in keyed_windows] == [
        window for segment in segments for window in plain.windows(segment, length)
    ]
    assert len(set(keyed_windows)) == len(dict(keyed_windows))
    n_anchors = Counter(key for _, key, _, _, is_new in anchor_rows if is_new)
    assert all(n_anchors[key] >= n for (_, key), n in Counter(keyed_windows).items())
