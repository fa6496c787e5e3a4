"""Tests for the helpers shared by the operators."""

import platform
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noctispec.llm.batches import pieces
from noctispec.llm.components import connected_components
from noctispec.llm.memory import release_unused_memory
from noctispec.llm.parcels import Route, pack, unpack
from noctispec.llm.sampling import sample_training_data
from noctispec.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    Words,
)
from noctispec.plans.arrow import create_local_df
from tests.llm import plain
from tests.llm.made_up import count_rows_by, make_random_text, collect_dicts

TEXTS = st.lists(
    st.none()
    | st.text()
    | st.text("aAb\x00é .\n", max_size=60)
    | st.text("a", max_size=70),
    max_size=8,
)


@settings(deadline=None)
@given(
    TEXTS,
    st.sampled_from([WHITESPACE_TOKEN_PATTERN, ALPHANUMERIC_TOKEN_PATTERN]),
    st.booleans(),
)
def test_tokens_match_regex_and_hash_without_collisions(texts, pattern, lower):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], pattern, lower)
    expected = [plain.words(text, lower, pattern) for text in texts]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert strings == [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 100))
def test_batches_cover_all_texts_within_size_limit(texts, max_bytes):
    batches = [
        texts[batch_slice]
        for batch_slice in pieces(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(
        len("".join(filter(None, batch[:-1])).encode()) <= max_bytes
        for batch in batches
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9))))
def test_pack_unpack_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(columns), 2), columns)


def test_shuffle_payloads_per_task_are_bounded_by_fan_out():
    route = Route(width=1, n_groups=1_000_000, fan_out=64)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    groups = route.shard(hashes)
    assert 0 <= groups.min() < 200 and 999_800 < groups.max() < 1_000_000
    assert len(route.send(groups, [hashes])) == 64


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(12), 12)
    star = [(999, leaf) for leaf in range(100, 200)]
    edges = [*zip(chain, chain[1:]), *star, (-5, 50), (50, -5), (70, 70), (71, None)]
    actual = collect_dicts(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    )
    expected = {
        **dict.fromkeys(range(1, 12), 0),
        **dict.fromkeys([*range(101, 200), 999], 100),
        50: -5,
    }
    assert sorted(count_rows_by(actual, "node", "component").elements()) == sorted(
        expected.items()
    )


@pytest.fixture(scope="module")
def samples(spark, compute):
    rows = [
        (make_random_text(i, 20), "rare" if i < 30 else "common") for i in range(3000)
    ]
    df = create_local_df(
        spark,
        [*rows, *rows[:500], (None, "rare"), ("a", None)],
        "text string, label string",
    )
    duplicates_df = spark.range(60_000).selectExpr(f"'{rows[0][0]}'", "'rare'")
    return compute(
        with_copies=lambda: sample_training_data(
            df.union(duplicates_df), 1000, 10_000, balanced=True
        ),
        by_rows=lambda: sample_training_data(df, 100, 1 << 20),
        reordered=lambda: sample_training_data(df.repartition(5), 100, 1 << 20),
        by_bytes=lambda: sample_training_data(df, 1000, 10_000, balanced=True),
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(samples):
    assert 60 <= len(samples["by_rows"]) <= 100
    assert count_rows_by(samples["by_rows"], "text") == count_rows_by(
        samples["reordered"], "text"
    )
    assert 5000 <= sum(len(row["text"]) for row in samples["by_bytes"]) <= 10_000


def test_balanced_sample_includes_rare_labels_and_has_no_duplicates(samples):
    assert count_rows_by(samples["by_bytes"], "label")["rare",] >= 10
    assert set(count_rows_by(samples["by_bytes"], "text").values()) == {1}


def test_sample_is_unaffected_by_heavily_duplicated_row(samples):
    assert count_rows_by(samples["with_copies"], "text", "ticket") == count_rows_by(
        samples["by_bytes"], "text", "ticket"
    )


def test_sort_key_interleaves_labels_sampled_at_different_rates(samples):
    """Without interleaving, gradient descent would see the majority label only at the start and then forget it."""
    labels = [
        row["label"]
        for row in sorted(samples["by_bytes"], key=lambda row: row["ticket"])
    ]
    assert labels[len(labels) // 2 :].count("common") >= labels.count("common") / 3


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can be trimmed"
)
def test_release_unused_memory_trims_fragmented_heap():
    def get_rss_pages():
        return int(Path("/proc/self/statm").read_text().split()[1])

    release_unused_memory()
    baseline_rss = get_rss_pages()
    live_arrays = [np.ones(8000) for _ in range(1000)][49::50]
    rss_growth = get_rss_pages() - baseline_rss
    release_unused_memory()
    assert get_rss_pages() - baseline_rss < rss_growth / 4
    assert all(array.all() for array in live_arrays)
