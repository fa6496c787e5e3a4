"""Suffix-array deduplication: remove every byte of a long substring that also occurs earlier.

A *window* is ``min_length`` consecutive bytes. The suffixes of a whole corpus do not fit on one machine,
so windows are sharded by content, and each shard is searched with its own Burrows-Wheeler transform.
Hashes only select the shard; the transform determines which windows are duplicates.

1. A window's *anchor* is a half-length substring selected by content. All occurrences of an anchor share
   a *partition key* (the ``home`` column), derived from the position of one of them. Equal windows
   therefore have the same key, as do adjacent windows of a copied passage, which are shuffled as one
   *fragment*. A window whose anchor occurs only once cannot be a duplicate and is not shuffled.
2. Small partitions share a shard. Within it, backward extension finds the common prefixes of adjacent
   suffixes up to ``min_length``; among suffixes that match to that length, only the earliest is kept.
3. A partition too large for one shard is split. The earliest occurrences from each split are compared
   in another round, anchored on the whole window, which separates windows that only shared an anchor.
   From then on each split forwards at most half its windows, and usually under 1%.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.anchors import Anchors, find_anchors
from noctispec.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    sizes_to_segment_ids,
    runs,
    to_struct_list_array,
)
from noctispec.llm.batches import rebatch_by_text_size
from noctispec.llm.burrows_wheeler import find_repeated_windows
from noctispec.llm.columns import columns_except
from noctispec.llm.corpus_totals import (
    BLOCK_SCHEMA,
    Block,
    make_block_row,
    store_blocks,
    with_corpus_totals,
)
from noctispec.llm.parcels import SizingConfig
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.workspace import drop_scratch_table

# A fragment is located by its document's id and full-text hash, and its ``start`` offset in that document.
_POSITION_COLUMNS = ["doc_id", "text_hash", "start"]
_POSITION_SCHEMA = "doc_id bigint, text_hash bigint, start bigint"
_PARTITION_KEY_BITS = 40


@dataclass(frozen=True)
class _RoundConfig:
    """Settings for sharding windows in one round."""

    window_bytes: int
    anchor_bytes: int
    shard_bytes: int

    @property
    def home_windows(self) -> int:
        """Number of adjacent windows that derive the same partition key: half the minimum that fills a shard."""
        return self.shard_bytes // (2 * self.window_bytes)


def find_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 1 << 19,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``removed`` ranges for each text ``remove_repeated_bytes`` shortens."""
    if min_length < 1 or shard_bytes < 8 * min_length:
        raise ValueError(
            "min_length must be positive, and a shard must hold eight strings of that length"
        )
    fragments = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "0L AS start",
        "binary(text) AS text",
    ).filter(f"doc_id IS NOT NULL AND length(text) >= {min_length}")
    config = _RoundConfig(min_length, (min_length + 1) // 2, shard_bytes)
    range_dfs = []
    while not range_dfs or not fragments.isEmpty():
        keyed_fragments = _split_by_partition_key(fragments, config, sizing)
        results = store(
            _search(_with_shards(keyed_fragments, shard_bytes), min_length),
            "searched-fragments",
        )
        drop_scratch_table(keyed_fragments)
        range_dfs.append(results.filter("text IS NULL"))
        fragments = results.filter("text IS NOT NULL").drop("end")
        config = replace(config, anchor_bytes=min_length)

    # No window is reported twice, so ranges sorted by start are also sorted by end.
    starts = "filter(found, (this, i) -> i = 0 OR found[i - 1].end < this.start).start"
    ends = "filter(found, (this, i) -> i = size(found) - 1 OR this.end < found[i + 1].start).end"
    merged = (
        reduce(DataFrame.union, range_dfs)
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS found"))
        .selectExpr(
            "doc_id",
            "text_hash",
            f"zip_with({starts}, {ends}, (a, b) -> (a AS start, b AS end)) AS removed",
        )
    )
    return store(merged, "repeated-bytes")


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, **size_options
) -> DataFrame:
    """Remove every UTF-8 byte in a ``min_length``-byte substring that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matches may
    overlap but never span documents. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal half-open
    byte ranges) and ``kept_bytes``. ``text`` is replaced by the retained text, minus any character split by
    a range. ``size_options`` are passed to ``find_repeated_bytes``; they bound memory without affecting results.

    A null text has zero bytes and stays null. Very long texts are split into fragments like any other.
    Duplicate rows count once and get the same result; distinct texts with the same id are ordered by
    ``xxhash64``. Rows with a null id are excluded from matching and keep their text. Empty input returns
    no rows. Other columns are preserved unless their names collide with the added columns.
    """

    @F.arrow_udf("kept_bytes binary, text string")
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        segments = [
            _get_retained_segments(text, spans)
            for text, spans in zip(texts.to_pylist(), ranges.to_pylist())
        ]
        kept_bytes = pa.array(
            [parts and b"".join(parts) for parts in segments], pa.binary()
        )
        decoded = pa.array(
            [
                parts and "".join(part.decode(errors="ignore") for part in parts)
                for parts in segments
            ],
            "string",
        )
        return pa.StructArray.from_arrays([kept_bytes, decoded], ["kept_bytes", "text"])

    duplicates = find_repeated_bytes(docs, min_length, **size_options)
    join_condition = (docs["doc_id"] == duplicates["doc_id"]) & (
        F.xxhash64(docs["text"]) == duplicates["text_hash"]
    )
    text_bytes = F.coalesce(docs["text"], F.lit("")).cast("binary")
    retained = remove_ranges(
        F.when(duplicates["removed"].isNotNull(), text_bytes), duplicates["removed"]
    )
    kept_bytes = F.coalesce(retained["kept_bytes"], text_bytes)
    new_columns = {
        "text": F.coalesce(retained["text"], docs["text"]),
        "n_bytes": F.length(text_bytes).cast("bigint"),
        "n_removed": (F.length(text_bytes) - F.length(kept_bytes)).cast("bigint"),
        "removed": F.coalesce(duplicates["removed"], F.array()),
        "kept_bytes": kept_bytes,
    }
    return docs.join(broadcast_if_small(duplicates), join_condition, "left").select(
        *(docs[name] for name in columns_except(docs, new_columns)),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def _get_retained_segments(
    text: bytes | None, removed: list[dict[str, int]] | None
) -> list[bytes] | None:
    """Return the segments of ``text`` outside the removed ranges, or None if ``removed`` is None."""
    if removed is None:
        return None
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def _flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _slice_byte_ranges(
    texts: pa.Array | pa.ChunkedArray,
    row: np.ndarray,
    offset: np.ndarray,
    size: np.ndarray,
) -> pa.Array:
    """Slice a byte range from each of the given rows. Empty slices become null."""
    values = texts.to_pylist()
    ranges = zip(row.tolist(), offset.tolist(), (offset + size).tolist())
    return pa.array(
        [values[i][start:end] or None for i, start, end in ranges], pa.binary()
    )


def _get_positions(
    fragments: pa.Table | pa.RecordBatch, row: np.ndarray, offset: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``_POSITION_COLUMNS`` values for the given byte offsets within fragments."""
    doc_id, text_hash, start = (
        fragments[name].to_numpy()[row] for name in _POSITION_COLUMNS
    )
    return dict(zip(_POSITION_COLUMNS, (doc_id, text_hash, start + offset)))


def _build_anchor_blocks(
    fragments: DataFrame, config: _RoundConfig, sizing: SizingConfig
) -> DataFrame:
    """Build blocks of the fragments' anchors, aggregating consecutive equal anchors in repetitive text."""
    # On average, the anchor changes after half of the windows that could select it.
    windows_per_anchor = (config.window_bytes - config.anchor_bytes) // 2 + 1
    block_bytes = min(sizing.block_bytes, sizing.group_entries * windows_per_anchor)

    def count_anchors(anchors: Anchors, starts: np.ndarray) -> list[np.ndarray]:
        bucket = (starts[anchors.part] + anchors.first) // config.home_windows
        run_starts = np.flatnonzero(mark_run_starts(anchors.part, anchors.key, bucket))
        n_windows, counts = (
            np.add.reduceat(values, run_starts, dtype=np.int64)
            for values in (anchors.n_windows, anchors.is_new)
        )
        return [anchors.part[run_starts], n_windows, anchors.key[run_starts], counts]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, block_bytes):
            text_hashes, starts = (
                batch["text_hash"].to_numpy(),
                batch["start"].to_numpy(),
            )
            anchor_chunks = find_anchors(
                *_flatten_texts(batch["text"]), config.window_bytes, config.anchor_bytes
            )
            row, *arrays = map(
                np.concatenate,
                zip(*(count_anchors(anchors, starts) for anchors in anchor_chunks)),
            )
            yield make_block_row(
                batch["doc_id"],
                [text_hashes, starts, np.bincount(row), *arrays],
                len(row),
            )

    return store_blocks(fragments.mapInArrow(build_blocks, BLOCK_SCHEMA), "anchors")


def _route_fragments(
    fragments: DataFrame, config: _RoundConfig, sizing: SizingConfig
) -> DataFrame:
    """Return each fragment's ``journeys``: the byte ranges whose anchors recur, with their partition keys."""

    def locate_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's fragment index and the offset of its first window in that fragment."""
        _, _, n_anchors, n_windows, _, _ = block.arrays
        row = sizes_to_segment_ids(n_anchors)
        window_offsets = sizes_to_offsets(n_windows)
        return (
            row,
            window_offsets[:-1] - window_offsets[sizes_to_offsets(n_anchors)[row]],
        )

    def emit_candidate_keys(block: Block) -> list[np.ndarray]:
        text_hash, start, _, _, keys, counts = block.arrays
        row, offset = locate_anchors(block)
        doc_hash = mix64(block.doc_ids.to_numpy()) ^ text_hash
        return [
            keys,
            counts,
            mix64(doc_hash[row] + (start[row] + offset) // config.home_windows)
            % (1 << _PARTITION_KEY_BITS),
        ]

    def build_routes(
        block: Block, count: np.ndarray, partition_key: np.ndarray
    ) -> pa.RecordBatch:
        text_hash, start, _, n_windows, _, _ = block.arrays
        row, offset = locate_anchors(block)
        run_starts, _ = runs(
            mark_run_starts(
                row, count > 1, partition_key, offset // (4 * config.home_windows)
            )
        )
        size = np.add.reduceat(n_windows, run_starts) + config.window_bytes - 1
        run_starts, size = (
            run_starts[count[run_starts] > 1],
            size[count[run_starts] > 1],
        )
        routes = to_struct_list_array(
            row[run_starts],
            len(start),
            offset=offset[run_starts],
            size=size,
            home=partition_key[run_starts],
        )
        return pa.record_batch(
            [block.doc_ids, text_hash, start, routes], [*_POSITION_COLUMNS, "journeys"]
        )

    blocks = _build_anchor_blocks(fragments, config, sizing)
    schema = f"{_POSITION_SCHEMA}, journeys array<struct<offset: bigint, size: bigint, home: bigint>>"
    all_routes = with_corpus_totals(
        blocks, emit_candidate_keys, [np.add, np.minimum], build_routes, schema, sizing
    )
    routes = store(all_routes.filter("size(journeys) > 0").distinct(), "journeys")
    drop_scratch_table(blocks)
    return routes


def _split_by_partition_key(
    fragments: DataFrame, config: _RoundConfig, sizing: SizingConfig
) -> DataFrame:
    """Split fragments so that each has a single partition key (``home``)."""

    def split_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            row = sizes_to_segment_ids(batch["journeys"].value_lengths().to_numpy())
            offset, size, partition_key = (
                field.to_numpy() for field in batch["journeys"].flatten().flatten()
            )
            texts = _slice_byte_ranges(batch["text"], row, offset, size)
            yield pa.record_batch(
                {
                    **_get_positions(batch, row, offset),
                    "text": texts,
                    "home": partition_key,
                }
            )

    routes = _route_fragments(fragments, config, sizing)
    routed = fragments.join(broadcast_if_small(routes), _POSITION_COLUMNS)
    keyed_fragments = store(
        routed.mapInArrow(
            split_fragments, f"{_POSITION_SCHEMA}, text binary, home bigint"
        ).distinct(),
        "fragments",
    )
    drop_scratch_table(routes)
    return keyed_fragments


def _with_shards(keyed_fragments: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each fragment a ``shard`` of about ``shard_bytes``; ``is_split`` flags partitions spanning several."""
    loads = store(
        keyed_fragments.groupBy("home").agg(
            F.expr(f"sum(length(text)) / {shard_bytes} AS load")
        ),
        "home-loads",
    )
    is_large = "load > 0.25"
    n_shared_shards = (
        int(loads.filter(f"NOT {is_large}").agg(F.sum("load")).first()[0] or 0) + 1
    )
    dedicated_shard = (
        f"xxhash64(home, pmod(xxhash64({', '.join(_POSITION_COLUMNS)}), ceil(load)))"
    )
    large_partitions = store(loads.filter(is_large), "large-homes")
    return lookup_join(
        keyed_fragments,
        large_partitions,
        ["home"],
        hash_salt_expr(keyed_fragments.sparkSession, _POSITION_COLUMNS),
        "left",
    ).selectExpr(
        *_POSITION_COLUMNS,
        "text",
        f"nvl2(load, {dedicated_shard}, home % {n_shared_shards}) AS shard",
        "nvl(load > 1, false) AS is_split",
    )


def _search(sharded: DataFrame, window_bytes: int) -> DataFrame:
    """Return ranges of duplicate windows with a null ``text``, and unresolved windows as new fragments."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        data, bounds = _flatten_texts(shard["text"])
        is_duplicate = find_repeated_windows(data, bounds, window_bytes)
        n_windows = np.diff(bounds) - window_bytes + 1
        row = sizes_to_segment_ids(n_windows)
        run_starts, run_lengths = runs(mark_run_starts(row, is_duplicate))
        should_emit = (
            is_duplicate[run_starts] | shard["is_split"].to_numpy()[row[run_starts]]
        )
        run_starts = run_starts[should_emit]
        size = run_lengths[should_emit] + window_bytes - 1
        offset = run_starts - sizes_to_offsets(n_windows)[row[run_starts]]
        positions = _get_positions(shard, row[run_starts], offset)
        texts = _slice_byte_ranges(
            shard["text"],
            row[run_starts],
            offset,
            np.where(is_duplicate[run_starts], 0, size),
        )
        return pa.table({**positions, "end": positions["start"] + size, "text": texts})

    return sharded.groupBy("shard").applyInArrow(
        search_shard, f"{_POSITION_SCHEMA}, end bigint, text binary"
    )
