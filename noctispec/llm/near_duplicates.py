"""Near-duplicate detection with bottom-k MinHash sketches.

1. Each document's sketch holds its smallest shingle hashes. Each hash has a posting list, for which
   only the length and the minimum document ID are computed.
2. Prefix filtering: candidates share many sketch hashes, so their rarest hashes must overlap. Indexing
   a document under only those hashes prevents common phrases from grouping unrelated documents. Posting
   lists with the same minimum ID are merged into a *group*. Identical shingle sets are deduplicated first.
3. Groups are compared in *tiles* of bounded size: the union of two sketches estimates their similarity,
   and the full sets verify it. A tile emits one edge per document rather than all matching pairs.
4. A group that is too large for one tile is hash-partitioned into blocks, each of which also gets the
   group's representative member. This connects a large group of near-duplicates in linear time.
5. A member can still match a document in another component only if other components contain enough of its
   shingles. Such members are regrouped by the rarest shingles of their full sets, which filters out those
   that share only boilerplate. Members still outside a group's largest component are then compared with
   every block of the group. No edge is dropped, and only those few outliers cost more than linear time.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from noctispec.llm.batches import rebatch_by_text_size
from noctispec.llm.components import connected_components
from noctispec.llm.corpus_totals import (
    BLOCK_SCHEMA,
    Block,
    make_block_row,
    store_blocks,
    with_corpus_totals,
)
from noctispec.llm.parcels import SizingConfig
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.llm.sketches import Resemblance
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.workspace import drop_scratch_table

# Each member counts as at least this many shingles, which also bounds the number of members per block.
_MIN_WEIGHT = 1024
_EDGES_PER_BATCH = 1 << 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
    max_miss_probability: float = 1e-9,
    block_shingles: int = 1 << 19,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its component)
    and ``kept`` (whether that is its own ID). Shingles are ``shingle_words`` whitespace-delimited words,
    with A to Z lowercased, and are compared by 64-bit hash; a shorter text is a single shingle. Every
    edge has an exact Jaccard similarity of at least ``threshold``. The sketches miss such a pair with probability
    at most ``max_miss_probability``. ``block_shingles`` bounds task memory and does not affect the result.

    A null or blank text matches nothing. Neither does a row with a null ID, which is kept and has a null
    component. Rows with the same ID, including duplicate rows, share a component and are kept or dropped
    together. Texts are never truncated. Empty input returns no rows, and other columns are not read.
    """
    rule = Resemblance.missing_at_most(
        max_miss_probability, shingle_words, threshold, sketch_size
    )
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    indexed = _build_candidate_index(docs, rule, sizing)
    members = store(
        _with_block_counts(_explode_group_members(indexed), block_shingles),
        "group-members",
    )
    texts = store(_select_member_docs(members, docs).distinct(), "candidate-texts")

    tile_assignments = members.filter("n_blocks = 1").selectExpr(
        "xxhash64(group) AS tile", "doc_id", "doc_id AS node"
    )
    exact_duplicate_edges = indexed.select("doc_id", "original")
    oversized_groups = members.filter("n_blocks > 1").drop("n_blocks")
    if oversized_groups.count():
        singletons = oversized_groups.withColumn("component", F.col("doc_id"))
        oversized_groups = store(
            _with_block_counts(
                _prune_candidates(singletons, texts, rule, sizing), block_shingles
            ),
            "crowds",
        )
        components = connected_components(
            exact_duplicate_edges.union(
                _links(
                    tile_assignments.union(
                        _assign_blocks_with_representative(oversized_groups)
                    ),
                    texts,
                    rule,
                )
            )
        )
        components = _merge_cross_block_edges(
            components, oversized_groups, texts, rule, block_shingles, sizing
        )
    else:
        components = connected_components(
            exact_duplicate_edges.union(_links(tile_assignments, texts, rule))
        )
    return _with_component(indexed, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ID in each component. ``options`` are passed to ``near_duplicates``."""
    duplicate_ids = store(
        near_duplicates(docs, **options).filter("NOT kept").select("doc_id"),
        "near-copies",
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _build_sketches(
    docs: DataFrame, rule: Resemblance, sizing: SizingConfig
) -> DataFrame:
    """Build blocks containing each shingle set's size, digest and sketch hashes.

    Any integer columns after ``doc_id`` and ``text`` are appended as additional arrays.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, sizing.block_bytes):
            shingle_sets = rule.shingle_sets(batch["text"])
            sketches = [shingles[: rule.sketch_size] for shingles in shingle_sets]
            digests = np.frombuffer(
                b"".join(xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets),
                np.int64,
            )
            hashes = np.concatenate(sketches)
            arrays = [
                np.array([len(shingles) for shingles in shingle_sets]),
                digests,
                np.array([len(sketch) for sketch in sketches]),
                hashes,
            ]
            arrays += [column.to_numpy() for column in batch.columns[2:]]
            yield make_block_row(batch["doc_id"], arrays, len(hashes) + len(digests))

    return store_blocks(docs.mapInArrow(sketch_batches, BLOCK_SCHEMA), "sketches")


def _build_candidate_index(
    docs: DataFrame, rule: Resemblance, sizing: SizingConfig
) -> DataFrame:
    """Find each document's ``original`` (the smallest ID with the same shingle set) and each original's ``groups``."""

    def emit_postings(block: Block) -> list[np.ndarray]:
        _, digests, sketch_sizes, hashes = block.arrays
        ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        posting_doc_ids = np.concatenate(
            [np.repeat(ids, sketch_sizes), np.repeat(ids, 2)]
        )
        return [
            np.concatenate([hashes, digests]),
            np.ones_like(posting_doc_ids),
            posting_doc_ids,
        ]

    def assign_groups(
        block: Block, doc_frequency: np.ndarray, min_doc_id: np.ndarray
    ) -> pa.RecordBatch:
        sizes, _, sketch_sizes, hashes = block.arrays
        ids = block.doc_ids.fill_null(0).to_numpy()
        has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        # Each half of a digest is a separate key. A collision can only lower a key's minimum ID, so take the larger.
        canonical_ids = np.where(
            sizes > 0, min_doc_id[len(hashes) :].reshape(-1, 2).max(axis=1), ids
        )
        is_eligible = has_id & (sizes > 0) & (canonical_ids == ids)
        doc_index = sizes_to_segment_ids(sketch_sizes)
        # Sketches are in ascending order and the sort is stable, so ties break consistently across documents.
        rarest_first = np.lexsort((doc_frequency[: len(hashes)], doc_index))
        prefix_lengths = (sketch_sizes - rule.needed_agreement(sizes) + 1) * is_eligible
        prefix_indices = rarest_first[
            concat_ranges(sizes_to_offsets(sketch_sizes)[:-1], prefix_lengths)
        ]
        prefix_indices = prefix_indices[doc_frequency[prefix_indices] > 1]
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sizes,
                "original": pa.array(canonical_ids, mask=~has_id),
                "groups": to_list_array(
                    np.searchsorted(doc_index[prefix_indices], np.arange(len(ids) + 1)),
                    min_doc_id[prefix_indices],
                ),
            }
        )

    blocks = _build_sketches(docs, rule, sizing)
    schema = "doc_id bigint, n_shingles bigint, original bigint, groups array<bigint>"
    indexed = store(
        with_corpus_totals(
            blocks, emit_postings, [np.add, np.minimum], assign_groups, schema, sizing
        ),
        "indexed",
    )
    drop_scratch_table(blocks)
    return indexed


def _explode_group_members(indexed: DataFrame) -> DataFrame:
    return indexed.selectExpr(
        "explode(array_distinct(groups)) AS group", "doc_id", "n_shingles"
    )


def _select_member_docs(members: DataFrame, docs: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _with_group_stats(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    return lookup_join(
        members,
        store(group_stats, "groups"),
        ["group"],
        hash_salt_expr(members.sparkSession, ["doc_id"]),
    )


def _with_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Drop single-member groups and add ``n_blocks``, the number of blocks each remaining group needs."""
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.expr(
            f"ceil(sum(greatest(n_shingles, {_MIN_WEIGHT})) / {block_shingles}) AS n_blocks"
        ),
    )
    return _with_group_stats(
        members, group_sizes.filter("n_members > 1").drop("n_members")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, rule: Resemblance, sizing: SizingConfig
) -> DataFrame:
    """Keep members that can still reach the threshold, given ``n_private`` shingles unique to their ``component``."""

    def emit_component_postings(block: Block) -> list[np.ndarray]:
        sizes, _, _, shingles, component = block.arrays
        return [shingles, *[np.repeat(component, sizes)] * 2]

    def count_private_shingles(
        block: Block, min_component: np.ndarray, max_component: np.ndarray
    ) -> pa.RecordBatch:
        n_private = segment_sums(
            min_component == max_component, sizes_to_offsets(block.arrays[0])
        )
        return pa.record_batch({"doc_id": block.doc_ids, "n_private": n_private})

    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id", "component").distinct()), "doc_id"
    )
    shingle_blocks = _build_sketches(member_texts, rule.unabridged(), sizing)
    schema = "doc_id bigint, n_private bigint"
    private_counts = with_corpus_totals(
        shingle_blocks,
        emit_component_postings,
        [np.minimum, np.maximum],
        count_private_shingles,
        schema,
        sizing,
    )
    members_with_stats = _with_group_stats(
        members, members.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    ).join(
        private_counts.groupBy("doc_id").agg(F.min("n_private").alias("n_private")),
        "doc_id",
    )
    max_overlap = F.col("n_shingles") - F.col("n_private")
    can_reach_threshold = rule.is_reached(
        max_overlap, F.col("n_shingles") + F.greatest("smallest", max_overlap)
    )
    candidates = store(
        members_with_stats.filter(can_reach_threshold).drop("smallest"),
        "hopeful-members",
    )
    drop_scratch_table(shingle_blocks)
    return candidates


def _merge_cross_block_edges(
    components: DataFrame,
    oversized_groups: DataFrame,
    texts: DataFrame,
    rule: Resemblance,
    block_shingles: int,
    sizing: SizingConfig,
) -> DataFrame:
    """Update the components with the edges missed by comparing oversized groups block by block."""
    unresolved = _filter_unresolved_groups(oversized_groups, components)
    if unresolved.isEmpty():
        return components
    candidates = _prune_candidates(unresolved, texts, rule, sizing)
    if candidates.isEmpty():
        return components
    regrouped = _with_component(
        _explode_group_members(
            _build_candidate_index(
                _select_member_docs(candidates, texts), rule.unabridged(), sizing
            )
        ),
        components,
    )
    cross_block_edges = _links(
        _assign_outlier_tiles(regrouped, block_shingles), texts, rule
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(components.union(cross_block_edges))
    )


def _filter_unresolved_groups(
    oversized_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members, with their ``component``, of oversized groups that still span multiple components."""
    members = _with_component(
        oversized_groups.select("group", "doc_id", "n_shingles"), components
    )
    groups = members.groupBy("group").agg(
        F.expr("min(component) < max(component) AS is_divided")
    )
    return store(
        _with_group_stats(members, groups.filter("is_divided").select("group")),
        "divided-crowds",
    )


def _assign_blocks_with_representative(oversized_groups: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, replicating the member with the fewest private shingles to all of them."""
    partitioned = oversized_groups.selectExpr(
        "group", "pmod(xxhash64(group, doc_id), n_blocks) AS block", "doc_id"
    )
    representatives = oversized_groups.groupBy("group", "n_blocks").agg(
        F.expr("min_by(doc_id, struct(n_private, doc_id)) AS doc_id")
    )
    replicated = representatives.selectExpr(
        "group", "explode(sequence(0, n_blocks - 1)) AS block", "doc_id"
    )
    return partitioned.union(replicated).selectExpr(
        "xxhash64(group, block) AS tile", "doc_id", "doc_id AS node"
    )


def _assign_outlier_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles that pair each block of members outside a group's largest component with every block of the group."""
    block_layout = (
        members.groupBy("group", "component")
        .agg(F.expr(f"sum(greatest(n_shingles, {_MIN_WEIGHT})) AS weight"))
        .groupBy("group")
        .agg(
            F.expr("max_by(component, struct(weight, component)) AS main"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS n_outer"),
            F.expr(f"ceil(max(weight) / {block_shingles}) AS n_inner"),
        )
        .filter("n_outer > 0")
    )
    block_expr = "if(component = main, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer))"
    paired_blocks_expr = (
        "sequence(0, if(component = main, n_outer, n_outer + n_inner) - 1)"
    )
    tile_expr = "xxhash64(group, least(block, other), greatest(block, other))"
    return (
        _with_group_stats(members, block_layout)
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS other"
        )
        .selectExpr(f"{tile_expr} AS tile", "doc_id", "component AS node")
    )


def _links(seats: DataFrame, texts: DataFrame, rule: Resemblance) -> DataFrame:
    """Compare the documents assigned to each ``tile`` and link each ``node`` to the smallest one reachable within it."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in rebatch_by_text_size(batches)
            for record in zip(
                batch["tile"].to_pylist(),
                batch["node"].to_pylist(),
                rule.shingle_sets(batch["text"]),
            )
            if len(record[2])
        )
        edges: set[tuple[int, int]] = set()
        for _, tile_records in groupby(records, itemgetter(0)):
            _, nodes, shingle_sets = zip(*tile_records)
            component_ids = rule.link(np.array(nodes), list(shingle_sets)).tolist()
            edges.update(
                edge for edge in zip(nodes, component_ids) if edge[0] != edge[1]
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.record_batch(
                    list(np.array(list(edges)).T), ["node", "component"]
                )
                edges.clear()
        if edges:
            yield pa.record_batch(list(np.array(list(edges)).T), ["node", "component"])

    tiles = (
        seats.join(texts, "doc_id")
        .select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return store(
        tiles.mapInArrow(compare_tiles, "node bigint, component bigint"), "links"
    )
