"""Count terms per source using chunk factorization.

A *chunk* is a whitespace-delimited string, and no term spans chunks. The document-term matrix is
therefore the product of two smaller matrices: document-chunk and chunk-term.

1. Each block of documents counts the chunks per document and lists its distinct chunks.
2. Those lists are sharded by chunk hash. A shard tokenizes each of its chunks once, however many
   blocks contain it, and returns the terms to every block.
3. Each block joins the terms back to its counts. The block totals are then sharded by term and summed.

One Spark row per chunk or total would be larger than the text itself. Each list is therefore shuffled as
a single newline-delimited string, and totals as one small Parquet table per shard.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    to_list_array,
    sizes_to_segment_ids,
    concat_ranges,
    runs,
    stable_argsort,
)
from noctispec.llm.batches import iter_group_slices, pieces
from noctispec.llm.corpus_totals import store_blocks
from noctispec.llm.parcels import PAYLOAD_SCHEMA, Route, SizingConfig, pack, unpack
from noctispec.llm.scratch import store
from noctispec.llm.words import Words
from noctispec.plans.workspace import drop_scratch_table

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Use larger blocks than the default, since the number of distinct chunks grows more slowly than the text.
TERM_SIZING = SizingConfig(block_bytes=8 << 20)

GROUP_KEYS = ["lang", "source"]

_CHUNK_LIST_SCHEMA = "address bigint, shard bigint, lines string"
_COUNT_COLUMNS = ["n_documents", "n_occurrences"]


def fill_null_group_keys(docs: DataFrame) -> DataFrame:
    """Select ``text``, ``lang`` and ``source``, replacing null group keys with empty strings."""
    return docs.selectExpr(
        "text AS text",
        *(f"coalesce(string({name}), '') AS {name}" for name in GROUP_KEYS),
    )


def count_terms(
    docs: DataFrame, min_documents: int = 1, sizing: SizingConfig = TERM_SIZING
) -> DataFrame:
    """Compute ``n_documents``, ``n_occurrences`` and the language-wide ``lang_count`` per language, source and term.

    Terms match ``TERM_PATTERN``, with A to Z lowercased. Each language keeps the terms found in at least
    ``min_documents`` of its documents. Every row counts as a document, including duplicates. Nulls are treated
    as empty strings, empty input returns no rows, and other columns are not read. ``sizing`` bounds memory,
    except that a single text is always loaded whole, and does not affect results.
    """
    blocks = _count_chunks(fill_null_group_keys(docs), sizing)
    route = Route.for_entries(1, blocks.agg(F.sum("n_chunks")).first()[0] or 0, sizing)

    def emit_block_totals(block: pa.Table, chunk_terms: pa.Table) -> pa.Table:
        totals, hashes = _compute_block_totals(
            block, chunk_terms.sort_by("shard")["lines"].combine_chunks()
        )
        shard = route.shard(hashes)
        payloads = pa.array(
            [
                _to_parquet(totals[shard_slice])
                for shard_slice in iter_group_slices(shard)
            ],
            pa.binary(),
        )
        return pa.table({"address": shard[mark_run_starts(shard)], "parcel": payloads})

    def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Aggregate incrementally so that a term present in every block uses no more memory than any other.
        sums: list[pa.Table] = []
        for batch in batches:
            sums = [
                _sum_by_keys(
                    pa.concat_tables([*sums, *map(_from_parquet, batch["parcel"])]),
                    [*GROUP_KEYS, "term"],
                )
            ]
        lang_totals = _sum_by_keys(sums[0], ["lang", "term"]).filter(
            pc.field("n_documents") >= min_documents
        )
        vocabulary = lang_totals.drop_columns("n_documents").rename_columns(
            {"n_occurrences": "lang_count"}
        )
        yield from sums[0].join(
            vocabulary, ["lang", "term"], join_type="inner", use_threads=False
        ).to_batches()

    tokenized = (
        _shard_chunks(blocks, route)
        .groupBy("shard")
        .applyInArrow(_tokenize, _CHUNK_LIST_SCHEMA)
    )
    blocks_with_terms = (
        blocks.drop("chunks").groupBy("address").cogroup(tokenized.groupBy("address"))
    )
    shards = blocks_with_terms.applyInArrow(emit_block_totals, PAYLOAD_SCHEMA).groupBy(
        "address"
    )
    schema = "lang string, source string, term string, n_documents bigint, n_occurrences bigint, lang_count bigint"
    counts = store(shards.applyInArrow(merge_totals, schema), "term-counts")
    drop_scratch_table(blocks)
    return counts


def _join_strings(bounds: np.ndarray, strings: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(to_list_array(bounds, strings.cast(pa.string())), separator)


def _dictionary_encode_by_hash(
    words: Sequence[pa.Array],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words sorted by hash, their hashes, and each input word's dictionary index."""
    encoded = pa.concat_arrays(words).dictionary_encode()
    hashes = Words(
        _join_strings(
            sizes_to_offsets([len(encoded.dictionary)]), encoded.dictionary, " "
        )
    ).hashes()
    order = np.argsort(hashes)
    return (
        encoded.dictionary.take(order),
        hashes[order],
        stable_argsort(order)[encoded.indices.to_numpy()],
    )


def _count_chunks(docs: DataFrame, sizing: SizingConfig) -> DataFrame:
    """Materialize blocks with their distinct ``chunks`` in hash order and packed document-chunk ``counts``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in pieces(batch["text"], sizing.block_bytes)
        ):
            word_batches = (
                Words(block["text"][row_slice]) for row_slice in pieces(block["text"])
            )
            strings, chunks_per_doc = zip(
                *((words.strings(), words.counts) for words in word_batches)
            )
            chunks, _, flat_indices = _dictionary_encode_by_hash(strings)
            if not len(chunks):
                continue
            flat_indices += sizes_to_segment_ids(np.concatenate(chunks_per_doc)) * len(
                chunks
            )
            flat_indices.sort()
            run_starts, counts = runs(mark_run_starts(flat_indices))
            yield pa.record_batch(
                {
                    **{
                        name: to_list_array(sizes_to_offsets([len(block)]), block[name])
                        for name in GROUP_KEYS
                    },
                    "counts": [
                        [
                            pack(np.diff(flat_indices[run_starts], prepend=0)),
                            pack(counts),
                        ]
                    ],
                    "chunks": _join_strings(
                        sizes_to_offsets([len(chunks)]), chunks, "\n"
                    ),
                    "n_chunks": [len(chunks)],
                }
            )

    schema = "lang array<string>, source array<string>, counts array<binary>, chunks string, n_chunks bigint"
    return store_blocks(docs.mapInArrow(build_blocks, schema), "chunk-counts")


def _shard_chunks(blocks: DataFrame, route: Route) -> DataFrame:
    """Split each block's chunks by shard. Shards follow hash order, so each gets one contiguous range."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            chunks = Words(block["chunks"])
            shard = route.shard(chunks.hashes())
            run_starts, run_lengths = runs(mark_run_starts(shard))
            lines = _join_strings(sizes_to_offsets(run_lengths), chunks.strings(), "\n")
            address = pa.repeat(block["address"][0], len(run_starts))
            yield pa.record_batch(
                {"address": address, "shard": shard[run_starts], "lines": lines}
            )

    return blocks.select("address", "chunks").mapInArrow(
        split_by_shard, _CHUNK_LIST_SCHEMA
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk in a shard with its terms. Each distinct chunk is cached once across all blocks."""
    seen_chunks = terms = pa.array([], pa.string())
    for batch in batches:
        chunk_lists = pc.split_pattern(batch["lines"], "\n")
        # Dictionary encoding follows order of first appearance, so previously seen chunks keep their indices.
        encoded = pa.concat_arrays(
            [seen_chunks, chunk_lists.flatten()]
        ).dictionary_encode()
        new_terms = Words(
            encoded.dictionary[len(seen_chunks) :], TERM_PATTERN, lower=True
        )
        terms = pa.concat_arrays(
            [terms, _join_strings(new_terms.bounds, new_terms.strings(), " ")]
        )
        lines = _join_strings(
            chunk_lists.offsets.to_numpy(),
            terms.take(encoded.indices[len(seen_chunks) :]),
            "\n",
        )
        seen_chunks = encoded.dictionary
        yield batch.select(["address", "shard"]).append_column("lines", lines)


def _compute_block_totals(
    block: pa.Table, chunk_terms: pa.Array
) -> tuple[pa.Table, np.ndarray]:
    """Return a block's ``_COUNT_COLUMNS`` per group and term, and the matching term hashes in ascending order."""
    words = Words(chunk_terms)
    line_lengths = pc.binary_length(
        pc.split_pattern(chunk_terms, "\n").flatten()
    ).to_numpy()
    term_bounds = np.searchsorted(
        words.starts, words.text_starts[0] + sizes_to_offsets(line_lengths + 1)
    )
    terms, hashes, codes = _dictionary_encode_by_hash([words.strings()])
    key_columns = [block[name][0].values for name in GROUP_KEYS]
    group = np.unique(
        [column.dictionary_encode().indices for column in key_columns],
        axis=1,
        return_inverse=True,
    )[1].ravel()

    deltas, count = (unpack(packed)[0] for packed in block["counts"][0].as_py())
    doc, chunk = np.divmod(np.cumsum(deltas), len(line_lengths))
    n_terms = np.diff(term_bounds)[chunk]
    doc, term, count = (
        np.repeat(doc, n_terms),
        codes[concat_ranges(term_bounds[chunk], n_terms)],
        np.repeat(count, n_terms),
    )
    order = stable_argsort(term * len(group) + group[doc])
    doc, term, count = doc[order], term[order], count[order]

    run_starts = np.flatnonzero(mark_run_starts(term, group[doc]))
    sums = np.add.reduceat(
        mark_run_starts(term, doc), run_starts, dtype=np.int64
    ), np.add.reduceat(count, run_starts)
    columns = [
        *(column.take(doc[run_starts]) for column in key_columns),
        terms.take(term[run_starts]),
        *sums,
    ]
    return (
        pa.table(columns, [*GROUP_KEYS, "term", *_COUNT_COLUMNS]),
        hashes[term[run_starts]],
    )


def _to_parquet(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def _from_parquet(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _sum_by_keys(totals: pa.Table, keys: list[str]) -> pa.Table:
    sums = totals.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in _COUNT_COLUMNS]
    )
    return sums.rename_columns([*keys, *_COUNT_COLUMNS])
