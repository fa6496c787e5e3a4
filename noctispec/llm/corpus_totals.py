"""Compute corpus-wide aggregates per key (such as n-gram counts) and join them back to each document.

The aggregates grow with the corpus, so they are neither broadcast nor collected. Documents are
processed in blocks. Each block pre-aggregates its entries, so even a hot key is sent only once per block.
The shard that owns a key merges the partial aggregates and returns the total to each requesting block.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import mark_run_starts
from noctispec.llm.parcels import PAYLOAD_SCHEMA, Route, SizingConfig, pack, unpack
from noctispec.llm.scratch import store

BLOCK_SCHEMA = "doc_ids array<bigint>, arrays array<binary>, n_entries bigint"


class Block(NamedTuple):
    """A batch of documents and the integer arrays that an operator derived from their texts."""

    address: int
    doc_ids: pa.Array
    arrays: list[np.ndarray]


def make_block_row(
    doc_ids: pa.Array, arrays: Sequence[np.ndarray], n_entries: int, **counts: int
) -> pa.RecordBatch:
    """Build a ``BLOCK_SCHEMA`` row with ``counts`` appended. The block emits at most ``n_entries`` distinct keys."""
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(doc_ids)], doc_ids.cast(pa.int64())
            ),
            "arrays": [[pack(array) for array in arrays]],
            **{
                name: [int(count)]
                for name, count in {"n_entries": n_entries, **counts}.items()
            },
        }
    )


def store_blocks(blocks: DataFrame, purpose: str) -> DataFrame:
    """Assign each block an address and materialize the result, so both stay stable if an executor is lost."""
    return store(
        blocks.withColumn("address", F.xxhash64(F.monotonically_increasing_id())),
        purpose,
    )


def with_corpus_totals(
    blocks: DataFrame,
    entries_fn: Callable[[Block], Sequence[np.ndarray]],
    combiners: Sequence[np.ufunc],
    finalize_fn: Callable[..., pa.RecordBatch],
    schema: str,
    sizing: SizingConfig,
) -> DataFrame:
    """Apply ``finalize_fn`` to each stored block and its corpus-wide totals, returning rows in ``schema``.

    ``entries_fn(block)`` returns the entries: a column of 64-bit hashed keys, then one value column per combiner.
    ``finalize_fn(block, *totals)`` receives, for each entry, the values aggregated over all entries with its key.
    """
    n_blocks, n_entries = blocks.agg(F.count("*"), F.sum("n_entries")).first()
    request_route = Route.for_entries(3 + len(combiners), n_entries or 0, sizing)
    response_route = Route(1 + len(combiners), n_blocks, sizing.fan_out)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in _iter_blocks(batch)):
            keys, _, values = _reduce_by_key(*entries_fn(block), combiners=combiners)
            addresses = np.full(len(keys), block.address)
            request_ids = np.arange(len(keys))
            yield from request_route.send(
                request_route.shard(keys), [addresses, request_ids, keys, *values]
            ).to_batches()

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        addresses, request_ids, *entries = request_route.receive(shard)
        _, key_indices, totals = _reduce_by_key(*entries, combiners=combiners)
        return response_route.send(
            addresses, [request_ids, *(total[key_indices] for total in totals)]
        )

    def finalize_block(block_rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        (block,) = _iter_blocks(block_rows)
        request_ids, *totals = response_route.receive(block_responses)
        _, key_indices, _ = _reduce_by_key(entries_fn(block)[0], combiners=())
        response_indices = np.argsort(request_ids, kind="stable")[key_indices]
        return pa.Table.from_batches(
            [finalize_fn(block, *(total[response_indices] for total in totals))]
        )

    responses = request_route.grouped(
        blocks.mapInArrow(send_requests, PAYLOAD_SCHEMA)
    ).applyInArrow(aggregate_shard, PAYLOAD_SCHEMA)
    return (
        blocks.groupBy("address")
        .cogroup(response_route.grouped(responses))
        .applyInArrow(finalize_block, schema)
    )


def _iter_blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    for address, doc_ids, arrays in zip(
        rows["address"], rows["doc_ids"], rows["arrays"]
    ):
        yield Block(
            address.as_py(),
            doc_ids.values,
            [unpack(packed)[0] for packed in arrays.as_py()],
        )


def _reduce_by_key(
    keys: np.ndarray, *values: np.ndarray, combiners: Sequence[np.ufunc]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, each entry's index into them, and the aggregated values per key."""
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    run_starts = np.flatnonzero(is_run_start)
    key_indices = np.empty(len(keys), np.int64)
    key_indices[order] = np.cumsum(is_run_start) - 1
    return (
        keys[order[run_starts]],
        key_indices,
        [
            combiner.reduceat(column[order], run_starts)
            for combiner, column in zip(combiners, values)
        ],
    )
