"""Shuffle and group entries whose count scales with the number of words in the corpus.

One Spark row per entry would be several times larger than the text itself. Instead, each task packs
its entries for a group into one compressed payload (the ``parcel`` column), and Spark groups the payloads.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from noctispec.llm.arrays import mark_run_starts
from noctispec.llm.batches import iter_group_slices
from noctispec.llm.memory import release_unused_memory

PAYLOAD_SCHEMA = "address bigint, parcel binary"


@dataclass(frozen=True)
class SizingConfig:
    """Per-task size limits. These settings bound memory usage and never affect results."""

    block_bytes: int = 4 << 20
    group_entries: int = 750_000
    fan_out: int = 2048


def pack(columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, byte-shuffling them first because the high bytes rarely vary."""
    column_bytes = np.ascontiguousarray(np.atleast_2d(columns), "<i8")[:, :, None].view(
        np.uint8
    )
    return zstandard.compress(
        np.stack(list(column_bytes.transpose(2, 0, 1)), axis=1).tobytes(), 1
    )


def unpack(payload: bytes, width: int = 1) -> np.ndarray:
    """Decompress ``width`` packed columns into a matrix with one row per column."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        width, 8, -1
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view("<i8")[:, :, 0]


@dataclass(frozen=True)
class Route:
    """A shuffle plan that routes entries with ``width`` integer columns to one of ``n_groups`` groups.

    A task writes to at most ``fan_out`` destinations at once, so payloads stay large regardless of
    corpus size. If there are more groups than that, routing takes multiple shuffles.
    """

    width: int
    n_groups: int
    fan_out: int

    @classmethod
    def for_entries(cls, width: int, n_entries: int, sizing: SizingConfig) -> "Route":
        """Create a route with enough groups for ``n_entries`` entries."""
        return cls(width, n_entries // sizing.group_entries + 1, sizing.fan_out)

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        """Partition hashes evenly across the groups by their high bits."""
        return ((hashes >> 32) + (1 << 31)) * self.n_groups >> 32

    def send(
        self, group_ids: np.ndarray, columns: Sequence[np.ndarray], hop: int = 1
    ) -> pa.Table:
        """Pack entries into ``PAYLOAD_SCHEMA`` rows, one per destination address."""
        release_unused_memory()
        max_addresses = self.fan_out**hop
        addresses = (
            group_ids % max_addresses if max_addresses < self.n_groups else group_ids
        )
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order]
        payload_columns = (
            [group_ids, *columns] if max_addresses < self.n_groups else columns
        )
        payloads = [
            pack(np.stack([c[order[address_slice]] for c in payload_columns]))
            for address_slice in iter_group_slices(addresses)
        ]
        return pa.table(
            {
                "address": addresses[mark_run_starts(addresses)],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def grouped(self, payloads: DataFrame, hop: int = 1) -> GroupedData:
        """Group payloads by destination group, adding intermediate shuffles as needed."""
        groups_per_address = -(-self.n_groups // self.fan_out**hop)
        if groups_per_address <= 1:
            return payloads.groupBy("address")

        def forward_payloads(incoming: pa.Table) -> pa.Table:
            group_ids, *columns = _unpack_payloads(incoming, self.width + 1)
            return self.send(group_ids, columns, hop + 1)

        salted = payloads.withColumn(
            "lane", F.pmod(F.xxhash64("parcel"), F.lit(groups_per_address))
        )
        return self.grouped(
            salted.groupBy("address", "lane").applyInArrow(
                forward_payloads, PAYLOAD_SCHEMA
            ),
            hop + 1,
        )

    def receive(self, group: pa.Table) -> np.ndarray:
        """Unpack a group's payloads and return the columns of all its entries."""
        return _unpack_payloads(group, self.width)


def _unpack_payloads(payloads: pa.Table, width: int) -> np.ndarray:
    """Unpack and concatenate payloads. Arrival order varies, so sort them to keep task retries deterministic."""
    release_unused_memory()
    unpacked = [
        unpack(payload, width) for payload in sorted(payloads["parcel"].to_pylist())
    ]
    return np.concatenate([np.empty((width, 0), np.int64), *unpacked], axis=1)
