"""Split signals of any length into chunks (tiles) that tasks can process independently.

The spectral operators accept any ``Signals`` implementation: ``SampledSignals`` for tables of samples
or blocks, and ``EdfSignals`` for files. A signal is never collected into a single partition. Tiles are
partitioned by position as well as by key, so one long recording is distributed across the cluster.

A *run* is a row with the signal's keys, ``start`` and ``values``: an array of consecutive samples in
which null marks a missing index. Overlapping runs must agree, and a run never ends in a null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions.arrays import elements
from noctispec.functions.frames import Tile, build_zero_filled_chunk
from noctispec.plans.arrow import Rows, expand_rows

SERIES_KEYS = ("id", "channel")
CHUNK_SAMPLES = 30_000

_RUN_SAMPLES = 32


class Signals(Protocol):
    """A collection of signals, each identified by ``keys``."""

    @property
    def keys(self) -> tuple[str, ...]: ...

    def map_tiles(
        self, func: Callable[[Tile], Iterable[Rows]], schema: str, overlap: int
    ) -> DataFrame:
        """Apply ``func`` to each tile, extended by ``overlap`` samples past its end, and return the output rows."""
        ...


def pack_samples(samples: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pack one-row-per-sample data (``keys``, ``t``, ``value``) into runs. Null values become NaN.

    Each position in a run is a separate fixed-width aggregate, so partial aggregation deduplicates
    rows and stores the keys once per run before the shuffle.
    """
    slot_aggs = ", ".join(
        f"max(value) FILTER (WHERE slot = {slot})" for slot in range(_RUN_SAMPLES)
    )
    return (
        samples.selectExpr(
            *keys,
            f"t - t % {_RUN_SAMPLES} AS start",
            f"int(t % {_RUN_SAMPLES}) AS slot",
            "coalesce(value, double('NaN')) AS value",
        )
        .groupBy(*keys, "start")
        .agg(F.expr(f"slice(array({slot_aggs}), 1, max(slot) + 1) AS values"))
    )


def pack_samples_without_shuffle(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Pack consecutive samples within each Arrow batch into runs, without a shuffle. Null values become NaN.

    Samples are deduplicated within a batch; duplicates across batches produce overlapping runs.
    """
    keys = list(keys)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = [batch[key].dictionary_encode("encode").indices for key in keys]
            sort_keys = np.column_stack([*key_codes, batch["t"]])
            order = np.lexsort(sort_keys.T[::-1])
            order = order[
                np.append(True, np.diff(sort_keys[order], axis=0).any(axis=1))
            ]
            is_consecutive = (
                np.diff(sort_keys[order], axis=0) == [0] * len(keys) + [1]
            ).all(axis=1)
            run_starts = np.flatnonzero(np.append(True, ~is_consecutive))
            offsets = pa.array(np.append(run_starts, len(order)), pa.int32())
            run_keys = (
                batch.select([*keys, "t"])
                .take(order[run_starts])
                .rename_columns([*keys, "start"])
            )
            yield run_keys.append_column(
                "values", pa.ListArray.from_arrays(offsets, batch["value"].take(order))
            )

    df = samples.selectExpr(
        *keys, "bigint(t) AS t", "coalesce(value, double('NaN')) AS value"
    )
    return df.mapInArrow(
        pack_batches,
        df.selectExpr(
            *keys, "t AS start", "array(value) AS values"
        ).schema.toNullable(),
    )


def unpack_runs(runs: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Explode runs into one row per non-null sample: ``keys``, ``t`` and ``value``."""
    exploded = runs.selectExpr(*keys, "start", elements("values", "i", "value"))
    return exploded.filter("value IS NOT NULL").selectExpr(
        *keys, "start + i AS t", "value"
    )


def _explode_overlapping_chunks(
    first_t: str, last_t: str, tile_size: int, overlap: int
) -> str:
    return f"explode(sequence(greatest({first_t} - {overlap}, 0) DIV {tile_size}, ({last_t}) DIV {tile_size})) AS tile"


def assign_runs_to_chunks(runs: DataFrame, tile_size: int, overlap: int) -> DataFrame:
    """Replicate each run to every ``tile`` it intersects, trimmed to the tile's range including the overlap."""
    return (
        runs.selectExpr(
            "*",
            _explode_overlapping_chunks(
                "start", "start + size(values) - 1", tile_size, overlap
            ),
        )
        .selectExpr("*", f"greatest(start, tile * {tile_size}) AS trimmed")
        .selectExpr(
            "* EXCEPT (start, values, trimmed)",
            "trimmed AS start",
            f"slice(values, int(trimmed - start) + 1, int((tile + 1) * {tile_size} + {overlap} - trimmed)) AS values",
        )
    )


def _find_last_chunks(
    runs: DataFrame, keys: Sequence[str], tile_size: int, overlap: int
) -> DataFrame:
    """Find the tiles that contain the last sample of each ``signal``.

    Referencing every column prevents column pruning, which lets Spark reuse the runs' shuffle exchange.
    """
    ends = runs.groupBy("signal", *keys).agg(
        F.expr("max(start + size(values)) - 1 AS last_t")
    )
    return ends.selectExpr(
        "signal",
        _explode_overlapping_chunks("last_t", "last_t", tile_size, overlap),
        "true AS is_final",
    )


@dataclass(frozen=True)
class SampledSignals:
    """Signals backed by a DataFrame of runs."""

    runs: DataFrame
    keys: tuple[str, ...] = SERIES_KEYS
    tile_samples: int = CHUNK_SAMPLES

    @classmethod
    def from_samples(
        cls,
        samples: DataFrame,
        channels: Sequence[str] | None = None,
        keys: tuple[str, ...] = SERIES_KEYS,
        tile_samples: int = CHUNK_SAMPLES,
    ) -> "SampledSignals":
        """Build signals from one-row-per-sample data, optionally filtered to ``channels``."""
        if channels is not None:
            samples = samples.filter(F.col("channel").isin(*channels))
        return cls(pack_samples_without_shuffle(samples, keys), keys, tile_samples)

    def map_tiles(
        self, func: Callable[[Tile], Iterable[Rows]], schema: str, overlap: int
    ) -> DataFrame:
        keys = list(self.keys)
        tile_size = max(self.tile_samples, overlap)
        runs = self.runs.select(*keys, "start", "values")

        # The last frame depends on where the signal ends. Find the end by reusing the shuffle output and join
        # it to the final tiles only: joining on the keys alone would put a long signal in one partition.
        # Cast the keys to strings, as Spark would add another shuffle for floating-point keys.
        signal_key = F.array(*[F.col(key).cast("string") for key in keys])
        shuffled = (
            assign_runs_to_chunks(runs, tile_size, overlap)
            .withColumn("signal", signal_key)
            .repartition("signal", "tile")
        )
        tiles = (
            shuffled.groupBy("signal", "tile", *keys)
            .agg(F.expr("collect_list(struct(start, values)) AS pieces"))
            .join(
                _find_last_chunks(shuffled, keys, tile_size, overlap).hint(
                    "shuffle_hash"
                ),
                ["signal", "tile"],
                "left",
            )
            .selectExpr(*keys, "tile", "pieces", "is_final IS NULL AS continues")
        )

        def process_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, Rows]]:
            for index, series in enumerate(
                batch.select([*keys, "tile", "continues"]).to_pylist()
            ):
                start = series.pop("tile") * tile_size
                has_more = series.pop("continues")
                values, present = _assemble_samples(
                    batch["pieces"][index].values, start
                )
                if len(values):
                    for rows in func(
                        build_zero_filled_chunk(
                            series, start, start + tile_size, values, has_more, present
                        )
                    ):
                        yield index, rows

        return expand_rows(tiles, keys, process_batch, schema)


def _assemble_samples(
    runs: pa.StructArray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's samples as a dense array ending at the last non-null sample, along with a presence mask."""
    lengths = runs.field("values").value_lengths().to_numpy()
    flat_values = runs.field("values").flatten()
    offsets = runs.field("start").to_numpy() - start - (np.cumsum(lengths) - lengths)
    valid_mask = flat_values.is_valid().to_numpy(zero_copy_only=False)
    indices = (np.repeat(offsets, lengths) + np.arange(len(flat_values)))[valid_mask]

    values = np.zeros(indices.max(initial=-1) + 1)
    present = np.zeros(len(values), dtype=bool)
    values[indices] = flat_values.to_numpy(zero_copy_only=False)[valid_mask]
    present[indices] = True
    return values, present
