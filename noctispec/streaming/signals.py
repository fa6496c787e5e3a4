"""Incrementally updated spectra that handle late, duplicate and corrected samples.

State is keyed by one-minute chunk (the ``tile`` column), so it is bounded per key and a long recording
is distributed across the cluster. Each micro-batch recomputes the summaries of the affected chunks and
adds the deltas to each signal's stored total. Its cost therefore scales with the number of new samples,
not with the length of the signal.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from noctispec.functions.frames import (
    Tile,
    coherent_summary,
    power_summary,
    build_zero_filled_chunk,
)
from noctispec.operators.calibration import (
    RECORD_KEYS,
    filter_valid_blocks,
    to_physical,
)
from noctispec.operators.channels import chosen_headers
from noctispec.operators.periodogram import log_spectra, resample_bins
from noctispec.operators.signals import (
    SERIES_KEYS,
    assign_runs_to_chunks,
    pack_samples_without_shuffle,
)
from noctispec.operators.welch import to_density
from noctispec.settings import CHANNELS, FRAMING, RATE_HZ, RESOLUTION, Framing
from noctispec.sources.keyed_table import KeyedTable
from noctispec.streaming.runtime import VERSION_COLUMN, for_each_batch

TILE_SAMPLES = 60 * RATE_HZ

_MISSING_VERSION = np.iinfo(np.int64).min

# A signal's sum has up to three parts, each a pair of vectors to add. One is the running total over all chunks,
# computed as if the signal continued. The others, keyed by chunk parity, are boundary corrections for the two
# chunks that can overlap the end of the signal; they apply only while their ``end_t`` matches the signal's.
_RUNNING_TOTAL_PART = -1
_PARTS_SCHEMA = "id string, channel string, part bigint, end_t bigint, terms binary"


def runs_from_samples(
    samples_df: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Pack a stream of individual samples into runs of consecutive samples ahead of the shuffle."""
    return pack_samples_without_shuffle(
        samples_df.where(F.col("channel").isin(*channels))
    ).selectExpr("*", "0L AS version")


def runs_from_blocks(
    blocks_df: DataFrame, headers_df: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Convert a stream of uploaded blocks to calibrated runs. Later uploads get higher versions.

    Records are deduplicated within each Arrow batch, keeping the latest version, so a record that
    is resent many times does not overload the task that processes its chunk.
    """

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_pdf = batch.select([*RECORD_KEYS, "block_no"]).to_pandas()
            yield batch.take(
                keys_pdf.groupby(list(RECORD_KEYS))["block_no"].idxmax().to_numpy()
            )

    valid_df = filter_valid_blocks(
        blocks_df.drop("received_at"), chosen_headers(headers_df, channels)
    )
    calibrated_df = to_physical(
        valid_df.mapInArrow(deduplicate_blocks, valid_df.schema)
    )
    return calibrated_df.selectExpr(
        *SERIES_KEYS, "start", "values", "block_no AS version"
    )


class StreamingSpectra:
    """Maintains a table with one row per signal from a stream of versioned runs.

    ``summarise_fn`` aggregates a chunk into ``n_frames`` and the arrays named in ``vector_columns``.
    ``finalise_fn`` converts their per-signal sums, along with ``n_samples``, into the output rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        framing: Framing,
        summarise_fn: Callable[[Tile, Framing], dict[str, Any]],
        vector_columns: Sequence[str],
        finalise_fn: Callable[[DataFrame], DataFrame],
        tile_samples: int = TILE_SAMPLES,
    ):
        self.table = KeyedTable(
            spark, f"{folder}/spectra", SERIES_KEYS, [VERSION_COLUMN]
        )
        self._sums = KeyedTable(
            spark, f"{folder}/sums", [*SERIES_KEYS, "part"], [VERSION_COLUMN]
        )
        self._folder = folder
        self._framing = framing
        self._summarise = summarise_fn
        self._vectors = vector_columns
        self._finish = finalise_fn
        self._span = max(tile_samples, framing.reach)

    def writer(self, runs_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(self._tile_changes(runs_df), self._folder, self._refresh)

    def _tile_changes(self, runs_df: DataFrame) -> DataFrame:
        """Compute each affected chunk's delta to the running total, and its correction if the signal ends there.

        Emitting both avoids reprocessing a chunk when later samples extend its signal.
        """
        chunk_size = self._span
        framing = self._framing
        summarise_fn = self._summarise
        vector_columns = self._vectors

        def update_state(
            key: tuple, run_batches: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            *series_key, chunk_idx = key
            series = dict(zip(SERIES_KEYS, series_key))
            start = int(chunk_idx) * chunk_size
            *stored_samples, previous_bytes = (
                state.get if state.exists else (b"", b"", None)
            )
            values, versions = _upsert_samples(
                *stored_samples, run_batches, start, chunk_size + framing.reach
            )
            is_present = versions != _MISSING_VERSION

            def compute_sums(continues: bool) -> np.ndarray:
                summary = summarise_fn(
                    build_zero_filled_chunk(
                        series, start, start + chunk_size, values, continues, is_present
                    ),
                    framing,
                )
                return np.concatenate(
                    [
                        is_present[:chunk_size].sum(),
                        summary["n_frames"],
                        *map(summary.get, vector_columns),
                    ],
                    None,
                )

            interior_sums = compute_sums(True)
            boundary_sums = compute_sums(False)
            previous_sums = (
                np.frombuffer(previous_bytes)
                if previous_bytes
                else np.zeros_like(interior_sums)
            )
            state.update(
                (
                    values.tobytes(),
                    _run_length_encode(versions).tobytes(),
                    interior_sums.tobytes(),
                )
            )
            terms = [
                np.append(interior_sums, -previous_sums).tobytes(),
                np.append(boundary_sums, -interior_sums).tobytes(),
            ]
            parts = {
                "part": [_RUNNING_TOTAL_PART, chunk_idx % 2],
                "end_t": start + len(values),
                "terms": terms,
            }
            yield pd.DataFrame(series | parts)

        grouped_runs = assign_runs_to_chunks(
            runs_df, chunk_size, framing.reach
        ).groupBy(*SERIES_KEYS, "tile")
        state_schema = "values binary, version_stretches binary, summed binary"
        return grouped_runs.applyInPandasWithState(
            update_state,
            _PARTS_SCHEMA,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def _refresh(self, deltas_df: DataFrame, batch_id: int) -> None:
        deltas_df.persist()
        try:
            # A replayed batch must still be executed so that the state store advances.
            deltas_df.count()
            parts_df = deltas_df
            if self._sums.exists():
                parts_df = deltas_df.unionByName(
                    self._sums.read(deltas_df.select(*SERIES_KEYS)).select(
                        *deltas_df.columns
                    )
                )
            merged_df = parts_df.groupBy(*SERIES_KEYS).applyInArrow(
                _merge_partial_sums, f"{_PARTS_SCHEMA}, sums array<double>"
            )
            upserted_df = self._sums.upsert(
                merged_df.selectExpr("*", f"{batch_id}L AS {VERSION_COLUMN}"), batch_id
            )
        finally:
            deltas_df.unpersist()
        n_bins = self._framing.bins
        sums_df = upserted_df.where(f"part = {_RUNNING_TOTAL_PART}").selectExpr(
            *SERIES_KEYS,
            "bigint(sums[0]) AS n_samples",
            "bigint(sums[1]) AS n_frames",
            *[
                f"slice(sums, {3 + i * n_bins}, {n_bins}) AS {name}"
                for i, name in enumerate(self._vectors)
            ],
        )
        self.table.upsert(
            self._finish(sums_df).selectExpr("*", f"{batch_id}L AS {VERSION_COLUMN}"),
            batch_id,
        )


def _upsert_samples(
    stored_values: bytes,
    stored_versions_rle: bytes,
    run_batches: Iterable[pd.DataFrame],
    start: int,
    capacity: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Upsert runs into a chunk and return its samples and versions. An equal or newer version overwrites a sample."""
    values = np.zeros(capacity)
    versions = np.full(capacity, _MISSING_VERSION)
    existing_values = np.frombuffer(stored_values)
    values[: len(existing_values)] = existing_values
    versions[: len(existing_values)] = np.repeat(
        *np.frombuffer(stored_versions_rle, np.int64).reshape(2, -1)
    )
    for runs_pdf in run_batches:
        lengths = runs_pdf["values"].str.len().to_numpy()
        offsets = runs_pdf["start"].to_numpy() - start - (np.cumsum(lengths) - lengths)
        indices = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        incoming_versions = np.repeat(runs_pdf["version"].to_numpy(), lengths)
        np.maximum.at(versions, indices, incoming_versions)
        is_latest = incoming_versions == versions[indices]
        values[indices[is_latest]] = np.concatenate(runs_pdf["values"].to_numpy())[
            is_latest
        ]
    end = np.flatnonzero(versions != _MISSING_VERSION)[-1] + 1
    return values[:end], versions[:end]


def _run_length_encode(versions: np.ndarray) -> np.ndarray:
    """Run-length encode ``versions`` as one row of values and one row of run lengths."""
    run_starts = np.flatnonzero(np.append(True, versions[1:] != versions[:-1]))
    return np.stack([versions[run_starts], np.diff(run_starts, append=len(versions))])


def _merge_partial_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a signal's stored and new partial sums. The running-total row also holds the corrected total in ``sums``."""
    total, corrections = (0.0, 0.0), {}
    for batch in batches:
        for part, *row in zip(
            *(
                batch[name].to_pylist()
                for name in ("part", "end_t", VERSION_COLUMN, "terms")
            )
        ):
            if part == _RUNNING_TOTAL_PART:
                total = _compensated_add(total, row[-1])
            else:
                corrections[part] = max(row, corrections.get(part, row))
    end_t = max(end for end, _, _ in corrections.values())
    active_corrections = {
        part: terms for part, (end, _, terms) in corrections.items() if end == end_t
    }
    n_rows = 1 + len(active_corrections)
    yield pa.record_batch(
        {
            **{name: pa.repeat(value, n_rows) for name, value in zip(SERIES_KEYS, key)},
            "part": [_RUNNING_TOTAL_PART, *active_corrections],
            "end_t": [end_t] * n_rows,
            "terms": [np.append(*total).tobytes(), *active_corrections.values()],
            "sums": [
                sum(reduce(_compensated_add, active_corrections.values(), total)),
                *[None] * len(active_corrections),
            ],
        }
    )


def _compensated_add(total: tuple, terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Add a pair of vectors using compensated summation, so retracting a high-amplitude block leaves no residual."""
    running_sum, error = total
    for term in np.frombuffer(terms).reshape(2, -1):
        previous_sum = running_sum
        running_sum = running_sum + term
        rounded_term = running_sum - previous_sum
        error = error + (
            (previous_sum - (running_sum - rounded_term)) + (term - rounded_term)
        )
    return running_sum, error


def create_streaming_periodogram(
    spark: SparkSession,
    folder: str,
    framing: Framing = FRAMING,
    resolution: int = RESOLUTION,
    tile_samples: int = TILE_SAMPLES,
) -> StreamingSpectra:
    """Create a job that maintains each signal's log ``spectrum``, matching ``periodogram`` on the samples so far."""

    def finalise(sums_df: DataFrame) -> DataFrame:
        return resample_bins(log_spectra(sums_df), resolution)

    return StreamingSpectra(
        spark, folder, framing, coherent_summary, ["re", "im"], finalise, tile_samples
    )


def create_streaming_welch_psd(
    spark: SparkSession,
    folder: str,
    framing: Framing = FRAMING,
    rate_hz: float = RATE_HZ,
    tile_samples: int = TILE_SAMPLES,
) -> StreamingSpectra:
    """Create a job that maintains each signal's ``psd``, matching ``welch_psd`` on the samples so far."""

    def finalise(sums_df: DataFrame) -> DataFrame:
        return to_density(sums_df, framing, rate_hz)

    return StreamingSpectra(
        spark, folder, framing, power_summary, ["power"], finalise, tile_samples
    )
