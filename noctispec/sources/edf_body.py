"""Decode EDF bodies in chunks of a few megabytes.

A body is a sequence of records, each holding 16-bit samples for every signal in turn. It is decoded
in chunks of whole records, so a full night's signal is never loaded at once. Files in a folder are
distributed across the cluster as splits of a few chunks, which each task reads directly. Files in an
archive are decoded in the partition that scanned them. In both cases, no samples are shuffled.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions.frames import Tile
from noctispec.plans.arrow import Rows, expand_rows
from noctispec.plans.session import get_parallelism
from noctispec.sources.recording_files import open_root

CHUNK_BYTES = 2 << 20
TASK_BYTES = 128 << 20

_CHUNKS_PER_SPLIT = 8
_LAYOUT_COLUMNS = ("signals", "chosen", "body_offset", "record_bytes", "n_records")


class SignalChunk(NamedTuple):
    """Consecutive records of one signal, one per row of ``digital``.

    The first ``n_owned`` records belong to this chunk and the rest are lookahead into the next.
    ``continues`` indicates whether the file has more records after these.
    """

    recording: dict[str, Any]
    header: dict[str, Any]
    first_record: int
    n_owned: int
    digital: np.ndarray
    continues: bool

    def physical(self, precision: type[np.floating] = np.float32) -> np.ndarray:
        """Convert the samples to physical units without clipping, rounding each step to ``precision``."""
        with np.errstate(all="ignore"):
            dig_min, dig_max, phys_min, phys_max = (
                precision(self.header[name])
                for name in ("dig_min", "dig_max", "phys_min", "phys_max")
            )
            values = self.digital.astype(precision)
            values -= dig_min
            values /= dig_max - dig_min
            values *= phys_max - phys_min
            values += phys_min
        return values


def map_chunks(
    recordings: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[SignalChunk], Iterable[Rows]],
    schema: str,
    lookahead_samples: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of each selected signal.

    The output columns are ``passthrough_cols``, ``channel``, and then those in ``schema``.

    ``recordings`` are files with parsed headers and a ``chosen`` column listing the indexes of the
    signals to decode. Each chunk includes at least ``lookahead_samples`` samples of the next one. A
    recording with null ``n_records`` is not read, and yields one row with only ``passthrough_cols`` set.
    """
    passthrough_cols = list(passthrough_cols)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, Rows]]:
        splits = batch.select(
            [name for name in batch.column_names if name != "content"]
        ).to_pylist()
        cached_open_root = cache(open_root)
        for index, split in enumerate(splits):
            if split["n_records"] is None:
                yield index, {}
                continue
            if "file" in split:
                filesystem, base_path = cached_open_root(split["file"]["root"])
                file = filesystem.open_input_file(
                    posixpath.join(base_path, split["file"]["path"])
                )
            else:
                file = pa.BufferReader(batch["content"][index].as_buffer())
            with file:
                for chunk in _read_chunks(
                    file, split, passthrough_cols, lookahead_samples, chunk_bytes
                ):
                    for rows in func(chunk):
                        yield index, {"channel": chunk.header["channel"], **rows}

    return expand_rows(
        _plan_file_splits(recordings, passthrough_cols, chunk_bytes),
        passthrough_cols,
        decode_batch,
        f"channel string, {schema}",
    )


def total_body_bytes(recordings: DataFrame) -> int:
    """Return the total body size in bytes of files with parsed headers."""
    return recordings.agg(F.expr("sum(n_records * record_bytes)")).first()[0] or 0


def _plan_file_splits(
    recordings: DataFrame, passthrough_cols: list[str], chunk_bytes: int
) -> DataFrame:
    """Return one row per split, covering the record range [``first_record``, ``end_record``) of one file."""
    if "content" in recordings.columns:
        return recordings.selectExpr(
            *passthrough_cols,
            *_LAYOUT_COLUMNS,
            "0L AS first_record",
            "n_records AS end_record",
            "content",
        )
    records_per_split = (
        f"{_CHUNKS_PER_SPLIT} * greatest(1, {chunk_bytes} DIV record_bytes)"
    )
    n_tasks = max(
        get_parallelism(recordings.sparkSession),
        -(-total_body_bytes(recordings) // TASK_BYTES),
    )
    return (
        recordings.filter("NOT n_records <=> 0")
        .selectExpr(
            *passthrough_cols,
            *_LAYOUT_COLUMNS,
            "struct(root, path) AS file",
            f"explode_outer(sequence(0L, n_records - 1, {records_per_split})) AS first_record",
        )
        .selectExpr(
            "*", f"least(first_record + {records_per_split}, n_records) AS end_record"
        )
        .repartition(n_tasks, "file", "first_record")
    )


def _read_chunks(
    file: pa.NativeFile,
    split: dict[str, Any],
    passthrough_cols: list[str],
    lookahead_samples: int,
    chunk_bytes: int,
) -> Iterator[SignalChunk]:
    signals, signal_indexes, body_offset, record_bytes, n_records = (
        split[name] for name in _LAYOUT_COLUMNS
    )
    recording = {name: split[name] for name in passthrough_cols}
    samples_per_record = [signal["samples_per_record"] for signal in signals]
    offsets = [0, *accumulate(samples_per_record)]
    records_per_chunk = max(1, chunk_bytes // record_bytes)
    lookahead_records = -(
        -lookahead_samples // min(samples_per_record[index] for index in signal_indexes)
    )

    for first_record in range(
        split["first_record"], split["end_record"], records_per_chunk
    ):
        n_read = min(records_per_chunk + lookahead_records, n_records - first_record)
        file.seek(body_offset + first_record * record_bytes)
        body = file.read_buffer(n_read * record_bytes)
        if body.size != n_read * record_bytes:
            raise OSError(
                f"the file of {recording} has shrunk since its header was read"
            )
        records = np.frombuffer(body, "<i2").reshape(n_read, -1)
        for index in signal_indexes:
            digital = records[:, offsets[index] : offsets[index + 1]]
            has_more = first_record + n_read < n_records
            yield SignalChunk(
                recording,
                signals[index],
                first_record,
                min(records_per_chunk, n_read),
                digital,
                has_more,
            )


def decode_signals(recordings: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Decode the readable ``recordings`` into one row per signal and record.

    ``digital`` holds the raw samples, and ``first_t`` is the index of the first one within its signal.
    ``physical`` holds the calibrated samples, or null if equal digital bounds prevent calibration.
    """

    def decode_chunk(chunk: SignalChunk) -> Iterator[Rows]:
        header = chunk.header
        record_numbers = chunk.first_record + np.arange(chunk.n_owned)
        yield {
            "channel_idx": header["channel_idx"],
            "record_no": record_numbers,
            "first_t": record_numbers * header["samples_per_record"],
            "digital": chunk.digital,
            "physical": (
                None if header["dig_min"] == header["dig_max"] else chunk.physical()
            ),
        }

    return map_chunks(
        recordings.selectExpr("*", "signals.channel_idx AS chosen"),
        ["id"],
        decode_chunk,
        "channel_idx int, record_no bigint, first_t bigint, digital array<smallint>, physical array<float>",
        chunk_bytes=chunk_bytes,
    ).select(
        "id", "channel_idx", "record_no", "channel", "first_t", "digital", "physical"
    )


def read_digital_records(
    recordings: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each record of the readable ``recordings`` as digital samples plus signal header, for ``downsample``.

    Signals with equal digital bounds cannot be calibrated and are filtered out.
    """

    def chunk_to_rows(chunk: SignalChunk) -> Iterator[Rows]:
        record_numbers = chunk.first_record + np.arange(chunk.n_owned)
        yield {
            **chunk.header,
            "start": record_numbers * chunk.header["samples_per_record"],
            "values": chunk.digital,
        }

    schema = """channel_idx int, phys_min double, phys_max double, dig_min int, dig_max int,
                samples_per_record int, start bigint, values array<smallint>"""
    all_signals = recordings.selectExpr("*", "signals.channel_idx AS chosen")
    records = map_chunks(
        all_signals,
        ["id", "record_seconds"],
        chunk_to_rows,
        schema,
        chunk_bytes=chunk_bytes,
    )
    return records.filter("dig_min <> dig_max")


@dataclass(frozen=True)
class EdfSignals:
    """The selected signals of validated recordings, as input to the spectral operators.

    ``carry`` lists the columns passed through to identify a recording in the results. If it includes
    ``status``, each rejected recording also gets a row with a null channel. This lets a job write both
    its results and its quarantine table from a single scan of an archive.

    Stored spectra and models assume calibration in single ``precision``.
    """

    recordings: DataFrame
    carry: tuple[str, ...] = ("id",)
    precision: type[np.floating] = np.float32
    chunk_bytes: int = CHUNK_BYTES

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.carry, "channel")

    def map_tiles(
        self,
        func: Callable[[Tile], Iterable[Rows]],
        schema: str,
        lookahead_samples: int,
    ) -> DataFrame:
        precision = self.precision

        def process_chunk(chunk: SignalChunk) -> Iterable[Rows]:
            samples_per_record = chunk.header["samples_per_record"]
            series_key = {**chunk.recording, "channel": chunk.header["channel"]}
            start = chunk.first_record * samples_per_record
            values = chunk.physical(precision).ravel()
            return func(
                Tile(
                    series_key,
                    start,
                    start + chunk.n_owned * samples_per_record,
                    values,
                    chunk.continues,
                )
            )

        return map_chunks(
            self.reported(),
            self.carry,
            process_chunk,
            schema,
            lookahead_samples,
            self.chunk_bytes,
        )

    def reported(self) -> DataFrame:
        """Return the recordings to include in the output. Rejected ones get null ``n_records`` so they are not read."""
        included = self.recordings.filter(
            "status <> 'ignored'" if "status" in self.carry else "status = 'ok'"
        )
        return included.withColumn(
            "n_records", F.expr("if(status = 'ok', n_records, NULL)")
        )
