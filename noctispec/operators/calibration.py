"""Convert uploaded blocks of digital values to signals in physical units.

A block is one delivery of one record of one signal. Samples stay packed as digital values, a quarter
of their calibrated size, through every shuffle. A *digital run* is a run of consecutive digital
samples together with its signal's calibration bounds.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions.frames import Tile, build_zero_filled_chunk
from noctispec.functions.numbers import is_finite
from noctispec.operators.channels import with_nominal_rate
from noctispec.operators.signals import (
    SERIES_KEYS,
    CHUNK_SAMPLES,
    SampledSignals,
    unpack_runs,
)
from noctispec.plans.arrow import Rows
from noctispec.plans.partitioning import lookup_join

RECORD_KEYS = ("id", "channel_idx", "record_no")

_CALIBRATION_COLUMNS = ("phys_min", "phys_max", "dig_min", "dig_max")
_PHYSICAL_VALUE_EXPR = (
    "(value - dig_min) / (dig_max - dig_min) * (phys_max - phys_min) + phys_min"
)
_RECORDS_PER_BUCKET = 16_384
_RATE_TOLERANCE = 1e-9


def validate_blocks(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each block to its signal's header and add a ``fault`` column, which is null for valid blocks.

    The fault codes are ``no_header``, ``bad_header`` (invalid calibration bounds, or no samples per
    record) and ``wrong_length``.
    """
    checked_headers = headers.selectExpr(
        "id",
        "channel_idx",
        "channel",
        *[f"double({bound}) AS {bound}" for bound in _CALIBRATION_COLUMNS],
        "samples_per_record",
        "record_seconds",
        f"""coalesce({is_finite("phys_min")} AND {is_finite("phys_max")}
                     AND dig_min <> dig_max AND samples_per_record > 0, false) AS usable""",
    ).distinct()
    joined = lookup_join(
        blocks,
        checked_headers,
        ["id", "channel_idx"],
        f"record_no DIV {_RECORDS_PER_BUCKET}",
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (usable)",
        """CASE WHEN usable IS NULL THEN 'no_header'
                WHEN NOT usable THEN 'bad_header'
                WHEN NOT size(digital) <=> samples_per_record THEN 'wrong_length' END AS fault""",
    )


def filter_valid_blocks(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the blocks that pass validation, joined to their headers."""
    return validate_blocks(blocks, headers).filter("fault IS NULL").drop("fault")


def to_physical(valid_blocks: DataFrame) -> DataFrame:
    """Convert valid blocks to runs in physical units, for storage or streaming."""
    return valid_blocks.selectExpr(
        f"* EXCEPT (digital, {', '.join(_CALIBRATION_COLUMNS)})",
        "record_no * samples_per_record AS start",
        f"transform(cast(digital AS array<double>), value -> {_PHYSICAL_VALUE_EXPR}) AS values",
    )


def get_latest_blocks(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the latest valid block of each record as a digital run. Invalid redeliveries are ignored."""
    valid_runs = filter_valid_blocks(blocks, headers).selectExpr(
        "* EXCEPT (digital)",
        "record_no * samples_per_record AS start",
        "digital AS values",
    )
    non_key_cols = ", ".join(
        name for name in valid_runs.columns if name not in RECORD_KEYS
    )
    latest = valid_runs.groupBy(*RECORD_KEYS).agg(
        F.expr(f"max_by(struct({non_key_cols}), block_no) AS block")
    )
    return latest.select(*RECORD_KEYS, "block.*")


def calibrate(
    digital_runs: DataFrame, keys: Sequence[str] = ("id", "channel_idx")
) -> DataFrame:
    """Return one row per sample (``keys``, ``t``, ``value``), scaled linearly to physical units without clipping."""
    return unpack_runs(digital_runs, [*keys, *_CALIBRATION_COLUMNS]).selectExpr(
        *keys, "t", f"{_PHYSICAL_VALUE_EXPR} AS value"
    )


def downsample(
    digital_runs: DataFrame,
    rates: DataFrame,
    keys: Sequence[str] = ("id", "channel_idx"),
) -> DataFrame:
    """Downsample signals recorded at an integer multiple of their nominal rate by averaging adjacent samples.

    Returns digital runs with ``keys`` and ``factor``. All other signals have factor 1. Samples are shuffled
    only where an averaging window spans two records. Calibration is linear, so it can be applied afterwards.
    """
    with_ratio = with_nominal_rate(digital_runs, rates).selectExpr(
        "*", "header_hz / nominal_hz AS ratio"
    )
    with_factor = with_ratio.selectExpr(
        *keys,
        *_CALIBRATION_COLUMNS,
        f"""coalesce(if(rint(ratio) >= 2 AND abs(ratio - rint(ratio)) <= {_RATE_TOLERANCE},
                        try_cast(rint(ratio) AS int), NULL), 1) AS factor""",
        "start",
        "cast(values AS array<double>) AS values",
    )
    signal_cols = [*keys, *_CALIBRATION_COLUMNS, "factor"]
    means_expr = """transform(sequence(1, size(values), factor),
                         first -> aggregate(slice(values, first, factor), 0D, (a, b) -> a + b) / factor)"""
    aligned_runs = with_factor.filter("size(values) % factor = 0").selectExpr(
        *signal_cols,
        "start DIV factor AS start",
        f"if(factor = 1, values, {means_expr}) AS values",
    )
    unaligned_runs = (
        unpack_runs(with_factor.filter("size(values) % factor > 0"), signal_cols)
        .groupBy(*signal_cols, F.expr("t DIV factor AS start"))
        .agg(F.expr("array(avg(value)) AS values"))
    )
    return aligned_runs.unionByName(unaligned_runs)


@dataclass(frozen=True)
class DigitalSignals:
    """Adapter that passes digital runs to the spectral operators, calibrating each tile first."""

    digital_runs: DataFrame
    keys: tuple[str, ...] = SERIES_KEYS
    tile_samples: int = CHUNK_SAMPLES

    def map_tiles(
        self, func: Callable[[Tile], Iterable[Rows]], schema: str, overlap: int
    ) -> DataFrame:
        def calibrate_and_apply(tile: Tile) -> Iterable[Rows]:
            phys_min, phys_max, dig_min, dig_max = (
                tile.series[bound] for bound in _CALIBRATION_COLUMNS
            )
            physical = (tile.values - dig_min) / (dig_max - dig_min) * (
                phys_max - phys_min
            ) + phys_min
            return func(
                build_zero_filled_chunk(
                    tile.series,
                    tile.start,
                    tile.stop,
                    physical,
                    tile.continues,
                    tile.present,
                )
            )

        signals = SampledSignals(
            self.digital_runs, (*self.keys, *_CALIBRATION_COLUMNS), self.tile_samples
        )
        return signals.map_tiles(calibrate_and_apply, schema, overlap).drop(
            *_CALIBRATION_COLUMNS
        )
