"""Frame-level signal operators: framing, tapering and per-frame spectra.

Missing and non-finite samples are treated as zero, the last frame is zero-padded, and frames with
no input samples are dropped.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from noctispec.functions import literals
from noctispec.functions.arrays import elements
from noctispec.functions.frames import (
    Tile,
    extract_frames,
    get_frame_indices,
    windowed_rfft,
    tukey_window,
)
from noctispec.operators.signals import Signals
from noctispec.plans.arrow import Rows
from noctispec.settings import FRAMING, Framing


def frame_signals(signals: Signals, framing: Framing = FRAMING) -> DataFrame:
    """Return one row per ``frame`` with its ``samples`` and the count of finite input samples, ``n_given``."""

    def build_frames(tile: Tile) -> Iterator[Rows]:
        frame_indices = get_frame_indices(tile, framing)
        valid_mask = np.isfinite(tile.values) if tile.usable is None else tile.usable
        yield {
            "frame": frame_indices,
            "n_given": extract_frames(tile, framing, frame_indices, valid_mask).sum(
                axis=1
            ),
            "samples": extract_frames(tile, framing, frame_indices, tile.values),
        }

    return signals.map_tiles(
        build_frames, "frame bigint, n_given int, samples array<double>", framing.reach
    )


def tukey_taper(frames: DataFrame, framing: Framing = FRAMING) -> DataFrame:
    """Apply a Tukey window, returning one row per frame sample ``i`` with its ``weight`` and ``tapered`` value."""
    return (
        frames.selectExpr("* EXCEPT (samples)", elements("samples", "i", "sample"))
        .selectExpr("*", f"{literals.double_array(tukey_window(framing))}[i] AS weight")
        .selectExpr("* EXCEPT (sample)", "sample * weight AS tapered")
    )


def frame_spectra(signals: Signals, framing: Framing = FRAMING) -> DataFrame:
    """Return one row per ``frame`` with the one-sided FFT (``re`` and ``im``) of its tapered samples."""

    def compute_spectra(tile: Tile) -> Iterator[Rows]:
        frame_indices = get_frame_indices(tile, framing)
        spectra = windowed_rfft(
            extract_frames(tile, framing, frame_indices, tile.values), framing
        )
        yield {"frame": frame_indices, "re": spectra.real, "im": spectra.imag}

    return signals.map_tiles(
        compute_spectra,
        "frame bigint, re array<double>, im array<double>",
        framing.reach,
    )
