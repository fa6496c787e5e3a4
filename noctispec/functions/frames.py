"""Executor-side framing and Fourier transforms for a single signal tile."""

from typing import Any, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from noctispec.settings import Framing


class Tile(NamedTuple):
    """A bounded chunk of one signal, covering the frames that start in ``start..stop - 1``.

    ``values`` begins at index ``start`` and extends far enough past ``stop`` to complete those frames,
    unless the samples end first. ``continues`` is true if the signal has samples beyond
    ``values``. ``present`` is a mask of the samples in the input and ``usable`` of those with a finite
    value; both are ``None`` for a source without gaps.
    """

    series: dict[str, Any]
    start: int
    stop: int
    values: np.ndarray
    continues: bool
    present: np.ndarray | None = None
    usable: np.ndarray | None = None


def build_zero_filled_chunk(
    series: dict[str, Any],
    start: int,
    stop: int,
    values: np.ndarray,
    has_more: bool,
    present_mask: np.ndarray,
) -> Tile:
    """Build a tile with missing and non-finite samples replaced by zero."""
    valid_mask = present_mask & np.isfinite(values)
    return Tile(
        series,
        start,
        stop,
        np.where(valid_mask, values, 0.0),
        has_more,
        present_mask,
        valid_mask,
    )


def tukey_window(framing: Framing) -> np.ndarray:
    """Return the periodic Tukey window: flat in the middle, with a cosine taper over ``taper_ratio`` of its length."""
    position = np.arange(framing.length)
    edge_distance = np.minimum(position, framing.length - position) / framing.length
    weights = np.ones(framing.length)
    taper_mask = edge_distance < framing.taper_ratio / 2
    weights[taper_mask] = (
        np.sin(np.pi * edge_distance[taper_mask] / framing.taper_ratio) ** 2
    )
    return weights


def extract_frames(
    tile: Tile, framing: Framing, frame_indices: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row per frame index from an array aligned with ``tile.values``. May return a view."""
    padded = np.concatenate([samples, np.zeros(framing.length, samples.dtype)])
    windows = sliding_window_view(padded, framing.length)
    offsets = frame_indices * framing.hop - tile.start
    if len(frame_indices) > 1 and (np.diff(frame_indices) == 1).all():
        return windows[offsets[0] : offsets[-1] + 1 : framing.hop]
    return windows[offsets]


def get_frame_indices(tile: Tile, framing: Framing) -> np.ndarray:
    """Return the indices of the frames that start in a tile, excluding frames whose samples are all missing."""
    sample_end = tile.start + len(tile.values)
    frame_end = -(-min(tile.stop, sample_end) // framing.hop)
    if not tile.continues:
        frame_end = min(frame_end, framing.count(sample_end))
    frame_indices = np.arange(-(-tile.start // framing.hop), frame_end)
    if tile.present is None or tile.present.all():
        return frame_indices
    return frame_indices[
        extract_frames(tile, framing, frame_indices, tile.present).any(axis=1)
    ]


def windowed_rfft(frames: np.ndarray, framing: Framing) -> np.ndarray:
    """Apply the Tukey window to each row and return its one-sided, unnormalised FFT."""
    return np.fft.rfft(frames * tukey_window(framing))


def power_spectrum(spectra: np.ndarray) -> np.ndarray:
    """Return the squared magnitude of each bin."""
    return spectra.real**2 + spectra.imag**2


def coherent_summary(tile: Tile, framing: Framing) -> dict[str, Any]:
    """Return a tile's frame count and the complex sum of its frame spectra.

    Windowing and the FFT are linear, so the frames are summed first and transformed once.
    """
    frames = extract_frames(
        tile, framing, get_frame_indices(tile, framing), tile.values
    )
    spectrum_sum = windowed_rfft(
        frames.sum(axis=0, keepdims=True, dtype=np.float64), framing
    )
    return {"n_frames": len(frames), "re": spectrum_sum.real, "im": spectrum_sum.imag}


def power_summary(tile: Tile, framing: Framing) -> dict[str, Any]:
    """Return a tile's frame count and the sum of its frames' power spectra."""
    frames = extract_frames(
        tile, framing, get_frame_indices(tile, framing), tile.values
    )
    return {
        "n_frames": len(frames),
        "power": power_spectrum(windowed_rfft(frames, framing)).sum(
            axis=0, keepdims=True
        ),
    }
