"""The study's standard features: log power of the complex sum of a signal's frame spectra.

Frames are summed coherently (preserving phase) before squaring, so a tone that is out of phase
between frames cancels. Archived spectra and saved models depend on this definition. For a true
power estimate see ``welch``, whose ``coherent_power_loss`` measures the difference.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from noctispec.functions import spectra
from noctispec.functions.frames import Tile, coherent_summary
from noctispec.operators.channels import join_rates
from noctispec.operators.signals import Signals
from noctispec.plans.arrow import Rows
from noctispec.plans.partitioning import collect_at_most
from noctispec.plans.vectors import sum_vectors
from noctispec.settings import FRAMING, Framing

DEFAULT_RESOLUTION = 100
COHERENT_SCHEMA = "n_frames bigint, re array<double>, im array<double>"

_MAX_SETTINGS = 10_000


class ChannelSetting(NamedTuple):
    """The framing and resolution for one channel in a parameter set."""

    setting_id: int
    channel: str
    framing: Framing
    resolution: int


def coherent_sums(
    signals: Signals, framing: Framing | Mapping[str, Framing] = FRAMING
) -> DataFrame:
    """Sum each signal's one-sided frame spectra, returning ``n_frames``, ``re`` and ``im``.

    ``framing`` may be a per-channel mapping, in which case unmapped channels are dropped.
    """
    is_uniform = isinstance(framing, Framing)

    def sum_tile(tile: Tile) -> Iterator[Rows]:
        channel_framing = framing if is_uniform else framing.get(tile.series["channel"])
        if channel_framing:
            yield coherent_summary(tile, channel_framing)

    overlap = (
        framing.reach
        if is_uniform
        else max(config.reach for config in framing.values())
    )
    return sum_vectors(
        signals.map_tiles(sum_tile, COHERENT_SCHEMA, overlap),
        signals.keys,
        ["re", "im"],
        ["n_frames"],
    )


def log_spectra(sums: DataFrame) -> DataFrame:
    """Replace ``re`` and ``im`` with ``spectrum``, the log power of each one-sided bin."""
    return sums.selectExpr(
        "* EXCEPT (re, im)", f"{spectra.log_power('re', 'im')} AS spectrum"
    )


def resample_bins(spectra_df: DataFrame, resolution: int | str) -> DataFrame:
    """Resample each ``spectrum`` to ``resolution`` values, given as an integer or a column name."""
    if isinstance(resolution, int):
        _check_resolution(resolution)
    return spectra_df.selectExpr(
        "* EXCEPT (spectrum)",
        f"{spectra.resample_bins('spectrum', resolution)} AS spectrum",
    )


def periodogram(
    signals: Signals,
    framing: Framing | Mapping[str, Framing] = FRAMING,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Return one row per signal with a ``spectrum`` of ``resolution`` log power values."""
    return resample_bins(log_spectra(coherent_sums(signals, framing)), resolution).drop(
        "n_frames"
    )


def log_power_by_frequency(
    spectra_df: DataFrame, rates: DataFrame, framing: Framing = FRAMING
) -> DataFrame:
    """Return one row per two-sided spectrum ``bin``, with ``hz`` based on the channel's nominal rate, if known."""
    bins = join_rates(spectra_df, rates).selectExpr(
        "*", f"explode(sequence(0, {framing.length - 1})) AS bin"
    )
    return bins.selectExpr(
        "* EXCEPT (spectrum, nominal_hz)",
        f"{spectra.signed_frequency('bin', framing.length, 'nominal_hz')} AS hz",
        f"spectrum[least(bin, {framing.length} - bin)] AS log_power",
    )


def read_settings(settings_df: DataFrame) -> list[ChannelSetting]:
    """Collect and deduplicate the channel settings in a window settings table."""
    return [
        ChannelSetting(
            row.setting_id,
            row.channel,
            Framing(row.frame_length, row.hop, row.taper_ratio),
            row.resolution,
        )
        for row in dict.fromkeys(
            collect_at_most(settings_df, _MAX_SETTINGS, "window settings")
        )
    ]


def periodogram_sweep(
    signals: Signals, settings: Sequence[ChannelSetting]
) -> DataFrame:
    """Return one row per signal and matching channel setting, with the ``spectrum`` and its source ``bins``.

    The samples are read and shuffled once, regardless of the number of settings.
    """
    settings_by_channel = defaultdict(list)
    for setting in settings:
        _check_resolution(setting.resolution)
        settings_by_channel[setting.channel].append(setting)

    def sum_tile(tile: Tile) -> Iterator[Rows]:
        for setting in settings_by_channel[tile.series["channel"]]:
            summary = coherent_summary(tile, setting.framing)
            yield {
                "setting_id": setting.setting_id,
                "resolution": setting.resolution,
                **summary,
            }

    overlap = max((setting.framing.reach for setting in settings), default=0)
    partial_sums = signals.map_tiles(
        sum_tile, f"setting_id bigint, resolution int, {COHERENT_SCHEMA}", overlap
    )
    spectra_df = log_spectra(
        sum_vectors(
            partial_sums, ["setting_id", *signals.keys, "resolution"], ["re", "im"], []
        )
    )
    bin_expr = spectra.resampled_bin_index("position", "size(spectrum)", "resolution")
    indexed_df = spectra_df.selectExpr(
        "*", f"transform(sequence(0, resolution - 1), position -> {bin_expr}) AS bins"
    )
    return resample_bins(indexed_df, "resolution").drop("resolution")


def _check_resolution(resolution: int) -> None:
    if resolution < 2:
        raise ValueError(f"resolution must be at least 2, got {resolution}")
