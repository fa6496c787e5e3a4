"""Power spectral density (PSD) by Welch's method (1967): the mean power of windowed frames, without detrending."""

import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.arrays import elements
from noctispec.functions.frames import (
    Tile,
    extract_frames,
    get_frame_indices,
    power_spectrum,
    power_summary,
    windowed_rfft,
    tukey_window,
)
from noctispec.operators.signals import Signals
from noctispec.plans.arrow import Rows
from noctispec.plans.vectors import sum_vectors
from noctispec.settings import FRAMING, RATE_HZ, SEED, SLEEP_BANDS, Framing

POWER_SCHEMA = "n_frames bigint, power array<double>"


def to_density(
    sums: DataFrame,
    framing: Framing,
    rate_hz: float | str,
    frame_count_expr: str = "n_frames",
) -> DataFrame:
    """Replace ``power``, summed over ``frame_count_expr`` frames, with the one-sided density ``psd``."""
    window_energy = literals.double((tukey_window(framing) ** 2).sum())
    one_sided_factor = f"if(bin = 0 OR 2 * bin = {framing.length}, 1, 2)"
    density = f"try_divide(total, {frame_count_expr}) / ({rate_hz} * {window_energy}) * {one_sided_factor}"
    return sums.selectExpr(
        "* EXCEPT (power)", f"transform(power, (total, bin) -> {density}) AS psd"
    )


def welch_psd(
    signals: Signals, framing: Framing = FRAMING, rate_hz: float | str = RATE_HZ
) -> DataFrame:
    """Compute ``n_frames`` and ``psd`` per signal. ``rate_hz`` is a number or one of the signals' key columns."""
    partial_sums = signals.map_tiles(
        lambda tile: [power_summary(tile, framing)], POWER_SCHEMA, framing.reach
    )
    return to_density(
        sum_vectors(partial_sums, signals.keys, ["power"], ["n_frames"]),
        framing,
        rate_hz,
    )


def epoch_spectrogram(
    signals: Signals,
    framing: Framing = FRAMING,
    rate_hz: float = RATE_HZ,
    epoch_seconds: float = 30,
) -> DataFrame:
    """Compute the PSD per signal and ``epoch``. A frame belongs to the epoch in which it starts."""
    epoch_samples = round(epoch_seconds * rate_hz)

    def sum_power_by_epoch(tile: Tile) -> Iterator[Rows]:
        frame_indices = get_frame_indices(tile, framing)
        if len(frame_indices):
            frame_epochs = frame_indices * framing.hop // epoch_samples
            epochs, start_offsets, counts = np.unique(
                frame_epochs, return_index=True, return_counts=True
            )
            powers = power_spectrum(
                windowed_rfft(
                    extract_frames(tile, framing, frame_indices, tile.values), framing
                )
            )
            yield {
                "epoch": epochs,
                "n_frames": counts,
                "power": np.add.reduceat(powers, start_offsets),
            }

    partial_sums = signals.map_tiles(
        sum_power_by_epoch, f"epoch bigint, {POWER_SCHEMA}", framing.reach
    )
    return to_density(
        sum_vectors(partial_sums, [*signals.keys, "epoch"], ["power"], ["n_frames"]),
        framing,
        rate_hz,
    )


def sampled_welch_psd(
    signals: Signals,
    sample_size: int = 32,
    framing: Framing = FRAMING,
    rate_hz: float = RATE_HZ,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each signal's PSD from ``sample_size`` of its ``n_frames``, sampled uniformly and listed in ``frames``.

    Uses bottom-k sampling: every frame gets a seeded random sort key (``ticket``) and the k lowest are
    kept. Each tile runs the FFT only on its own bottom k frames, and each task emits only its local bottom k.
    """

    def sample_frames(tile: Tile) -> Iterator[Rows]:
        frame_indices = get_frame_indices(tile, framing)
        signal_seed = zlib.crc32(repr(sorted(tile.series.items())).encode())
        sort_keys = np.random.default_rng([seed, signal_seed, tile.start]).random(
            len(frame_indices)
        )
        bottom_k = np.argsort(sort_keys)[:sample_size]
        powers = power_spectrum(
            windowed_rfft(
                extract_frames(tile, framing, frame_indices[bottom_k], tile.values),
                framing,
            )
        )
        yield {
            "frame": frame_indices[bottom_k],
            "ticket": sort_keys[bottom_k],
            "power": powers,
        }
        # Emit the tile's frame count as a row in its own window partition, so the rank filter cannot drop it.
        yield {"counted_tile": tile.start, "n_frames": len(frame_indices)}

    schema = f"counted_tile bigint, frame bigint, ticket double, {POWER_SCHEMA}"
    keys = ", ".join(signals.keys)
    sampled_df = (
        signals.map_tiles(sample_frames, schema, framing.reach)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {keys}, counted_tile ORDER BY ticket, frame) AS place",
        )
        .filter(f"place <= {sample_size}")
        .groupBy(*signals.keys)
        .agg(
            F.expr("sum(n_frames) AS n_frames"),
            F.expr(
                "sort_array(collect_list(struct(frame, power)) FILTER (WHERE frame IS NOT NULL)) AS drawn"
            ),
        )
    )
    sums = sampled_df.filter("n_frames > 0").selectExpr(
        "* EXCEPT (drawn)",
        "drawn.frame AS frames",
        f"""aggregate(drawn.power, array_repeat(0D, {framing.bins}),
                      (total, one) -> zip_with(total, one, (a, b) -> a + b)) AS power""",
    )
    return to_density(sums, framing, rate_hz, "size(frames)")


def coherent_power_loss(signals: Signals, framing: Framing = FRAMING) -> DataFrame:
    """Compute ``mean_power`` and ``loss``, the fraction cancelled by coherent averaging, per signal and ``bin``."""

    def sum_spectra(tile: Tile) -> Iterator[Rows]:
        spectra = windowed_rfft(
            extract_frames(
                tile, framing, get_frame_indices(tile, framing), tile.values
            ),
            framing,
        )
        complex_sum = spectra.sum(axis=0, keepdims=True)
        total_power = power_spectrum(spectra).sum(axis=0, keepdims=True)
        yield {
            "n_frames": len(spectra),
            "power": total_power,
            "re": complex_sum.real,
            "im": complex_sum.imag,
        }

    partial_sums = signals.map_tiles(
        sum_spectra,
        f"{POWER_SCHEMA}, re array<double>, im array<double>",
        framing.reach,
    )
    sums = sum_vectors(partial_sums, signals.keys, ["power", "re", "im"], ["n_frames"])
    return sums.selectExpr(
        "* EXCEPT (power)", elements("power", "bin", "total")
    ).selectExpr(
        *signals.keys,
        "bin",
        "n_frames",
        "try_divide(total, n_frames) AS mean_power",
        """if(total = 0, NULL,
              greatest(0D, 1 - (re[bin] * re[bin] + im[bin] * im[bin]) / (total * n_frames))) AS loss""",
    )


def band_power(
    psd_df: DataFrame,
    keys: Sequence[str],
    bands: Mapping[str, tuple[float, float]] = SLEEP_BANDS,
    framing: Framing = FRAMING,
    rate_hz: float = RATE_HZ,
) -> DataFrame:
    """Compute ``band_power`` and ``relative_power``, its fraction of all bands' total, per input row and ``band``."""
    bin_hz = literals.double(rate_hz / framing.length)
    band_structs = ", ".join(
        f"""named_struct('band', {literals.text(name)}, 'band_power', {bin_hz} * aggregate(
                filter(psd, (p, bin) -> bin * {bin_hz} >= {low} AND bin * {bin_hz} < {high}), 0D, (a, b) -> a + b))"""
        for name, (low, high) in bands.items()
    )
    return (
        psd_df.selectExpr(*keys, f"array({band_structs}) AS bands")
        .selectExpr(
            *keys,
            "aggregate(bands.band_power, 0D, (a, b) -> a + b) AS total",
            "inline_outer(bands)",
        )
        .selectExpr(
            *keys,
            "band",
            "band_power",
            "try_divide(band_power, total) AS relative_power",
        )
    )


def to_log_spectra(psd_df: DataFrame) -> DataFrame:
    """Replace ``psd`` with its natural log as ``spectrum``, ready for feature assembly."""
    log_expr = "transform(psd, p -> coalesce(ln(p), double('-Infinity')))"
    return psd_df.selectExpr("* EXCEPT (psd)", f"{log_expr} AS spectrum")
