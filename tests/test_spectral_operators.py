"""Tests that spectral operators match known values and are independent of tile and chunk size."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noctispec.functions.frames import (
    coherent_summary,
    power_summary,
    build_zero_filled_chunk,
    tukey_window,
)
from noctispec.functions.spectra import resample_bins
from noctispec.operators import framing, interpolation, periodogram, quality, welch
from noctispec.operators.recordings import (
    filter_readable_recordings,
    validate_recordings,
)
from noctispec.operators.signals import SampledSignals
from noctispec.queries import common, signals
from noctispec.settings import CHANNELS, Framing
from noctispec.sources.edf_body import EdfSignals, decode_signals
from noctispec.sources.recording_files import read_archive
from noctispec.sources.study import read_table
from tests.awkward_study import NOON
from tests.builders import Signal, make_edf_bytes, table
from tests.plain import recordings as plain_recordings
from tests.plain import signals as plain
from tests.plain import transforms
from tests.plain.study import assert_rows

SHORT_FRAMING = Framing(8, 4, 0.5)


def make_sampled_signals(spark, tile_samples=30_000, **channels):
    rows = [
        ("rec-1", name, t, float(value))
        for name, x in channels.items()
        for t, value in enumerate(x)
    ]
    return SampledSignals.from_samples(
        table(spark, "signal_samples", rows), tile_samples=tile_samples
    )


def test_frame_counts():
    assert [SHORT_FRAMING.count(n) for n in (0, 1, 7, 8, 9, 12, 13, 16)] == [
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert [Framing().count(n) for n in (250, 251, 375, 376, 3_600_000)] == [
        1,
        2,
        2,
        3,
        28_799,
    ]
    assert [Framing(4, 6).count(n) for n in (5, 6, 7, 12, 13)] == [1, 1, 2, 2, 3]


def test_tukey_window_weights():
    assert list(tukey_window(Framing(8, 4, 0))) == [1] * 8
    assert tukey_window(SHORT_FRAMING) == pytest.approx([0, 0.5, 1, 1, 1, 1, 1, 0.5])
    assert tukey_window(Framing(8, 4, 1))[:5] == pytest.approx(
        [0, 0.146447, 0.5, 0.853553, 1], abs=1e-6
    )
    default_window = tukey_window(Framing())
    assert (default_window.sum(), default_window @ default_window) == pytest.approx(
        (218.750079, 210.937658), abs=1e-6
    )


@pytest.mark.parametrize(
    "arguments", [(1, 1, 0.5), (8, 0, 0.5), (8, 4, 1.5), (8, 4, float("nan"))]
)
def test_invalid_framing_is_rejected(arguments):
    with pytest.raises(ValueError):
        Framing(*arguments)


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(
    series=st.dictionaries(
        st.integers(0, 90), st.floats(-100, 100) | st.just(float("nan")), min_size=1
    ),
    shape=st.builds(
        Framing,
        st.integers(2, 17),
        st.integers(1, 20),
        st.sampled_from([0, 0.25, 0.7, 1]),
    ),
    span=st.integers(1, 40),
)
def test_summed_tile_summaries_match_sum_over_frames(series, shape, span):
    coherent_parts, power_parts = [], []
    for start in range(0, max(series) + 1, span):
        samples = {
            t - start: value
            for t, value in series.items()
            if 0 <= t - start < span + shape.reach
        }
        if samples:
            offsets = range(max(samples) + 1)
            values = np.array([samples.get(i, 0.0) for i in offsets])
            present = np.isin(offsets, list(samples))
            tile = build_zero_filled_chunk(
                {},
                start,
                start + span,
                values,
                start + max(samples) < max(series),
                present,
            )
            coherent_parts.append(coherent_summary(tile, shape))
            power_parts.append(power_summary(tile, shape))

    spectra = transforms.spectra(series, shape.length, shape.hop, shape.taper_ratio)
    frames = np.reshape(list(spectra.values()), (-1, shape.bins))
    assert sum(part["n_frames"] for part in coherent_parts) == len(frames)
    np.testing.assert_allclose(
        sum(part["re"] + 1j * part["im"] for part in coherent_parts)[0],
        frames.sum(0),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        sum(part["power"] for part in power_parts)[0],
        (np.abs(frames) ** 2).sum(0),
        atol=1e-7,
    )


def test_ramp_signal_matches_known_values(spark):
    ramp = make_sampled_signals(spark, EEG=range(1, 11))
    frames = sorted(framing.frame_signals(ramp, SHORT_FRAMING).collect())
    assert [row.samples for row in frames] == [
        [1, 2, 3, 4, 5, 6, 7, 8],
        [5, 6, 7, 8, 9, 10, 0, 0],
    ]
    (log_power,) = periodogram.log_spectra(
        periodogram.coherent_sums(ramp, SHORT_FRAMING)
    ).collect()
    assert log_power.spectrum == pytest.approx(
        [8.409385, 6.674573, 3.218876, 3.526089, 3.218876], abs=1e-6
    )
    (density,) = welch.welch_psd(ramp, SHORT_FRAMING, rate_hz=2).collect()
    assert density.psd == pytest.approx(
        [103.136364, 52.132540, 5, 4.049279, 1.136364], abs=1e-6
    )


@pytest.mark.parametrize(
    ("precision", "smallest", "next_up"),
    [
        (np.float32, 0.0019073486328125, 0.0057220458984375),
        (np.float64, 0.0019073777370835, 0.0057221332112647),
    ],
)
def test_calibration_in_single_and_double_precision(
    spark, precision, smallest, next_up
):
    content = make_edf_bytes(
        [Signal("ECG", np.array([-32768, -1, 0, 1, 32767]), per_record=1)]
    )
    validated_df = validate_recordings(
        read_archive(table(spark, "edf_files", [("data/r.edf", NOON, content)])),
        ["ECG"],
    )
    (frame,) = framing.frame_signals(
        EdfSignals(validated_df, precision=precision), SHORT_FRAMING
    ).collect()
    assert frame.samples == pytest.approx(
        [-125, -smallest, smallest, next_up, 125, 0, 0, 0], rel=0, abs=1e-15
    )


def test_tone_out_of_phase_across_frames_cancels_in_coherent_sum(spark):
    seconds = np.arange(61 * 125) / 125
    tones = make_sampled_signals(
        spark,
        1000,
        EEG=np.sin(2 * np.pi * 10 * seconds),
        ECG=np.sin(2 * np.pi * 10.5 * seconds),
    )
    peaks_df = welch.coherent_power_loss(tones).filter(
        "bin = if(channel = 'EEG', 20, 21)"
    )
    assert sorted(
        peaks_df.select("channel", "n_frames", "mean_power", "loss").collect()
    ) == [
        ("ECG", 60, pytest.approx(11_961.951), pytest.approx(1)),
        ("EEG", 60, pytest.approx(11_962.889), pytest.approx(0, abs=1e-9)),
    ]


def test_resample_bins_selects_expected_bins(spark):
    resampled_df = spark.sql(
        f"SELECT {resample_bins('sequence(0, 4)', 8)}, {resample_bins('sequence(0, 125)', 250)},"
        f" {resample_bins('sequence(0, 125)', 30)}"
    )
    bins_8, bins_250, bins_30 = resampled_df.first()
    assert bins_8 == [0, 0, 0, 1, 1, 2, 2, 3]
    assert bins_250 == [0, *np.repeat(range(124), 2), 124]
    assert bins_30[-1] == 123


def test_periodogram_supports_per_channel_framing(spark):
    x = np.random.default_rng(6).normal(size=100)
    framings = {"EEG": Framing(16, 5, 0.5), "ECG": Framing(7, 9, 1)}
    rows = periodogram.periodogram(
        make_sampled_signals(spark, 20, EEG=x, ECG=x, EMG=x), framings, resolution=3
    ).collect()
    assert {row.channel for row in rows} == set(framings)
    for row in rows:
        config = framings[row.channel]
        log_power = transforms.log_power(
            dict(enumerate(x)), config.length, config.hop, config.taper_ratio
        )
        assert row.spectrum == pytest.approx(
            log_power[np.linspace(0, config.length // 2 - 1, 3).astype(int)]
        )


@pytest.mark.parametrize(
    "interpolate", [interpolation.interpolate_linear, interpolation.interpolate_cubic]
)
def test_interpolation_preserves_bin_values_for_odd_frame_length(spark, interpolate):
    spectra_df = spark.sql("SELECT array(3D, 1D, 4D, 1D, 5D) AS spectrum")
    log_power_by_hz = dict(
        interpolate(spectra_df, 8, Framing(9, 4), rate_hz=9)
        .select("hz", "log_power")
        .collect()
    )
    assert len(log_power_by_hz) == 8 and [
        log_power_by_hz[hz] for hz in range(4)
    ] == pytest.approx([3, 1, 4, 1])


def test_psd_integrates_to_signal_mean_square(spark):
    x = np.random.default_rng(9).normal(size=72)
    for length in (8, 9):
        (density,) = welch.welch_psd(
            make_sampled_signals(spark, EEG=x), Framing(length, length, 0), rate_hz=50
        ).collect()
        assert sum(density.psd) * 50 / length == pytest.approx(np.mean(x**2))


def test_results_do_not_depend_on_tile_size(spark, study):
    samples_df = read_table(spark, study.folder, "signal_samples")
    tiled_signals = SampledSignals.from_samples(samples_df, tile_samples=251)
    assert_rows(
        framing.frame_signals(tiled_signals).toArrow(), plain.frame_signals(study), 3
    )
    epochs_df = welch.epoch_spectrogram(
        SampledSignals.from_samples(samples_df, CHANNELS, tile_samples=251)
    )
    exploded_df = common.explode_by_bin(epochs_df).select(
        "id", "channel", "epoch", "bin", "n_frames", "psd"
    )
    assert_rows(exploded_df.toArrow(), plain.epoch_spectrogram(study), 4)
    assert_rows(
        quality.find_series_gaps(samples_df, region_words=1).toArrow(),
        plain.series_gaps(study),
        3,
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3000])
def test_results_do_not_depend_on_chunk_size(spark, study, chunk_bytes):
    validated_df = common.read_validated_files(spark, study.folder)
    spectra_df = periodogram.periodogram(
        EdfSignals(validated_df, chunk_bytes=chunk_bytes), resolution=250
    )
    exploded_df = common.explode_by_position(
        spectra_df, "id", "channel", "pos", "log_power"
    )
    assert_rows(exploded_df.toArrow(), plain_recordings.extract_features(study), 3)
    assert_rows(
        quality.signal_quality(validated_df, chunk_bytes).toArrow(),
        plain_recordings.signal_quality(study),
        2,
    )
    decoded_df = decode_signals(
        filter_readable_recordings(common.read_archived_files(spark, study.folder)),
        chunk_bytes,
    )
    assert_rows(decoded_df.toArrow(), plain_recordings.decode_signals(study), 3)


def test_sampled_psd_matches_reference_for_sampled_frames(spark, learnable_study):
    actual = signals.sampled_welch_psd(spark, learnable_study.folder).toArrow()
    frame_ids = {
        (row["id"], row["channel"]): row["frames"] for row in actual.to_pylist()
    }
    expected = []
    for key, x in plain.series(learnable_study, CHANNELS).items():
        spectra = transforms.spectra(x)
        assert frame_ids[key] == sorted(set(frame_ids[key])) and len(
            frame_ids[key]
        ) == min(32, len(spectra))
        density = transforms.expected_psd(spectra[j] for j in frame_ids[key])
        expected += [
            (*key, k, len(spectra), frame_ids[key], psd)
            for k, psd in enumerate(density)
        ]
    assert_rows(actual, expected, 3)


def test_frame_sampling_is_deterministic_and_covers_whole_signal(spark):
    long_signals = make_sampled_signals(
        spark, 500, **{f"C{i}": np.ones(4004) for i in range(10)}
    )
    sampled_df = welch.sampled_welch_psd(long_signals, 32, SHORT_FRAMING).select(
        "channel", "n_frames", "frames"
    )
    first_run = sorted(sampled_df.collect())
    assert first_run == sorted(
        welch.sampled_welch_psd(long_signals, 32, SHORT_FRAMING)
        .select(sampled_df.columns)
        .collect()
    )
    assert {row.n_frames for row in first_run} == {1000} and len(
        {tuple(row.frames) for row in first_run}
    ) == 10
    assert np.bincount(np.ravel([row.frames for row in first_run]) // 250).min() > 55
