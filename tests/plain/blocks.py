"""Reference implementations of the queries over uploaded signal blocks."""

from functools import cache
from statistics import fmean

from tests.plain import transforms
from tests.plain.study import CHANNELS, grouped, within_tolerance, rows_of
from tests.plain.transforms import is_finite


@cache
def _read_headers(study):
    return {(row.id, row.channel_idx): row for row in rows_of(study, "channel_headers")}


def _get_block_error(study, block):
    h = _read_headers(study).get((block.id, block.channel_idx))
    if h is None:
        return "no_header"
    numeric_fields = (
        h.phys_min,
        h.phys_max,
        h.dig_min,
        h.dig_max,
        h.samples_per_record,
    )
    if (
        not all(map(is_finite, numeric_fields))
        or h.dig_min == h.dig_max
        or h.samples_per_record <= 0
    ):
        return "bad_header"
    return None if len(block.digital or []) == h.samples_per_record else "wrong_length"


def _kept(study):
    sorted_blocks = sorted(
        rows_of(study, "signal_blocks"), key=lambda block: block.block_no
    )
    latest_blocks = {
        (b.id, b.channel_idx, b.record_no): b
        for b in sorted_blocks
        if not _get_block_error(study, b)
    }
    return grouped(latest_blocks.values(), lambda block: (block.id, block.channel_idx))


@cache
def _calibrate_signals(study):
    signals, headers = {}, _read_headers(study)
    for key, blocks in _kept(study).items():
        h = headers[key]
        signals[key] = {
            t: (d - h.dig_min) / (h.dig_max - h.dig_min) * (h.phys_max - h.phys_min)
            + h.phys_min
            for block in blocks
            for t, d in enumerate(block.digital, block.record_no * h.samples_per_record)
        }
    return signals


@cache
def _get_downsample_factors(study):
    ratios = {
        row[:2]: row[3] / row[4] if row[3] and row[4] else 1
        for row in with_nominal_rate(study)
    }
    return {
        key: round(r) if round(r) >= 2 and abs(r - round(r)) <= 1e-9 else 1
        for key, r in ratios.items()
    }


def _downsample_signal(study, key):
    x = _calibrate_signals(study)[key]
    factor = _get_downsample_factors(study)[key]
    return {
        bucket: fmean(x[t] for t in indices)
        for bucket, indices in grouped(x, lambda t: t // factor).items()
    }


def _select_feature_signals(study):
    selections = [
        (name, channel, (name, idx))
        for name, channel, _, idx, _ in select_channels(study)
    ]
    return [
        selection
        for selection in selections
        if selection[2] in _calibrate_signals(study)
    ]


def _compute_spectrum(x):
    return enumerate(
        transforms.resample_to_standard_grid(
            transforms.expected_log_powers(transforms.log_power(x))
        )
    )


def select_channels(study):
    for name, headers in grouped(
        _read_headers(study).values(), lambda header: header.id
    ).items():
        for position, channel in enumerate(CHANNELS):
            matches = [
                header.channel_idx for header in headers if header.channel == channel
            ]
            yield name, channel, position, min(matches, default=None), len(matches)


def with_nominal_rate(study):
    nominal_rates = {
        row.channel: row.rate_hz for row in rows_of(study, "nominal_rates")
    }
    for key, h in _read_headers(study).items():
        has_valid_rate = all(
            is_finite(x) and x > 0 for x in (h.samples_per_record, h.record_seconds)
        )
        header_hz = h.samples_per_record / h.record_seconds if has_valid_rate else None
        yield *key, h.channel, header_hz, nominal_rates.get(
            h.channel
        ), nominal_rates.get(h.channel, header_hz)


def damaged_blocks(study):
    for block in rows_of(study, "signal_blocks"):
        if error := _get_block_error(study, block):
            yield block.block_no, block.id, block.channel_idx, block.record_no, error


def calibrate(study):
    return [
        (*key, t, within_tolerance(value, 1e-9))
        for key, x in _calibrate_signals(study).items()
        for t, value in x.items()
    ]


def downsample(study):
    for key in _calibrate_signals(study):
        yield from (
            (*key, t, _get_downsample_factors(study)[key], within_tolerance(v, 1e-9))
            for t, v in _downsample_signal(study, key).items()
        )


def periodogram_from_blocks(study):
    return [
        (name, channel, *row)
        for name, channel, key in _select_feature_signals(study)
        for row in _compute_spectrum(_calibrate_signals(study)[key])
    ]


def downsampled_periodogram(study):
    for name, channel, key in _select_feature_signals(study):
        yield from (
            (name, channel, pos, _get_downsample_factors(study)[key], v)
            for pos, v in _compute_spectrum(_downsample_signal(study, key))
        )


def stream_welch_psd(study):
    for name, channel, key in _select_feature_signals(study):
        spectra = transforms.spectra(_calibrate_signals(study)[key]).values()
        yield from (
            (name, channel, k, len(spectra), psd)
            for k, psd in enumerate(transforms.expected_psd(spectra))
        )


def stream_block_store(study):
    for key, blocks in _kept(study).items():
        n_missing = max(block.record_no for block in blocks) + 1 - len(blocks)
        mean = within_tolerance(fmean(_calibrate_signals(study)[key].values()), 1e-9)
        yield *key, len(blocks), n_missing, max(
            block.received_at for block in blocks
        ), mean
