"""Reference implementations of the queries over spectrum and outcome lines."""

import re
from collections import Counter
from functools import cache
from itertools import combinations
from types import SimpleNamespace

import numpy as np

from tests.plain.scores import auc
from tests.plain.signals import expected_percentile_rows
from tests.plain.study import CHANNELS, grouped, within_tolerance, rows_of

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_unsigned_int(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def subject(name):
    return _parse_unsigned_int(f"{name}-".split("-")[1])


@cache
def _parse_lines(study):
    is_number = re.compile(f"{DECIMAL}|NaN|-?Infinity").fullmatch
    lines = []
    for row in sorted(rows_of(study, "spectrum_lines"), key=lambda row: row.line_no):
        tokens = (row.value or "").split(",")
        status = (
            "no_key"
            if not (row.id and row.channel)
            else "ok" if all(map(is_number, tokens)) else "bad_value"
        )
        spectrum = [float(token) for token in tokens] if status == "ok" else None
        lines.append(SimpleNamespace(**vars(row), status=status, spectrum=spectrum))
    return lines


def valid_lines(study):
    return [line for line in _parse_lines(study) if line.status == "ok"]


@cache
def _get_latest_spectra(study):
    return {(line.id, line.channel): line.spectrum for line in valid_lines(study)}


def _get_channel_spectra(study, name):
    return [_get_latest_spectra(study).get((name, channel), []) for channel in CHANNELS]


@cache
def _build_features(study):
    spectra_by_recording = {
        name: _get_channel_spectra(study, name)
        for name, _ in _get_latest_spectra(study)
    }
    return {
        name: np.ravel(spectra)
        for name, spectra in spectra_by_recording.items()
        if all(len(spectrum) == 250 for spectrum in spectra)
    }


@cache
def _outcomes(study):
    return grouped(
        [row for row in read_outcomes(study) if row[1] is not None], lambda row: row[1]
    )


def join_features_to_outcomes(study, features):
    return [
        (name, line_no, subject_id, label, x)
        for name, x in features.items()
        for line_no, subject_id, label in _outcomes(study).get(subject(name), [])
        if label is not None and np.isfinite(x).all()
    ]


def build_features_and_labels(study):
    cohort_rows = join_outcomes(study)
    return np.array([row[4] for row in cohort_rows]), np.array(
        [row[3] for row in cohort_rows]
    )


def scores(study, features, tolerance):
    for model in rows_of(study, "saved_models"):
        for name, x in features.items():
            if np.isfinite(x).all():
                margin = model.intercept + np.dot(
                    model.coefficients, (x - model.means) / model.scales
                )
                probability = (1 + np.tanh(margin / 2)) / 2
                yield model.model_id, name, within_tolerance(
                    margin, tolerance
                ), within_tolerance(probability, tolerance), int(margin > 0)
            else:
                yield model.model_id, name, None, None, None


def read_spectra_csv(study):
    return [
        (x.line_no, x.id or None, x.channel or None, x.status, x.spectrum)
        for x in _parse_lines(study)
    ]


def read_outcomes(study):
    labels = {"0": 0, "0.0": 0, "1": 1, "1.0": 1}
    for row in rows_of(study, "outcome_lines"):
        yield row.line_no, _parse_unsigned_int(
            (row.nsrrid or "").strip(" ")
        ), labels.get((row.any_cvd or "").strip(" "))


def stage_spectra_parquet(study):
    for key, lines in grouped(
        valid_lines(study), lambda line: (line.batch_no, line.channel)
    ).items():
        values = np.concatenate([line.spectrum for line in lines])
        yield *key, len(lines), len({line.id for line in lines}), len(values), (
            ~np.isfinite(values)
        ).sum()


def latest_spectra(study):
    for key, lines in grouped(
        valid_lines(study), lambda line: (line.id, line.channel)
    ).items():
        yield *key, lines[-1].line_no, len(lines), lines[-1].spectrum


def export_spectra_csv(study):
    return [(*key, spectrum) for key, spectrum in _get_latest_spectra(study).items()]


def merge_spectra_batches(study):
    target = {}
    for batch_no, lines in sorted(
        grouped(_parse_lines(study), lambda line: line.batch_no).items()
    ):
        upserts = {
            (line.id, line.channel): line.line_no
            for line in lines
            if line.status == "ok"
        }
        n_inserted = sum(key not in target for key in upserts)
        n_stale = sum(
            target.get(key, line_no) > line_no for key, line_no in upserts.items()
        )
        target |= {
            key: max(line_no, target.get(key, line_no))
            for key, line_no in upserts.items()
        }
        n_rejected = sum(line.status != "ok" for line in lines)
        yield batch_no, n_inserted, len(
            upserts
        ) - n_inserted - n_stale, n_stale, n_rejected, len(target)


def feature_layout(study):
    first_id = valid_lines(study)[0].id
    for (channel, size), n in Counter(
        (key[1], len(x)) for key, x in _get_latest_spectra(study).items()
    ).items():
        yield channel, size, n, len(
            _get_latest_spectra(study).get((first_id, channel), [])
        ) == size


def assemble_features(study):
    return [(name, subject(name), x) for name, x in _build_features(study).items()]


def stream_assemble_features(study):
    for name in {
        name for name, channel in _get_latest_spectra(study) if channel in CHANNELS
    }:
        yield name, sum(
            len(spectrum) == 250 for spectrum in _get_channel_spectra(study, name)
        ), _build_features(study).get(name)


def join_outcomes(study):
    return join_features_to_outcomes(study, _build_features(study))


def feature_matrix(study):
    return [(*row[:4], *row[4]) for row in join_outcomes(study)]


def unlabelled_subjects(study):
    for subject_id, n_recordings in Counter(
        map(subject, _build_features(study))
    ).items():
        labels = [row[2] for row in _outcomes(study).get(subject_id, [])]
        if subject_id is not None and (not labels or None in labels):
            reason = "null_label" if labels else "no_outcome"
            yield subject_id, reason, n_recordings, labels.count(None), len(
                labels
            ) - labels.count(None)


def excluded_recordings(study):
    checks = {
        "missing_channel": lambda x: not x,
        "wrong_length": lambda x: len(x) != 250,
        "not_finite": lambda x: not np.isfinite(x).all(),
    }
    for name in {line.id for line in _parse_lines(study) if line.id} - {
        row[0] for row in join_outcomes(study)
    }:
        for reason, is_invalid in checks.items():
            if channels := [
                channel
                for channel, x in zip(CHANNELS, _get_channel_spectra(study, name))
                if is_invalid(x)
            ]:
                yield name, reason, ",".join(channels)
                break
        else:
            has_outcome = subject(name) in _outcomes(study)
            yield name, (
                "no_subject"
                if subject(name) is None
                else "null_label" if has_outcome else "no_outcome"
            ), None


def fit_scaler(study):
    for pos, x in enumerate(build_features_and_labels(study)[0].T):
        yield pos, len(x), within_tolerance(x.mean(), 1e-9), within_tolerance(
            x.std() if np.ptp(x) else 1.0, 1e-9
        )


def class_weights(study):
    class_counts = Counter(build_features_and_labels(study)[1].tolist())
    for label, n in class_counts.items():
        yield "None", label, n, 1.0
        yield "balanced", label, n, class_counts.total() / (n * len(class_counts))
        yield "favor_CVD", label, n, [0.25, 2.9][label]


def predict(study):
    return scores(study, _build_features(study), 1e-9)


def feature_auc(study):
    x, labels = build_features_and_labels(study)
    return [
        (pos, CHANNELS[pos // 250], auc(labels, column))
        for pos, column in enumerate(x.T)
    ]


def _columns_by_label(study):
    x, labels = build_features_and_labels(study)
    return [
        (label, pos, column)
        for label in set(labels.tolist())
        for pos, column in enumerate(x[labels == label].T)
    ]


def mean_spectrum_by_outcome(study):
    for label, pos, x in _columns_by_label(study):
        hz = pos % 250 * 124 // 249 / 2
        yield label, CHANNELS[pos // 250], pos % 250, hz, len(x), within_tolerance(
            x.mean(), 1e-9
        ), within_tolerance(x.std(), 1e-9)


def approx_feature_quantiles(study):
    for label, pos, x in _columns_by_label(study):
        yield from (
            (label, pos, *row)
            for row in expected_percentile_rows(x.tolist(), (5, 25, 50, 75, 95))
        )


def duplicate_features(study):
    columns = [
        tuple(column) for column in build_features_and_labels(study)[0].T.tolist()
    ]
    for duplicate_positions in grouped(
        range(len(columns)), columns.__getitem__
    ).values():
        yield from (
            (pos, duplicate_positions[0], len(duplicate_positions))
            for pos in duplicate_positions
        )


def members_by_resolution(study):
    spectra_by_recording = {
        name: _get_channel_spectra(study, name)
        for name, _ in _get_latest_spectra(study)
    }
    features = {
        name: np.ravel(spectra)
        for name, spectra in spectra_by_recording.items()
        if spectra[0] and len(set(map(len, spectra))) == 1
    }
    return grouped(
        sorted(join_features_to_outcomes(study, features), key=lambda row: row[:2]),
        lambda row: len(row[4]) // 3,
    )


def first_resolution(study):
    first_line = valid_lines(study)[0]
    return len(_get_latest_spectra(study)[first_line.id, first_line.channel])


def compare_models(study):
    """Compare model AUCs by scoring every positive-negative pair in the cohort (DeLong's method)."""
    (x, labels), concordance = build_features_and_labels(study), {}
    for model in rows_of(study, "saved_models"):
        margins = ((x - model.means) / model.scales * model.coefficients).sum(axis=1)
        concordance[model.model_id] = (
            1 + np.sign(margins[labels == 1, None] - margins[labels == 0])
        ) / 2
    for a, b in combinations(sorted(concordance), 2):
        diffs = concordance[a] - concordance[b]
        variance = sum(
            d.var(ddof=1) / len(d) for d in (diffs.mean(axis=0), diffs.mean(axis=1))
        )
        metrics = (
            concordance[a].mean(),
            concordance[b].mean(),
            diffs.mean(),
            variance**0.5,
        )
        yield a, b, *diffs.shape, *(
            within_tolerance(metric, 1e-12) for metric in metrics
        )
