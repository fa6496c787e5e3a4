"""Reference implementations of the evaluation queries over scored rows."""

from fractions import Fraction

import numpy as np

from tests.plain.study import ExpectedRange, grouped, within_tolerance, rows_of


def _group_by_run_and_split(study):
    valid_rows = [
        row
        for row in rows_of(study, "risk_scores")
        if row.label in (0, 1)
        and row.probability is not None
        and 0 <= row.probability <= 1
    ]
    for (run, split), rows in grouped(
        valid_rows, lambda row: (row.run_id, (row.split or "").lower())
    ).items():
        if split in ("train", "test"):
            yield (run, split), np.array([int(row.label) for row in rows]), np.array(
                [row.probability for row in rows]
            )


def _safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def auc(labels, scores):
    """Compute ROC AUC by comparing every positive score with every negative score."""
    negatives = scores[labels == 0]
    positives = scores[labels == 1]
    u_statistic = sum(
        (negatives < score).sum() + (negatives == score).sum() / 2
        for score in positives
    )
    return _safe_divide(u_statistic, len(negatives) * len(positives))


def points(labels, scores):
    negatives = scores[labels == 0]
    positives = scores[labels == 1]
    return [
        (x, int((negatives >= x).sum()), int((positives >= x).sum()))
        for x in np.unique(scores)[::-1].tolist()
    ]


def compute_roc_points(labels, scores):
    all_points = points(labels, scores)
    deltas = np.diff([point[1:] for point in all_points], axis=0).tolist()
    retained_points = [
        point
        for i, point in enumerate(all_points)
        if i in (0, len(deltas)) or deltas[i - 1] != deltas[i]
    ]
    _, n_negatives, n_positives = all_points[-1]
    for idx, (threshold, fp, tp) in enumerate([(None, 0, 0), *retained_points]):
        yield idx, threshold, fp, tp, _safe_divide(fp, n_negatives), _safe_divide(
            tp, n_positives
        )


def compute_confusion_cells(labels, predictions):
    for label, class_name in enumerate(("without CVD", "with CVD")):
        for prediction in (0, 1):
            n = int(((labels == label) & (predictions == prediction)).sum())
            yield label, prediction, class_name, n, _safe_divide(
                n, (labels == label).sum()
            ) or 0.0


def class_counts(study):
    return [
        (*key, (labels == 0).sum(), labels.sum())
        for key, labels, _ in _group_by_run_and_split(study)
    ]


def accuracy(study):
    return [
        (*key, len(y), ((p > 0.5) == y).sum(), ((p > 0.5) == y).mean())
        for key, y, p in _group_by_run_and_split(study)
    ]


def confusion_matrix(study):
    return [
        (*key, *cell)
        for key, labels, p in _group_by_run_and_split(study)
        for cell in compute_confusion_cells(labels, p > 0.5)
    ]


def stream_confusion_matrix(study):
    return [
        (
            *key,
            *[cell[3] for cell in compute_confusion_cells(y, p > 0.5)],
            ((p > 0.5) == y).mean(),
        )
        for key, y, p in _group_by_run_and_split(study)
    ]


def roc_curve(study):
    return [
        (*key, *point)
        for key, labels, p in _group_by_run_and_split(study)
        for point in compute_roc_points(labels, p)
    ]


def roc_auc(study):
    return [
        (*key, len(labels), auc(labels, p))
        for key, labels, p in _group_by_run_and_split(study)
    ]


def roc_by_class(study):
    for (run, split), labels, p in _group_by_run_and_split(study):
        if split == "test":
            yield from (
                (run, 1, idx, threshold, *rates)
                for idx, threshold, _, _, *rates in compute_roc_points(labels, p)
            )
            yield from (
                (run, 0, idx, threshold and -threshold, *rates)
                for idx, threshold, _, _, *rates in compute_roc_points(1 - labels, -p)
            )


def choose_threshold(study):
    best_thresholds = {}
    for (run, split), labels, p in _group_by_run_and_split(study):
        all_points = points(labels, p)
        _, n_negatives, n_positives = all_points[-1]
        if split == "train" and n_negatives and n_positives:
            best_thresholds[run] = max(
                (Fraction(tp, n_positives) - Fraction(fp, n_negatives), threshold)
                for threshold, fp, tp in all_points
            )[1]
    for (run, split), labels, p in _group_by_run_and_split(study):
        if run in best_thresholds:
            tn, fp, fn, tp = (
                cell[3]
                for cell in compute_confusion_cells(labels, p >= best_thresholds[run])
            )
            yield run, split, best_thresholds[run], tp, fn, fp, tn, _safe_divide(
                tp, tp + fn
            ), _safe_divide(tn, tn + fp)
        else:
            yield run, split, *[None] * 7


def approx_roc_auc(study):
    return [(*row[:3], within_tolerance(row[3], 0.002)) for row in roc_auc(study)]


def approx_roc_curve(study):
    for key, labels, p in _group_by_run_and_split(study):
        if 0 < labels.sum() < len(labels):
            counts = np.array([(0, 0)] + [point[1:] for point in points(labels, p)])
            fpr, tpr = (counts / counts[-1]).T
            for pct in range(100):
                low, high = (
                    tpr[fpr <= pct / 100 + shift].max(initial=0) + shift
                    for shift in (-0.002, 0.002)
                )
                yield *key, pct, ExpectedRange(low, high)
            yield *key, 100, 1.0
