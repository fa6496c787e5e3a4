"""Reference logistic regression: the objective, a duality-gap optimality check, and cross-validation."""

import numpy as np


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def standardized(x, reference=None):
    reference = x if reference is None else reference
    return (x - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def assert_optimal_fit(z, labels, coefs, c, class_weights=(1, 1), objective=None):
    """Assert that ``coefs`` (intercept first) are near-optimal by checking the duality gap.

    By weak duality, any feasible dual point gives a lower bound on the minimum.
    """
    signs = 2 * labels - 1
    sample_weights = c * np.asarray(class_weights)[labels]
    margins = signs * (coefs[0] + z @ coefs[1:])
    primal_value = coefs[1:] @ coefs[1:] / 2 + sample_weights @ np.logaddexp(
        0, -margins
    )

    duals = np.clip(sigmoid(-margins), 1e-300, 1 - 1e-16)
    class_totals = np.bincount(labels, sample_weights * duals)
    duals *= (class_totals.min() / class_totals)[labels]
    implied_coefs = (sample_weights * duals * signs) @ z
    dual_value = -implied_coefs @ implied_coefs / 2 - sample_weights @ (
        duals * np.log(duals) + (1 - duals) * np.log1p(-duals)
    )

    assert primal_value - dual_value <= 1e-4 * primal_value
    assert objective is None or abs(objective - primal_value) <= 1e-8 * primal_value


def _conjugate_gradients(matvec, rhs):
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    x = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-6 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual @ residual / (direction @ product)
        x = x + step_size * direction
        prev_sq_norm = residual @ residual
        residual = residual - step_size * product
        direction = residual + residual @ residual / prev_sq_norm * direction
    return x


def _fit_newton(design, labels, sample_weights, coefs):
    """Minimise the objective using Newton's method with step halving, starting from ``coefs``."""
    penalty_mask = np.append(0, np.ones(len(coefs) - 1))
    signs = 2 * labels - 1

    def objective(point):
        return point**2 @ penalty_mask / 2 + sample_weights @ np.logaddexp(
            0, -signs * (design @ point)
        )

    while True:
        p = sigmoid(design @ coefs)
        neg_gradient = (sample_weights * (labels - p)) @ design - penalty_mask * coefs
        step = _conjugate_gradients(
            lambda v: (sample_weights * p * (1 - p) * (design @ v)) @ design
            + penalty_mask * v,
            neg_gradient,
        )
        if step @ neg_gradient < 1e-11 * objective(coefs):
            return coefs + step
        while objective(coefs + step) > objective(coefs):
            step = step / 2
        coefs = coefs + step


def minimum_objective(z, labels, c):
    """Return the minimum of the unweighted objective at inverse regularisation strength ``c``."""
    design = np.c_[np.ones(len(z)), z]
    coefs = _fit_newton(design, labels, np.full(len(z), c), np.zeros(design.shape[1]))
    return (
        coefs[1:] @ coefs[1:] / 2
        + c * np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).sum()
    )


def fold_margins(z, labels, folds, c, class_weights):
    """Yield each fold with the margins of all rows under the model fitted at ``c`` on the other folds.

    Test rows have a NaN fold.
    """
    design = np.c_[np.ones(len(z)), z]
    for fold in np.unique(folds[~np.isnan(folds)]):
        train_mask = ~np.isnan(folds) & (folds != fold)
        sample_weights = c * np.asarray(class_weights)[labels[train_mask]]
        yield fold, design @ _fit_newton(
            design[train_mask],
            labels[train_mask],
            sample_weights,
            np.zeros(design.shape[1]),
        )


def cross_validated_margins(z, labels, folds, class_weights=(1, 1)):
    """Return the margins of all rows using the mean coefficients of each fold's most accurate model.

    Test rows have a NaN fold.
    """
    design, best_coefs = np.c_[np.ones(len(z)), z], []
    for fold in np.unique(folds[~np.isnan(folds)]):
        val_mask = folds == fold
        train_mask = ~np.isnan(folds) & (folds != fold)
        coefs = np.zeros(design.shape[1])
        best = (-1, None)
        for c in np.logspace(-4, 4, 10):
            coefs = _fit_newton(
                design[train_mask],
                labels[train_mask],
                c * np.asarray(class_weights)[labels[train_mask]],
                coefs,
            )
            best = max(
                best,
                (((design[val_mask] @ coefs > 0) == labels[val_mask]).mean(), coefs),
                key=lambda pair: pair[0],
            )
            if best[0] == 1:
                break
        best_coefs.append(best[1])
    return design @ np.mean(best_coefs, axis=0)
