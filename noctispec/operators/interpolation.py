"""Interpolation of log spectra onto a uniform frequency grid, as an alternative to repeating bins.

Both operators take one-sided log spectra from ``periodogram.log_spectra`` and return one row per
grid position. A spectrum containing a non-finite value yields null at every position.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions.numbers import all_finite
from noctispec.plans.arrow import from_matrix, to_matrix
from noctispec.settings import FRAMING, RATE_HZ, RESOLUTION, Framing


def _build_frequency_grid(logs: DataFrame, resolution: int, rate_hz: int) -> DataFrame:
    return (
        logs.selectExpr("*", f"{all_finite('spectrum')} AS finite")
        .selectExpr("*", f"explode(sequence(0, {resolution - 1})) AS pos")
        .selectExpr("*", f"pos * {rate_hz // 2} / {resolution} AS hz")
    )


def interpolate_linear(
    logs: DataFrame,
    resolution: int = RESOLUTION,
    framing: Framing = FRAMING,
    rate_hz: int = RATE_HZ,
) -> DataFrame:
    """Linearly interpolate ``log_power`` at each ``hz`` from the two adjacent bins."""
    lower = "spectrum[int(place)]"
    upper = f"spectrum[least(int(place) + 1, {framing.bins - 1})]"
    return (
        _build_frequency_grid(logs, resolution, rate_hz)
        .selectExpr("*", f"hz * {framing.length} / {rate_hz} AS place")
        .selectExpr(
            "* EXCEPT (spectrum, finite, place)",
            f"if(finite, {lower} + (place - int(place)) * ({upper} - {lower}), NULL) AS log_power",
        )
    )


def interpolate_cubic(
    logs: DataFrame,
    resolution: int = RESOLUTION,
    framing: Framing = FRAMING,
    rate_hz: int = RATE_HZ,
) -> DataFrame:
    """Interpolate ``log_power`` with a natural cubic spline through the full two-sided spectrum."""
    weights = _spline_weights(
        np.arange(resolution) * (rate_hz // 2) / resolution * framing.length / rate_hz,
        framing,
    )

    @F.arrow_udf("array<double>")
    def spline_udf(spectra: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore"):
            return from_matrix(to_matrix(spectra, weights.shape[1]) @ weights.T)

    return _build_frequency_grid(
        logs.withColumn("curve", spline_udf("spectrum")), resolution, rate_hz
    ).selectExpr(
        "* EXCEPT (spectrum, finite, curve)",
        "if(finite, curve[pos], NULL) AS log_power",
    )


def _spline_weights(positions: np.ndarray, framing: Framing) -> np.ndarray:
    """Build the matrix that maps a one-sided spectrum to its spline values at fractional bin ``positions``.

    A spline is linear in its knot values, and all spectra share the same knot positions, so the
    spline system is solved once rather than per row.
    """
    signed_bins = np.arange(framing.length) - framing.length // 2
    knots = np.eye(framing.bins)[np.abs(signed_bins)]

    # A continuous first derivative requires moments[i - 1] + 4 * moments[i] + moments[i + 1] to equal the
    # knots' second difference, where moments are second derivatives divided by 6. Solve this tridiagonal
    # system with the Thomas algorithm, using natural boundary conditions (zero moments at both ends).
    moments = np.pad(np.diff(knots, 2, axis=0), ((1, 1), (0, 0)))
    inv_pivots = np.zeros(framing.length)
    for i in range(1, framing.length - 1):
        inv_pivots[i] = 1 / (4 - inv_pivots[i - 1])
        moments[i] = (moments[i] - moments[i - 1]) * inv_pivots[i]
    for i in range(framing.length - 2, 0, -1):
        moments[i] -= inv_pivots[i] * moments[i + 1]

    left = np.minimum(positions.astype(int) - signed_bins[0], framing.length - 2)
    w_right = (positions - signed_bins[left])[:, None]
    w_left = 1 - w_right
    linear_term = w_left * knots[left] + w_right * knots[left + 1]
    return (
        linear_term
        + (w_left**3 - w_left) * moments[left]
        + (w_right**3 - w_right) * moments[left + 1]
    )
