"""The load models of many meter-hours at once, from each one's readings and temperatures in date order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loadshape.functions.solve import SINGULAR_TOLERANCE
from loadshape.operators.features import COLD_BASE, COOLING_BASE, HEATING_BASE

MIN_READINGS = 10
LAGS = 3
#: Series fitted together; bounds the memory of their design.
SERIES = 1_000


def solve_all(matrix: np.ndarray, scale: np.ndarray, tol: float = SINGULAR_TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Jordan elimination of many small systems, the right-hand side being the last column.

    Returns the solutions and which systems are singular. A pivot counts as zero as in
    ``loadshape.functions.solve``: at or below ``tol`` times the feature's mean square, ``scale``.
    """
    singular = np.zeros(len(matrix), dtype=bool)
    for k in range(matrix.shape[1]):
        pivot = matrix[:, k, k]
        singular |= ~(pivot > tol * scale[:, k])
        row = matrix[:, k, :] / np.where(singular, 1.0, pivot)[:, None]
        matrix = matrix - matrix[:, :, k, None] * row[:, None, :]
        matrix[:, k, :] = row
    return matrix[:, :, -1], singular


def fit_long(reading: np.ndarray, temperature: np.ndarray, sizes: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and coefficients of series with more than ``LAGS`` readings, which follow each other; and which are singular."""
    place = np.arange(len(reading)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, counts = np.flatnonzero(place >= LAGS), sizes - LAGS
    starts, series = np.cumsum(counts) - counts, np.repeat(np.arange(len(sizes)), counts)
    outside = temperature[at]
    degrees = [np.fmax(outside - COOLING_BASE, 0), np.fmax(HEATING_BASE - outside, 0), np.fmax(COLD_BASE - outside, 0)]
    design = np.stack([*(reading[at - lag] for lag in range(1, LAGS + 1)), *degrees, reading[at]])
    means = np.add.reduceat(design, starts, axis=1) / counts
    scale = np.add.reduceat(design * design, starts, axis=1) / counts
    design -= means[:, series]
    p = len(design) - 1
    matrix = np.empty((len(sizes), p, p + 1))
    for i in range(p):
        for j in range(i, p + 1):
            matrix[:, i, j] = np.add.reduceat(design[i] * design[j], starts) / counts
            if j < p:
                matrix[:, j, i] = matrix[:, i, j]
    with np.errstate(all="ignore"):  # singular systems may overflow; their solutions are not used
        slopes, singular = solve_all(matrix, scale.T, tol)
        return np.column_stack([means[-1] - (slopes * means[:-1].T).sum(axis=1), slopes]), singular


def fit_series(readings: pa.Array, temperatures: pa.Array, tol: float = SINGULAR_TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Seven coefficients and a status for every series; the coefficients are 0 unless its status is 'fit'."""
    coefficients, statuses = np.zeros((len(readings), 4 + LAGS)), np.full(len(readings), "too_short", dtype=object)
    sizes = readings.value_lengths().to_numpy(zero_copy_only=False)
    for first in range(0, len(readings), SERIES):
        part = slice(first, first + SERIES)
        enough = sizes[part] >= MIN_READINGS
        if not enough.any():
            continue
        wanted = np.repeat(enough, sizes[part])
        reading, temperature = (v[part].flatten().to_numpy(zero_copy_only=False)[wanted] for v in (readings, temperatures))
        found, singular = fit_long(reading, temperature, sizes[part][enough], tol)
        at = first + np.flatnonzero(enough)
        coefficients[at] = np.where(singular[:, None], 0.0, found)
        statuses[at] = np.where(singular, "singular", "fit")
    return coefficients, statuses
