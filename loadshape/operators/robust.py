"""Load models that spikes in the feed don't distort.

Per meter and hour of day, the seven coefficients minimise Huber's loss: small residuals count squared, large
ones only in proportion. What is large follows from the spread of the meter's readings around
their median, which a few spikes can't move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.operators.features import FEATURES, GROUP_KEY, LAG_COLUMNS, degree_features, with_lags
from loadshape.operators.profiles import COEFFICIENTS

#: Residuals beyond so many spreads count in proportion only.
CORNER = 1.345
#: Rows with an earlier reading further than so many spreads from the median are left out.
FAR = 5.0
#: The median distance from the median, in standard deviations of normal noise.
NORMAL = 0.6745
#: Columns whose smallest singular value is a smaller share of the largest count as dependent.
DEPENDENT = 1e-10


def huber_fit(x: np.ndarray, y: np.ndarray, corner: float, rounds: int = 500) -> np.ndarray | None:
    """Coefficients that minimise Huber's loss, or None if the columns of ``x`` depend on each other.

    Starts from weighted least squares. Once it is known which residuals are small, the minimum follows
    from one linear system; this step is taken whenever it lowers the loss.
    """
    scale = np.sqrt((x**2).sum(0))
    if not scale.all():
        return None
    x = x / scale
    values = np.linalg.svd(x, compute_uv=False)
    if values[-1] <= DEPENDENT * values[0]:
        return None

    def loss(b: np.ndarray) -> float:
        size = np.abs(y - x @ b)
        return float(np.where(size <= corner, size**2 / 2, corner * size - corner**2 / 2).sum())

    b = np.linalg.lstsq(x, y, rcond=None)[0]
    least = loss(b)
    for _ in range(rounds):
        residuals = y - x @ b
        size = np.abs(residuals)
        root = np.sqrt(corner / np.maximum(size, corner))
        steps = [np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0]]
        small = size <= corner
        own = x[small]
        if len(own) >= x.shape[1]:
            pull = corner * np.sign(residuals[~small]) @ x[~small]
            steps.append(np.linalg.lstsq(own.T @ own, own.T @ y[small] + pull, rcond=None)[0])
        step = min(steps, key=loss)
        if loss(step) >= least * (1 - 1e-13):
            break
        b, least = step, loss(step)
    return b / scale


def fitted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Model of each group of rows (reading, then features), null where none can be fitted."""
    kind = pa.struct([(c, pa.float64()) for c in COEFFICIENTS] + [("n_obs", pa.int64())])
    for batch in batches:
        models = []
        for group in batch:
            rows = group.values
            columns = np.array([rows.field(c).to_numpy(zero_copy_only=False) for c in ("reading", *FEATURES)], float)
            models.append(robust_model(columns))
        yield pa.array(models, kind)


def robust_model(columns: np.ndarray) -> dict | None:
    """Model of one meter and hour. ``columns``: reading and features by row; the first rows lack lags."""
    readings = columns[0]
    middle = np.median(readings)
    spread = np.median(np.abs(readings - middle)) / NORMAL
    lags = columns[1 : len(LAG_COLUMNS) + 1]
    near = ~np.isnan(lags).any(0) & ~(np.abs(lags - middle) > FAR * spread).any(0)
    design = np.vstack([np.ones(near.sum()), columns[1:, near]]).T
    if not spread > 0 or len(design) < len(COEFFICIENTS):
        return None
    found = huber_fit(design, readings[near], CORNER * spread)
    return None if found is None else dict(zip(COEFFICIENTS, found.tolist())) | {"n_obs": len(design)}


def fit_robust_models(clean: DataFrame) -> DataFrame:
    """One robust model per (meter_id, hour), with the number of rows it was fitted to.

    A group is a meter's readings at one hour of day, so it has one row per day of history. Groups whose
    readings hardly vary, with fewer than seven usable rows or with linearly dependent features have no row.
    """
    rows = degree_features(with_lags(clean)).groupBy(*GROUP_KEY).agg(F.collect_list(F.struct("reading", *FEATURES)).alias("rows"))
    schema = "struct<" + ", ".join(f"{c}: double" for c in COEFFICIENTS) + ", n_obs: bigint>"
    models = rows.select(*GROUP_KEY, F.arrow_udf(fitted, schema)("rows").alias("model"))
    return models.filter(F.col("model").isNotNull()).select(*GROUP_KEY, "model.*")
