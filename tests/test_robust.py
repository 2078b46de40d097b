"""Robust load models: planted coefficients, the least loss, and groups without a model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loadshape.operators.profiles import fit_hourly_models
from loadshape.operators.robust import fit_robust_models, huber_fit


def loss(x, y, b, corner):
    size = np.abs(y - x @ b)
    return np.where(size <= corner, size**2 / 2, corner * size - corner**2 / 2).sum()


@pytest.mark.parametrize("seed", range(8))
def test_no_step_lowers_the_loss(seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(80), rng.normal(size=(80, 4)) * [1, 10, 0.1, 3]])
    y = x @ [1, 2, -1, 0.5, 0] + rng.standard_t(1.5, 80)
    corner = [0.05, 0.5, 1.3, 50][seed % 4]
    b = huber_fit(x, y, corner)
    # At the minimum of a convex function its slope vanishes.
    slope = x.T @ np.clip(y - x @ b, -corner, corner)
    assert np.abs(slope / np.sqrt((x**2).sum(0))).max() < 1e-5 * corner * 80
    for _ in range(50):
        assert loss(x, y, b + rng.normal(size=5) * 1e-3, corner) >= loss(x, y, b, corner)


def test_spikes_do_not_move_the_coefficients(spark):
    """Readings follow a made-up model exactly but for little noise; one in twenty is a spike."""
    rng = np.random.default_rng(4)
    planted = [0.3, 0.2, 0.1, 0.05, 0.02, 0.03, 0.04]
    load, temperature, rows = [0.5, 0.6, 0.7], rng.uniform(-10, 35, 360), []
    for t in temperature[3:]:
        features = [1, *load[:-4:-1], max(t - 20, 0), max(16 - t, 0), max(5 - t, 0)]
        load.append(float(np.dot(planted, features) + rng.normal() * 0.002))
    seen = [v + 50 if i % 20 == 19 else v for i, v in enumerate(load)]
    for i, (v, t) in enumerate(zip(seen, temperature)):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        rows += [(1, day, 7, v, float(t)), (1, day, 8, 0.25, float(t)), (2, day, 7, load[i], 18.0)]
    rows += [(3, dt.date(2024, 1, 1) + dt.timedelta(days=i), 7, load[i], float(temperature[i])) for i in range(9)]
    clean = spark.createDataFrame(rows, "meter_id long, read_date date, hour int, reading double, temperature double")
    models = fit_robust_models(clean).collect()
    # Constant readings, constant temperatures and a short history have no model.
    assert [(m.meter_id, m.hour) for m in models] == [(1, 7)]
    assert list(models[0])[2:9] == pytest.approx(planted, abs=0.06)
    squared = fit_hourly_models(clean.where("meter_id = 1 AND hour = 7")).first()
    assert abs(squared.intercept - planted[0]) > 1
    assert 0.75 * 357 < models[0].n_obs < 357
