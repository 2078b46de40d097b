"""Model reports, drift, forecasts and filled gaps, compared with NumPy on made-up readings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from loadshape.operators import energy, estimation, models, profiles
from tests.test_learning import SCHEMA, numpy_model

FIRST = dt.date(2024, 2, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def rows():
    """Three meters with gaps: 60 days, 41 days and 6 days."""
    rnd = random.Random(8)
    return [
        (meter, day(d), hour, round(rnd.uniform(0.1, 2), 3), round(rnd.uniform(-10, 32), 1))
        for meter, days in ((1, 60), (2, 41), (3, 6))
        for d in range(days)
        for hour in (4, 19)
        if rnd.random() > 0.1 or d in (0, days - 1)
    ]


@pytest.fixture(scope="module")
def clean(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def by_hour(rows):
    groups = defaultdict(list)
    for meter, date, hour, reading, temperature in sorted(rows):
        groups[meter, hour].append((date, reading, temperature))
    return groups


def weather(t):
    return np.array([max(t - 20, 0), max(16 - t, 0), max(5 - t, 0)])


def fitted(group):
    return numpy_model([r[1] for r in group], [r[2] for r in group])


def activity(group):
    b = fitted(group)[0]
    return [y - b[4:] @ weather(t) for _, y, t in group]


def test_predictions_and_their_quality(clean, rows):
    want, quality = {}, {}
    for key, group in by_hour(rows).items():
        b, status = fitted(group)
        if status != "fit":
            continue
        y = np.array([r[1] for r in group])
        for i in range(3, len(group)):
            want[key[0], group[i][0], key[1]] = b[0] + b[1:4] @ y[i - 3 : i][::-1] + b[4:] @ weather(group[i][2])
        error = y[3:] - [want[key[0], group[i][0], key[1]] for i in range(3, len(group))]
        quality[key] = len(error), np.sqrt(np.mean(error**2)), 1 - np.mean(error**2) / np.var(y[3:])
    got = {(r.meter_id, r.read_date, r.hour): r for r in models.fitted_readings(clean).collect()}
    assert got.keys() == want.keys() and len(quality) == 4
    assert all(got[k].predicted == pytest.approx(want[k], abs=1e-8) for k in want)
    assert all(r.residual == pytest.approx(r.reading - r.predicted) for r in got.values())
    scores = {(r.meter_id, r.hour): (r.n_obs, r.rmse, r.r2) for r in models.model_fit_quality(clean).collect()}
    assert scores.keys() == quality.keys()
    assert all(scores[k] == pytest.approx(quality[k], abs=1e-8) for k in quality)


def test_fitted_models_and_attached_rows(clean, rows):
    want = {k: (*fitted(g)[0], len(g) - 3) for k, g in by_hour(rows).items() if fitted(g)[1] == "fit"}
    got = {(r.meter_id, r.hour): (*(r[c] for c in profiles.COEFFICIENTS), r.n_obs) for r in profiles.fit_hourly_models(clean).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-8) for k in want)
    attached = profiles.attach_models(clean, profiles.complete_models(clean)).collect()
    assert sorted(tuple(r[c] for c in clean.columns) for r in attached) == sorted(rows)
    assert all(r.b_lag1 == pytest.approx(want.get((r.meter_id, r.hour), [0] * 8)[1], abs=1e-8) for r in attached)


def test_outliers(clean, rows):
    want = {}
    for (meter, hour), group in by_hour(rows).items():
        loads = np.array(activity(group))
        scores = (loads - loads.mean()) / loads.std()
        want |= {(meter, row[0], hour): z for row, z in zip(group, scores) if abs(z) > 1.5}
    got = {(r.meter_id, r.read_date, r.hour): r.z for r in models.activity_outliers(clean, 1.5).collect()}
    assert want and got == pytest.approx(want, abs=1e-7)


def test_drift_between_halves(clean, rows):
    want = {}
    for meter, days in ((1, 60), (2, 41), (3, 6)):
        halves = [
            by_hour([r for r in rows if r[0] == meter and (r[1] >= day(days // 2)) == later]) for later in (False, True)
        ]
        means = [[np.mean(activity(h[meter, hour])) for hour in (4, 19)] for h in halves]
        fits = sum(all(fitted(h[meter, hour])[1] == "fit" for h in halves) for hour in (4, 19))
        want[meter] = np.linalg.norm(np.subtract(*means)), fits
    got = {r.meter_id: (r.distance, r.fitted_hours) for r in estimation.profile_drift(clean).collect()}
    assert got.keys() == want.keys() and want[1][1] == 2 and want[3][1] == 0
    assert all(got[m] == pytest.approx(want[m], abs=1e-7) for m in want)
    assert estimation.profile_drift(clean.where(clean.read_date == FIRST)).count() == 0


def test_forecasts_of_the_last_week(clean, rows):
    errors = defaultdict(list)
    for (meter, hour), group in by_hour(rows).items():
        start = day({1: 60, 2: 41, 3: 6}[meter] - 7)
        training, tests = [r for r in group if r[0] < start], [r for r in group if r[0] >= start]
        if not training:
            continue
        b, status = fitted(training)
        known, before = [r[1] for r in training], {r[0]: r[1] for r in training}
        for date, reading, temperature in tests:
            load = b[0] + b[1:4] @ known[:-4:-1] + b[4:] @ weather(temperature)
            load = load if status == "fit" else np.mean(known[: len(training)])
            known.append(load)
            naive = before.get(date - dt.timedelta(days=7))
            if naive is not None:
                errors[meter].append((abs(load - reading), abs(naive - reading)))
    want = {m: (len(e), *np.mean(e, axis=0)) for m, e in errors.items()}
    got = {r.meter_id: (r.n_hours, r.mae, r.naive_mae) for r in estimation.forecast_backtest(clean).collect()}
    assert got.keys() == want.keys() == {1, 2}
    assert all(got[m] == pytest.approx(want[m], abs=1e-7) for m in want)


def test_gaps_are_filled(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    raw = [
        (1, day(0), 4, 1.0, 10.0, 7, noon),
        (1, day(2), 4, 3.0, 12.0, 7, noon),
        (1, day(1), 5, 4.0, None, 7, noon),
        (1, day(1), 5, 5.0, None, 7, noon),
        (1, day(1), 6, float("nan"), 9.0, 7, noon),
        (1, day(9), 4, 5.0, None, 7, noon),
        (2, day(1), 4, 9.0, 20.0, 7, noon),
        (2, day(1), 5, 9.0, 22.0, 7, noon),
    ]
    raw = spark.createDataFrame(
        raw, "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE, station_id BIGINT, received_at TIMESTAMP"
    )
    filled = estimation.fill_missing_readings(estimation.latest_readings(raw))
    got = {(r.meter_id, r.read_date, r.hour): (r.reading, r.temperature, r.source) for r in filled.collect()}
    assert len(got) == 4 * 24
    assert got[1, day(0), 4] == (1.0, 10.0, "read")
    assert got[1, day(1), 4] == (2.0, 20.0, "estimated")
    assert got[1, day(1), 5] == (5.0, 22.0, "read")
    assert got[1, day(1), 6] == (0.0, None, "estimated")


def test_shares_of_the_feeder_peak(spark):
    rows = [(1, FIRST, 3, 0.1, 0.0), (2, FIRST, 3, 0.2, 0.0), (1, FIRST, 8, 0.3, 0.0), (3, FIRST, 1, -1.0, 0.0), (4, FIRST, 1, 1.0, 0.0)]
    registry = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "meter_id BIGINT, feeder STRING")
    found = energy.feeder_coincident_peak(spark.createDataFrame(rows, SCHEMA), registry).collect()
    got = {r.meter_id: (r.hour, r.feeder_peak, r.share) for r in found}
    assert got.keys() == {1, 2, 3}
    assert got[1] == pytest.approx((3, 0.3, 1 / 3)) and got[2] == pytest.approx((3, 0.3, 2 / 3))
    assert got[3] == (1, -1.0, None)


def test_series_are_compared_by_hour(spark):
    real = spark.createDataFrame([(1, FIRST, 0, 1.0, 0.0), (1, day(1), 0, 3.0, 0.0), (2, FIRST, 0, 4.0, 0.0)], SCHEMA)
    got = {r.hour: r for r in estimation.compare_series(real, real.where("meter_id = 2")).collect()}
    assert len(got) == 24 and got[5].real_mean is None
    assert tuple(got[0]) == (0, 3.0, 1.0, 4.0, 0.0)


def test_only_missing_hours_are_joined_when_gaps_are_filled(spark, clean):
    slots = estimation.latest_readings(clean.selectExpr("*", "7L AS station_id", "timestamp(read_date) AS received_at"))
    plan = estimation.fill_missing_readings(slots)._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()
