"""Forecasts that add up, compared with the least-squares solution in NumPy on made-up forecasts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from loadshape.operators import reconciliation

DAY = dt.date(2024, 5, 1)
REGISTRY = "meter_id BIGINT, station_id BIGINT, feeder STRING, removed_date DATE"


def test_reconciled_forecasts_are_the_least_squares_solution(spark):
    rnd = random.Random(4)
    meters = [(7, "A", 1), (7, "A", 2), (7, "B", 3), (8, "B", 4), (8, "B", 5)]
    series = [*meters, (7, "A", None), (7, "B", None), (8, "B", None), (7, None, None), (8, None, None)]
    forecasts = [(*s, DAY, 3, rnd.uniform(0, 4), rnd.uniform(0.1, 2)) for s in series]
    member = np.array([[all(a is None or a == b for a, b in zip(s, m)) for m in meters] for s in series], dtype=float)
    load, variance = np.array([f[5] for f in forecasts]), np.array([f[6] for f in forecasts])
    weights = np.diag(1 / variance)
    want = np.linalg.solve(member.T @ weights @ member, member.T @ weights @ load)
    schema = "station_id BIGINT, feeder STRING, meter_id BIGINT, read_date DATE, hour INT, load DOUBLE, variance DOUBLE"
    found = reconciliation.reconciled(spark.createDataFrame(forecasts, schema)).collect()
    got = {(r.level, r.name): r.load for r in found}
    assert len(found) == len(got) == 9
    assert [got["meter", str(m[2])] for m in meters] == pytest.approx(want.tolist())
    assert got["feeder", "B"] == pytest.approx(want[2:].sum())
    assert got["station", "7"] == pytest.approx(want[:3].sum())


def test_totals_count_silent_meters_with_their_usual_load(spark):
    days = [DAY + dt.timedelta(days=d) for d in range(3)]
    # Meter 2 misses the middle day, meter 3 ended a month earlier, meter 4 was removed.
    rows = [(1, d, 5, load, 10.0) for d, load in zip(days, (1.0, 2.0, 3.0))]
    rows += [(2, days[0], 5, 4.0, 20.0), (2, days[2], 5, 6.0, 20.0), (3, days[2] - dt.timedelta(days=30), 5, 7.0, 30.0), (4, days[2], 5, 9.0, 0.0)]
    clean = spark.createDataFrame(rows, "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE")
    registry = spark.createDataFrame([(1, 7, "A", None), (2, 7, "A", None), (3, 7, "B", None), (4, 7, "B", DAY)], REGISTRY)
    found = reconciliation.load_series(clean, registry).collect()
    got = {(*r.meter_id, r.read_date): r.reading for r in found}
    assert [got[7, "A", None, d] for d in days] == pytest.approx([5.0, 7.0, 9.0])
    assert [got[7, None, None, d] for d in days] == pytest.approx([12.0, 14.0, 16.0])
    assert got[7, "B", 3, days[2]] == 7.0 and len(found) == 3 * 3 + 2 + 1 + 1


def test_forecasts_add_up_and_totals_gain_from_them(spark):
    rnd = random.Random(6)
    days, rows, truth = 60, [], {}
    for meter in range(1, 13):
        for d in range(days + 7):
            load = 2 + 0.1 * meter + rnd.gauss(0, 0.3)
            if d < days:
                rows.append((meter, DAY + dt.timedelta(days=d), 5, load, rnd.uniform(0, 30)))
            else:
                truth[d - days] = truth.get(d - days, 0) + load
    clean = spark.createDataFrame(rows, "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE")
    registry = spark.createDataFrame([(m, 7, "AB"[m % 2], None) for m in range(1, 13)], REGISTRY)
    own = reconciliation.forecast_next_week(reconciliation.load_series(clean, registry)).cache()
    found = reconciliation.reconciled(own).collect()
    sums = {}
    for r in found:
        sums.setdefault(r.level, {}).setdefault((r.read_date - DAY).days - days, []).append(r.load)
    assert sorted(sums["station"]) == list(range(7)) and len(found) == 7 * (12 + 2 + 1)
    for d in range(7):
        assert sum(sums["meter"][d]) == pytest.approx(sum(sums["feeder"][d])) == pytest.approx(sums["station"][d][0])
    alone = {(r.read_date - DAY).days - days: r.load for r in own.where("feeder IS NULL").collect()}
    together = np.mean([abs(sums["station"][d][0] - truth[d]) for d in range(7)])
    assert together <= np.mean([abs(alone[d] - truth[d]) for d in range(7)]) * 1.05


def test_totals_do_not_copy_the_readings(spark):
    clean = spark.createDataFrame([(1, DAY, 5, 1.0, 10.0)], "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE")
    series = reconciliation.load_series(clean, spark.createDataFrame([(1, 7, "A", None)], REGISTRY))
    assert "Generate" not in series._jdf.queryExecution().optimizedPlan().toString() and series.count() == 3
