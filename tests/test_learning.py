"""The per meter-hour regression and the profiles, checked against NumPy and worked examples."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loadshape.operators import cleaning, features, profiles
from loadshape.sources import tables

SCHEMA = "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE"
# A planted series: reading = 0.2 + 0.3 lag1 + 0.1 lag2 + 0.05 lag3 + 0.04 cooling + 0.02 heating + 0.03 cold.
PLANTED_T = [10, 10, 10, 25, 2, 18, 12, -3, 30, 8, 22, 0]
PLANTED_Y = [1.0, 1.2, 0.8, 0.81, 0.953, 0.6069, 0.59787, 1.107701, 1.0224423, 0.80739629, 0.679848167,
             1.0058161941]
PLANTED_B = [0.2, 0.3, 0.1, 0.05, 0.04, 0.02, 0.03]


def frame(spark, temps, readings, meter=7, hour=5, start=dt.date(2024, 1, 1), step=1):
    rows = [(meter, start + dt.timedelta(days=i * step), hour, float(y), float(t)) for i, (t, y) in
            enumerate(zip(temps, readings))]
    return spark.createDataFrame(rows, SCHEMA)


def numpy_model(y, t):
    y, t = np.asarray(y, float), np.asarray(t, float)
    n = len(y)
    if n < 10:
        return np.zeros(7), "too_short"
    X = np.column_stack([np.ones(n - 3), y[2:-1], y[1:-2], y[:-3], np.maximum(t[3:] - 20, 0),
                         np.maximum(16 - t[3:], 0), np.maximum(5 - t[3:], 0)])
    if np.linalg.matrix_rank(X) < 7:
        return np.zeros(7), "singular"
    return np.linalg.lstsq(X, y[3:], rcond=None)[0], "fit"


def test_degree_features_worked_example(spark):
    df = spark.createDataFrame([(float(t),) for t in (-5, 5, 10, 16, 20, 25)], "temperature DOUBLE")
    got = [tuple(r) for r in features.degree_features(df).select("cooling", "heating", "cold").collect()]
    assert got == [(0, 21, 10), (0, 11, 0), (0, 6, 0), (0, 0, 0), (0, 0, 0), (5, 0, 0)]


def test_planted_coefficients_are_recovered(spark):
    m = profiles.complete_models(frame(spark, PLANTED_T, PLANTED_Y)).first()
    assert m["status"] == "fit" and m["n_obs"] == 12
    got = [m[c] for c in profiles.COEFFICIENTS]
    assert np.allclose(got, PLANTED_B, atol=1e-9)


def test_ten_readings_fit_and_nine_are_too_short(spark):
    ten = profiles.complete_models(frame(spark, PLANTED_T[:10], PLANTED_Y[:10])).first()
    assert ten["status"] == "fit"
    assert np.allclose([ten[c] for c in profiles.COEFFICIENTS], PLANTED_B, atol=1e-9)
    nine = profiles.complete_models(frame(spark, PLANTED_T[:9], PLANTED_Y[:9])).first()
    assert nine["status"] == "too_short"
    assert all(nine[c] == 0.0 for c in profiles.COEFFICIENTS)


def test_activity_stats_of_short_group_are_raw_mean_and_stddev(spark):
    stats = profiles.hourly_stats(profiles.activity_load(frame(spark, PLANTED_T[:9], PLANTED_Y[:9]))).first()
    assert stats["mean"] == pytest.approx(0.899768, abs=1e-6)
    assert stats["stddev"] == pytest.approx(0.198950, abs=1e-6)
    one = profiles.hourly_stats(profiles.activity_load(frame(spark, PLANTED_T[:1], PLANTED_Y[:1]))).first()
    assert (one["n"], one["mean"], one["stddev"]) == (1, 1.0, 0.0)


def test_planted_activity_mean_and_stddev(spark):
    stats = profiles.hourly_stats(profiles.activity_load(frame(spark, PLANTED_T, PLANTED_Y))).first()
    assert stats["mean"] == pytest.approx(0.654248, abs=1e-6)
    assert stats["stddev"] == pytest.approx(0.159830, abs=1e-6)


def test_floored_temperatures_make_the_design_singular(spark):
    warm = [max(t, 5) for t in PLANTED_T]
    m = profiles.complete_models(frame(spark, warm, PLANTED_Y)).first()
    assert m["status"] == "singular" and all(m[c] == 0.0 for c in profiles.COEFFICIENTS)


def test_constant_readings_are_singular(spark):
    m = profiles.complete_models(frame(spark, PLANTED_T, [0.7] * 12)).first()
    assert m["status"] == "singular"


def test_lags_count_rows_not_days_and_order_does_not_matter(spark):
    spread = frame(spark, PLANTED_T, PLANTED_Y, step=3)
    m = profiles.complete_models(spread.orderBy("reading")).first()
    assert np.allclose([m[c] for c in profiles.COEFFICIENTS], PLANTED_B, atol=1e-9)
    lagged = features.lag_features(spread).orderBy("read_date").collect()
    assert len(lagged) == 9
    assert (lagged[0]["lag1"], lagged[0]["lag2"], lagged[0]["lag3"]) == (0.8, 1.2, 1.0)


def test_models_match_numpy_on_every_group(spark, sf001):
    clean = cleaning.clean_readings(tables.meter_readings(spark, sf001))
    models = {(r["meter_id"], r["hour"]): r for r in profiles.complete_models(clean).collect()}
    rows = clean.select("meter_id", "hour", "read_date", "reading", "temperature").toPandas()
    rows = rows.sort_values(["meter_id", "hour", "read_date"])
    assert len(models) == rows.groupby(["meter_id", "hour"]).ngroups
    statuses = set()
    for (meter, hour), g in rows.groupby(["meter_id", "hour"]):
        b, status = numpy_model(g.reading, g.temperature)
        got = models[(meter, hour)]
        assert got["status"] == status, (meter, hour)
        assert got["n_obs"] == len(g)
        assert np.allclose([got[c] for c in profiles.COEFFICIENTS], b, rtol=1e-7, atol=1e-8), (meter, hour)
        statuses.add(status)
    assert statuses == {"fit", "too_short", "singular"}


def test_profiles_match_numpy(spark, sf001):
    clean = cleaning.clean_readings(tables.meter_readings(spark, sf001))
    learned = {r["meter_id"]: r for r in profiles.learn_profiles(clean).collect()}
    rows = clean.select("meter_id", "hour", "read_date", "reading", "temperature").toPandas()
    rows = rows.sort_values(["meter_id", "hour", "read_date"])
    expected_means = {}
    expected_sds = {}
    for (meter, hour), g in rows.groupby(["meter_id", "hour"]):
        b, _ = numpy_model(g.reading, g.temperature)
        t = g.temperature.to_numpy()
        act = g.reading.to_numpy() - b[4] * np.maximum(t - 20, 0) - b[5] * np.maximum(16 - t, 0) \
            - b[6] * np.maximum(5 - t, 0)
        expected_means.setdefault(meter, [0.0] * 24)[hour] = act.mean()
        expected_sds.setdefault(meter, [0.0] * 24)[hour] = act.std()
    assert set(learned) == set(expected_means)
    for meter, row in learned.items():
        assert np.allclose(row["means"], expected_means[meter], rtol=1e-7, atol=1e-8)
        assert np.allclose(row["stddevs"], expected_sds[meter], rtol=1e-6, atol=1e-7)


def test_missing_hours_are_zero_in_assembled_profiles(spark):
    stats = spark.createDataFrame([(1, 0, 2.0, 0.5), (1, 23, 3.0, 0.25)], "meter_id BIGINT, hour INT, mean DOUBLE, stddev DOUBLE")
    row = profiles.assemble_profiles(stats).first()
    assert row["means"][0] == 2.0 and row["means"][23] == 3.0 and row["means"][1:23] == [0.0] * 22
    assert row["stddevs"][23] == 0.25 and row["stddevs"][5] == 0.0


def test_clean_rows_keep_latest_arrival_and_drop_invalid(spark):
    # Made-up feed rows: a re-delivery, a later correction, a NaN, an hour 24 and a null temperature.
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        (1, dt.date(2024, 3, 1), 5, 1.0, 3.0, 10, "E", base),
        (1, dt.date(2024, 3, 1), 5, 1.0, 3.0, 10, "E", base),
        (1, dt.date(2024, 3, 1), 5, 1.5, 3.0, 10, "A", base + dt.timedelta(days=2)),
        (1, dt.date(2024, 3, 1), 6, float("nan"), 3.0, 10, "A", base),
        (1, dt.date(2024, 3, 1), 24, 1.0, 3.0, 10, "A", base),
        (1, dt.date(2024, 3, 1), 7, 1.0, None, 10, "A", base),
        (1, dt.date(2024, 3, 1), 8, 2.0, 3.0, 10, "A", base),
        (1, dt.date(2024, 3, 1), 8, 2.5, 3.0, 10, "A", base),
    ]
    raw = spark.createDataFrame(rows, "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE, "
                                      "station_id BIGINT, flag STRING, received_at TIMESTAMP")
    got = {(r["hour"], r["reading"], r["flag"]) for r in cleaning.clean_readings(raw).collect()}
    assert got == {(5, 1.5, "A"), (8, 2.5, "A")}
    reasons = sorted(r["reason"] for r in cleaning.quarantine_rows(raw).collect())
    assert reasons == ["bad_hour", "non_finite_reading", "null_temperature"]


def test_models_are_solved_once_for_all_rows_of_a_meter_and_hour(spark):
    rows = profiles.readings_with_models(frame(spark, PLANTED_T, PLANTED_Y).union(frame(spark, PLANTED_T[:9], PLANTED_Y[:9], meter=8)))
    assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()
    found = rows.orderBy("meter_id", "read_date").collect()
    assert [r.reading for r in found] == PLANTED_Y + PLANTED_Y[:9]
    assert [r.status for r in found] == ["fit"] * 12 + ["too_short"] * 9
    for row in found:
        want = PLANTED_B if row.meter_id == 7 else [0.0] * 7
        assert [row[c] for c in profiles.COEFFICIENTS] == pytest.approx(want, abs=1e-6)


def test_readings_gathered_by_meter_are_shuffled_once(spark, sf001):
    raw = tables.meter_readings(spark, sf001)
    clean = cleaning.clean_readings(raw, ["reading", "temperature"], by_meter=True)
    fitted = profiles.readings_with_models(clean)
    assert fitted._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    expected = cleaning.clean_readings(raw, ["reading", "temperature"])
    assert clean.exceptAll(expected).isEmpty() and expected.exceptAll(clean).isEmpty()
