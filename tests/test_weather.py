"""Station temperatures compared with a search through all stations and hours."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loadshape.operators import weather
from loadshape.sources.text import read_temperature_text, temperature_lines, write_lines
from loadshape.session import fresh_path

DAY = dt.date(2024, 2, 28)


def great_circle(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * math.asin(math.sqrt(h))


def expected(places, measured, hours):
    """(value, source) by station and hour number, for stations, measured values and the number of hours."""
    known = {}
    for t in range(hours):
        here = {s: measured[s, t] for s in places if (s, t) in measured}
        for s in places:
            if s in here:
                known[s, t] = here[s], "measured"
            elif here:
                near = sorted(here, key=lambda o: (round(great_circle(places[s], places[o]), 12), o))[:3]
                known[s, t] = sum(here[o] for o in near) / len(near), "neighbours"
    out = dict(known)
    for s in places:
        for t in range(hours):
            if (s, t) not in known:
                before = max((u for u in range(t) if (s, u) in known), default=None)
                after = min((u for u in range(t, hours) if (s, u) in known), default=None)
                a, b = (None if u is None else known[s, u][0] for u in (before, after))
                value = b if a is None else a if b is None else a + (b - a) * (t - before) / (after - before)
                out[s, t] = value, "interpolated"
    return out


def test_every_station_gets_every_hour(spark):
    # Made-up stations: two share a place, and two lie on either side of the date line.
    places = {1: (50.0, 8.0), 2: (50.0, 8.0), 3: (51.0, 9.0), 4: (10.0, 179.9), 5: (10.0, -179.9), 6: (-80.0, 0.0)}
    hours = 72
    measured = {
        (s, t): round(10 * math.sin(t / 5) + s, 1)
        for s in places for t in range(hours) if (s * 7 + t * 5) % 11 > 4 + (t > 40) * 4 and t not in (0, 1, 20, 21, 22, 71)
    }
    rows = [(s, DAY + dt.timedelta(days=t // 24), t % 24, v) for (s, t), v in measured.items()] + [(99, DAY, 5, 40.0)]
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id long, latitude double, longitude double")
    found = weather.station_temperatures(
        spark.createDataFrame(rows, "station_id long, read_date date, hour int, measured double"), stations
    )
    want = expected(places, measured, hours)
    got = {(r.station_id, (r.read_date - DAY).days * 24 + r.hour): (r.temperature, r.source) for r in found.collect()}
    assert got.keys() == want.keys() and {source for _, source in got.values()} == {"measured", "neighbours", "interpolated"}
    for key, (value, source) in want.items():
        assert got[key][1] == source and got[key][0] == pytest.approx(value), key

    target = fresh_path(spark, "one-trace")
    write_lines(temperature_lines(found.where("station_id = 3")).select("line"), target)
    trace = [r.base_temperature for r in read_temperature_text(spark, target).orderBy("pos").collect()]
    assert trace == pytest.approx([want[3, t][0] for t in range(hours)])


def test_no_measured_hour(spark):
    none = spark.createDataFrame([], "station_id long, read_date date, hour int, measured double")
    stations = spark.createDataFrame([(1, 0.0, 0.0)], "station_id long, latitude double, longitude double")
    assert weather.station_temperatures(none, stations).count() == 0
