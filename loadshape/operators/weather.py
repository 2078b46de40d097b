"""Temperatures that the feed lacks: from a station's recent past, from its neighbours, or in between.

Station hours are numbered through, so that "the last six hours" also works across midnight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions.validity import finite, valid_hour
from loadshape.operators.cleaning import SLOT_KEY

NEIGHBOURS = 3
#: Hours for which a station's last known temperature may stand in.
MOST_HOURS = 6


def hour_number(date: str = "read_date", hour: str = "hour") -> Column:
    """Hours since 1970-01-01."""
    return F.unix_date(date) * 24 + F.col(hour)


def reading_slots(raw: DataFrame) -> DataFrame:
    """Per meter, date and hour the winning row with a temperature (``clean``) and the one without (``lost``).

    The latest arrival wins, then the larger reading, temperature and station.
    """
    rows = raw.filter(valid_hour() & finite("reading"))
    warm = F.struct("received_at", "reading", "temperature", "station_id")
    return rows.groupBy(*SLOT_KEY).agg(
        F.max(F.when(finite("temperature"), warm)).alias("clean"),
        F.max(F.when(~finite("temperature"), F.struct("received_at", "reading", "station_id"))).alias("lost"),
    )


def attach_latest_temperature(slots: DataFrame, most_hours: int = MOST_HOURS) -> DataFrame:
    """Give readings that came without a temperature their station's latest known one.

    ``slots`` comes from :func:`reading_slots`; hours with a clean row need no rescue. A station's known
    temperatures are first carried forward hour by hour, which keeps them one small row per station
    and hour. So the readings, however many a station has, need a single equi-join.

    Returns the rescued rows: meter, date, hour, ``reading``, ``station_id``, ``temperature`` and its
    ``age_hours`` (0 to ``most_hours``), both null where the station has none or is unknown.
    """
    known = (
        slots.filter(F.col("clean.station_id").isNotNull())
        .groupBy("clean.station_id", hour_number().alias("known_at"))
        .agg(F.avg("clean.temperature").alias("temperature"))
    )
    carried = known.select("station_id", "known_at", "temperature", F.explode(F.sequence(F.lit(0), F.lit(most_hours))).alias("age"))
    latest = carried.groupBy("station_id", (F.col("known_at") + F.col("age")).alias("at")).agg(
        F.min(F.struct(F.col("age").alias("age_hours"), "temperature")).alias("latest")
    )
    lost = slots.filter(F.col("clean").isNull()).select(*SLOT_KEY, "lost.reading", "lost.station_id", hour_number().alias("at"))
    return lost.join(latest, ["station_id", "at"], "left").select(
        *SLOT_KEY, "reading", "station_id", "latest.temperature", "latest.age_hours"
    )


def from_neighbours(values: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """Fill gaps with the mean of the nearest stations that have a value in the same hour.

    ``values`` has a row per hour and a column per station, in order of id, so that the smaller id counts
    first at equal great-circle distance. Each station ranks its neighbours once for all hours.
    """
    filled, known = values.copy(), ~np.isnan(values)
    lat, lon = np.radians(latitude), np.radians(longitude)
    for at in (~known.all(0)).nonzero()[0]:
        bow = np.sin((lat - lat[at]) / 2) ** 2 + np.cos(lat) * np.cos(lat[at]) * np.sin((lon - lon[at]) / 2) ** 2
        order = np.argsort(np.round(bow, 15), kind="stable")
        gaps = ~known[:, at] & known.any(1)
        usable = known[gaps][:, order]
        nearest = usable & (usable.cumsum(1) <= count)
        filled[gaps, at] = np.where(nearest, values[gaps][:, order], 0).sum(1) / nearest.sum(1)
    return filled


def measured_temperatures(raw: DataFrame) -> DataFrame:
    """Mean temperature that the readings of a station carry in an hour, repeats included."""
    rows = raw.filter(valid_hour() & finite("temperature") & F.col("station_id").isNotNull())
    return rows.groupBy("station_id", "read_date", "hour").agg(F.avg("temperature").alias("measured"))


def station_temperatures(measured: DataFrame, stations: DataFrame) -> DataFrame:
    """An hourly temperature for every station, without gaps, from the first to the last measured date.

    ``measured`` comes from :func:`measured_temperatures`. For other hours the value it is the mean of the three nearest stations measured in that hour (``neighbours``). Hours in which no
    station measured are ``interpolated`` in time. A task holds one date of all stations.

    Returns ``station_id``, ``read_date``, ``hour``, ``temperature`` and ``source``.
    """
    places = stations.select("station_id", "latitude", "longitude")
    measured = measured.join(places.select("station_id"), "station_id", "left_semi")
    first, last = measured.agg(F.min("read_date"), F.max("read_date")).first()
    days = places.filter(F.lit(first is not None)).withColumn(
        "read_date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    )
    hours = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))

    def estimate(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["hour", "station_id"])
        values, lat, lon = (day[c].to_numpy(float).reshape(24, -1) for c in ("measured", "latitude", "longitude"))
        day["known"] = from_neighbours(values, lat[0], lon[0]).ravel()
        return day[["station_id", "read_date", "hour", "measured", "known"]]

    schema = "station_id BIGINT, read_date DATE, hour INT, measured DOUBLE, known DOUBLE"
    known = hours.join(measured, ["station_id", "read_date", "hour"], "left").groupBy("read_date").applyInPandas(estimate, schema)
    known = known.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("measured", "known")})
    return interpolate(known)


def interpolate(known: DataFrame) -> DataFrame:
    """Fill hours without a ``known`` temperature on a line between the station's closest known ones."""
    at = hour_number()
    point = F.when(F.col("known").isNotNull(), F.struct(at.alias("at"), "known"))
    station = Window.partitionBy("station_id")
    # Both windows grow from one end, so each row costs the same.
    around = known.withColumns(
        {
            "before": F.last(point, ignorenulls=True).over(station.orderBy(at)),
            "after": F.last(point, ignorenulls=True).over(station.orderBy(at.desc())),
        }
    )
    part = (at - F.col("before.at")) / F.nullif(F.col("after.at") - F.col("before.at"), F.lit(0))
    line = F.col("before.known") + part * (F.col("after.known") - F.col("before.known"))
    source = F.when(F.col("measured").isNotNull(), "measured").when(F.col("known").isNotNull(), "neighbours")
    return around.select(
        "station_id",
        "read_date",
        "hour",
        F.coalesce("known", line, "before.known", "after.known").alias("temperature"),
        F.coalesce(source, F.lit("interpolated")).alias("source"),
    )
