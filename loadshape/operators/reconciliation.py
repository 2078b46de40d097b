"""Forecasts of next week's load that add up from meters over feeders to stations.

Meters, feeders and stations are forecast on their own with the load models of their hours. A total's own
forecast and the sum of its parts then rarely agree. They are blended from the meters up, each weighted by how
little it tends to err, and the difference is handed down again, most of it to the parts that are least certain.
This is the least-squares solution with one variance per series.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.operators.estimation import WEEK, forecast
from loadshape.operators.features import GROUP_KEY, with_lags
from loadshape.operators.profiles import models_from_lagged

TIME = ["read_date", "hour"]
STATION = ["station_id"]
#: The part of a feeder that one station's meters are on; a few feeders serve two stations.
SECTION = ["station_id", "feeder"]
METER = ["station_id", "feeder", "meter_id"]
#: What the hours of meters add up to in their totals.
SUMMED = ["surplus", "usual", "temperature"]
#: Meters whose hours one task sorts and sums; bounds its memory.
METERS_PER_TASK = 200
#: Series that never change still get a variance, so that weights stay defined.
SMALLEST_VARIANCE = 1e-9


def load_series(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly load of every meter, feeder section and station. Meters that the registry lists as removed take no part.

    ``meter_id`` names the series by station, feeder and meter, null where the series sums over them. In totals,
    a meter without a reading counts with its mean at that hour of day. Histories that end early are moved to end
    on the feed's last day, so that each meter is forecast from what it reported last.
    """
    metered = registry.where(F.col("removed_date").isNull()).select(*METER)
    # The meters of a section share a task, so neither their own figures nor the section's sums need another shuffle.
    tasks = math.ceil(max(metered.count(), 1) / METERS_PER_TASK)
    rows = clean.join(metered, "meter_id").repartition(tasks, *SECTION).sortWithinPartitions(*METER, "hour")
    behind = F.datediff("read_date", F.max("read_date").over(Window.partitionBy(*METER)))
    own = Window.partitionBy(*METER, "hour")
    usual = F.avg("reading").over(own)
    # Spread over a meter's rows, its usual load adds up to itself again when all rows of an hour of day are summed.
    rows = rows.withColumn("read_date", F.date_add(F.lit(last_day(clean)), behind))
    spread = rows.withColumns({"surplus": F.col("reading") - usual, "usual": usual / F.count("*").over(own)})
    sections = spread.groupBy(*SECTION, *TIME).agg(*(F.sum(c).alias(c) for c in SUMMED), F.count("temperature").alias("measured"))
    stations = sections.groupBy(*STATION, *TIME).agg(*(F.sum(c).alias(c) for c in (*SUMMED, "measured")))
    meters = rows.select(series_name(METER), *TIME, "reading", "temperature")
    return meters.unionByName(total_load(sections, SECTION)).unionByName(total_load(stations, STATION))


def total_load(sums: DataFrame, level: list[str]) -> DataFrame:
    """The series of totals, in which a meter without a reading counts with its usual load."""
    usual = F.sum("usual").over(Window.partitionBy(*level, "hour"))
    return sums.select(
        series_name(level), *TIME, (F.col("surplus") + usual).alias("reading"), (F.col("temperature") / F.col("measured")).alias("temperature")
    )


def series_name(level: list[str]) -> Column:
    """Station, feeder and meter of a series as its ``meter_id``, null below its ``level``."""
    return F.struct(*((F.col(c) if c in level else F.lit(None)).alias(c) for c in METER)).alias("meter_id")


def last_day(clean: DataFrame) -> dt.date | None:
    """The latest date of the feed."""
    return clean.agg(F.max("read_date")).first()[0]


def forecast_next_week(series: DataFrame) -> DataFrame:
    """Each series' own forecast for the seven days after the feed's end, with the variance of its daily changes.

    The temperature of an hour is taken to stay at its mean of the last seven days. Forecasts stay between the
    lowest and the highest load that the series had at that hour of day.
    """
    last = last_day(series)
    recent = F.datediff(F.lit(last), "read_date") < WEEK
    change = F.col("reading") - F.col("lag1")
    known = {
        "usual": F.avg("reading"),
        "lowest": F.min("reading"),
        "highest": F.max("reading"),
        "recent": F.struct(*(F.max_by(c, "read_date").alias(c) for c in ("reading", "lag1", "lag2"))),
        "outside": F.coalesce(F.avg(F.when(recent, F.col("temperature"))), F.avg("temperature")),
        "variance": F.greatest(F.coalesce(F.avg(change * change), F.lit(0.0)), F.lit(SMALLEST_VARIANCE)),
    }
    models = models_from_lagged(with_lags(series), extra=known)
    days = F.array_repeat(F.struct(F.col("outside").alias("temperature")), WEEK)
    loads = forecast(days, within=(F.col("lowest"), F.col("highest")))
    return models.select("meter_id.*", "hour", "variance", F.posexplode(loads).alias("day", "load")).select(
        *METER, F.date_add(F.lit(last), F.col("day") + 1).alias("read_date"), "hour", "load", "variance"
    )


def blended(totals: DataFrame, parts: DataFrame, key: list[str]) -> DataFrame:
    """The totals' own forecasts blended with the sums of their parts, by their variances."""
    sums = parts.groupBy(*key, *TIME).agg(F.sum("load").alias("parts"), F.sum("variance").alias("parts_variance"))
    both = totals.select(*key, *TIME, "load", "variance").join(sums, [*key, *TIME])
    trust = F.col("parts_variance") / (F.col("variance") + F.col("parts_variance"))
    load = F.col("parts") + trust * (F.col("load") - F.col("parts"))
    return both.withColumns({"load": load, "variance": F.col("variance") * trust})


def handed_down(totals: DataFrame, parts: DataFrame, key: list[str]) -> DataFrame:
    """The parts, moved so that they add up to their totals; those that vary most move most."""
    shift = ((F.col("load") - F.col("parts")) / F.col("parts_variance")).alias("shift")
    moved = parts.join(totals.select(*key, *TIME, shift), [*key, *TIME])
    return moved.withColumn("load", F.col("load") + F.col("variance") * F.col("shift")).drop("shift")


def reconciled(forecasts: DataFrame) -> DataFrame:
    """Forecasts of meters, feeders and stations that add up: ``level``, ``name``, read_date, hour, load."""
    meters = forecasts.where(F.col("meter_id").isNotNull())
    sections = forecasts.where(F.col("meter_id").isNull() & F.col("feeder").isNotNull())
    stations = forecasts.where(F.col("meter_id").isNull() & F.col("feeder").isNull())
    sections = blended(sections, meters, SECTION)
    stations = blended(stations, sections.drop("parts", "parts_variance"), STATION)
    meters = handed_down(handed_down(stations, sections, STATION), meters, SECTION)
    levels = {"station": "station_id", "feeder": "feeder", "meter": "meter_id"}
    names = F.array(*(F.struct(F.lit(k).alias("level"), F.col(c).cast("string").alias("name")) for k, c in levels.items()))
    return meters.select(F.inline(names), *TIME, "load").groupBy("level", "name", *TIME).agg(F.sum("load").alias("load"))
