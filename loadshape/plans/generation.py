"""Generation jobs: synthetic series from stored or learned profiles and a temperature trace."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadshape.functions.validity import finite
from loadshape.operators import profiles as learning_ops
from loadshape.operators import correlated_load, privacy, synthesis, weather
from loadshape.operators.estimation import compare_series
from loadshape.operators.cleaning import clean_readings
from loadshape.operators.similarity import average_day_shapes
from loadshape.plans.common import READING_COLUMNS, clean_from_folder, publish
from loadshape.session import fresh_path
from loadshape.sources import tables
from loadshape.sources.profiles import read_activity_profiles, read_temperature_trace, select_trace
from loadshape.sources.text import (
    detailed_series_lines,
    profile_lines,
    read_detailed_series_text,
    read_profile_text,
    read_temperature_text,
    series_lines,
    temperature_lines,
    write_lines,
)
from loadshape.sources.versions import try_read

# Default horizon of the generation jobs: one week from Monday 26 February 2024,
# crossing the leap day, peaks sharpened by half, fixed seed.
START_DATE = dt.date(2024, 2, 26)
N_DAYS = 7
RATIO = 1.5
SEED = 42
# New meters per stored profile in the default runs, so the output grows with the profile table.
METERS_PER_PROFILE = 50

# Series that are compared with the readings cover the year of the feed.
YEAR_START = dt.date(2024, 1, 1)
YEAR_DAYS = 366

BLOCK_RECORD = "first BIGINT, meters BIGINT, folder STRING, arguments STRING"


def trace_seed(traces: DataFrame, trace_id: int | None = None) -> tuple[DataFrame, int]:
    """The chosen trace as ``pos, base_temperature`` rows and its length (validated)."""
    chosen = select_trace(traces, trace_id)
    length = chosen.select(F.size("temps")).first()[0]
    return read_temperature_trace(chosen), int(length)


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    profiles, _ = read_activity_profiles(tables.activity_profiles(spark, folder))
    return profiles


def default_meter_count(profiles: DataFrame) -> int:
    return max(1, profiles.count() * METERS_PER_PROFILE)


def generate_series_to(
    spark: SparkSession,
    profiles: DataFrame,
    traces: DataFrame,
    target: str,
    start_date: dt.date = START_DATE,
    n_days: int = N_DAYS,
    n_meters: int = 1000,
    ratio: float = RATIO,
    seed: int = SEED,
    trace_id: int | None = None,
    key: str = "profile_id",
    partitions: int | None = None,
) -> DataFrame:
    """Validate the inputs, generate the series and publish it at ``target``."""
    seed_temps, length = trace_seed(traces, trace_id)
    series = synthesis.generate_series(
        profiles, seed_temps, length, start_date, n_days, n_meters, ratio, seed, partitions, key
    )
    return publish(series, target)


def generate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a week of synthetic readings for 50 new meters per stored profile."""
    profiles = stored_profiles(spark, folder)
    return generate_series_to(
        spark, profiles, tables.temperature_traces(spark, folder), fresh_path(spark, "series"),
        n_meters=default_meter_count(profiles),
    )


def generate_blocks(
    spark: SparkSession,
    profiles: DataFrame,
    traces: DataFrame,
    target: str,
    block_size: int,
    start_date: dt.date = START_DATE,
    n_days: int = N_DAYS,
    n_meters: int = 1000,
    ratio: float = RATIO,
    seed: int = SEED,
    trace_id: int | None = None,
    key: str = "profile_id",
    stop_after: int | None = None,
) -> DataFrame:
    """Generate the series in blocks of ``block_size`` meters; resumable after a stop.

    Each block is written to a folder of its own under ``target/blocks``; then a record under
    ``target/done`` tells which meters it holds and with which arguments it was made. A rerun
    generates the meters that no record covers, whatever block size either run has, and refuses
    other arguments. Readers see only recorded blocks, so no meter appears twice.
    ``stop_after`` ends the run after that many new blocks. Returns the finished rows.
    """
    if block_size is None or block_size < 1:
        raise ValueError(f"block_size must be >= 1, got {block_size!r}")
    if n_meters is None or n_meters < 1:
        raise ValueError(f"n_meters must be >= 1, got {n_meters!r}")
    seed_temps, length = trace_seed(traces, trace_id)
    arguments = repr((start_date.isoformat(), n_days, float(ratio), seed, trace_id, key))
    done = finished_blocks(spark, target)
    if any(row["arguments"] != arguments for row in done):
        raise ValueError(f"{target} holds blocks made with other arguments")
    for first, count in missing_ranges(done, n_meters, block_size)[:stop_after]:
        frame = synthesis.generate_frame(
            profiles, seed_temps, length, start_date, n_days, count, ratio, seed, key=key, first_meter=first
        ).select("meter_id", "read_date", "hour", "reading", "temperature")
        folder = f"{target}/blocks/{first}-{uuid.uuid4().hex}"
        frame.write.parquet(folder)
        record = spark.createDataFrame([(first, count, folder, arguments)], BLOCK_RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{target}/done")
    return read_blocks(spark, target)


def missing_ranges(done: list[Row], n_meters: int, block_size: int) -> list[tuple[int, int]]:
    """(first meter, count) of the blocks that are left to generate."""
    ranges, at = [], 0
    for first, count in [*sorted((row["first"], row["meters"]) for row in done), (n_meters, 0)]:
        end = min(first, n_meters)
        ranges += [(start, min(block_size, end - start)) for start in range(at, end, block_size)]
        at = max(at, first + count)
    return ranges


def finished_blocks(spark: SparkSession, target: str) -> list[Row]:
    """The records of finished blocks; one per block, so the list is short."""
    records = try_read(spark, f"{target}/done")
    return [] if records is None else records.collect()


def read_blocks(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all finished blocks."""
    done = finished_blocks(spark, target)
    if not done:
        return spark.createDataFrame([], "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE")
    return spark.read.parquet(*(row["folder"] for row in done)).select(
        "meter_id", "read_date", "hour", "reading", "temperature"
    )


def generate_series_by_blocks(spark: SparkSession, folder: str, block_size: int | None = None) -> DataFrame:
    """The default generation run written in resumable blocks of meters (a quarter of the meters each)."""
    profiles = stored_profiles(spark, folder)
    n_meters = default_meter_count(profiles)
    size = block_size or max(1, -(-n_meters // 4))
    return generate_blocks(
        spark, profiles, tables.temperature_traces(spark, folder), fresh_path(spark, "series-blocks"), size,
        n_meters=n_meters,
    )


def grow_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn profiles from the feed, publish them, and generate a week for as many new meters as
    the registry holds from the learned profiles and the first trace."""
    raw = tables.meter_readings(spark, folder)
    learned = publish(learning_ops.learn_profiles(clean_readings(raw, READING_COLUMNS, by_meter=True)), fresh_path(spark, "profiles"))
    n_meters = max(1, tables.meter_registry(spark, folder).count())
    return generate_series_to(
        spark, learned, tables.temperature_traces(spark, folder), fresh_path(spark, "series"),
        n_meters=n_meters, key="meter_id",
    )


def generate_series_from_files(
    spark: SparkSession,
    profiles_path: str,
    temperature_path: str,
    target: str,
    meters_per_profile: int = 2,
    start_date: dt.date = dt.date(2024, 1, 1),
    n_days: int = 366,
    ratio: float = RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Generate series from text files of profiles and temperatures, written in the detailed layout at ``target``."""
    profiles = read_profile_text(spark, profiles_path)
    temperatures = read_temperature_text(spark, temperature_path)
    frame = synthesis.generate_frame(
        profiles, temperatures, temperatures.count(), start_date, n_days, meters_per_profile * profiles.count(), ratio, seed,
        key="meter_id",
    )
    write_lines(detailed_series_lines(frame), target)
    return read_detailed_series_text(spark, target)


def synthetic_realism_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a year of synthetic series with the readings whose profiles they were grown from.

    There are as many new meters as learned profiles. Peaks stay as they are, and the first trace
    without gaps drives the temperature.
    """
    clean = clean_readings(tables.meter_readings(spark, folder), READING_COLUMNS)
    learned = publish(learning_ops.learn_profiles(clean), fresh_path(spark, "profiles"))
    series = synthesis.generate_series(
        learned, *whole_trace(spark, folder), YEAR_START, YEAR_DAYS, learned.count(), 1.0, SEED, key="meter_id"
    )
    return compare_series(clean, series)


def whole_trace(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The first trace that has temperatures and no gaps, with its length."""
    traces = tables.temperature_traces(spark, folder)
    return trace_seed(traces.filter((F.size("temps") > 0) & F.forall("temps", finite)))


def generate_correlated_series(spark: SparkSession, folder: str) -> DataFrame:
    """A year of synthetic load for as many new meters as the feed has, its hours correlated as in the readings."""
    activity = learning_ops.activity_load(clean_from_folder(spark, folder, by_meter=True))
    activity = publish(activity.select("meter_id", "read_date", "hour", "activity"), fresh_path(spark, "activity"))
    stats = learning_ops.hourly_stats(activity)
    learned = publish(learning_ops.assemble_profiles(stats), fresh_path(spark, "profiles"))
    days = publish(correlated_load.standard_days(activity, learned), fresh_path(spark, "standard-days"))
    series = correlated_load.correlated_series(
        learned, correlated_load.hour_correlations(days), *whole_trace(spark, folder), YEAR_START, YEAR_DAYS, learned.count(), SEED
    )
    return publish(series, fresh_path(spark, "correlated-series"))


def anonymise_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Learned profiles, each replaced by that of a group of similar meters.

    The table to share is written beside the result. It holds one profile per group and no meter ids.
    """
    learned = learning_ops.learn_profiles(clean_from_folder(spark, folder, by_meter=True))
    learned = publish(learned, fresh_path(spark, "profiles"))
    grouped = publish(privacy.anonymise_profiles(learned), fresh_path(spark, "grouped-profiles"))
    shared = grouped.groupBy("group_id").agg(F.any_value("means").alias("means"), F.any_value("stddevs").alias("stddevs"))
    publish(shared, fresh_path(spark, "shared-profiles"))
    return grouped


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Which synthetic meters still resemble the household they were grown from more than any other."""
    activity = learning_ops.activity_load(clean_from_folder(spark, folder, by_meter=True))
    hourly = activity.groupBy("meter_id", "hour").agg(
        F.avg("activity").alias("mean"), F.stddev_pop("activity").alias("stddev"), F.avg("reading").alias("load")
    )
    hourly = publish(hourly, fresh_path(spark, "hourly-loads"))
    learned = publish(learning_ops.assemble_profiles(hourly), fresh_path(spark, "profiles"))
    real = publish(learning_ops.assemble_profiles(hourly, mean="load").drop("stddevs"), fresh_path(spark, "real-shapes"))
    series = synthesis.generate_frame(
        learned, *whole_trace(spark, folder), YEAR_START, YEAR_DAYS, learned.count(), 1.0, SEED, key="meter_id"
    )
    grown = series.select(F.struct("meter_id", "profile_key").alias("meter_id"), "hour", "reading")
    shapes = average_day_shapes(grown).select("meter_id.meter_id", F.col("meter_id.profile_key").alias("profile_meter_id"), "means")
    return privacy.recognised_households(publish(shapes, fresh_path(spark, "synthetic-shapes")), real)


def tile_temperature(spark: SparkSession, folder: str, trace_id: int | None = None) -> DataFrame:
    """The calendar of the default run with each hour's base temperature from the trace."""
    profiles = stored_profiles(spark, folder)
    seed_temps, length = trace_seed(tables.temperature_traces(spark, folder), trace_id)
    meters = synthesis.meter_range(spark, default_meter_count(profiles))
    calendar = synthesis.expand_calendar(meters, START_DATE, N_DAYS)
    return synthesis.tile_temperature(calendar, F.broadcast(seed_temps), length).select(
        "meter_id", "read_date", "hour", "base_temperature"
    )


def perturb_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """The tiled base temperatures with Gaussian noise of standard deviation 2 added."""
    tiled = tile_temperature(spark, folder).withColumn(
        "t", F.datediff("read_date", F.lit(START_DATE)) * 24 + F.col("hour")
    )
    return synthesis.perturb_temperature(tiled, SEED).select(
        "meter_id", "read_date", "hour", "base_temperature", "temperature"
    )


def thermal_load(spark: SparkSession, folder: str, y0: float = 0.1, x1: int = 12, x2: int = 20,
                 slope_set: int = 0) -> DataFrame:
    """The thermal response of every entry of every trace, x0 being the trace's minimum."""
    traces = tables.temperature_traces(spark, folder)
    entries = traces.select("trace_id", F.posexplode("temps").alias("pos", "temperature"))
    x0 = traces.select("trace_id", F.array_min("temps").alias("x0"))
    params = entries.join(x0, "trace_id", "inner").withColumns(
        {"y0": F.lit(float(y0)), "x1": F.lit(int(x1)), "x2": F.lit(int(x2))}
    )
    return synthesis.thermal_load(params, slope_set).select(
        "trace_id", F.col("pos").cast("int").alias("pos"), "temperature", "thermal"
    )


def assign_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile each new meter of the default run draws."""
    profiles = stored_profiles(spark, folder)
    meters = synthesis.meter_range(spark, default_meter_count(profiles))
    return synthesis.assign_profiles(meters, profiles, SEED).select("meter_id", "profile_id")


def synthetic_activity(spark: SparkSession, folder: str, sigma: float | str = synthesis.ACTIVITY_SIGMA) -> DataFrame:
    """Activity load of every generated hour of the default run."""
    profiles = stored_profiles(spark, folder)
    meters = synthesis.meter_range(spark, default_meter_count(profiles))
    chosen = synthesis.assign_profiles(meters, profiles, SEED)
    calendar = synthesis.expand_calendar(chosen, START_DATE, N_DAYS)
    return synthesis.synthetic_activity(calendar, SEED, sigma).select(
        "meter_id", "read_date", "hour", "profile_id", "activity"
    )


def read_activity_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One usable 24-hour profile per stored id; unusable latest versions are quarantined."""
    profiles, quarantine = read_activity_profiles(tables.activity_profiles(spark, folder))
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "profile-quarantine"))
    return profiles


def read_temperature_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first temperature trace as hourly base temperatures."""
    return read_temperature_trace(tables.temperature_traces(spark, folder))


def export_profiles_text(spark: SparkSession, folder: str) -> DataFrame:
    """Learn profiles from the feed and write them as pipe-separated text lines."""
    raw = tables.meter_readings(spark, folder)
    learned = learning_ops.learn_profiles(clean_readings(raw, READING_COLUMNS, by_meter=True))
    target = fresh_path(spark, "profiles-text")
    write_lines(profile_lines(learned), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def export_series_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean feed as series text lines."""
    clean = clean_readings(tables.meter_readings(spark, folder), READING_COLUMNS)
    target = fresh_path(spark, "series-text")
    write_lines(series_lines(clean), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def build_temperature_traces(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free hourly temperature for every station, so that series can be generated for its climate.

    Each station's trace is also written as one text line, which ``generate_series_from_files`` can read.
    """
    measured = publish(weather.measured_temperatures(tables.meter_readings(spark, folder)), fresh_path(spark, "measured"))
    built = weather.station_temperatures(measured, tables.weather_stations(spark, folder))
    temperatures = publish(built, fresh_path(spark, "station-temperatures"))
    target = fresh_path(spark, "temperatures-text")
    temperature_lines(temperatures).write.partitionBy("station_id").text(target)
    return temperatures
