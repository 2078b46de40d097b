"""Learning jobs: from the hourly feed to models, activity and 24-hour profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import features, profiles, robust
from loadshape.operators.cleaning import clean_readings
from loadshape.plans.common import READING_COLUMNS, clean_from_folder, publish
from loadshape.plans.curation import latest_file_rows
from loadshape.session import fresh_path
from loadshape.sources import tables
from loadshape.sources.files import ingest_reading_lines
from loadshape.sources.text import profile_lines, read_lines, read_profile_text, write_lines

MODEL_COLUMNS = profiles.COEFFICIENTS


def degree_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cooling, heating and cold degree features of every clean reading."""
    clean = clean_from_folder(spark, folder)
    return features.degree_features(clean).select(
        "meter_id", "read_date", "hour", "temperature", "cooling", "heating", "cold"
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """The regression design: clean readings with three row lags and degree features."""
    clean = clean_from_folder(spark, folder)
    return features.lag_features(clean).select(
        "meter_id", "read_date", "hour", "reading", "lag1", "lag2", "lag3", "cooling", "heating", "cold"
    )


def fit_hourly_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted least-squares models per meter and hour (fittable groups only)."""
    return profiles.fit_hourly_models(clean_from_folder(spark, folder))


def fit_robust_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load models per meter and hour that spikes in the feed don't distort."""
    return robust.fit_robust_models(clean_from_folder(spark, folder))


def complete_models(spark: SparkSession, folder: str) -> DataFrame:
    """A model with a status for every meter and hour that has clean readings."""
    return profiles.complete_models(clean_from_folder(spark, folder))


def attach_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with the coefficients of its meter-hour model."""
    act = profiles.activity_load(clean_from_folder(spark, folder, by_meter=True))
    return act.select("meter_id", "read_date", "hour", "reading", "temperature", *MODEL_COLUMNS)


def activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with the fitted weather share removed."""
    act = profiles.activity_load(clean_from_folder(spark, folder, by_meter=True))
    return act.select("meter_id", "read_date", "hour", "reading", "activity")


def hourly_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population standard deviation of activity per meter and hour."""
    return profiles.hourly_stats(profiles.activity_load(clean_from_folder(spark, folder, by_meter=True)))


def assemble_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """24-slot mean and standard-deviation arrays of the raw clean readings per meter."""
    clean = clean_from_folder(spark, folder)
    return profiles.assemble_profiles(profiles.hourly_stats(clean, value="reading"))


def learn_profiles_to(spark: SparkSession, readings_path: str, target: str) -> DataFrame:
    """Learn profiles from the feed at ``readings_path`` and publish them at ``target``."""
    raw = tables.read_table(spark, readings_path, "meter_readings")
    return publish(profiles.learn_profiles(clean_readings(raw, READING_COLUMNS, by_meter=True)), target)


def learn_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Learn one 24-hour activity profile per meter and publish the profiles table."""
    return learn_profiles_to(spark, tables.table_path(folder, "meter_readings"), fresh_path(spark, "profiles"))


def learn_profiles_from_files(spark: SparkSession, source: str, target: str, quarantine_target: str) -> DataFrame:
    """Learn profiles from the delivered reading files below ``source`` and write them as text at ``target``.

    Of lines for the same meter, date and hour the last by file name and place counts. Invalid lines are
    written with their file name at ``quarantine_target``. Existing targets are errors.
    """
    readings, invalid = ingest_reading_lines(read_lines(spark, source))
    invalid.write.mode("errorifexists").parquet(quarantine_target)
    write_lines(profile_lines(profiles.learn_profiles(latest_file_rows(readings))), target)
    return read_profile_text(spark, target)


def refresh_profiles(
    spark: SparkSession,
    raw: DataFrame,
    previous: DataFrame,
    cutoff: dt.datetime,
    target: str,
    mark_target: str,
) -> DataFrame:
    """Recompute profiles only for meters with rows received after ``cutoff``.

    Unchanged meters keep their ``previous`` row. Writes the refreshed table
    at ``target`` and the new high-water mark of ``received_at`` at
    ``mark_target``; returns the refreshed table.
    """
    changed = raw.filter(F.col("received_at") > F.lit(cutoff)).select("meter_id").distinct()
    changed_raw = raw.join(changed, "meter_id", "left_semi")
    fresh = profiles.learn_profiles(clean_readings(changed_raw, READING_COLUMNS))
    kept = previous.join(changed, "meter_id", "left_anti")
    refreshed = publish(kept.unionByName(fresh), target)
    mark = raw.agg(F.max("received_at").alias("high_water_mark"))
    mark.write.mode("errorifexists").parquet(mark_target)
    return refreshed


# Instant that splits the feed into a first and a second load for the refresh job.
DEFAULT_CUTOFF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def incremental_learn_profiles(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Learn profiles from rows received up to ``cutoff``, then refresh them with the rest."""
    raw = tables.meter_readings(spark, folder)
    first_load = raw.filter(F.col("received_at") <= F.lit(cutoff))
    clean = clean_readings(first_load, READING_COLUMNS, by_meter=True)
    previous = publish(profiles.learn_profiles(clean), fresh_path(spark, "profiles"))
    return refresh_profiles(
        spark, raw, previous, cutoff, fresh_path(spark, "profiles"), fresh_path(spark, "profiles-mark")
    )
