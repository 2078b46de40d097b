"""Curation jobs: publish the trusted readings table and merge delivered files into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators.cleaning import clean_readings, quarantine_rows
from loadshape.plans.common import publish
from loadshape.session import fresh_path
from loadshape.sources import tables
from loadshape.sources.files import ingest_reading_lines, parse_lines, split_parsed
from loadshape.sources.versions import read_dates, replace_dates

CURATED_COLUMNS = ["meter_id", "read_date", "hour", "reading", "temperature", "station_id", "flag", "received_at"]
MERGED_COLUMNS = ["meter_id", "read_date", "hour", "reading", "temperature", "source"]
KEY = ["meter_id", "read_date", "hour"]


def curate_to(raw: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Publish one trusted row per meter, date and hour at ``target`` (partitioned by date)
    and every invalid row with its reason at ``quarantine_target``."""
    quarantine_rows(raw).write.mode("errorifexists").parquet(quarantine_target)
    return publish(clean_readings(raw).select(*CURATED_COLUMNS), target, partition_by=["read_date"])


def curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed and publish the curated readings and the quarantine."""
    raw = tables.meter_readings(spark, folder)
    return curate_to(raw, fresh_path(spark, "curated"), fresh_path(spark, "quarantine"))


def ingest_to(lines: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Parse delivered lines; publish readings at ``target`` and invalid lines at ``quarantine_target``."""
    readings, quarantine = ingest_reading_lines(lines)
    quarantine.write.mode("errorifexists").parquet(quarantine_target)
    return publish(readings, target)


def ingest_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered reading files into typed readings and a quarantine of invalid lines."""
    lines = tables.reading_lines(spark, folder)
    return ingest_to(lines, fresh_path(spark, "file-readings"), fresh_path(spark, "line-quarantine"))


def latest_file_rows(file_rows: DataFrame) -> DataFrame:
    """Per key, the file row with the greatest (file_name, line_no)."""
    best = F.max(F.struct("file_name", "line_no", "reading", "temperature")).alias("w")
    return file_rows.groupBy(*KEY).agg(best).select(*KEY, "w.reading", "w.temperature")


def merge_files_into(spark: SparkSession, table: str, file_rows: DataFrame) -> DataFrame:
    """Upsert file readings into the merged table at ``table``.

    Only the dates the files touch get a new version, which a commit record then makes
    current. Within them, a key with a file row takes the file's reading and temperature and
    ``source = 'file'``; other keys stay. Merging the same files again changes nothing, and a
    merge that stops midway leaves the table as it was.
    """
    incoming = latest_file_rows(file_rows).withColumn("source", F.lit("file"))
    merged = incoming.select(*MERGED_COLUMNS)
    touched = read_dates(spark, table, incoming)
    if touched is not None:
        kept = touched.select(*MERGED_COLUMNS).join(incoming.select(*KEY), KEY, "left_anti")
        merged = kept.unionByName(merged)
    replace_dates(merged, table)
    return read_dates(spark, table).select(*MERGED_COLUMNS)


def merge_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the feed into a merged table, then upsert the valid file readings into it (twice:
    the second merge must leave the table unchanged)."""
    raw = tables.meter_readings(spark, folder)
    table = fresh_path(spark, "merged-readings")
    feed = clean_readings(raw, ["reading", "temperature"]).select(*KEY, "reading", "temperature").withColumn("source", F.lit("feed"))
    replace_dates(feed.select(*MERGED_COLUMNS), table)
    parsed = publish(parse_lines(tables.reading_lines(spark, folder)), fresh_path(spark, "parsed-lines"))
    file_rows, quarantine = split_parsed(parsed)
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "line-quarantine"))
    merge_files_into(spark, table, file_rows)
    return merge_files_into(spark, table, file_rows)
