"""Scans of the input tables with explicit schemas.

Each table is one parquet dataset; the reader never infers a schema, so a
change upstream fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored at ``path`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_from_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return read_table(spark, table_path(folder, name), name)


def meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "meter_readings")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "reading_lines")


def meter_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "meter_registry")


def weather_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "weather_stations")


def activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "activity_profiles")


def temperature_traces(spark: SparkSession, folder: str) -> DataFrame:
    return read_from_folder(spark, folder, "temperature_traces")
