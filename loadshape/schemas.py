"""Explicit schemas of the input tables and of the tables the jobs publish."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


METER_READINGS = _schema(
    ("meter_id", LongType()),
    ("read_date", DateType()),
    ("hour", IntegerType()),
    ("reading", DoubleType()),
    ("temperature", DoubleType()),
    ("station_id", LongType()),
    ("flag", StringType()),
    ("received_at", TimestampType()),
)

READING_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

METER_REGISTRY = _schema(
    ("meter_id", LongType()),
    ("station_id", LongType()),
    ("feeder", StringType()),
    ("tariff", StringType()),
    ("premise", StringType()),
    ("install_date", DateType()),
    ("removed_date", DateType()),
    ("address", StringType()),
    ("notes", StringType()),
)

WEATHER_STATIONS = _schema(
    ("station_id", LongType()),
    ("name", StringType()),
    ("climate_zone", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", IntegerType()),
)

ACTIVITY_PROFILES = _schema(
    ("profile_id", LongType()),
    ("means", ArrayType(DoubleType())),
    ("stddevs", ArrayType(DoubleType())),
    ("learned_at", TimestampType()),
    ("source", StringType()),
)

TEMPERATURE_TRACES = _schema(
    ("trace_id", LongType()),
    ("station_id", LongType()),
    ("start_date", DateType()),
    ("temps", ArrayType(DoubleType())),
)

# Tables the jobs publish.
READINGS = _schema(
    ("meter_id", LongType()),
    ("read_date", DateType()),
    ("hour", IntegerType()),
    ("reading", DoubleType()),
    ("temperature", DoubleType()),
)

CURATED_READINGS = METER_READINGS

PROFILES = _schema(
    ("meter_id", LongType()),
    ("means", ArrayType(DoubleType())),
    ("stddevs", ArrayType(DoubleType())),
)

TEMPERATURE_SEED = _schema(("pos", IntegerType()), ("base_temperature", DoubleType()))


INPUT_SCHEMAS = {
    "meter_readings": METER_READINGS,
    "reading_lines": READING_LINES,
    "meter_registry": METER_REGISTRY,
    "weather_stations": WEATHER_STATIONS,
    "activity_profiles": ACTIVITY_PROFILES,
    "temperature_traces": TEMPERATURE_TRACES,
}
