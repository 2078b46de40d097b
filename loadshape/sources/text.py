"""Text layouts of profiles and series.

Profiles: ``meter|m0,...,m23|s0,...,s23`` with doubles at full precision
(Java's shortest round-tripping form, scientific notation allowed).
Series: ``meter|yyyy-MM-dd H:00:00|load|temperature`` with an unpadded hour
and six decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOURS = 24


def profile_lines(profiles: DataFrame, key: str = "meter_id") -> DataFrame:
    """One ``line`` per profile in the pipe-separated profile layout."""
    def joined(c: str):
        return F.array_join(F.col(c).cast("array<string>"), ",")

    return profiles.select(F.concat_ws("|", F.col(key).cast("string"), joined("means"), joined("stddevs")).alias("line"))


def detailed_series_lines(frame: DataFrame) -> DataFrame:
    """One ``line`` per generated hour, with what went into its load.

    Fields: meter, profile, time, load before and after peak scaling, activity, the profile's mean
    for the hour, temperature. ``frame`` is the result of ``synthesis.generate_frame``.
    """
    return frame.select(
        F.format_string(
            "%d|%d|%s %d:00:00|%.6f|%.6f|%.6f|%.6f|%.6f",
            F.col("meter_id"),
            F.col("profile_key"),
            F.date_format("read_date", "yyyy-MM-dd"),
            F.col("hour"),
            F.col("load"),
            F.col("reading"),
            F.col("activity"),
            F.element_at("means", F.col("hour") + 1),
            F.col("temperature"),
        ).alias("line")
    )


def series_lines(series: DataFrame) -> DataFrame:
    """One ``line`` per row of a readings-schema table in the series layout."""
    return series.select(
        F.format_string(
            "%d|%s %d:00:00|%.6f|%.6f",
            F.col("meter_id"),
            F.date_format("read_date", "yyyy-MM-dd"),
            F.col("hour"),
            F.col("reading"),
            F.col("temperature"),
        ).alias("line")
    )


def temperature_lines(temperatures: DataFrame) -> DataFrame:
    """One ``line`` per station: its hourly temperatures in order of time, separated by ``|``.

    A line of it is a seed for :func:`read_temperature_text`.
    """
    hours = F.sort_array(F.collect_list(F.struct("read_date", "hour", "temperature")))
    traces = temperatures.groupBy("station_id").agg(hours.alias("hours"))
    values = F.transform("hours", lambda h: h["temperature"].cast("string"))
    return traces.select("station_id", F.array_join(values, "|").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write text lines; an existing target is an error."""
    lines.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file, or of all files below a folder: ``file_name``, ``line_no`` and ``line``.

    ``line_no`` grows with the place in the file, but leaves gaps where Spark reads a large file in parts.
    """
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") + within + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_temperature_text(spark: SparkSession, path: str) -> DataFrame:
    """The hourly temperatures of the first line of a text seed, separated by ``|``.

    Returns ``pos`` from 0 and ``base_temperature``, as ``synthesis.generate_series`` takes them.
    """
    first = read_lines(spark, path).orderBy("file_name", "line_no").limit(1)
    return first.select(F.posexplode(F.split("line", r"\|").cast("array<double>")).alias("pos", "base_temperature"))


def read_profile_text(spark: SparkSession, path: str) -> DataFrame:
    """Read profile lines back: ``meter_id, means, stddevs`` with the first 24 entries.

    Of lines for the same meter, the last by file and place survives; a line with fewer than 24
    values in either list is an error.
    """
    parts = F.split(F.col("line"), r"\|", -1)
    rows = read_lines(spark, path).select(
        F.struct("file_name", "line_no").alias("place"),
        F.get(parts, 0).cast("long").alias("meter_id"),
        F.split(F.get(parts, 1), ",", -1).cast("array<double>").alias("means"),
        F.split(F.get(parts, 2), ",", -1).cast("array<double>").alias("stddevs"),
    )
    short = (F.size("means") < HOURS) | (F.size("stddevs") < HOURS)
    checked = rows.withColumn(
        "means", F.when(short, F.raise_error(F.lit("profile line with fewer than 24 values"))).otherwise(F.col("means"))
    )
    return checked.groupBy("meter_id").agg(
        F.max_by(
            F.struct(F.slice("means", 1, HOURS).alias("means"), F.slice("stddevs", 1, HOURS).alias("stddevs")), "place"
        ).alias("p")
    ).select("meter_id", "p.means", "p.stddevs")


def read_detailed_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lines of :func:`detailed_series_lines` back into columns."""
    parts = F.split(F.col("value"), r"\|", -1)
    stamp = F.split(F.get(parts, 2), " ", -1)
    figures = ["load", "reading", "activity", "profile_mean", "temperature"]
    return spark.read.text(path).select(
        F.get(parts, 0).cast("long").alias("meter_id"),
        F.get(parts, 1).cast("long").alias("profile_id"),
        F.to_date(F.get(stamp, 0), "yyyy-MM-dd").alias("read_date"),
        F.split(F.get(stamp, 1), ":", -1).getItem(0).cast("int").alias("hour"),
        *(F.get(parts, i).cast("double").alias(name) for i, name in enumerate(figures, 3)),
    )


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Read series lines back into ``meter_id, read_date, hour, reading, temperature``."""
    parts = F.split(F.col("value"), r"\|", -1)
    stamp = F.split(F.get(parts, 1), " ", -1)
    return spark.read.text(path).select(
        F.get(parts, 0).cast("long").alias("meter_id"),
        F.to_date(F.get(stamp, 0), "yyyy-MM-dd").alias("read_date"),
        F.split(F.get(stamp, 1), ":", -1).getItem(0).cast("int").alias("hour"),
        F.get(parts, 2).cast("double").alias("reading"),
        F.get(parts, 3).cast("double").alias("temperature"),
    )
