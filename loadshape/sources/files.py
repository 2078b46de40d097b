"""Parsing delivered reading files: ``meter,date,hour,reading,temperature`` lines.

A line is valid when, after removing a leading byte-order mark and a
trailing carriage return, it splits on commas into at least five fields
whose first five, trimmed of spaces, parse as: a decimal integer meter id; a
real calendar date as ``yyyy-MM-dd`` or ``yyyyMMdd``; an hour 0-23; and
finite decimal reading and temperature (scientific notation allowed; NaN,
Infinity, empty fields and the Unicode minus sign are not). Later fields are
ignored. Everything else (headers, blank and junk lines) is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions.validity import finite, valid_hour

INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DASHED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE = r"^[0-9]{8}$"


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def parse_date(text: Column) -> Column:
    """A real calendar date from ``yyyy-MM-dd`` or ``yyyyMMdd`` text, else null."""
    return (
        F.when(text.rlike(DASHED_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(COMPACT_DATE), F.try_to_date(text, "yyyyMMdd"))
    )


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line with its parsed fields (null where a field does not parse) and ``valid``.

    Every step works on the columns of the one before, so that a line is split and its fields are parsed once.
    """
    line = ["file_name", "line_no", "line"]
    body = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r$", "")
    split = lines.select(*line, F.split(body, ",", -1).alias("_parts"))
    fields = ["meter_id", "read_date", "hour", "reading", "temperature"]
    texts = split.select(*line, F.size("_parts").alias("_fields"), *(_field(F.col("_parts"), i).alias(c) for i, c in enumerate(fields)))
    values = texts.select(
        *line,
        "_fields",
        F.when(F.col("meter_id").rlike(INTEGER), F.col("meter_id").try_cast("long")).alias("meter_id"),
        parse_date(F.col("read_date")).alias("read_date"),
        F.when(F.col("hour").rlike(INTEGER), F.col("hour").try_cast("int")).alias("hour"),
        parse_decimal(F.col("reading")).alias("reading"),
        parse_decimal(F.col("temperature")).alias("temperature"),
    )
    parsed = values.withColumns({"hour": F.when(valid_hour(), F.col("hour"))} | {c: F.when(finite(c), F.col(c)) for c in fields[3:]})
    valid = F.col("_fields") >= 5
    for name in fields:
        valid &= F.col(name).isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def ingest_reading_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into typed readings and a quarantine of invalid lines.

    Returns ``(readings, quarantine)``: readings have ``file_name, line_no,
    meter_id, read_date, hour, reading, temperature`` (re-sent lines stay
    separate rows); the quarantine has ``file_name, line_no, line``.
    """
    return split_parsed(parse_lines(lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings and quarantine, as of :func:`ingest_reading_lines`, from lines that :func:`parse_lines` has parsed."""
    readings = parsed.filter("valid").select(
        "file_name", "line_no", "meter_id", "read_date", "hour", "reading", "temperature"
    )
    quarantine = parsed.filter(~F.col("valid")).select("file_name", "line_no", "line")
    return readings, quarantine
