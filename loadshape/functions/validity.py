"""Validity rules for readings and small normalising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(col: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def valid_hour(col: str = "hour") -> Column:
    return F.col(col).between(0, 23)


def valid_reading_row() -> Column:
    """A feed row counts when its hour is 0-23 and reading and temperature are finite."""
    return valid_hour() & finite("reading") & finite("temperature")


def invalid_reason() -> Column:
    """First rule a feed row breaks, or null for a valid row."""
    return (
        F.when(~valid_hour() | F.col("hour").isNull(), F.lit("bad_hour"))
        .when(F.col("reading").isNull(), F.lit("null_reading"))
        .when(~finite("reading"), F.lit("non_finite_reading"))
        .when(F.col("temperature").isNull(), F.lit("null_temperature"))
        .when(~finite("temperature"), F.lit("non_finite_temperature"))
    )


def clean_tariff(col: str = "tariff") -> Column:
    """Lower-case tariff with surrounding white space (no-break space included) removed."""
    trimmed = F.regexp_replace(F.col(col), r"^[\s\u00A0\u2007\u202F\uFEFF]+|[\s\u00A0\u2007\u202F\uFEFF]+$", "")
    return F.lower(trimmed)


def slot_start_micros(date_col: str = "read_date", hour_col: str = "hour") -> Column:
    """Start of a reading hour as microseconds since the epoch, the date taken as UTC."""
    return (F.unix_date(F.col(date_col)).cast("long") * 86400 + F.col(hour_col).cast("long") * 3600) * 1_000_000


def lateness_hours() -> Column:
    """Hours between the end of the reading hour (as UTC) and the arrival of the row."""
    end = slot_start_micros() + F.lit(3600 * 1_000_000)
    return (F.unix_micros(F.col("received_at")) - end).cast("double") / 3.6e9


def month_start(col: str = "read_date") -> Column:
    return F.trunc(F.col(col), "month")
