"""Validation and de-duplication of the raw hourly feed.

A feed row is valid when its hour is 0-23 and its reading and temperature are
finite. Of the valid rows sharing (meter_id, read_date, hour), the one that
arrived last wins, ties going to the larger reading: re-deliveries collapse
and later corrections replace earlier values.

The winner is picked with a plain grouped ``max`` over a struct whose first
fields are the ordering keys. Spark aggregates it partially before the
shuffle, so a key delivered many times (a hot re-sent file, say) is reduced
on the map side and never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.functions.validity import invalid_reason, valid_reading_row

SLOT_KEY = ["meter_id", "read_date", "hour"]
PAYLOAD = ["received_at", "reading", "temperature", "station_id", "flag"]


def valid_rows(raw: DataFrame) -> DataFrame:
    """Feed rows passing validation, repeats and corrections still included."""
    return raw.filter(valid_reading_row())


def latest_per_slot(rows: DataFrame, key: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the latest ``received_at`` (ties: larger reading).

    ``payload`` lists the columns carried with the winner, ``received_at``
    and ``reading`` first (they decide the winner); by default all of
    ``received_at, reading, temperature, station_id, flag``. The result has
    the key columns followed by the payload columns.
    """
    key = key or SLOT_KEY
    payload = payload or PAYLOAD
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias("w")
    return rows.groupBy(*key).agg(winner).select(*key, *[F.col(f"w.{c}").alias(c) for c in payload])


CLEAN_COLUMNS = ["reading", "temperature", "station_id", "flag", "received_at"]


def clean_readings(raw: DataFrame, columns: list[str] | None = None, by_meter: bool = False) -> DataFrame:
    """One trusted row per (meter_id, read_date, hour): the clean rows of the feed.

    Columns: meter_id, read_date, hour and ``columns`` (default reading,
    temperature, station_id, flag, received_at). Asking only for the columns
    a report needs keeps the others out of the scan and the shuffle; the
    winner is decided by ``received_at`` and then ``reading`` either way.

    With ``by_meter``, each meter's rows are brought together first. Steps that go on by meter and
    hour or by meter and date then find them in place, and the feed is shuffled once in all. Repeated
    deliveries are shuffled too, so this is for jobs that need a meter's whole history anyway.
    """
    columns = columns or CLEAN_COLUMNS
    extra = [c for c in columns if c not in ("received_at", "reading")]
    payload = ["received_at", "reading"] + extra
    rows = valid_rows(raw)
    latest = latest_per_slot(rows.repartition("meter_id") if by_meter else rows, payload=payload)
    return latest.select("meter_id", "read_date", "hour", *columns)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every feed row failing validation, with the first rule it breaks as ``reason``."""
    return raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
