"""Alarms for meters that have gone silent, raised and closed from the live feed.

A row is a sign of life if it arrives within a day of its hour; rows that come later only fill in
history. Each batch keeps every meter's last sign of life, the silences that ended, and the latest
arrival of any meter. The latter is the clock: once it passes a meter's last sign by more than a day,
the alarm stands, without waiting for the silent meter itself.

Every batch writes folders of its own and reads only those of the batch before it. So a batch that is
repeated after a stop replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshape.functions.validity import slot_start_micros, valid_hour
from loadshape.sources.versions import try_read
from loadshape.streaming.upserts import feed_stream, run_batches

SILENT_HOURS = 24
#: What the stream amounts to once all rows have arrived (DuckDB).
SILENCE_ALARMS_SQL = """
WITH signs AS (
    SELECT DISTINCT meter_id, epoch_us(received_at) AS seen_at FROM meter_readings
    WHERE hour BETWEEN 0 AND 23
      AND epoch_us(received_at) <= epoch_us(read_date::TIMESTAMP) + (hour + 24) * 3600000000
), gaps AS (
    SELECT meter_id, seen_at, lead(seen_at) OVER (PARTITION BY meter_id ORDER BY seen_at) AS next_at FROM signs
)
SELECT meter_id, make_timestamp(seen_at) AS silent_since, make_timestamp(seen_at + 86400000000) AS raised_at,
       make_timestamp(next_at) AS ended_at
FROM gaps WHERE coalesce(next_at, (SELECT max(epoch_us(received_at)) FROM meter_readings)) > seen_at + 86400000000"""
ALARMS = "meter_id BIGINT, silent_since TIMESTAMP, raised_at TIMESTAMP, ended_at TIMESTAMP"


def later(time: str) -> F.Column:
    """The instant at which a meter that reported at ``time`` counts as silent."""
    return F.timestamp_micros(F.unix_micros(time) + SILENT_HOURS * 3_600_000_000)


def signs_of_life(rows: DataFrame) -> DataFrame:
    """Arrivals that show a meter to be alive, repeats merged."""
    age = F.unix_micros("received_at") - slot_start_micros()
    return rows.filter(valid_hour() & (age <= SILENT_HOURS * 3_600_000_000)).select("meter_id", "received_at").distinct()


def take_batch(spark: SparkSession, rows: DataFrame, batch_id: int, root: str) -> None:
    """Bring the state under ``root`` up to date with one batch of the feed."""
    seen = signs_of_life(rows)
    clock = rows.agg(F.max("received_at").alias("clock"))
    if batch_id:
        seen = seen.unionByName(spark.read.parquet(f"{root}/seen/batch_id={batch_id - 1}"))
        clock = clock.unionByName(spark.read.parquet(f"{root}/clock/batch_id={batch_id - 1}")).agg(F.max("clock").alias("clock"))
    gaps = seen.withColumn("next", F.lead("received_at").over(Window.partitionBy("meter_id").orderBy("received_at")))
    ended = gaps.filter(F.col("next") > later("received_at"))
    ended.write.mode("overwrite").parquet(f"{root}/ended/batch_id={batch_id}")
    last = seen.groupBy("meter_id").agg(F.max("received_at").alias("received_at"))
    last.write.mode("overwrite").parquet(f"{root}/seen/batch_id={batch_id}")
    # Readers take the newest clock for the newest finished batch, so it comes last.
    clock.coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")


def silence_alarms(spark: SparkSession, root: str) -> DataFrame:
    """All alarms so far: ``meter_id``, ``silent_since``, ``raised_at`` and ``ended_at``, null while it lasts."""
    clocks = try_read(spark, f"{root}/clock")
    newest = None if clocks is None else clocks.agg(F.max(F.struct("batch_id", "clock"))).first()[0]
    if newest is None:
        return spark.createDataFrame([], ALARMS)
    ended = spark.read.parquet(f"{root}/ended").filter(F.col("batch_id") <= newest.batch_id)
    last = spark.read.parquet(f"{root}/seen/batch_id={newest.batch_id}")
    lasting = last.filter(F.lit(newest.clock) > later("received_at")).withColumn("next", F.lit(None).cast("timestamp"))
    return ended.select(*lasting.columns).unionByName(lasting).select(
        "meter_id", F.col("received_at").alias("silent_since"), later("received_at").alias("raised_at"), F.col("next").alias("ended_at")
    )


def stream_silence_alarms(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Follow the feed files in ``source``, which arrive in order, and return the alarms up to the last of them."""
    run_batches(
        feed_stream(spark, source, files_per_batch), lambda rows, batch_id: take_batch(spark, rows, batch_id, root), f"{root}/checkpoint"
    )
    return silence_alarms(spark, root)
