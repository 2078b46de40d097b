"""Streaming ingestion of the hourly feed with per-batch upserts.

Every job reads the feed as a file stream with an explicit schema and hands
each micro-batch to ``foreachBatch``. Restarts resume from the stream's
checkpoint; a batch that was running when the job stopped is replayed, so
every batch step is written to be safe to run twice:

* the curated table is merged with "latest ``received_at`` wins" (ties: the
  larger reading), an idempotent and order-free merge, so a replayed batch
  changes nothing;
* side tables (quarantine, late rows) are written per batch id with
  overwrite, so a replay replaces its own earlier attempt;
* derived state (hourly statistics) is kept per batch id and computed
  only from that of the batch before and the readings that the batch's merge changed.

Only the ``read_date`` partitions a batch touches are written, as a new version that a
commit record then makes current (``loadshape.sources.versions``). A stop in between loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape import schemas
from loadshape.operators.cleaning import PAYLOAD, SLOT_KEY, latest_per_slot, quarantine_rows, valid_rows
from loadshape.sources.versions import (
    current_versions,
    last_part,
    make_current,
    read_dates,
    read_part,
    read_version,
    replace_dates,
    write_part,
    write_version,
)

CURATED_COLUMNS = ["meter_id", "read_date", "hour", "reading", "temperature", "station_id", "flag", "received_at"]
STATS_KEY = ["meter_id", "hour"]


def upsert_latest(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Merge clean ``rows`` into the curated table at ``table``.

    Within the touched dates the union of stored and new rows is reduced to
    the latest row per key; a new version of these dates then replaces the old one.
    """
    rows = rows.select(*CURATED_COLUMNS)
    current = read_dates(spark, table, rows)
    if current is not None:
        rows = rows.unionByName(current.select(*CURATED_COLUMNS))
    replace_dates(latest_per_slot(rows).select(*CURATED_COLUMNS), table)


def feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The feed files in ``source`` as a stream with the feed's schema."""
    return (
        spark.readStream.schema(schemas.METER_READINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_readings(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Stream the feed into the curated table at ``table``; invalid rows go to ``quarantine``.

    After all files arrived the table equals the batch curation of the
    whole feed. Returns the curated table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = quarantine_rows(batch).withColumn("batch_id", F.lit(batch_id))
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        upsert_latest(spark, table, valid_rows(batch))

    run_batches(feed_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_curated(spark, table)


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    current = read_dates(spark, table)
    if current is None:
        return spark.createDataFrame([], schemas.CURATED_READINGS)
    return current.select(*CURATED_COLUMNS)


def on_time() -> "F.Column":
    """A row is on time when it arrived by midnight (UTC) ending the second day after its date."""
    close = (F.unix_date("read_date").cast("long") + 3) * 86400 * 1_000_000
    return F.unix_micros("received_at") <= close


def daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("meter_id", "read_date").agg(
        F.sum("reading").alias("energy"), F.count(F.lit(1)).cast("int").alias("n_hours")
    )


def stream_daily_energy(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Stream daily energy per meter; a day closes once rows two days past its end arrive.

    Under ``root``: ``open`` holds the latest on-time clean row per key,
    ``late`` the rows that arrived after their day closed (per batch),
    ``marks`` each batch's largest ``received_at``, ``daily`` the closed days.
    A day D is emitted once the high-water mark passes D + 3 days and never
    changes afterwards. Days that are still open when the input ends are in
    the result with their totals so far but are not stored, so on-time rows of a
    later run still count.
    """
    open_rows, late, marks, daily = (f"{root}/{name}" for name in ("open", "late", "marks", "daily"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.filter(~on_time()).write.mode("overwrite").parquet(f"{late}/batch_id={batch_id}")
        mark = batch.agg(F.max("received_at").alias("mark"))
        mark.write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")
        upsert_latest(spark, open_rows, valid_rows(batch.filter(on_time())))
        high_water = spark.read.parquet(marks).agg(F.max("mark")).first()[0]
        close_days(spark, open_rows, daily, high_water)

    run_batches(feed_stream(spark, source, files_per_batch), handle, checkpoint=f"{root}/checkpoint")
    columns = ["meter_id", "read_date", "energy", "n_hours"]
    closed = read_dates(spark, daily)
    still_open = unclosed_dates(spark, open_rows, daily)
    if still_open is None:
        return spark.createDataFrame([], "meter_id BIGINT, read_date DATE, energy DOUBLE, n_hours INT")
    totals = daily_totals(read_dates(spark, open_rows, still_open)).select(*columns)
    return totals if closed is None else closed.select(*columns).unionByName(totals)


def unclosed_dates(spark: SparkSession, open_rows: str, daily: str) -> DataFrame | None:
    """Dates with on-time rows that are not closed yet, from the commit records alone."""
    dates, closed = current_versions(spark, open_rows), current_versions(spark, daily)
    return dates if dates is None or closed is None else dates.join(closed, "read_date", "left_anti")


def close_days(spark: SparkSession, open_rows: str, daily: str, high_water) -> None:
    """Emit every open day whose closing instant lies before ``high_water``; only their rows are read."""
    dates = unclosed_dates(spark, open_rows, daily)
    if dates is None or high_water is None:
        return
    closes = F.timestamp_seconds((F.unix_date("read_date").cast("long") + 3) * 86400)
    closing = dates.filter(closes < F.lit(high_water))
    if not closing.isEmpty():
        replace_dates(daily_totals(read_dates(spark, open_rows, closing)), daily)


def moments(value: str, prefix: str) -> list[Column]:
    """Count, mean and sum of squared deviations of the rows that have a ``value``."""
    n = F.count(value).cast("double")
    return [n.alias(f"{prefix}n"), F.avg(value).alias(f"{prefix}mean"), (F.var_pop(value) * n).alias(f"{prefix}m2")]


def apply_changes(stats: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New (n, mean, m2) per (meter_id, hour): remove superseded readings, add new ones.

    Uses the pairwise update and its inverse for means and sums of squared
    deviations, so a correction replaces the value it supersedes.
    """
    changed = changes.groupBy(*STATS_KEY).agg(*moments("reading", "a_"), *moments("replaced", "r_"))
    spark = changes.sparkSession
    if stats is None:
        stats = spark.createDataFrame([], "meter_id BIGINT, hour INT, n DOUBLE, mean DOUBLE, m2 DOUBLE")
    z = F.lit(0.0)
    joined = (
        stats.join(changed, STATS_KEY, "full_outer")
        .select(
            *STATS_KEY,
            *[F.coalesce(F.col(c), z).alias(c) for c in
              ("n", "mean", "m2", "a_n", "a_mean", "a_m2", "r_n", "r_mean", "r_m2")],
        )
    )
    n, mean, m2 = F.col("n"), F.col("mean"), F.col("m2")
    rn, rmean, rm2 = F.col("r_n"), F.col("r_mean"), F.col("r_m2")
    n1 = n - rn
    safe_n1 = F.when(n1 > 0, n1).otherwise(F.lit(1.0))
    safe_n = F.when(n > 0, n).otherwise(F.lit(1.0))
    mean1 = F.when(rn > 0, (n * mean - rn * rmean) / safe_n1).otherwise(mean)
    removed_stats = joined.withColumns({
        "n1": n1,
        "mean1": F.when(n1 > 0, mean1).otherwise(z),
        "m2_1": F.when(n1 > 0, F.greatest(m2 - rm2 - (rmean - mean1) * (rmean - mean1) * n1 * rn / safe_n, z))
        .otherwise(z),
    })
    an, amean, am2 = F.col("a_n"), F.col("a_mean"), F.col("a_m2")
    n1c, mean1c, m21c = F.col("n1"), F.col("mean1"), F.col("m2_1")
    n2 = n1c + an
    safe_n2 = F.when(n2 > 0, n2).otherwise(F.lit(1.0))
    delta = amean - mean1c
    return removed_stats.select(
        *STATS_KEY,
        n2.alias("n"),
        F.when(an > 0, mean1c + delta * an / safe_n2).otherwise(mean1c).alias("mean"),
        F.when(an > 0, m21c + am2 + delta * delta * n1c * an / safe_n2).otherwise(m21c).alias("m2"),
    ).filter(F.col("n") > 0)


def merge_batch(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """The whole dates that the valid ``rows`` touch, merged as by :func:`upsert_latest`.

    ``replaced`` is the reading that the table held before for the same meter, date and hour; null if it held none.
    """
    merged = rows.select(*CURATED_COLUMNS, F.lit(None).cast("double").alias("replaced"))
    current = read_dates(spark, table, rows)
    if current is not None:
        merged = merged.unionByName(current.select(*CURATED_COLUMNS, F.col("reading").alias("replaced")))
    latest = merged.groupBy(*SLOT_KEY).agg(F.max(F.struct(*PAYLOAD)).alias("row"), F.max("replaced").alias("replaced"))
    return latest.select(*SLOT_KEY, "row.*", "replaced")


def changed_readings(spark: SparkSession, table: str, version: str) -> DataFrame:
    """Readings of a merged version that are new or differ from the one ``replaced``."""
    merged = read_version(spark, table, version)
    if merged is None:
        return spark.createDataFrame([], "meter_id BIGINT, hour INT, reading DOUBLE, replaced DOUBLE")
    return merged.filter(~F.col("reading").eqNullSafe(F.col("replaced"))).select(*STATS_KEY, "reading", "replaced")


def stream_hourly_stats(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per-meter, per-hour reading statistics up to date from the stream.

    Per batch: (1) the dates that it touches are merged and written as a new
    version of the curated table under ``root/curated``, each row with the reading
    it replaces, and the version is recorded under ``root/merges``; (2) the version
    becomes the current one; (3) new statistics are computed from those of the batch
    before and the version's changed readings. A batch that is repeated after a stop
    takes up what it had finished. Returns the latest statistics: meter_id, hour, n,
    mean, stddev (population).
    """
    curated, merges, stats = f"{root}/curated", f"{root}/merges", f"{root}/stats"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if read_part(spark, merges, batch_id) is None:
            written = write_version(merge_batch(spark, curated, valid_rows(batch)), curated)
            write_part(spark.range(1).select(F.lit(written).alias("version")), merges, batch_id)
        version = read_part(spark, merges, batch_id).first().version
        make_current(spark, curated, version)
        if read_part(spark, stats, batch_id) is None:
            previous = read_part(spark, stats, batch_id - 1)
            write_part(apply_changes(previous, changed_readings(spark, curated, version)), stats, batch_id)

    run_batches(feed_stream(spark, source, files_per_batch), handle, checkpoint=f"{root}/checkpoint")
    final = last_part(spark, stats)
    if final is None:
        return spark.createDataFrame([], "meter_id BIGINT, hour INT, n BIGINT, mean DOUBLE, stddev DOUBLE")
    return final.select(
        *STATS_KEY, F.col("n").cast("long").alias("n"), "mean", F.sqrt(F.col("m2") / F.col("n")).alias("stddev")
    )
