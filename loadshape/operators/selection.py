"""Exact order statistics per group without gathering a group in one task.

A plain sort or ``percentile_disc`` needs each group whole in one task; a
busy group (one reading date of a large feed) may hold billions of rows.
Here the median is found by radix selection on a long value: count rows per
(group, coarse bucket) with a partially aggregated ``groupBy``, keep the
bucket whose running count reaches the middle, and repeat on the rows of that
bucket with finer buckets. Each pass is a scan plus an aggregate; only the
bucket counts are windowed per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths of the passes for values in microseconds: hours, seconds, microseconds.
MICROSECOND_LEVELS = (3_600_000_000, 1_000_000, 1)


def bucket(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width))


def lower_medians(counts: DataFrame, rows: DataFrame, key: str, value: str,
                  levels: tuple[int, ...] = MICROSECOND_LEVELS) -> DataFrame:
    """The lower median (element ceil(n / 2) in ascending order) of a long ``value`` for each ``key``.

    ``counts`` has a row for each key and ``bucket`` of the first level, with the number ``n`` of rows in it;
    its other columns must be equal within a key and are kept. ``levels`` are the bucket widths, coarse to fine,
    the last being 1. Every further level scans ``rows`` once. Keys must be few, such as dates: a row
    for each is broadcast, so that a busy key needs no shuffle of its rows.
    """
    if levels[-1] != 1:
        raise ValueError("the finest bucket width must be 1")
    whole = Window.partitionBy(key)
    running = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = [c for c in counts.columns if c not in (key, "bucket", "n")]
    counts = counts.withColumn("_k", F.ceil(F.sum("n").over(whole) / 2))

    def holding_median(buckets: DataFrame) -> DataFrame:
        before = F.col("_until") - F.col("n")
        found = buckets.withColumn("_until", F.sum("n").over(running)).filter((F.col("_k") > before) & (F.col("_k") <= F.col("_until")))
        return found.select(key, "bucket", *kept, (F.col("_k") - before).alias("_k"))

    chosen = holding_median(counts)
    for coarse, fine in zip(levels, levels[1:]):
        inside = rows.select(key, value).join(F.broadcast(chosen), key).filter(bucket(F.col(value), coarse) == F.col("bucket"))
        counts = inside.groupBy(key, bucket(F.col(value), fine).alias("_fine")).agg(
            F.count(F.lit(1)).alias("n"), *(F.any_value(c).alias(c) for c in [*kept, "_k"])
        )
        chosen = holding_median(counts.withColumnRenamed("_fine", "bucket"))
    return chosen.select(key, *kept, F.col("bucket").alias(value))


def rank_within(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows of the same ``group`` with a strictly larger ``value``.

    Equal values share a rank, like SQL ``rank()`` over ``value`` descending,
    but no group is sorted in one task: the distinct (group, value) pairs
    with their row counts are range-sorted over all tasks, running counts
    are taken inside each sorted partition, and partition and group offsets
    come from tables with one row per partition and per group.

    The rows are checkpointed first, so that values are computed once, and ranks are joined to
    them by the values' text, which tells any two doubles apart.
    """
    df = df.checkpoint()
    pairs = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(group).asc(), F.col(value).desc()]
    ranked = pairs.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    inside = F.coalesce(
        F.sum("_c").over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    local = ranked.withColumn("_inside", inside)
    totals = ranked.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    placed = local.join(offsets, "_pid", "inner").withColumn("_before", F.col("_off") + F.col("_inside"))
    starts = placed.groupBy(group).agg(F.min("_before").alias("_start")).withColumnRenamed(group, "_g")
    ranks = placed.join(starts, placed[group].eqNullSafe(starts["_g"]), "inner").select(
        F.col(group).alias("_g"), F.col(value).cast("string").alias("_v"), (F.col("_before") - F.col("_start") + 1).alias(name)
    )
    cond = df[group].eqNullSafe(ranks["_g"]) & df[value].cast("string").eqNullSafe(ranks["_v"])
    return df.join(ranks, cond, "inner").drop("_g", "_v")
