"""Percentiles and meter counts of any period from small daily summaries, without reading the feed again.

A day's sketches take a few kilobytes per station, however many meters it has. Sketches merge, so a month's figures come
from those of its days. A day that receives corrections is summarised anew; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.functions.validity import month_start

#: Size of a quantile sketch: the rank of a percentile is off by about half a percent of the readings.
QUANTILE_SIZE = 800
#: Size of a distinct-count sketch, as a power of two: counts are off by about one percent.
DISTINCT_SIZE = 13


def daily_sketches(clean: DataFrame) -> DataFrame:
    """Per station and date the number of readings, a quantile sketch of ``loads`` and a distinct-count sketch of ``meters``.

    Tasks sketch their own rows before the shuffle, so a busy station costs no more than its sketches.
    Readings without a station have no row.
    """
    return (
        clean.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "read_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.kll_sketch_agg_double("reading", QUANTILE_SIZE).alias("loads"),
            F.hll_sketch_agg("meter_id", DISTINCT_SIZE).alias("meters"),
        )
    )


def monthly_figures(daily: DataFrame) -> DataFrame:
    """Per station and month: ``readings`` (exact), reporting ``meters``, and the load's median, 90th and 99th percentile."""
    merged = daily.groupBy("station_id", month_start().alias("month")).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters"),
        F.kll_merge_agg_double("loads").alias("loads"),
    )
    percentiles = (F.kll_sketch_get_quantile_double("loads", F.lit(share)).alias(name) for name, share in
                   (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))
    return merged.select("station_id", "month", "readings", "meters", *percentiles)
