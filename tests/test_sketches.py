"""Monthly figures from daily sketches against exact ones, before and after a day is corrected."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.operators.sketches import daily_sketches, monthly_figures
from loadshape.session import shared_root
from loadshape.sources import versions


def check(figures, rows):
    """Compare with exact figures; a percentile may be off by one percent of the ranks."""
    groups = {}
    for row in rows.where("station_id is not null").collect():
        groups.setdefault((row.station_id, row.read_date.replace(day=1)), []).append((row.meter_id, row.reading))
    figures = {(f.station_id, f.month): f for f in figures.collect()}
    assert set(figures) == set(groups)
    for key, values in groups.items():
        found, loads = figures[key], np.array([reading for _, reading in values])
        assert found.readings == len(values)
        assert found.meters == pytest.approx(len({meter for meter, _ in values}), rel=0.04)
        for share, value in ((0.5, found.p50), (0.9, found.p90), (0.99, found.p99)):
            assert (loads < value).mean() - 0.01 <= share <= (loads <= value).mean() + 0.01


def test_months_from_days(spark):
    """Made-up readings of two months; station 1 has nearly all meters, and some readings name no station."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 50 == 0, 2).when(F.col("id") % 51 == 0, None).otherwise(1).cast("long").alias("station_id"),
        F.date_add(F.lit("2024-01-25"), (F.col("id") % 14).cast("int")).alias("read_date"),
        (F.col("id") % 3001).alias("meter_id"),
        ((F.col("id") * 7919) % 10007 / 1000.0).alias("reading"),
    )
    table = f"{shared_root(spark)}/sketches-{uuid.uuid4().hex}"
    versions.replace_dates(daily_sketches(rows), table)
    check(monthly_figures(versions.read_dates(spark, table)), rows)
    corrected = rows.withColumn("reading", F.when(F.col("read_date") == "2024-02-02", 50.0).otherwise(F.col("reading")))
    versions.replace_dates(daily_sketches(corrected.where("read_date = '2024-02-02'")), table)
    check(monthly_figures(versions.read_dates(spark, table)), corrected)
