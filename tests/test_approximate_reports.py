"""Clusters of planted day shapes, and approximate reports against exact figures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.operators import energy


def test_approximate_reports(spark):
    """Made-up readings of one day and hour; a few have no station, no value or an impossible hour."""
    n = F.col("id")
    rows = spark.range(30_000).select(
        F.when(n % 10 == 0, 2).when(n % 101 == 0, None).otherwise(1).cast("long").alias("station_id"),
        F.lit("2024-05-01").cast("date").alias("read_date"),
        F.when(n % 997 == 0, 24).otherwise(6).alias("hour"),
        (n % 4001).alias("meter_id"),
        F.when(n % 89 == 0, float("nan")).otherwise((n * 7919) % 10007 / 1000.0).alias("reading"),
    )
    valid = rows.where("hour = 6 AND NOT isnan(reading)")
    table = valid.toPandas().dropna(subset="station_id")
    shares = {r.station_id: r for r in energy.approx_station_quantiles(valid).collect()}
    meters = {r.station_id: r.meters for r in energy.approx_distinct_meters(rows).collect()}
    assert set(shares) == set(meters) == {1, 2}
    for station, own in table.groupby("station_id"):
        row = shares[station]
        assert row.n == len(own)
        assert meters[station] == pytest.approx(own.meter_id.nunique(), rel=0.04)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (own.reading < value).mean() - 0.001 <= share <= (own.reading <= value).mean() + 0.001
