"""Missing hours, counted on rows as the feed delivers them."""

from __future__ import annotations

from loadshape.operators.quality import missing_hours


def test_repeated_rows_count_once_and_days_without_rows_are_listed(spark):
    hours = [(1, 3, 0), (1, 3, 0), (1, 3, 23), (1, 6, 5), (2, 4, 7), *((1, 7, h) for h in range(24))]
    rows = spark.createDataFrame(hours, "meter_id BIGINT, day INT, hour INT")
    found = missing_hours(rows.selectExpr("meter_id", "make_date(2024, 3, day) AS read_date", "hour"))
    got = sorted((r.meter_id, r.read_date.day, r.present, r.missing) for r in found.collect())
    assert got == [(1, 3, 2, 22), (1, 4, 0, 24), (1, 5, 0, 24), (1, 6, 1, 23), (1, 7, 24, 0), (2, 4, 1, 23)]
