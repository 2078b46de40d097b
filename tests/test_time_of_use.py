"""Time-of-use split of a few made-up readings, worked out by hand."""

from __future__ import annotations

import datetime as dt

from loadshape.operators.energy import tariff_time_of_use_split


def test_periods_overlap_wrap_and_leave_hours_undefined(spark):
    day = dt.date(2024, 3, 5)
    clean = spark.createDataFrame([(m, day, h, 1.0) for m in (1, 2, 3) for h in range(24)], "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE")
    registry = spark.createDataFrame([(1, " ToU "), (2, None)], "meter_id BIGINT, tariff STRING")
    periods = spark.createDataFrame(
        [(1, "tou", "night", 22, 6), (2, " TOU", "peak", 5, 9), (3, "tou", "peak", 17, 20)],
        "period_id BIGINT, tariff STRING, period STRING, start_hour INT, end_hour INT",
    )
    found = {(r.meter_id, r.period): (r.energy, r.n_hours) for r in tariff_time_of_use_split(clean, registry, periods).collect()}
    assert found == {(1, "night"): (8.0, 8), (1, "peak"): (6.0, 6), (1, "undefined"): (10.0, 10), (2, "undefined"): (24.0, 24)}
