"""Properties of the synthetic series: shape, bounds, reproducibility and noise statistics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadshape.plans.generation import grow_readings
from loadshape.sources import tables

START = dt.date(2024, 2, 27)


def test_grown_readings_are_whole_weeks(spark, sf0001):
    """As many new meters as registered ones, each with every hour of the week once."""
    grown = grow_readings(spark, sf0001)
    meters = tables.meter_registry(spark, sf0001).count()
    slots = grown.groupBy("meter_id").agg(F.count("*").alias("rows"), F.countDistinct("read_date", "hour").alias("slots")).collect()
    assert len(slots) == meters
    assert {(r.rows, r.slots) for r in slots} == {(168, 168)}
