"""Planted cycles are found in series with gaps; noise and constant load have none."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.operators.cycles import load_cycles, load_cycles_of


def with_gaps(rng, n):
    """Hours of a made-up history that lacks a tenth of its hours and a run of four days."""
    hours = np.arange(n)
    return hours[(rng.random(n) > 0.1) & ((hours < n // 3) | (hours > n // 3 + 96))]


@pytest.mark.parametrize("seed", range(10))
def test_planted_cycles(seed):
    rng = np.random.default_rng(seed)
    hours = with_gaps(rng, 24 * 90)
    planted = {24.0: 1.0, 168.0: 0.6, 37.5: 0.4}
    load = 3 + rng.normal(0, 0.5, len(hours))
    for period, height in planted.items():
        load += height * np.cos(2 * np.pi * hours / period + rng.uniform(0, 6))
    found = load_cycles_of(hours + 474_000, load)
    assert len(found) == len(planted)
    for (period, amplitude, share), (true_period, height) in zip(found, planted.items()):
        assert period == pytest.approx(true_period, rel=0.01)
        assert amplitude == pytest.approx(height, abs=0.08)
        assert share == pytest.approx(height**2 / 2 / load.var(), abs=0.05)


def test_noise_has_no_cycles():
    rng = np.random.default_rng(5)
    false = sum(bool(load_cycles_of(hours, rng.normal(1, 1, len(hours)))) for hours in (with_gaps(rng, 600) for _ in range(200)))
    assert false <= 2


def test_short_and_constant_series():
    assert load_cycles_of(np.array([7]), np.array([1.0])) == []
    assert load_cycles_of(np.arange(5), np.arange(5.0)) == []
    assert load_cycles_of(np.arange(500), np.full(500, 0.3)) == []


def test_cycles_of_a_table(spark):
    """Meter 1 peaks every evening, meter 2 uses the same at all hours."""
    rows = spark.range(2 * 24 * 20).select(
        (F.col("id") % 2 + 1).alias("meter_id"),
        F.date_add(F.lit("2024-03-01"), (F.col("id") / 48).cast("int")).alias("read_date"),
        (F.floor(F.col("id") / 2) % 24).cast("int").alias("hour"),
    )
    wave = F.when(F.col("meter_id") == 1, F.cos((F.col("hour") - 19) * np.pi / 12)).otherwise(0.0)
    (found,) = load_cycles(rows.withColumn("reading", 2 + wave)).collect()
    assert found.meter_id == 1
    assert (found.period_hours, found.amplitude, found.share) == pytest.approx((24, 1, 1), rel=0.01)
