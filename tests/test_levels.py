"""Level changes compared with every possible split of short series."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from loadshape.operators.levels import level_starts, usage_level_changes


def best_split(y, shortest):
    price = 3 * (np.diff(y) ** 2).mean() / 2 * math.log(len(y))
    splits = []
    for count in range(len(y) // shortest):
        for cuts in combinations(range(1, len(y)), count):
            levels = np.split(y, cuts)
            if min(map(len, levels)) >= shortest:
                cost = sum(((level - level.mean()) ** 2).sum() for level in levels) + price * count
                splits.append((round(cost, 9), count, list(cuts)))
    return min(splits)[2]


@pytest.mark.parametrize("seed", range(25))
def test_equals_the_best_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 3, 17).astype(float) + np.repeat(rng.integers(0, 6, 5), 4)[:17]
    assert level_starts(y, shortest=3) == best_split(y, 3)


def test_planted_changes(spark):
    """A made-up household that uses 1 kW more from the 61st day on, and meters without a change."""
    start, rng, rows = dt.date(2024, 1, 1), np.random.default_rng(2), []
    for day in range(120):
        for hour in range(5):
            noise = rng.normal() * 0.1
            rows.append((1, start + dt.timedelta(days=day), hour, 1 + (day >= 60) + noise))
            rows.append((2, start + dt.timedelta(days=day), hour, 0.5))
            if day < 13:
                rows.append((3, start + dt.timedelta(days=day), hour, float(day > 6)))
    found = usage_level_changes(spark.createDataFrame(rows, "meter_id long, read_date date, hour int, activity double")).collect()
    assert [(r.meter_id, r.change_date) for r in found] == [(1, start + dt.timedelta(days=60))]
    assert found[0].before == pytest.approx(1, abs=0.05) and found[0].after == pytest.approx(2, abs=0.05)
