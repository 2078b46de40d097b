"""Groups of similar meters and recognised households, on made-up profiles."""

from __future__ import annotations

import numpy as np
import pytest

from loadshape.operators import privacy

PROFILES = "meter_id BIGINT, means ARRAY<DOUBLE>, stddevs ARRAY<DOUBLE>"


def made_up(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    kinds = rng.uniform(0, 3, (4, 24))
    return kinds[rng.integers(0, 4, n)] * rng.uniform(0.5, 2, (n, 1)) + rng.normal(0, 0.05, (n, 24))


def spread(means: np.ndarray, groups: np.ndarray) -> float:
    return sum(np.linalg.norm(means[groups == g] - means[groups == g].mean(axis=0), axis=1).sum() for g in set(groups))


@pytest.mark.parametrize("n, block", [(5, 2_000), (23, 2_000), (203, 40)])
def test_groups_of_similar_meters(spark, monkeypatch, n, block):
    monkeypatch.setattr(privacy, "BLOCK", block)
    means = made_up(n, n)
    rows = [(1000 + i, m.tolist(), (m / 2).tolist()) for i, m in enumerate(means)]
    found = sorted(privacy.anonymise_profiles(spark.createDataFrame(rows, PROFILES)).collect())
    groups = np.array([r.group_id for r in found])
    assert [r.meter_id for r in found] == [r[0] for r in rows]
    assert all(5 <= size <= 9 for size in np.unique(groups, return_counts=True)[1])
    for i, row in enumerate(found):
        assert np.allclose(row.means, means[groups == groups[i]].mean(axis=0))
        assert np.allclose(row.stddevs, np.array(row.means) / 2)
    if n >= 20:
        by_id = np.minimum(np.arange(n) // 5, n // 5 - 1)
        assert spread(means, groups) <= 0.8 * spread(means, by_id)


def test_too_few_meters_cannot_hide(spark):
    rows = [(i, [0.0] * 24, [0.0] * 24) for i in range(4)]
    with pytest.raises(ValueError, match="too few"):
        privacy.anonymise_profiles(spark.createDataFrame(rows, PROFILES))


def test_households_are_recognised_by_shape(spark):
    real = made_up(40, 1)
    real[7] = real[3]
    rng = np.random.default_rng(2)
    grown = rng.integers(0, 40, 60)
    synthetic = real[grown] + rng.normal(0, 0.1, (60, 24)) + 5
    synthetic[0], grown[0] = real[3] + 1, 7
    found = privacy.recognised_households(
        spark.createDataFrame([(i, int(g), m.tolist()) for i, (g, m) in enumerate(zip(grown, synthetic))], "meter_id BIGINT, profile_meter_id BIGINT, means ARRAY<DOUBLE>"),
        spark.createDataFrame([(i, m.tolist()) for i, m in enumerate(real)], "meter_id BIGINT, means ARRAY<DOUBLE>"),
    ).collect()
    shapes = [m - m.mean(axis=1, keepdims=True) for m in (synthetic, real)]
    distances = np.linalg.norm(shapes[0][:, None] - shapes[1][None], axis=2)
    assert len(found) == 60
    for r in found:
        assert r.distance == pytest.approx(distances[r.meter_id].min(), abs=1e-7)
        assert distances[r.meter_id, r.closest_meter_id] == pytest.approx(r.distance, abs=1e-7)
        assert r.recognised == (r.closest_meter_id == grown[r.meter_id])
    assert not next(r for r in found if r.meter_id == 0).recognised
