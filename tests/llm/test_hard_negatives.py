"""Hard negatives compared with a search through all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.llm import hard_negatives
from loadshape.llm.hard_negatives import Tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_compared(rows):
    """(anchor, positive, rank, negative, scores) by the definition; anchors are ids divisible by 10."""
    usable = [
        (i, k, [math.floor(256 * np.float32(x).item()) for x in v])
        for i, v, k, _ in rows
        if i is not None and k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, label, anchor in {r[0]: r for r in usable if r[0] % 10 == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(v, anchor)), i, k) for i, k, v in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, j) for n, j, k in scored if k != label and -80 * p <= -100 * n <= -100 * p][:5]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fit, 1)}
    return out


def rows_around(centres: int, n: int, spread: float):
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(centres, 6))
    vectors = middle[rng.integers(0, centres, n)] + rng.normal(size=(n, 6)) * spread
    return [(i, [float(x) for x in v], int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors.round(1))]


@pytest.mark.parametrize("block", [4_000, 7])
def test_equals_search_through_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * 6, 1, "x"), (1000, None, 1, "x"), (1010, [1.0] * 6, None, "x"), (1020, [nan] * 6, 1, "x"),
           (1030, [None] * 6, 1, "x"), (1031, [inf] * 6, 2, "x"), (1040, [], 1, "x"), (1041, [9.0, 9.0], 2, "x")]
    rows = rows_around(4, 300, 0.2) + odd
    df = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_compared(rows)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_tree_spares_rows_far_from_the_window():
    """Anchors that lie close together need few scores beyond the first one's."""
    rows = hard_negatives.Rows(*(np.array(x) for x in zip(*((i, k, np.floor(256 * np.array(v))) for i, v, k, _ in rows_around(3, 900, 0.01)))))
    anchors = hard_negatives.Rows(rows.ids[:60], rows.labels[:60], rows.vectors[:60])
    tree = Tree.over(anchors.vectors)
    assert sorted(tree.order) == list(range(60))
    exact = anchors.vectors @ rows.vectors.T
    scored = 0
    for i, near, scores in tree.walk(anchors, rows, lambda i: (np.ones(900, bool), exact[i].max() * 0.99, np.inf)):
        assert np.array_equal(scores, exact[i][near])
        assert set((exact[i] >= exact[i].max() * 0.99).nonzero()[0]) <= set(near)
        scored += len(near)
    assert scored < 0.6 * 60 * 900
