"""The quality classifier on held-out texts that the test makes up."""

from __future__ import annotations

import random

from loadshape.llm.quality import buckets_of, fit_quality, score_quality


def invented(n: int) -> list[tuple[int, str, int]]:
    """Prose of made-up words (1) and texts that carry symbols or repeat themselves (0)."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeionrst", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 60))]
        kind = i % 4
        if kind == 0:
            words = [word + "%%" for word in words]
        elif kind == 1:
            words = [words[0]] * 30
        rows.append((i, " ".join(words), int(kind > 1)))
    return rows


def test_held_out_documents(spark):
    rows = invented(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source_label int").drop("source_label")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 3], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    held_out = [(scored[i].predicted, label) for i, _, label in rows if not i % 3]
    assert len(scored) == 600 and all(0 <= r.score <= 1 for r in scored.values())
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "\n\t ", "x"), (4, "w" * 300_000, "x"), (5, "é \U0001f600", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (9, 1), (4, None), (5, 7)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 < r.score < 1 for r in scored)
    assert len({r.score for r in scored[:4]}) == 1
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_runs_stay_within_words():
    together = [*zip(*(x.tolist() for x in buckets_of([b"ab", b"", b"abcde"])))]
    apart = [(b, i) for i, word in enumerate([b"ab", b"", b"abcde"]) for b in buckets_of([word])[0].tolist()]
    assert sorted(together) == sorted(apart)
