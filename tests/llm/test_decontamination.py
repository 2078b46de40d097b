"""Leaked items against a plain edit distance over all stretches of a text."""

from __future__ import annotations

import random

from loadshape.llm.decontamination import Item, drop_leaks, find_leaks, plain
from tests.llm.conftest import sentence


def plain_distance(item, text):
    """Least edit distance between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + "q" + text[i:], text[:i] + "q" + text[i + 1 :]])
    return text


def test_bit_parallel_distance_equals_plain_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 40)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 60)))
        assert Item(0, item).nearest(text)[0] == plain_distance(item, text)


def test_finds_exactly_the_items_within_the_budget(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 20).capitalize()) for i in range(8)]
    docs = []
    for n in range(60):
        inside = edited(rng, rng.choice(items)[1], rng.randint(0, 14)) if n % 3 else ""
        docs.append((n, f"{sentence(rng, 15)}\n {inside}  {sentence(rng, 10)}"))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "short"), (3, items[3][1])], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_leaks(frame, benchmark).collect()}
    expected = {}
    for d, text in docs:
        for i, item in items:
            distance = plain_distance(plain(item), plain(text))
            if distance <= Item(i, plain(item)).budget:
                expected[d, i] = distance
    assert found == expected and len(expected) > 10
    clean = {d for d, _ in docs} - {d for d, _ in expected}
    assert {r.doc_id for r in drop_leaks(frame, benchmark).collect()} == clean


def test_odd_rows(odd_documents, odd_texts, no_documents, spark):
    benchmark = spark.createDataFrame([(1, odd_texts[-2])], "item_id long, text string")
    assert [(r.doc_id, r.distance) for r in find_leaks(odd_documents, benchmark).collect()] == [(len(odd_texts) - 2, 0)]
    assert find_leaks(no_documents, benchmark).count() == 0
    assert find_leaks(odd_documents, benchmark.limit(0)).count() == 0


def test_short_and_equal_items(spark):
    items = [(7, "What is the  Answer?"), (3, "what IS the answer?"), (5, "Cat"), (4, " \n"), (9, "x y " * 20), (8, "X y " * 20)]
    docs = [(1, "So what is the\nanswer?"), (2, "what is the answer!"), (3, "concatenate"), (4, "a (CAT)"), (5, "x y " * 25), (6, None)]
    found = find_leaks(*(spark.createDataFrame(rows, f"{i} long, text string") for rows, i in ((docs, "doc_id"), (items, "item_id"))))
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 3, 0), (4, 5, 0), (5, 8, 0)]
