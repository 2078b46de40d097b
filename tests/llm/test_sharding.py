"""Shards: whole groups, equal loads, places without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from loadshape.llm.sharding import assign_shards, longest_first


def test_schedule_takes_the_longest_first():
    placed = dict(longest_first([("a", 7), ("b", 6), ("c", 5), ("d", 4), ("e", 4)], 2))
    loads = Counter()
    for name, size in {"a": 7, "b": 6, "c": 5, "d": 4, "e": 4}.items():
        loads[placed[name]] += size
    assert placed["a"] == 0 and placed["b"] == placed["c"] == 1 and sorted(loads.values()) == [11, 15]


def test_groups_stay_whole_and_loads_are_near_equal(spark):
    texts = [f"text {i % 3000} " * (i % 7 + 1) for i in range(6000)]
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).collect()
    assert sorted(row.doc_id for row in rows) == list(range(6000))
    shard_of, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for row in rows:
        text = texts[row.doc_id]
        assert row["size"] == len(text) + 16 and row.text_crc32 == zlib.crc32(text.encode())
        shard_of[text].add(row.shard)
        slots[row.shard].append(row.slot)
        loads[row.shard] += row["size"]
    assert all(len(shards) == 1 for shards in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * max(loads.values())


def test_odd_rows(odd_documents, odd_texts, no_documents):
    rows = assign_shards(odd_documents, 4).collect()
    assert {row.doc_id: row["size"] for row in rows} == {i: len((t or "").encode()) + 16 for i, t in enumerate(odd_texts)}
    assert assign_shards(no_documents, 4).count() == 0
