"""Snapshots of conversations against a plain prefix comparison. All chats are made up for the tests."""

from __future__ import annotations

import random

import pytest

from loadshape.llm import conversations
from loadshape.llm.conversations import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def rendered(turns):
    return "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)


@pytest.mark.parametrize("part", [3, 256])
def test_only_maximal_conversations_remain(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    rng = random.Random(7)
    chats = []
    for _ in range(40):
        whole = [("user" if i % 2 == 0 else "assistant", rng.choice("abc")) for i in range(rng.randint(1, 12))]
        chats += [whole[: rng.randint(1, len(whole))] for _ in range(3)]
    rows = [(c, 2 * t, *turn, 0) for c, chat in enumerate(chats) for t, turn in enumerate(chat)]
    expected = {}
    for c, chat in enumerate(chats):
        if not any(len(other) > len(chat) and other[: len(chat)] == chat for other in chats):
            expected.setdefault(tuple(chat), c)
    found = {}
    for row in sorted(format_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.part):
        found[row.conv_id] = found.get(row.conv_id, "") + row.text
    assert found == {c: rendered(chat) for chat, c in expected.items()}


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hi", 0), (1, 0, "user", "hi", 0), (1, None, None, None, 0), (None, 1, "user", "x", 0), (2, 0, "user", "hi", 0)]
    found = {r.conv_id: (r.n_turns, r.text) for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2, rendered([("user", "hi"), ("unknown", "")])), -1: (1, rendered([("user", "x")]))}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
