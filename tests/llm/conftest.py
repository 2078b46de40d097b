"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, words: int) -> str:
    """Invented words; made up for the tests."""
    parts = ["lor", "em", "ip", "sum", "do", "sit", "am", "et", "con", "sec", "te", "tur"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, non-ASCII and very long texts."""
    rng = random.Random(5)
    long = sentence(rng, 30_000)
    return [
        None, "", " \t\n", "a", "a", "one two three four", "Ünïcödé ñandú ſtraße K", "x" * 50_000, long, long,
        "tabs\tand\nlines \x0b\x0c here", "emoji 👩‍👩‍👧 and \x1c\x85 separators", *(sentence(rng, n) for n in (5, 50, 500)),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents, with extra columns whose names operators use themselves."""
    rows = [(i, text, 1, "x", None) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, kept string, content_hash string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
