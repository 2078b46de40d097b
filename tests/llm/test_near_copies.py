"""Near duplicates against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from loadshape.llm import near_copies as module
from loadshape.llm.components import connected_components
from loadshape.llm.near_copies import Likeness, drop_near_copies, near_copies
from loadshape.llm.shingles import WordHashes, shingle_set
from tests.llm.conftest import sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts, similarity=85):
    """Smallest reachable id of each text, by comparing every pair."""
    sets = list(map(shingles, texts))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.fixture(scope="module")
def copied_texts(odd_texts):
    rng = random.Random(11)
    texts = list(odd_texts)
    for _ in range(25):
        words = sentence(rng, rng.choice([4, 40, 200, 400])).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["changed", "Words", "here"])
            texts.append(" \n".join(copy))
    shared = sentence(rng, 80)
    texts += [f"{shared} {sentence(rng, 40)}" for _ in range(60)]
    return texts


@pytest.mark.parametrize("limits", [(2_000, 1_000_000), (7, 900)])
def test_equals_comparison_of_all_pairs(spark, copied_texts, monkeypatch, limits):
    monkeypatch.setattr(module, "BLOCK_ROWS", limits[0])
    monkeypatch.setattr(module, "BLOCK_SHINGLES", limits[1])
    frame = spark.createDataFrame(list(enumerate(copied_texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(frame).collect()}
    labels = all_pairs(copied_texts)
    assert found == {i: (len(shingles(t)), labels[i], labels[i] == i) for i, t in enumerate(copied_texts)}


def test_similarity_decides_which_copies_are_linked(spark, copied_texts):
    frame = spark.createDataFrame(list(enumerate(copied_texts)), "doc_id long, text string")
    labels = all_pairs(copied_texts, 80)
    assert labels != all_pairs(copied_texts)
    assert {r.doc_id: r.component_id for r in near_copies(frame, similarity=80).collect()} == dict(enumerate(labels))
    assert {r.doc_id for r in drop_near_copies(frame, similarity=80).collect()} == set(labels)


def test_dropping_keeps_one_of_each_group(odd_documents, no_documents, odd_texts):
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == set(all_pairs(odd_texts))
    assert near_copies(no_documents).count() == 0


def test_documents_that_share_an_id_all_stay(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (5, text), (5, "a text of its own that nothing else comes close to"), (7, text), (None, "no id")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(7, 539)]
    links = spark.createDataFrame([*chain, *star, (9, 9), (3, 2), (2, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 540)]} | {2: 2, 3: 2}


@pytest.mark.parametrize("blocks", [1, 3])
def test_large_groups_of_short_texts(blocks):
    """20,000 texts that are all copies of one another with a word changed, and 5,000 that only share a passage."""
    rng = random.Random(4)
    hashes = WordHashes()
    words = sentence(rng, 60).split()
    copies = [" ".join([*words[:-1], f"end{i}"]) for i in range(20_000)]
    shared = " ".join(words[:20])
    apart = [f"{shared} {' '.join(f'w{i}x{k}' for k in range(30))}" for i in range(5_000)]
    sets = [shingle_set(text, hashes) for text in copies + apart]
    start = time.perf_counter()
    own = np.arange(len(sets)) % blocks if blocks > 1 else None
    links = [*Likeness(85).links_within(sets, own)]
    assert time.perf_counter() - start < 60
    assert len(links) == 19_999 and max(map(max, links)) < 20_000
