"""Likelihoods against a sum over all paths, the add-one base against plain counts, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.llm import hidden_markov as module
from loadshape.llm.hidden_markov import Model, score_documents, words_of


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    return Model(share(3), share(3, 3), share(3, 5).T)


def paths(model, symbols):
    """Probability of the symbols along each path of states."""
    for states in product(range(3), repeat=len(symbols)):
        p = model.start[states[0]] * model.emits[symbols[0], states[0]]
        for i in range(1, len(symbols)):
            p *= model.moves[states[i - 1], states[i]] * model.emits[symbols[i], states[i]]
        yield states, p


def test_likelihood_and_expected_counts_equal_sums_over_all_paths(model):
    sequences = [[0], [1, 2, 3, 4], [4, 4], [2, 0, 1, 3, 1]]
    flat, lengths = np.array(sum(sequences, [])), np.array([*map(len, sequences)])
    expected = np.zeros((5 + 3 + 1, 3))
    for symbols, found in zip(sequences, model.walk(flat, lengths)[0]):
        total = sum(p for _, p in paths(model, symbols))
        assert found == pytest.approx(math.log10(total))
        for states, p in paths(model, symbols):
            expected[8, states[0]] += p / total
            for i, state in enumerate(states):
                expected[symbols[i], state] += p / total
                if i:
                    expected[5 + states[i - 1], state] += p / total
    found = model.expected_counts(flat, lengths, np.ones(4, bool))
    assert np.allclose(found, expected)
    later = model.expected_counts(flat, lengths, np.zeros(4, bool))
    assert np.allclose(later[:-1], expected[:-1]) and not later[-1].any()


@pytest.mark.parametrize("frequent, own", [(500_000, 30), (40, 30), (500_000, 30_000)])
def test_counts_and_held_out_likelihood(spark, monkeypatch, frequent, own):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    monkeypatch.setattr(module, "OWN", own)
    rng = random.Random(6)
    tongues = [[a + b for a in x for b in y] for x, y in ((["ba", "be", "bi"], "lmnrst"), (["ka", "ko", "ku"], "vwxyz"))]
    docs = [(i, " ".join(rng.choices(tongues[i % 2], k=rng.randint(1, 60)) + [f"Rare{rng.randint(0, 300)}"])) for i in range(400)]
    docs += [(400, None), (401, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(frame, F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(word for i, text in docs if i % 4 for word in words_of(text))
    total = sum(counts.values())
    assert len(rows) == len(docs)
    for i, text in docs:
        words = words_of(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
    held_out = [rows[i] for i, _ in docs if i % 4 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 100


def test_odd_rows(odd_documents, no_documents, odd_texts):
    rows = score_documents(odd_documents, F.lit(True)).collect()
    assert len(rows) == len(odd_texts) and all(r.score <= 0 for r in rows)
    assert score_documents(odd_documents, F.lit(False)).count() == len(odd_texts)
    assert score_documents(no_documents, F.lit(True)).count() == 0


def test_probabilities_of_words_add_up():
    """Whatever the states, all known words and one unseen word per ending have a probability of 1 together."""
    rng = np.random.default_rng(3)
    unseen = np.array([0.0, 0.0, 0.1, 0.05])
    model = Model(np.ones(2) / 2, np.ones((2, 2)) / 2, np.ones((4, 2)) / 4)
    better = model.improved(rng.random((4 + 2 + 1, 2)) * 9, np.ones(4) / 4, unseen)
    assert np.allclose(better.emits.sum(0), 1) and (better.emits >= unseen[:, None]).all()
