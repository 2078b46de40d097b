"""Misspelled terms against a plain edit distance; scores on held-out texts. The abuse is made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from loadshape.llm.misspellings import Misspellings
from loadshape.llm.toxicity import QUOTED, WINDOW, Reader, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.conftest import sentence


def distance(a, b):
    """Letters to add, drop or replace, and neighbours to swap."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            least = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                least = min(least, rows[i - 2][j - 2] + 1)
            rows[i].append(least)
    return rows[-1][-1]


def test_misspellings_equal_plain_distance():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 7)))
    for edits in (1, 2):
        terms = {word() for _ in range(12)}
        finder = Misspellings(terms, edits, shortest=4)
        for _ in range(1500):
            w = word()
            near = [(d, t) for t in terms if (d := distance(w, t)) <= edits and (d == 0 or len(t) >= 4)]
            assert finder.find(w) == (min(near)[::-1] if near else None)


def test_short_terms_and_swapped_letters():
    finder = Misspellings(["blorf", "zwug", "quxhead", "gik"])
    for word, term in {"bl0rf": "blorf", "blrof": "blorf", "zwgu": "zwug", "zvug": "zwug", "quxhaed": "quxhead"}.items():
        assert finder.find(word) == (term, 1)
    assert finder.find("gik") == ("gik", 0)
    assert not any(map(finder.find, ["gig", "bl0fr", "zug3", "house"]))


def test_quotation_lowers_the_score():
    reader = Reader(ToxicityModel({"zorgface": 5.0}))
    assert reader.features("you are a zorgface, really") > reader.features('they said "you are a zorgface" to me')
    assert reader.features("you are a zorgfaze, really")[2] > 0 == reader.features("nothing here")[0]


def test_context_windows_equal_a_plain_search():
    """Made-up texts with quotations of 1 to 14 words, some followed by a comma or full stop."""
    rng = random.Random(4)
    reader = Reader(ToxicityModel({"zorgface": 5.0, "quxhead": 2.0}))
    for _ in range(500):
        tokens, values = [], []
        while len(tokens) < 60:
            words = rng.choices(["zorgface", "quxhead", "table", "green", "river", "window"], [1, 1, 3, 3, 3, 3], k=rng.randint(1, 14))
            inside = rng.random() < 0.5
            for i, word in enumerate(words):
                near = inside and i <= WINDOW and len(words) - 1 - i <= WINDOW
                values.append(reader.model.weights.get(word, 0) * (QUOTED if near else 1))
            if inside:
                words[0] = f'"{words[0]}'
                words[-1] += '"' + rng.choice(["", ",", "."])
            tokens += words
        strongest = max(sum(values[max(0, end - WINDOW) : end + 1]) for end in range(len(values)))
        assert reader.features(" ".join(tokens)) == pytest.approx((math.log1p(strongest), math.log1p(sum(values)), 0))


def test_scores_held_out_texts(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = sentence(rng, 60).split()
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["zorgface", "Blimfart!", "quxhead"]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs += [(600, None), (601, ""), (602, "what a zorgfacee you quxhed are")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame([*labels[:400], (None, 1), (601, None)], "doc_id long, toxic long")
    model = fit_toxicity(frame, marks)
    scored = {r.doc_id: (r.score, r.predicted) for r in score_toxicity(frame, model).collect()}
    assert len(scored) == 603 and all(0 <= s <= 1 for s, _ in scored.values())
    assert all(scored[i][1] == toxic for i, toxic in labels[400:])
    assert scored[600] == scored[601] and scored[600][1] == 0 and scored[602][1] == 1


def test_misspelled_short_terms_count_and_ordinary_words_do_not(spark):
    rng = random.Random(3)
    docs = []
    for i in range(600):
        words = sentence(rng, 60).split()
        for _ in range(3):
            words.insert(rng.randrange(60), rng.choice(["blorf", "zwug"] if i % 5 == 0 else ["glorf", "swug"]))
        docs.append((i, " ".join(words)))
    abuse = ["you bl0rf and zwgu", "such a blrof, what a zvug"]
    clean = ["a glorf and a swug", *(f"{sentence(rng, 60)} glorf swug glorf" for _ in range(50))]
    docs += enumerate([*abuse, *clean], 600)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic long")
    scored = score_toxicity(frame, fit_toxicity(frame, labels)).where("doc_id >= 600")
    assert {r.doc_id for r in scored.collect() if r.predicted} == {600, 601}


def test_no_labels_and_no_documents(odd_documents, no_documents, odd_texts, spark):
    none = spark.createDataFrame([], "doc_id long, toxic long")
    model = fit_toxicity(odd_documents, none)
    assert {r.predicted for r in score_toxicity(odd_documents, model).collect()} == {0}
    assert score_toxicity(no_documents, model).count() == 0
