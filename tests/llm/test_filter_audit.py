"""Filter audits compared with filters that are applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadshape.llm.filter_audit import audit_filters, mark_later_copies, region_sizes, text_rules


@given(st.lists(st.sets(st.integers(0, 60)), min_size=1, max_size=4))
def test_region_sizes_count_every_id(sets):
    expected = {}
    for i in set().union(*sets):
        region = sum(1 << k for k, own in enumerate(sets) if i in own)
        expected[region] = expected.get(region, 0) + 1
    assert region_sizes([sorted(own) for own in sets]) == expected


def applied_in_order(rows, filters, marks):
    """Every figure of the audit, by removing documents filter by filter."""
    out = {}
    orders = [*permutations(filters)]
    shapley = dict.fromkeys(((part, f) for part in {r["part"] or "" for r in rows} for f in filters), 0)
    for part in {r["part"] or "" for r in rows}:
        own = [r for r in rows if (r["part"] or "") == part]
        for order in orders:
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                failing = [r for r in own if r[f]]
                alone = [r for r in failing if not any(r[g] for g in filters if g != f)]
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), len(alone), *(sum(bool(r[m]) for r in gone) for m in marks)
                ]
                shapley[part, f] += len(gone)
    return {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


def test_audit_equals_filters_in_turn(spark):
    # Invented documents; some repeat an id or have none, and one language is null.
    rows = [
        {"doc_id": i % 90 if i % 31 else None, "part": ("en", "de", None)[i % 7 % 3], "a": i % 2 == 0, "b": i % 3 == 0 if i % 11 else None,
         "c": i % 5 < 2, "good": i % 4 == 1 if i % 13 else None, "extra": "x"}
        for i in range(200)
    ]
    judged = spark.createDataFrame(rows, "doc_id long, part string, a boolean, b boolean, c boolean, good boolean, extra string")
    audit = audit_filters(judged.repartition(5), ["a", "b", "c"], ["good"])
    found = {(r.part, tuple(r.filters), r.step): tuple(r)[3:] for r in audit.collect()}
    assert found == applied_in_order(rows, ["a", "b", "c"], ["good"])
    assert audit_filters(judged.limit(0), ["a", "b", "c"], ["good"]).count() == 0


def test_text_rules(spark):
    texts = [
        None, "", "  ", "one two", " a b c d e", "a a a a b", "A b", "Abcdefghij", "AB cdefghijklmnopqr", "50 % off",
        "no break", " ".join(map(str, range(100))), "\t".join(["x", "y"] * 60) + "\n", "É" * 20, "\U0001f600" * 9 + "A",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r["i"]: r for r in rows.select("i", *(rule.alias(n) for n, rule in text_rules(F.col("text")).items())).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert found[i]["short"] == (len(words) < 100)
        assert found[i]["repetitive"] == (100 * len(set(words)) < 80 * len(words)), text
        assert found[i]["capitals"] == (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
        assert found[i]["symbols"] == bool(re.search("[#$%&*|]", text))


def test_later_copies(spark):
    rows = [(5, "a"), (3, "a"), (4, "b"), (3, "b"), (3, "a"), (None, "a"), (9, "c")]
    marked = mark_later_copies(spark.createDataFrame(rows, "doc_id long, text string"), "text", "copy")
    assert sorted(marked.collect(), key=str) == sorted(
        [(5, "a", True), (3, "a", False), (4, "b", True), (3, "b", False), (3, "a", False), (None, "a", False), (9, "c", False)],
        key=str,
    )
