"""Exact copies against a plain grouping, and with a hash that collides everywhere."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from loadshape.llm.exact_copies import drop_exact_copies, exact_copies


def expected(texts):
    groups = {}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        groups.setdefault(text, []).append(i)
    return {
        (i, groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain)
    }


@pytest.mark.parametrize("content_hash", [F.md5, lambda body: F.lit("same")])
def test_equals_plain_grouping(odd_documents, odd_texts, content_hash):
    found = exact_copies(odd_documents, content_hash=content_hash).collect()
    assert len(found) == len(odd_texts)
    assert {tuple(row) for row in found} == expected(odd_texts)


def test_dropping_keeps_the_smallest_id_and_all_columns(odd_documents, odd_texts):
    kept = drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in expected(odd_texts) if row[3]}


def test_empty_table(no_documents):
    assert exact_copies(no_documents).count() == 0


def test_documents_that_share_an_id(spark):
    rows = [(1, "a"), (5, "a"), (5, "only here"), (7, "b"), (7, "b"), (None, "c"), (None, "c")]
    kept = drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a"), (5, "only here"), (7, "b"), (None, "c")], key=str)
