"""Listing, counting and masking spans."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadshape.llm.spans import SPANS, count_of, listed, masked


def test_order_counts_and_masks(spark):
    spans = [("b", 9, 12), ("a", 10, 11), ("a", 2, 4), ("b", 2, 3)]
    df = spark.createDataFrame([("0123456789abcdef", spans), (None, spans), ("é", []), ("x", None)], f"text string, spans {SPANS}")
    s = F.col("spans")
    rows = df.select(
        listed(s, ["a", "b"], True).alias("start"), listed(s, ["a", "b"], False).alias("kind"), count_of(s, "a").alias("n"), masked(F.col("text"), s).alias("masked")
    ).collect()
    assert rows[0].start == "a:2:4,b:2:3,b:9:12,a:10:11" and rows[0].kind == "a:2:4,a:10:11,b:2:3,b:9:12"
    assert rows[0].n == 2 and [r.masked for r in rows] == ["01[a]45678[b]cdef", None, "é", "x"]
    assert rows[2].start == ""
