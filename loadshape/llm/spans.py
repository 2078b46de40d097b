"""Spans of a text: a kind, the code point where it starts and the one after its end."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """Only the spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """The spans as ``kind:start:end``, joined by commas.

    They are in order of start and then kind, or of kind and then start. Kinds rank as listed.
    """
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    first = (lambda s: (s["start"], rank(s))) if by_start else (lambda s: (rank(s), s["start"]))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            first(s)[0].cast("long").alias("a"),
            first(s)[1].cast("long").alias("b"),
            F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("label"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["label"]), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; null stays null."""
    return F.arrow_udf(mask, "string")(text, spans)


def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Replace spans from the left; one that overlaps a span before it adds nothing."""
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        if text is None:
            out.append(None)
            continue
        parts, at = [], 0
        for span in sorted(own or [], key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{span['kind']}]"]
            at = max(at, span["end"])
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())
