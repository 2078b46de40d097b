"""Benchmark items that leaked into documents, word for word or with a few edits.

An item may differ from its copy by a budget of edits. Cut into one piece more than that, at
least one piece must survive unchanged. So an automaton finds the pieces, and only around
their hits Myers' bit-parallel algorithm computes the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed per 100 characters of an item.
EDITS = 6
#: Shorter items are phrases that documents may come close to by chance; they must stand there unchanged, as whole words.
SHORT = 40
#: Characters of items that are looked for at once; more items take further passes.
BLOCK = 4_000_000

MATCHES = "array<struct<item_id: bigint, start: int, end: int, distance: int>>"


def plain(text: str) -> str:
    """Lower-case text with single spaces."""
    return " ".join(text.lower().split())


class Item:
    """A benchmark item, ready for Myers' algorithm: the positions of each character as bits."""

    def __init__(self, item_id: int | None, text: str, edits: int = EDITS):
        self.item_id, self.text = item_id, text
        self.whole_words = len(text) < SHORT
        self.budget = 0 if self.whole_words else len(text) * edits // 100
        self.positions: dict[str, int] = {}
        for i, c in enumerate(text):
            self.positions[c] = self.positions.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[str, int]]:
        """(piece, offset): budget + 1 pieces of nearly equal length that make up the item."""
        count = self.budget + 1
        cuts = [len(self.text) * i // count for i in range(count + 1)]
        return ((self.text[a:b], a) for a, b in zip(cuts, cuts[1:]))

    def nearest(self, window: str) -> tuple[int, int]:
        """The least edit distance to any stretch of the window, and where the first such one ends."""
        full = (1 << len(self.text)) - 1
        top = 1 << len(self.text) - 1
        plus, minus, score = full, 0, len(self.text)
        best = (score, 0)
        for end, c in enumerate(window, 1):
            equal = self.positions.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | ~(horizontal | plus) & full
            down = plus & horizontal
            score += bool(up & top) - bool(down & top)
            up, down = up << 1 & full, down << 1 & full
            plus = down | ~(vertical | up) & full
            minus = up & vertical
            best = min(best, (score, end))
        return best


def between_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch neither starts nor ends within a word."""
    return not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())


def piece_automaton(items: list[Item]) -> ahocorasick.Automaton:
    """Finds every piece, with the items that have it and where."""
    holders: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for piece, offset in item.pieces():
            holders.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, where in holders.items():
        automaton.add_word(piece, (len(piece), where))
    if holders:
        automaton.make_automaton()
    return automaton


def leaks_in(text: str, items: list[Item], automaton: ahocorasick.Automaton) -> list[dict]:
    """The items found in a text, with the best stretch of each; positions count in ``plain(text)``."""
    text = plain(text)
    best: dict[int, dict] = {}
    tried: set[tuple[int, int]] = set()
    for last, (length, where) in automaton.iter(text) if len(automaton) else ():
        for number, offset in where:
            item = items[number]
            begin = last + 1 - length - offset
            if (number, begin) in tried or best.get(number, {"distance": 1})["distance"] == 0:
                continue
            tried.add((number, begin))
            if item.whole_words and not between_words(text, begin, last + 1):
                continue
            low = max(0, begin - item.budget)
            distance, end = item.nearest(text[low : begin + len(item.text) + item.budget])
            if distance <= item.budget and distance < best.get(number, {"distance": distance + 1})["distance"]:
                start = max(0, low + end - len(item.text))
                best[number] = {"item_id": item.item_id, "start": start, "end": low + end, "distance": distance}
    return list(best.values())


def leaks(text: Column, items: list[tuple[int | None, str]]) -> Column:
    """The given (item id, text) found in a text; null counts as the empty text."""

    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = [Item(*item) for item in items]
        automaton = piece_automaton(ready)
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("distance", pa.int32())])
        )
        for batch in batches:
            yield pa.array([leaks_in(t.as_py() or "", ready, automaton) for t in batch], kind)

    return search(text)


def plain_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([plain(text.as_py() or "") for text in batch], pa.string())


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    """All items of a benchmark, in blocks of a few megabytes; of items with one ``plain`` text the smallest id."""
    texts = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.arrow_udf(plain_texts, "string")(text_col).alias("text"))
    items = texts.where("text != ''").groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield sorted(((row.item_id, row.text) for row in rows), key=lambda item: item[1])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every benchmark item in every whole document.

    Case and the amount of white space don't count. An item matches if six edits per 100 of its
    characters make it equal to a stretch of the document. Items below 40 characters match
    only unchanged and as whole words; empty ones match nothing. Of items that are equal but for case and
    white space the smallest id is reported. The
    items go to the tasks in blocks of bounded size, each over all documents; no
    documents are shuffled. Null and empty texts match nothing. Empty tables give an
    empty result; other columns are ignored.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` (positions in the document's lower-case
    text with single spaces) and ``distance``, one row per document and item.
    """
    found = (
        docs.select(F.col(id_col).alias("doc_id"), F.explode(leaks(F.col(text_col), items)).alias("leak")).select(
            "doc_id", "leak.*"
        )
        for items in item_blocks(benchmark, item_col, item_text_col)
    )
    return reduce(DataFrame.unionAll, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in item_blocks(benchmark, "item_id", "text"):
        docs = docs.where(F.size(leaks(F.col(text_col), items)) == 0)
    return docs
