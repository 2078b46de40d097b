"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products. The anchors form a spanning tree whose edges join near neighbours. A row's
score at an anchor differs from its score at the parent by the length of the edge times the row's
norm at most. So each anchor gets bounds for all rows from its parent, and only rows whose bounds
overlap the window of useful scores are scored again. The result is exact; how much work the tree
saves depends on how closely the anchors lie together.

Anchors are taken in blocks of bounded size, each over all rows, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.llm.storage import stored
from loadshape.session import fresh_path

#: Anchors that are looked up at once, and rows that a task bounds at once.
BLOCK, ROWS = 4_000, 8_192
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
#: Negatives score at least so many hundredths of their positive.
LEAST = 80


@dataclass
class Rows:
    """Ids, labels and whole-number vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, table: pa.RecordBatch, width: int | None = None) -> Rows:
        """Usable rows: those with an id, a label and a vector of finite components.

        Vectors are cut or filled up with zeros to ``width``, if one is given, or to the longest one.
        """
        column = table["vector"]
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(int)
        values = np.floor(SCALE * column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False))
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        usable = np.bincount(row, ~np.isfinite(values), len(lengths)) == 0
        for needed in (table["id"], table["label"], table["vector"]):
            usable &= needed.is_valid().to_numpy(zero_copy_only=False)
        width = int(lengths.max(initial=0)) if width is None else width
        vectors = np.zeros((len(lengths), width))
        inside = place < width
        vectors[row[inside], place[inside]] = values[inside]
        ids, labels = (table[c].fill_null(0).to_numpy().astype(np.int64) for c in ("id", "label"))
        return cls(ids[usable], labels[usable], vectors[usable])


@dataclass
class Tree:
    """A spanning tree: anchors from the root outwards, each one's parent and the edge between them."""

    order: list[int]
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray) -> Tree:
        """The minimum spanning tree by Euclidean distance, grown from the first anchor.

        Branches follow one another, the largest last, so that few anchors' bounds are needed at a time.
        """
        n = len(vectors)
        squares = (vectors**2).sum(1)
        parents, edges = np.full(n, -1), np.full(n, np.inf)
        outside, joined, at = np.ones(n, bool), [], 0
        while len(joined) < n:
            outside[at] = False
            joined.append(at)
            distances = np.sqrt(np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0))
            nearer = outside & (distances < edges)
            edges[nearer], parents[nearer] = distances[nearer], at
            at = int(np.where(outside, edges, np.inf).argmin())
        sizes, children = np.ones(n, int), [[] for _ in range(n)]
        for i in reversed(joined[1:]):
            sizes[parents[i]] += sizes[i]
            children[parents[i]].append(i)
        order, waiting = [], joined[:1]
        while waiting:
            order.append(waiting.pop())
            waiting += sorted(children[order[-1]], key=lambda i: -sizes[i])
        return cls(order, parents, edges)

    def walk(
        self, anchors: Rows, rows: Rows, window: Callable[[int], tuple[np.ndarray, float, float]]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Exact scores at each anchor of the rows that may lie in its window: (anchor, rows, scores).

        ``window`` tells for an anchor which rows count and between which scores.
        """
        norms = np.sqrt((rows.vectors**2).sum(1)) * (1 + 1e-9)
        left = np.bincount(self.parents[self.parents >= 0], minlength=len(anchors.ids))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for i in self.order:
            parent = self.parents[i]
            if parent < 0:
                reach = np.sqrt((anchors.vectors[i] ** 2).sum()) * norms
                low, high = -reach, reach
            else:
                slack = self.edges[i] * (1 + 1e-9) * norms
                low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
                left[parent] -= 1
                if not left[parent]:
                    del bounds[parent]
            wanted, least, most = window(i)
            near = (wanted & (high >= least) & (low <= most)).nonzero()[0]
            scores = rows.vectors[near] @ anchors.vectors[i]
            low[near] = high[near] = scores
            if left[i]:
                bounds[i] = low, high
            yield i, near, scores


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, the smaller id first among equal ones."""
    if len(ids) > count:
        least = np.partition(scores, -count)[-count]
        top = (scores >= least).nonzero()[0]
        return top[np.lexsort((ids[top], -scores[top]))[:count]]
    return np.lexsort((ids, -scores))


def chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Rows]:
    """The usable rows of a partition, in pieces of bounded size."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = Rows.read(batch.slice(start, ROWS), width)
            if len(rows.ids):
                yield rows


HIT = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
MINED = HIT + ", rank int"


def hits_table(hits: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in HIT.split(", ")]
    columns = zip(*hits) if hits else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def ranked(hits: DataFrame, per: list[str], count: int) -> DataFrame:
    """The best hits of all tasks with their ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def find_positives(rows: DataFrame, anchors: Rows, tree: Tree, count: int) -> DataFrame:
    """The rows of each anchor's own label that score highest, itself left out."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in anchors.ids]
        for chunk in chunks(batches, anchors.vectors.shape[1]):

            def window(i: int) -> tuple[np.ndarray, float, float]:
                scores = found[i][1]
                least = scores.min() if len(scores) == count else -np.inf
                return (chunk.labels == anchors.labels[i]) & (chunk.ids != anchors.ids[i]), least, np.inf

            for i, near, scores in tree.walk(anchors, chunk, window):
                ids, scores = np.append(found[i][0], chunk.ids[near]), np.append(found[i][1], scores)
                top = best(ids, scores, count)
                found[i] = ids[top], scores[top]
        yield hits_table(
            [(int(a), None, None, int(x), int(s)) for a, own in zip(anchors.ids, found) for x, s in zip(*own)]
        )

    return ranked(rows.mapInArrow(search, HIT), ["anchor_id"], count)


def find_negatives(rows: DataFrame, anchors: Rows, tree: Tree, positives: dict[int, list[tuple]], count: int) -> DataFrame:
    """The best rows of other labels below each positive. ``positives``: (id, score) by anchor."""
    pairs = [positives.get(int(a), []) for a in anchors.ids]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64), np.zeros(0)
        found = {(i, p): none for i, own in enumerate(pairs) for p, _ in own}
        for chunk in chunks(batches, anchors.vectors.shape[1]):

            def window(i: int) -> tuple[np.ndarray, float, float]:
                scores = [score for _, score in pairs[i] if score >= 0]
                if not scores:
                    return np.zeros(len(chunk.ids), bool), np.inf, -np.inf
                return chunk.labels != anchors.labels[i], LEAST * min(scores) / 100 - 1, max(scores)

            for i, near, scores in tree.walk(anchors, chunk, window):
                for p, score in pairs[i]:
                    fit = (LEAST * score <= 100 * scores) & (scores <= score)
                    if fit.any():
                        ids, own = np.append(found[i, p][0], chunk.ids[near][fit]), np.append(found[i, p][1], scores[fit])
                        top = best(ids, own, count)
                        found[i, p] = ids[top], own[top]
        yield hits_table(
            [
                (int(anchors.ids[i]), p, score, int(x), int(s))
                for i, own in enumerate(pairs)
                for p, score in own
                for x, s in zip(*found[i, p])
            ]
        )

    return ranked(rows.mapInArrow(search, HIT), ["anchor_id", "positive_id"], count)


def anchor_blocks(rows: DataFrame) -> Iterator[Rows]:
    """All anchors in blocks of about ``BLOCK``; of rows that repeat an anchor's id one counts."""
    chosen = rows.where("anchor AND id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    chosen = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    chosen = stored(chosen, "anchors")
    blocks = -(-chosen.count() // BLOCK)
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        for batch in own.sort_by("id").combine_chunks().to_batches():
            found = Rows.read(batch)
            if len(found.ids):
                yield found


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Find for each anchor and positive the hardest rows of other labels.

    ``anchor`` tells which rows are anchors. Vectors are rounded down to 1/256, so scores are whole numbers. An
    anchor's positives are the ``positives`` other rows of its label that score highest. Their negatives are the
    ``negatives`` highest rows of other labels that score no more than the positive and 80 % of it or
    more. Smaller ids come first among equal scores.

    Rows without an id, a label or a vector, and those with a null or non-finite component, take no part. Vectors
    of unequal length are compared as if filled up with zeros. Rows that repeat an id each take a place. An empty
    table gives an empty result; other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        F.col(label_col).alias("label"),
        anchor.alias("anchor"),
    )
    target, spark = fresh_path(rows.sparkSession, "hard-negatives"), rows.sparkSession
    spark.createDataFrame([], MINED).write.parquet(f"{target}/block=0")
    for number, block in enumerate(anchor_blocks(rows), 1):
        tree = Tree.over(block.vectors)
        pairs: dict[int, list[tuple]] = {}
        for row in find_positives(rows, block, tree, positives).select("anchor_id", "id", "score").distinct().collect():
            pairs.setdefault(row.anchor_id, []).append((row.id, row.score))
        find_negatives(rows, block, tree, pairs, negatives).write.parquet(f"{target}/block={number}")
    return spark.read.schema(MINED).parquet(target).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
