"""Near duplicates: MinHash with tensored banding, confirmed on full shingle sets.

Plain banding needs new hash functions for every table. Here two small collections of
band hashes, A and B, make the keys of all tables: table (i, j) has the key (A_i, B_j). So 81 tables
of six MinHash values each take 54 hash functions instead of 486. The lower the similarity looked
for, the more tables there are.

1. Every document gets its shingle set's digest and its MinHash values. Documents with equal
   sets form a class; one of them stands for all.
2. Classes that share a key and whose MinHash values agree often enough are candidates. Their
   connected groups are found without listing pairs: each task passes on a spanning forest.
3. Within each group, full sets are compared until every link that could join two
   components is decided. Connected components of these links are the result.

Groups too large for a task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.components import connected_components
from loadshape.llm.shingles import WordHashes, shingle_set
from loadshape.llm.storage import stored

#: Least similarity of linked documents, if none is given: shared shingles per 100 different ones.
SIMILAR = 85
#: MinHash values in a band hash.
ROWS = 3
#: Of pairs at the least similarity, at most this share has no table in common ...
NO_TABLE = 0.0004
#: ... and at most this share has MinHash values that agree too rarely for a candidate.
TOO_FEW = 0.00001
#: Documents with one band hash, and shingles of one group, that a task compares at once.
BLOCK_ROWS, BLOCK_SHINGLES = 2_000, 1_000_000

SKETCH = "struct<n_shingles: int, set_key: binary, bands: array<bigint>, minhash: binary>"
LINK = "a bigint, b bigint"


class Forest(dict):
    """Union-find: whether nodes are connected so far."""

    def root(self, node: int) -> int:
        while (parent := self.get(node, node)) != node:
            self[node] = node = self.get(parent, parent)
        return node

    def join(self, a: int, b: int) -> bool:
        """Connect two nodes; False if they were connected already."""
        a, b = self.root(a), self.root(b)
        if a != b:
            self[max(a, b)] = min(a, b)
        return a != b


def in_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows from batches sorted by the keys; several groups may come in one table."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        last = np.ones(len(table), bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1] if len(values) else last
        start = len(table) - int(np.argmin(last[::-1])) if not last.all() else 0
        rest = table.slice(start)
        if start:
            yield table.slice(0, start)
    if rest is not None and len(rest):
        yield rest


def links_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


class Likeness:
    """What it takes to find the pairs of sets that share ``similar`` of 100 different shingles or more."""

    def __init__(self, similar: int):
        if not 50 <= similar <= 100:
            raise ValueError(f"the least similarity must lie between 50 and 100, not at {similar}")
        self.similar, share = similar, similar / 100
        #: Band hashes in each of the two collections.
        self.bands = 1
        while 2 * (1 - share**ROWS) ** self.bands > NO_TABLE:
            self.bands += 1
        self.hashes = n = 2 * self.bands * ROWS
        #: Candidates agree in so many MinHash values.
        self.agree, fewer = 0, (1 - share) ** n
        while fewer <= TOO_FEW and self.agree < n:
            self.agree += 1
            fewer += math.comb(n, self.agree) * share**self.agree * (1 - share) ** (n - self.agree)
        rng = np.random.default_rng(20)
        self.flips = rng.integers(0, 2**63, n, dtype=np.uint64)[:, None]
        self.factors = rng.integers(0, 2**63, n, dtype=np.uint64)[:, None] | np.uint64(1)

    def minhash(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash function over a set, worked out in stretches of bounded size."""
        least = np.full(self.hashes, 2**64 - 1, np.uint64)
        for i in range(0, len(shingles), 4096):
            np.minimum(least, ((shingles[i : i + 4096] ^ self.flips) * self.factors).min(1), out=least)
        return (least >> np.uint64(24)).astype(np.int64)

    def sketches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Set size, set digest, band hashes of collection A, and 16 bits of each MinHash value."""
        hashes = WordHashes()
        kind = pa.struct(
            [("n_shingles", pa.int32()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64())), ("minhash", pa.binary())]
        )
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_set(text.as_py() or "", hashes)
                row = {"n_shingles": len(shingles), "set_key": None, "bands": [], "minhash": None}
                if len(shingles):
                    least = self.minhash(shingles)
                    bands = [
                        xxhash.xxh3_64_intdigest(least[i * ROWS : (i + 1) * ROWS].tobytes(), i) - 2**63
                        for i in range(self.bands)
                    ]
                    row |= {"bands": bands, "minhash": (least & 0xFFFF).astype(np.uint16).tobytes()}
                    row["set_key"] = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append(row)
            yield pa.array(rows, kind)

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A spanning forest of the candidates among rows that share a band hash of A.

        A pair must share one of B too, so that a table has both under one key. Rows are compared with
        those one, two, three ... places on, all groups at once.
        """
        for table in in_groups(batches, ["band", "low", "high"]):
            keys = [table[key].to_numpy() for key in ("band", "low", "high")]
            node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
            values = np.frombuffer(b"".join(table["minhash"].to_pylist()), np.uint16).reshape(-1, self.hashes)
            forest, links = Forest(), []
            at, step = np.arange(len(node)), 0
            while len(at):
                step += 1
                at = at[at + step < len(node)]
                at = at[np.logical_and.reduce([key[at] == key[at + step] for key in keys])]
                small, large = np.minimum(size[at], size[at + step]), np.maximum(size[at], size[at + step])
                near = at[100 * small.astype(np.int64) >= self.similar * large.astype(np.int64)]
                same = values[near] == values[near + step]
                shared = same[:, self.bands * ROWS :].reshape(-1, self.bands, ROWS).all(2).any(1)
                for i in near[shared & (same.sum(1) >= self.agree)].tolist():
                    pair = int(node[i]), int(node[i + step])
                    if forest.join(*pair):
                        links.append(pair)
            yield links_table(links)

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two sorted sets without repeats share enough of their shingles."""
        if 100 * min(len(a), len(b)) < self.similar * max(len(a), len(b)):
            return False
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= self.similar * (len(both) - shared)

    def links_within(self, sets: list[np.ndarray], blocks: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
        """A spanning forest of the links among sets; with ``blocks``, of those between different blocks.

        One set at a time looks for those that nothing has reached yet. Two sets that are alike must share one of
        their rarest shingles, so an index of these tells which ones to compare.
        """
        lengths = np.array([*map(len, sets)])
        owners = np.repeat(np.arange(len(sets)), lengths)
        _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.lexsort((shingle, counts[shingle], owners))
        shingle = shingle[order]
        place = np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rare = place < (lengths - -(-self.similar * lengths // 100) + 1)[owners]
        own = np.split(shingle[rare], np.cumsum(np.bincount(owners[rare], minlength=len(sets)))[:-1])
        index = np.lexsort((owners[rare], shingle[rare]))
        holders, bounds = owners[rare][index], np.searchsorted(shingle[rare][index], np.arange(len(counts) + 1))

        unreached = np.ones(len(sets), bool)

        def near(at: int) -> list[int]:
            found = np.concatenate([holders[bounds[s] : bounds[s + 1]] for s in own[at]])
            found = found[unreached[found]]
            return np.unique(found if blocks is None else found[blocks[found] != blocks[at]]).tolist()

        for start in range(len(sets)):
            waiting = [start] if unreached[start] else []
            unreached[start] = False
            while waiting and unreached.any():
                at = waiting.pop()
                for other in near(at):
                    if self.alike(sets[at], sets[other]):
                        unreached[other] = False
                        waiting.append(other)
                        yield at, other

    def confirmed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A spanning forest of the true links among the texts of each group.

        Pairs that are connected already need no comparison; others that may be alike get one on their full sets.
        """
        hashes = WordHashes()
        keys = ["component", "low", "high"]
        for table in in_groups(batches, keys):
            bounds = np.logical_or.reduce([np.diff(table[key].to_numpy()) != 0 for key in keys]).nonzero()[0] + 1
            links = []
            for start, end in zip([0, *bounds.tolist()], [*bounds.tolist(), len(table)]):
                group = table.slice(start, end - start)
                nodes, across = group["node"].to_pylist(), group["low"][0].as_py() != group["high"][0].as_py()
                sets = [shingle_set(text.as_py(), hashes) for text in group["text"]]
                found = self.links_within(sets, group["block"].to_numpy() if across else None)
                links += [(nodes[i], nodes[j]) for i, j in found]
            yield links_table(links)


def compare_in_groups(
    rows: DataFrame,
    key: str,
    weight: str,
    limit: int,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    texts: DataFrame | None = None,
) -> DataFrame:
    """Run a comparison over all rows that share a key.

    Groups whose weight exceeds the limit are cut into blocks by a hash of the node. Each pair of
    blocks is a group of its own, so every pair of rows still meets in a task. With ``texts``, the
    rows get their node's text once the groups are laid out. The rows grow with the corpus, so they
    are never broadcast to the texts.
    """
    sizes = rows.groupBy(key).agg(F.sum(weight).alias("total")).where(F.col("total") > limit)
    large = stored(sizes.select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks")), "large-groups")
    rows = rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    if texts is not None:
        rows = texts.join(rows.drop(weight).hint("shuffle_hash"), "node")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    rows = rows.drop("blocks", "other")
    groups = [key, "low", "high"]
    return rows.repartition(*groups).sortWithinPartitions(*groups, "node").mapInArrow(compare, LINK)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILAR
) -> DataFrame:
    """Tell for every document which group of near duplicates it belongs to.

    Documents are linked when 100 times the number of shingles they share reaches ``similarity``
    (50 to 100) times the number they have together. A group is everything that links reach; its
    smallest id stays.
    A pair at exactly this similarity is missed with a probability of 0.0004 at most, a closer one
    far less often; no other pair is linked.

    Null, empty and blank texts have no shingles and are linked with nothing. Texts of
    fewer than five words are linked if all their words are equal. Ids are expected to be
    unique. An empty table gives an empty result; other columns are ignored.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    likeness = Likeness(similarity)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketch = F.arrow_udf(likeness.sketches, SKETCH)("text").alias("sketch")
    sketched = stored(
        texts.select("doc_id", (F.length("text") / 6).alias("length"), sketch).select("doc_id", "length", "sketch.*"),
        "sketches",
    )
    first = F.min(F.struct(F.col("doc_id").alias("node"), "n_shingles", "length", "minhash", "bands"))
    classes = stored(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(first.alias("first"))
        .select("set_key", "first.*"),
        "classes",
    )
    banded = classes.select(F.explode("bands").alias("band"), "node", "n_shingles", "minhash", F.lit(1).alias("one"))
    groups = connected_components(compare_in_groups(banded, "band", "one", BLOCK_ROWS, likeness.candidates))
    members = groups.join(classes.select("node", "length"), "node")
    texts = texts.withColumnRenamed("doc_id", "node")
    links = compare_in_groups(members, "component", "length", BLOCK_SHINGLES, likeness.confirmed, texts)
    components = connected_components(links)
    found = classes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sketched.join(found, "set_key", "left").select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILAR
) -> DataFrame:
    """One document of each group of near duplicates, and all others, with all their columns.

    Rows that share their id with another row can't be told apart by it, so they all stay.
    """
    counts = docs.groupBy(id_col).agg(F.count("*").alias("_rows"))
    repeated = stored(counts.where("_rows > 1").select(id_col), "repeated-ids")
    found = near_copies(docs.join(repeated, id_col, "left_anti"), id_col, text_col, similarity)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return docs.join(stored(dropped, "near-copies"), id_col, "left_anti").select(*docs.columns)
