"""How the filters of a corpus interact: what each one removes that no other filter would.

Documents are held as sorted posting lists: per part of the corpus, range of ids and filter, the
documents that fail. One galloping merge of a range's lists counts the documents for each set of lists
that holds them. These sizes add up over ranges, and every union or difference of lists is a sum of
them. So all orders of the filters follow from one pass.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def text_rules(text: Column) -> dict[str, Column]:
    """Whether a text has few words, repeats its words, shouts in capitals, or holds symbols of markup.

    Null counts as the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(WORD))
    different = F.size(F.array_except(F.split(text, GAP), F.array(F.lit(""))))
    return {
        "short": words < 100,
        "repetitive": 100 * different < 80 * words,
        "capitals": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def mark_later_copies(docs: DataFrame, digest: str, name: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``name``: whether a smaller id has the same text.

    ``digest`` is a column with a hash of the text that tells all texts apart, such as SHA-256. The first of
    each text is looked up by digest and id together, so copies of one text spread over all tasks.
    """
    firsts = docs.groupBy(digest).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    marked = docs.join(firsts, [digest, id_col], "left")
    return marked.select(*docs.columns, (F.col("_first").isNull() & F.col(id_col).isNotNull()).alias(name))


def gallop(ids: Sequence[int], start: int, value: int) -> int:
    """The first place after ``start`` whose id is not below ``value``, found by leaps that double."""
    leap = 1
    while start + leap < len(ids) and ids[start + leap] < value:
        leap *= 2
    return bisect_left(ids, value, start + leap // 2, min(start + leap + 1, len(ids)))


def region_sizes(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """Number of ids for each set of lists that hold them, by a merge of all lists.

    A set is a number with bit i for list i. Where one list alone has the next ids, the merge leaps over them.
    """
    sizes: Counter[int] = Counter()
    at = [0] * len(lists)
    heads = {i: ids[0] for i, ids in enumerate(lists) if len(ids)}
    while heads:
        least = min(heads.values())
        holders = [i for i, head in heads.items() if head == least]
        if len(holders) == 1:
            i = holders[0]
            after = min((head for j, head in heads.items() if j != i), default=lists[i][-1] + 1)
            ends = {i: gallop(lists[i], at[i], after)}
            sizes[1 << i] += ends[i] - at[i]
        else:
            ends = {i: at[i] + 1 for i in holders}
            sizes[sum(1 << i for i in holders)] += 1
        for i, end in ends.items():
            at[i] = end
            if end < len(lists[i]):
                heads[i] = lists[i][end]
            else:
                del heads[i]
    return sizes


def count_regions(judged: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Documents of each ``part`` by the set of conditions that hold for them: ``part``, ``region``, ``n``.

    Each task takes ranges of ids in order and turns them into posting lists. Within a range a
    document is known by its place, so rows that repeat an id, or have none, count on their own.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            for code, part in enumerate(parts.dictionary.to_pylist()):
                places = np.flatnonzero(codes == code)
                own = batch.take(pa.array(places))
                lists = [np.flatnonzero(own[c].to_numpy(zero_copy_only=False)).tolist() for c in conditions]
                sizes = region_sizes(lists)
                sizes[0] = len(places) - sizes.total()
                rows += [{"part": part, "region": region, "n": n} for region, n in sizes.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.string()), ("region", pa.int32()), ("n", pa.int64())]))

    ranges = judged.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    counted = ranges.select("part", *conditions).mapInArrow(merge, "part string, region int, n bigint")
    return counted.groupBy("part", "region").agg(F.sum("n").alias("n"))


def every_order(sizes: Mapping[int, int], filters: Sequence[str], marks: Sequence[str]) -> Iterator[dict]:
    """What each filter removes at its step, for each order of the filters."""
    regions, n = np.array([*sizes]), np.array([*sizes.values()])
    marked = {mark: n * (regions >> len(filters) + k & 1) for k, mark in enumerate(marks)}
    fails = [regions >> i & 1 for i in range(len(filters))]
    orders = [*permutations(range(len(filters)))]
    removed = {}
    for order in orders:
        earlier = 0
        for i in order:
            if (i, earlier) not in removed:
                removed[i, earlier] = fails[i] * (regions & earlier == 0)
            earlier |= 1 << i
    shares = [0] * len(filters)
    for order in orders:
        earlier = 0
        for i in order:
            shares[i] += int(n @ removed[i, earlier])
            earlier |= 1 << i
    for order in orders:
        earlier, kept = 0, int(n.sum())
        for step, i in enumerate(order, 1):
            here = removed[i, earlier]
            gone = int(n @ here)
            kept -= gone
            yield {
                "filters": [filters[j] for j in order],
                "step": step,
                "kept": kept,
                "removed": gone,
                "redundant": int(n @ fails[i]) - gone,
                "unique_fails": int(n @ removed[i, (1 << len(filters)) - 1 - (1 << i)]),
                **{f"{mark}_lost": int(numbers @ here) for mark, numbers in marked.items()},
                "shapley": shares[i],
            }
            earlier |= 1 << i


def audit_filters(judged: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Tell for each part of a corpus and each order of its filters what every filter contributes.

    ``judged`` has ``doc_id``, ``part`` and a boolean column for each filter (true: the document
    fails) and each mark (true: its loss is counted); null counts as false, and as the empty part. An empty
    table gives an empty result; other columns are ignored. All n! orders are listed, so keep to a few filters.

    Returns per ``part``, order of the ``filters`` and ``step`` (from 1): ``kept`` (documents that pass up to this
    step), ``removed`` (here), ``redundant`` (failing this filter, removed earlier), ``unique_fails`` (failing
    this filter alone), ``<mark>_lost`` (removed here with that mark) and ``shapley`` (the filter's ``removed``,
    summed over all orders).
    """
    conditions = [*filters, *marks]
    known = judged.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("part", F.lit("")).alias("part"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in conditions),
    )
    sizes = count_regions(stored(known, "judged"), conditions)
    parts = sizes.groupBy("part").agg(F.collect_list(F.struct("region", "n")).alias("sizes"))

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, regions in zip(frame["part"], frame["sizes"]):
                rows = pd.DataFrame(every_order({r["region"]: r["n"] for r in regions}, filters, marks))
                rows.insert(0, "part", part)
                yield rows

    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley"]
    schema = "part string, filters array<string>, step int, " + ", ".join(f"`{c}` bigint" for c in counts)
    return parts.mapInPandas(report, schema)
