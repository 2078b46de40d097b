"""Shards of nearly equal size that never split a group of equal texts.

Longest-processing-time scheduling: the groups, largest first, each go to the shard that
holds least so far, which a heap yields.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.llm.storage import stored

#: Bytes that every document counts besides its text.
ROW_BYTES = 16
#: A group over one part in so many of a shard's fair share is scheduled by itself.
ALONE = 25
#: Smaller groups are scheduled in so many pools per shard.
POOLS = 200
#: Rows of a shard are numbered in so many separate parts.
PARTS = 64


def longest_first(sizes: Iterable[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """(name, shard) of every (name, size): the largest first, each to the least-loaded shard.

    Ties go by name and by shard number, so the same sizes always give the same shards.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for name, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((name, shard))
    return placed


def assign_shards(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Equal texts form a group and share a shard. A document counts the UTF-8 bytes of its
    text plus 16. Groups that exceed a 25th of a shard's fair share are scheduled one by one;
    there can be at most ``25 * shards`` of them, whatever the table's size. All
    others are pooled by hash in ``200 * shards`` pools, which are scheduled like groups.
    So the schedule that the driver computes has a fixed length. A group larger than a
    shard's fair share fills one shard beyond it, as it may not be split.

    Null and empty texts are equal. An empty table gives an empty result; other columns are
    ignored.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, and ``slot``: the document's place in
    its shard, counted from 0 without gaps.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.sha2(body, 256).alias("text_key"),
    ).withColumn("pool", F.pmod(F.xxhash64("text_key"), F.lit(POOLS * shards)).cast("string"))
    rows = stored(rows, "shard-rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_key", "pool").agg(F.sum("size").alias("bytes"))
    alone = F.col("bytes") * (ALONE * shards) > total
    sizes = (
        groups.groupBy(F.when(alone, F.col("text_key")).otherwise(F.col("pool")).alias("unit"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    schedule = spark.createDataFrame(
        longest_first(((row.unit, row.bytes) for row in sizes), shards), "unit string, shard int"
    )
    by_text = schedule.select(F.col("unit").alias("text_key"), F.col("shard").alias("own_shard"))
    by_pool = schedule.select(F.col("unit").alias("pool"), F.col("shard").alias("pool_shard"))
    placed = (
        rows.join(F.broadcast(by_text), "text_key", "left")
        .join(F.broadcast(by_pool), "pool", "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("own_shard", "pool_shard").alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
        )
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).cast("long").alias("slot")
        )
    )
