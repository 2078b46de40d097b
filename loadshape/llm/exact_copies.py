"""Exact duplicates: equal texts, found by a 128-bit hash and confirmed by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_white_space(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    """One row per different text: its two digests, its smallest id and how many documents have it.

    Rows are grouped by the hash together with the text itself, so that two texts with
    the same hash never share a group: Spark compares the bytes. Each task first merges
    its own copies, so a text that fills a third of the table reaches the shuffle once
    per task.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), collapse_white_space(F.col(text_col)).alias("body"))
    groups = texts.groupBy(content_hash(F.col("body")).alias("content_hash"), "body").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return groups.select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Tell for every document which one of its exact copies stays.

    Texts are equal when they are identical after ``collapse_white_space``. Of equal
    texts the row with the smallest id stays. Documents look their group up by the two digests of
    their text, which moves no texts.

    Null and empty texts are copies of each other. A row that repeats both id and text of one that stays
    is marked as staying too. An empty table gives an empty result; other columns are ignored.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    body = collapse_white_space(F.col(text_col))
    digests = docs.select(
        F.col(id_col).alias("doc_id"), content_hash(body).alias("content_hash"), F.sha2(body, 256).alias("text_sha256")
    )
    groups = copy_groups(docs, id_col, text_col, content_hash)
    return digests.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each different text, with all its columns: the one with the smallest id.

    Rows are told apart by id and text, so documents that share an id by mistake don't take each other's
    place. Of rows that repeat both, one stays.
    """
    groups = copy_groups(docs, id_col, text_col, F.md5).select("keep_id", F.col("text_sha256").alias("_digest"))
    marked = docs.withColumn("_text_sha256", F.sha2(collapse_white_space(F.col(text_col)), 256))
    same = (F.col("_text_sha256") == F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("keep_id"))
    repeats = Window.partitionBy(id_col, "_text_sha256").orderBy(F.lit(0))
    kept = marked.join(groups, same, "left_semi").withColumn("_repeat", F.row_number().over(repeats))
    return kept.where("_repeat = 1").select(*docs.columns)
