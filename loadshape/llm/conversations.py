"""Conversations rendered for training, without the snapshots that longer ones contain.

Chat logs often store a conversation again after each turn. Rolling hashes of turn
prefixes tell which conversations are a prefix of a longer one; anti-joins leave only the
maximal ones, which are then rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are hashed, and rendered, together. Longer conversations are worked on in parts.
PART = 256

PREFIX = ["n_turns", "hash_1", "hash_2"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns, counted from 1, with a 128-bit hash of everything up to the turn.

    The hash is a running exclusive-or over hashes of (position, role, text). Positions and hashes
    are first worked out within stretches of the turn number and then shifted by what the
    stretches before hold, so no task needs a whole conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / PART), F.lit(1 << 60)))
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    within = Window.partitionBy("conv_id", "stretch")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)

    sizes = turns.groupBy("conv_id", "stretch").count()
    starts = sizes.select("conv_id", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    placed = (
        turns.withColumn("rank", F.row_number().over(within.orderBy(*order)))
        .join(starts, ["conv_id", "stretch"])
        .withColumn("position", F.col("start") + F.col("rank"))
    )
    content = [F.col("position"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    placed = placed.withColumns(
        {"own_1": F.xxhash64(F.lit(1), *content), "own_2": F.xxhash64(F.lit(2), *content)}
    ).select("conv_id", "stretch", "position", "role", "text", "own_1", "own_2")
    whole = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("own_1").alias("all_1"), F.bit_xor("own_2").alias("all_2"))
    before = whole.select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(f"all_{i}").over(earlier), F.lit(0)).alias(f"before_{i}") for i in (1, 2))
    )
    so_far = within.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [
        F.bit_xor(f"own_{i}").over(so_far).bitwiseXOR(F.col(f"before_{i}")).alias(f"hash_{i}") for i in (1, 2)
    ]
    return placed.join(before, ["conv_id", "stretch"]).select(
        "conv_id", F.col("position").alias("n_turns"), *hashes, "role", "text"
    )


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """The conversations that are no prefix of a longer one; of equal ones, the smallest id.

    Returns ``conv_id``, ``n_turns`` and ``copies``, the number of equal conversations.
    """
    lengths = numbered.groupBy("conv_id").agg(F.max("n_turns").alias("length"))
    ends = numbered.select("conv_id", *PREFIX).join(
        lengths.select(F.col("conv_id"), F.col("length").alias("n_turns")), ["conv_id", "n_turns"]
    )
    inner = (
        numbered.select("conv_id", *PREFIX).join(lengths, "conv_id").where("n_turns < length").select(*PREFIX).distinct()
    )
    return (
        ends.groupBy(*PREFIX)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(inner, PREFIX, "left_anti")
        .select("conv_id", "n_turns", "copies")
    )


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in the chat template: role tag, text, end tag."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation with the chat template.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated rows count once. Turns without a
    number follow the others; several under one number stand in order of role and text. A missing
    role is rendered as ``unknown``, a missing text as empty; rows without a conversation
    form one of their own. An empty table gives an empty result; other columns are
    ignored.

    Returns one row per 256 turns of a conversation: ``conv_id``, ``part`` (from 0), ``n_turns`` of the
    conversation, ``copies`` (equal conversations that it stands for) and ``text``. The parts in order make up
    the conversation.
    """
    numbered = numbered_turns(turns.withColumn("conv_id", F.coalesce("conv_id", F.lit(-1))))
    kept = maximal_conversations(numbered).withColumnRenamed("n_turns", "length")
    lines = numbered.join(kept, "conv_id").select(
        "conv_id",
        F.floor((F.col("n_turns") - 1) / PART).cast("int").alias("part"),
        "length",
        "copies",
        F.struct("n_turns", rendered_turn(F.col("role"), F.col("text")).alias("line")).alias("turn"),
    )
    in_order = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["line"])
    return lines.groupBy("conv_id", "part", F.col("length").alias("n_turns"), "copies").agg(
        F.array_join(in_order, "").alias("text")
    )
