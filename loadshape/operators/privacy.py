"""Sharing activity profiles and synthetic series without giving households away."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.operators.similarity import nearest_reference
from loadshape.operators.synthesis import dense_index

#: Fewest meters that may stand behind a shared profile.
GROUP = 5
#: Meters are grouped in blocks of this size, up to twice as many, that use about the same energy.
BLOCK = 2_000


def group_points(points: np.ndarray, size: int = GROUP) -> np.ndarray:
    """A group number for every point; groups have ``size`` members, the last one up to ``2 * size - 1``.

    The point farthest from the centre of those left takes its nearest neighbours, again and again.
    """
    numbers, left, number = np.zeros(len(points), dtype=np.int64), np.arange(len(points)), 0
    while len(left) >= 2 * size:
        rest = points[left]
        farthest = rest[np.argmax(((rest - rest.mean(axis=0)) ** 2).sum(axis=1))]
        nearest = np.argsort(((rest - farthest) ** 2).sum(axis=1), kind="stable")[:size]
        numbers[left[nearest]] = number
        left, number = np.delete(left, nearest), number + 1
    numbers[left] = number
    return numbers


def group_block(block: pd.DataFrame) -> pd.DataFrame:
    """The meters of one block with their group and its mean profile."""
    block = block.sort_values("meter_id", ignore_index=True)
    means, stddevs = np.stack(block["means"]), np.stack(block["stddevs"])
    numbers = group_points(means)
    # A block has fewer than 2 * BLOCK groups, so numbers of different blocks never meet.
    groups = block["block"] * 2 * BLOCK + numbers
    shared = [np.stack([values[numbers == n].mean(axis=0) for n in range(numbers.max() + 1)]) for values in (means, stddevs)]
    return pd.DataFrame(
        {"meter_id": block["meter_id"], "group_id": groups, "means": list(shared[0][numbers]), "stddevs": list(shared[1][numbers])}
    )


def anonymise_profiles(profiles: DataFrame) -> DataFrame:
    """Every meter's profile replaced by the mean profile of a group of five to nine similar meters.

    ``profiles`` has one row per meter: meter_id, means and stddevs. Fewer than five meters are an error.
    Group numbers don't derive from meter ids.
    """
    level = F.round(F.aggregate("means", F.lit(0.0), lambda total, mean: total + mean), 9)
    ordered = dense_index(profiles.select("meter_id", "means", "stddevs", F.struct(level, "meter_id").alias("level")), "level", "place")
    count = ordered.count()
    if count < GROUP:
        raise ValueError(f"{count} meters are too few to hide a household among; {GROUP} are needed")
    blocks = max(1, count // BLOCK)
    placed = ordered.select("meter_id", "means", "stddevs", F.floor(F.col("place") * blocks / count).alias("block"))
    return placed.groupBy("block").applyInPandas(
        group_block, "meter_id BIGINT, group_id BIGINT, means ARRAY<DOUBLE>, stddevs ARRAY<DOUBLE>"
    )


def recognised_households(synthetic: DataFrame, real: DataFrame) -> DataFrame:
    """For every synthetic meter, the real one whose day shape is closest, and whether it was grown from that one.

    Both hold ``meter_id`` and ``means``, 24 mean readings, and ``synthetic`` also ``profile_meter_id``. Shapes
    are compared without their level. Of equally close meters the smallest id counts.
    """
    average = F.aggregate("means", F.lit(0.0), lambda total, mean: total + mean) / 24
    shape = F.transform("means", lambda mean: mean - average).alias("_vec")
    closest = nearest_reference(synthetic.select(F.col("meter_id").alias("_qid"), shape), real.select(F.col("meter_id").alias("_rid"), shape))
    found = closest.select(F.col("_qid").alias("meter_id"), F.col("_rid").alias("closest_meter_id"), "distance")
    recognised = F.col("closest_meter_id") == F.col("profile_meter_id")
    return synthetic.join(found, "meter_id").select(
        "meter_id", "profile_meter_id", "means", "closest_meter_id", "distance", recognised.alias("recognised")
    )
