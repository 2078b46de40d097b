"""Exact nearest neighbours and order statistics against brute force on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loadshape.operators import quality
from loadshape.operators.selection import MICROSECOND_LEVELS, bucket, lower_medians


def shapes(spark, n, groups, seed, dup=0):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        vec = [rnd.gauss(1.0, 0.3) for _ in range(24)]
        rows.append((i, i % groups, vec))
    for j in range(dup):
        rows.append((n + j, 0, rows[0][2]))
    return rows


def brute(rows, k, same_group=True, exclude_self=True):
    out = {}
    for qid, g, v in rows:
        cands = []
        for rid, h, w in rows:
            if (same_group and g != h) or (exclude_self and rid == qid):
                continue
            cands.append((float(np.linalg.norm(np.array(v) - np.array(w))), rid))
        cands.sort()
        out[qid] = [rid for _, rid in cands[:k]]
    return out


def test_lower_medians_match_sorting(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(-5_000_000_000, 20_000_000_000)) for g in range(4) for _ in range(300)]
    rows += [(9, 7)] * 5 + [(10, 3), (10, -8)]
    df = spark.createDataFrame(rows, "g INT, v BIGINT")
    counts = df.groupBy("g", bucket(F.col("v"), MICROSECOND_LEVELS[0]).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    got = {r["g"]: r["v"] for r in lower_medians(counts, df, "g", "v").collect()}
    assert got.keys() == {r[0] for r in rows}
    for g in got:
        vals = sorted(v for h, v in rows if h == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_outage_runs(spark):
    import datetime as dt

    hours = [0, 1, 2, 6, 7, 8, 9, 10, 11] + list(range(12, 24))
    rows = [(1, dt.date(2024, 1, 1), h, 1.0) for h in hours] + [(1, dt.date(2024, 1, 3), 2, 1.0)]
    df = spark.createDataFrame(rows, "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE")
    got = [(r["gap_start"], r["gap_end"], r["hours"]) for r in quality.outage_intervals(df).orderBy("gap_start").collect()]
    assert got == [
        (dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 5), 3),
        (dt.datetime(2024, 1, 2, 0), dt.datetime(2024, 1, 3, 1), 26),
    ]


def test_rank_within_matches_sql_rank(spark):
    from pyspark.sql import Window

    from loadshape.operators.selection import rank_within

    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 3), float(rnd.randint(0, 20))) for i in range(400)]
    rows += [(1000 + i, None, 5.0) for i in range(3)]
    df = spark.createDataFrame(rows, "id BIGINT, g INT, v DOUBLE").repartition(5)
    got = {r["id"]: r["rank"] for r in rank_within(df, "g", "v").collect()}
    want = {r["id"]: r["r"] for r in df.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v")))).collect()}
    assert got == want
