"""Silence alarms of the stream: the same after restarts as over the whole feed at once."""

from __future__ import annotations

import os

from loadshape.session import fresh_path
from loadshape.sources import tables
from loadshape.streaming.silences import SILENCE_ALARMS_SQL, silence_alarms, stream_silence_alarms
from tests.frames import assert_same_rows, duckdb_frame, spark_frame


def test_alarms_grow_with_the_feed_and_end_like_the_whole(spark, odd):
    source, root = fresh_path(spark, "feed"), fresh_path(spark, "silences")
    rows = tables.meter_readings(spark, odd).orderBy("received_at").collect()
    schema = tables.meter_readings(spark, odd).schema
    assert silence_alarms(spark, root).count() == 0
    size, before = -(-len(rows) // 4), set()
    for i in range(4):
        part = spark.createDataFrame(rows[i * size : (i + 1) * size], schema).coalesce(1)
        part.write.mode("append").parquet(source)
        alarms = stream_silence_alarms(spark, source, root)
        raised = {(r.meter_id, r.silent_since) for r in alarms.collect()}
        assert before <= raised
        before = raised
    again = stream_silence_alarms(spark, source, root)
    assert before and os.path.isdir(f"{root}/checkpoint")
    assert_same_rows(spark_frame(again), duckdb_frame(odd, SILENCE_ALARMS_SQL))
