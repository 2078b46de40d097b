"""Jobs with state: merge idempotency, incremental refresh, resumable blocks and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from loadshape.operators import cleaning, profiles
from loadshape.plans import curation, generation, learning
from loadshape.session import shared_root
from loadshape.sources import tables, versions
from loadshape.sources.files import ingest_reading_lines
from loadshape.streaming import upserts


def fresh(spark, name):
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:10]}"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_of_files_wins_and_is_idempotent(spark, sf0001):
    raw = tables.meter_readings(spark, sf0001)
    table = fresh(spark, "merged")
    feed = cleaning.clean_readings(raw).select("meter_id", "read_date", "hour", "reading", "temperature")
    versions.replace_dates(feed.withColumn("source", F.lit("feed")), table)
    file_rows, _ = ingest_reading_lines(tables.reading_lines(spark, sf0001))
    once = curation.merge_files_into(spark, table, file_rows)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = curation.merge_files_into(spark, table, file_rows)
    assert same(once, twice)
    keys = ["meter_id", "read_date", "hour"]
    assert once.count() == once.select(*keys).distinct().count()
    best = curation.latest_file_rows(file_rows)
    from_files = once.filter(F.col("source") == "file").select(*keys, "reading", "temperature")
    assert same(from_files, best)
    assert once.count() == feed.select(*keys).union(best.select(*keys)).distinct().count()


def test_incremental_refresh_equals_full_learning(spark, sf0001):
    cutoff = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    raw = tables.meter_readings(spark, sf0001)
    previous = profiles.learn_profiles(cleaning.clean_readings(raw.filter(F.col("received_at") <= F.lit(cutoff))))
    refreshed = learning.refresh_profiles(spark, raw, previous, cutoff, fresh(spark, "p"), fresh(spark, "mark"))
    full = profiles.learn_profiles(cleaning.clean_readings(raw))
    got = {r["meter_id"]: r for r in refreshed.collect()}
    want = {r["meter_id"]: r for r in full.collect()}
    assert set(got) == set(want)
    for m in want:
        assert got[m]["means"] == pytest.approx(want[m]["means"], abs=1e-12)
        assert got[m]["stddevs"] == pytest.approx(want[m]["stddevs"], abs=1e-12)


def test_blocks_resume_to_the_single_run(spark, sf001):
    stored = generation.stored_profiles(spark, sf001)
    traces = tables.temperature_traces(spark, sf001)
    target = fresh(spark, "blocks")
    args = dict(n_meters=23, n_days=2)
    partial = generation.generate_blocks(spark, stored, traces, target, 5, stop_after=2, **args)
    assert partial.select("meter_id").distinct().count() == 10
    resumed = generation.generate_blocks(spark, stored, traces, target, 5, **args)
    single = generation.generate_series_to(spark, stored, traces, fresh(spark, "single"), **args)
    assert resumed.count() == 23 * 2 * 24
    assert same(resumed, single)


@pytest.mark.parametrize("size", [3, 10])
def test_blocks_resume_with_another_size(spark, sf0001, size):
    stored = generation.stored_profiles(spark, sf0001)
    traces = tables.temperature_traces(spark, sf0001)
    target = fresh(spark, "blocks")
    generation.generate_blocks(spark, stored, traces, target, 5, n_meters=12, n_days=1, stop_after=2)
    resumed = generation.generate_blocks(spark, stored, traces, target, size, n_meters=23, n_days=1)
    single = generation.generate_series_to(spark, stored, traces, fresh(spark, "single"), n_meters=23, n_days=1)
    assert same(resumed, single)
    with pytest.raises(ValueError, match="other arguments"):
        generation.generate_blocks(spark, stored, traces, target, 5, n_meters=23, n_days=2)


def test_merge_that_stops_before_its_record_changes_nothing(spark, monkeypatch):
    table = fresh(spark, "versions")
    day = lambda d, x: spark.createDataFrame([(dt.date(2024, 1, d), x)], "read_date DATE, x INT")
    versions.replace_dates(day(1, 1).union(day(2, 2)), table)
    with monkeypatch.context() as patched:
        patched.setattr(versions.F, "lit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.replace_dates(day(2, 3), table)
    assert sorted(r.x for r in versions.read_dates(spark, table).collect()) == [1, 2]
    versions.replace_dates(day(2, 3), table)
    assert sorted(r.x for r in versions.read_dates(spark, table).collect()) == [1, 3]


def test_only_current_folders_are_opened(spark):
    table = fresh(spark, "versions")
    day = lambda d, x: spark.sql(f"SELECT DATE'2024-01-0{d}' AS read_date, {x} AS x")
    for x in range(4):
        versions.replace_dates(day(1, x), table)
    versions.replace_dates(day(2, 9), table)
    rows = versions.read_dates(spark, table)
    assert sorted(r.x for r in rows.collect()) == [3, 9]
    assert len(rows.inputFiles()) == 2
    assert [r.x for r in versions.read_dates(spark, table, day(2, 0)).collect()] == [9]
    assert versions.read_dates(spark, table, day(3, 0)).collect() == []


def stage(spark, raw, folder, files):
    """Write the feed as arrival-ordered files with increasing modification times."""
    raw.repartitionByRange(files, "received_at").write.parquet(folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    now = time.time() - 1000
    for i, p in enumerate(parts):
        os.utime(os.path.join(folder, p), (now + i, now + i))
    return [os.path.join(folder, p) for p in parts]


def test_stream_restart_equals_batch_curation(spark, sf0001):
    raw = tables.meter_readings(spark, sf0001)
    staged = stage(spark, raw, fresh(spark, "staged"), 4)
    landing = fresh(spark, "landing")
    os.makedirs(landing)
    table, quarantine, ckpt = fresh(spark, "curated"), fresh(spark, "q"), fresh(spark, "ckpt")
    for p in staged[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    upserts.stream_readings(spark, landing, table, quarantine, ckpt)
    for p in staged[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    result = upserts.stream_readings(spark, landing, table, quarantine, ckpt)
    assert same(result, cleaning.clean_readings(raw).select(*upserts.CURATED_COLUMNS))
    assert spark.read.parquet(quarantine).count() == cleaning.quarantine_rows(raw).count()


def test_stream_hourly_stats_equal_batch(spark, sf0001):
    raw = tables.meter_readings(spark, sf0001)
    landing = fresh(spark, "landing")
    stage(spark, raw, landing, 4)
    got = {(r["meter_id"], r["hour"]): r for r in upserts.stream_hourly_stats(spark, landing, fresh(spark, "s")).collect()}
    want = {(r["meter_id"], r["hour"]): r
            for r in profiles.hourly_stats(cleaning.clean_readings(raw), value="reading").collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["n"] == w["n"]
        assert got[k]["mean"] == pytest.approx(w["mean"], rel=1e-9, abs=1e-12)
        assert got[k]["stddev"] == pytest.approx(w["stddev"], rel=1e-6, abs=1e-7)


def test_stream_hourly_stats_after_a_stop_in_the_middle_of_a_write(spark, sf0001, monkeypatch):
    """A batch that stops after its changes were written, but not recorded, computes them again."""
    landing, root = fresh(spark, "landing"), fresh(spark, "s")
    stage(spark, tables.meter_readings(spark, sf0001), landing, 3)
    written = []

    def stopping(rows, table, batch_id):
        written.append(table)
        if len(written) == 3:
            rows.limit(5).write.parquet(f"{table}/rows/cut-off")
            raise RuntimeError("stopped for the test")
        versions.write_part(rows, table, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(upserts, "write_part", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            upserts.stream_hourly_stats(spark, landing, root)
    resumed = upserts.stream_hourly_stats(spark, landing, root)
    single = upserts.stream_hourly_stats(spark, landing, fresh(spark, "s"))
    rounded = lambda df: df.select("meter_id", "hour", "n", F.round("mean", 9), F.round("stddev", 6))
    assert same(rounded(resumed), rounded(single))


def test_stream_daily_energy_equals_on_time_batch(spark, sf0001):
    raw = tables.meter_readings(spark, sf0001)
    landing = fresh(spark, "landing")
    stage(spark, raw, landing, 4)
    got = upserts.stream_daily_energy(spark, landing, fresh(spark, "d"))
    clean = cleaning.clean_readings(raw.filter(upserts.on_time()))
    want = upserts.daily_totals(clean)
    g = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    w = {(r[0], r[1]): (r[2], r[3]) for r in want.collect()}
    assert set(g) == set(w)
    for k in w:
        assert g[k][1] == w[k][1] and g[k][0] == pytest.approx(w[k][0], rel=1e-12)


def test_stream_daily_energy_in_two_runs_equals_one(spark, sf0001):
    raw = tables.meter_readings(spark, sf0001)
    staged = stage(spark, raw, fresh(spark, "staged"), 4)
    landing, root = fresh(spark, "landing"), fresh(spark, "d")
    os.makedirs(landing)
    for part in (staged[:2], staged[2:]):
        for p in part:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        got = upserts.stream_daily_energy(spark, landing, root)
    want = upserts.daily_totals(cleaning.clean_readings(raw.filter(upserts.on_time())))
    rounded = lambda df: df.select("meter_id", "read_date", F.round("energy", 6), "n_hours")
    assert same(rounded(got), rounded(want))


def test_merged_rows_tell_which_reading_they_replace(spark):
    table = fresh(spark, "curated")

    def rows(*values):
        slots = ", ".join(f"(1L, DATE'2024-01-0{day}', {hour}, {reading}D, TIMESTAMP'2024-01-0{day + 1} 0{at}:00:00')" for day, hour, reading, at in values)
        return spark.sql(f"SELECT *, 5D AS temperature, 7L AS station_id, 'ok' AS flag FROM VALUES {slots} AS t(meter_id, read_date, hour, reading, received_at)")

    def merge(*values):
        version = versions.write_version(upserts.merge_batch(spark, table, rows(*values)), table)
        versions.make_current(spark, table, version)
        return sorted((r.hour, r.reading, r.replaced) for r in upserts.changed_readings(spark, table, version).collect())

    assert merge((1, 0, 1.0, 1), (1, 1, 2.0, 1), (1, 2, 3.0, 5), (2, 3, 4.0, 1)) == [(0, 1.0, None), (1, 2.0, None), (2, 3.0, None), (3, 4.0, None)]
    # A correction, a repeat, a row older than the stored one, and a new hour.
    assert merge((1, 0, 1.5, 2), (1, 1, 2.0, 1), (1, 2, 9.0, 4), (1, 4, 6.0, 1)) == [(0, 1.5, 1.0), (4, 6.0, None)]
    kept = versions.read_dates(spark, table).collect()
    assert sorted((r.hour, r.reading) for r in kept) == [(0, 1.5), (1, 2.0), (2, 3.0), (3, 4.0), (4, 6.0)]
