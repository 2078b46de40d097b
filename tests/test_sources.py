"""Readers and writers: delivered lines, stored profiles, traces and the text layouts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loadshape.sources.files import ingest_reading_lines
from loadshape.session import shared_root
from loadshape.sources import files, tables, text

# Made-up delivered lines covering the odd cases a head-end sends.
LINES = [
    ("\ufeff5000000001,2024-03-05,7,0.512,-3.5", True),
    ("5000000001,20240305,8,0.5,-3.0,extra,fields", True),
    ("5000000001,2024-03-05,9,1.2e-1,4\r", True),
    (" 5000000001 , 2024-03-05 , 10 , 0.7 , 2.5 ", True),
    ("meter,date,hour,reading,temperature", False),
    ("", False),
    ("5000000001,2024-03-05,11,0.5", False),
    ("5000000001,2024-03-05,12,,3.0", False),
    ("5000000001,2024-03-05,24,0.5,3.0", False),
    ("5000000001,2024-02-30,1,0.5,3.0", False),
    ("5000000001,20241301,1,0.5,3.0", False),
    ("5000000001,2024-03-05,1,NaN,3.0", False),
    ("5000000001,2024-03-05,1,Infinity,3.0", False),
    ("5000000001,2024-03-05,1,-,3.0", False),
    ("5000000001,2024-03-05,1,0.5,\u22123.0", False),
    ("5000000001;2024-03-05;1;0.5;3.0", False),
    ("\u00e9\u00e8" * 2000, False),
]


def test_ingest_accepts_only_valid_lines(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, l) for i, (l, _) in enumerate(LINES)],
                                  "file_name STRING, line_no INT, line STRING")
    readings, quarantine = files.ingest_reading_lines(lines)
    good = {r["line_no"] for r in readings.collect()}
    assert good == {i + 1 for i, (_, ok) in enumerate(LINES) if ok}
    assert quarantine.count() == sum(1 for _, ok in LINES if not ok)
    first = readings.filter("line_no = 1").first()
    assert (first["meter_id"], first["read_date"], first["hour"], first["reading"], first["temperature"]) == (
        5000000001, dt.date(2024, 3, 5), 7, 0.512, -3.5)
    assert readings.filter("line_no = 3").first()["reading"] == pytest.approx(0.12)


def test_ingest_on_delivered_files(spark, sf001):
    readings, quarantine = files.ingest_reading_lines(tables.reading_lines(spark, sf001))
    assert readings.count() + quarantine.count() == tables.reading_lines(spark, sf001).count()
    assert readings.filter(~F.col("hour").between(0, 23)).count() == 0


def test_series_text_layout(spark):
    df = spark.createDataFrame([(7, dt.date(2024, 2, 29), 7, 0.612, -2.25), (0, dt.date(2024, 1, 1), 23, 1.0, 10.0)],
                               "meter_id BIGINT, read_date DATE, hour INT, reading DOUBLE, temperature DOUBLE")
    got = sorted(r[0] for r in text.series_lines(df).collect())
    assert got == ["0|2024-01-01 23:00:00|1.000000|10.000000", "7|2024-02-29 7:00:00|0.612000|-2.250000"]
    path = f"{shared_root(spark)}/series-text-{uuid.uuid4().hex}"
    text.write_lines(text.series_lines(df), path)
    assert text.read_series_text(spark, path).exceptAll(df).count() == 0


def test_text_seeds_and_repeated_profiles(spark, tmp_path):
    (tmp_path / "temps.txt").write_text("1.5|-2|3\n9|9|9\n")
    seed = text.read_temperature_text(spark, str(tmp_path / "temps.txt")).collect()
    assert [tuple(r) for r in seed] == [(0, 1.5), (1, -2.0), (2, 3.0)]
    line = lambda value: "7|" + ",".join([value] * 24) + "|" + ",".join(["0.1"] * 24)
    (tmp_path / "profiles.txt").write_text("\n".join([line("0.9"), line("0.2")]))
    assert text.read_profile_text(spark, str(tmp_path / "profiles.txt")).first()["means"] == [0.2] * 24


def test_delivered_files_are_read_from_their_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2024-01-01,0,0.5,3.5\nmeter,date\n1,20240101,1,0.7,3.0,extra\n")
    readings, bad = ingest_reading_lines(text.read_lines(spark, str(tmp_path)))
    assert [(r.hour, r.reading) for r in readings.orderBy("line_no").collect()] == [(0, 0.5), (1, 0.7)]
    assert [r.line for r in bad.collect()] == ["meter,date"]


def test_detailed_series_layout(spark):
    row = (7, 3, dt.date(2024, 2, 29), 1, 0.5, 0.6, 0.4, [0.1, 0.3], -2.0)
    frame = spark.createDataFrame([row], "meter_id BIGINT, profile_key BIGINT, read_date DATE, hour INT, load DOUBLE, "
                                         "reading DOUBLE, activity DOUBLE, means ARRAY<DOUBLE>, temperature DOUBLE")
    (line,) = text.detailed_series_lines(frame).first()
    assert line == "7|3|2024-02-29 1:00:00|0.500000|0.600000|0.400000|0.300000|-2.000000"


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("f.csv", 1, LINES[0][0])], "file_name STRING, line_no INT, line STRING")
    plan = files.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
