"""Comparing a Spark result with a reference result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meter_readings", "reading_lines", "meter_registry", "weather_stations", "activity_profiles",
          "temperature_traces"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _cell(v):
    """A comparable Python value: None for nulls, floats, timestamps without zone, tuples for lists."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{round(v, 6):+020.6f}")
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        if isinstance(v, bool):
            return (1, str(int(v)))
        if isinstance(v, int):
            return (1, f"{v:+025d}")
        return (3, str(v))
    return [k(v) for v in row]


def _close(u, v, rtol: float, atol: float) -> bool:
    def missing(x):
        return x is None or (isinstance(x, float) and math.isnan(x))

    if u is None or v is None:
        # DuckDB hands null doubles to pandas as NaN.
        return missing(u) and missing(v)
    if isinstance(u, tuple) or isinstance(v, tuple):
        return isinstance(u, tuple) and isinstance(v, tuple) and len(u) == len(v) and all(
            _close(a, b, rtol, atol) for a, b in zip(u, v))
    if isinstance(u, float) or isinstance(v, float):
        if isinstance(u, bool) or isinstance(v, bool):
            return u == v
        fu, fv = float(u), float(v)
        if math.isnan(fu) or math.isnan(fv):
            return math.isnan(fu) and math.isnan(fv)
        return math.isclose(fu, fv, rel_tol=rtol, abs_tol=atol)
    return u == v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats (and float lists) within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    bad = [i for i, (u, v) in enumerate(zip(a, e)) if not all(_close(x, y, rtol, atol) for x, y in zip(u, v))]
    assert not bad, f"{len(bad)} rows differ, e.g. {a[bad[0]]} vs {e[bad[0]]}"


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping nulls as None (``toPandas`` turns null longs into NaN)."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object)
