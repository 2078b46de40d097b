"""Regression features: degree features of the temperature and row lags of the reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Temperature thresholds of the degree features, in degrees Celsius.
COOLING_BASE = 20.0
HEATING_BASE = 16.0
COLD_BASE = 5.0

GROUP_KEY = ["meter_id", "hour"]
LAG_COLUMNS = ["lag1", "lag2", "lag3"]
DEGREE_COLUMNS = ["cooling", "heating", "cold"]
FEATURES = LAG_COLUMNS + DEGREE_COLUMNS


def cooling(t: Column) -> Column:
    return F.greatest(t - F.lit(COOLING_BASE), F.lit(0.0))


def heating(t: Column) -> Column:
    return F.greatest(F.lit(HEATING_BASE) - t, F.lit(0.0))


def cold(t: Column) -> Column:
    return F.greatest(F.lit(COLD_BASE) - t, F.lit(0.0))


def degree_features(df: DataFrame, temperature: str = "temperature") -> DataFrame:
    """Add cooling = max(T-20, 0), heating = max(16-T, 0) and cold = max(5-T, 0).

    Below 5 degrees both heating and cold are positive; between 16 and 20
    inclusive all three are zero. ``T`` must be finite (validate first:
    ``greatest`` would turn a null into 0).
    """
    t = F.col(temperature)
    return df.withColumns({"cooling": cooling(t), "heating": heating(t), "cold": cold(t)})


def with_lags(df: DataFrame, order: int = 3, key: list[str] | None = None, value: str = "reading") -> DataFrame:
    """Add ``lag1..lag<order>``: the value of the previous rows of the same group by date.

    Lags count rows, not days: a gap in dates is bridged. Rows keep their
    place; the first ``order`` rows of each group have null lags.
    """
    key = key or GROUP_KEY
    w = Window.partitionBy(*key).orderBy("read_date")
    return df.withColumns({f"lag{k}": F.lag(value, k).over(w) for k in range(1, order + 1)})


def lag_features(clean: DataFrame, order: int = 3) -> DataFrame:
    """The regression design: each clean row with its 3 predecessors and degree features.

    Rows with fewer than ``order`` predecessors in their (meter_id, hour) group are dropped.
    """
    lagged = with_lags(clean, order)
    design = lagged.filter(F.col(f"lag{order}").isNotNull())
    return degree_features(design)
