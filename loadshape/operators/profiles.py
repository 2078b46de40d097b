"""Learning 24-hour activity profiles from clean hourly readings.

For every (meter_id, hour) group the readings, in date order, are regressed
on their three predecessors and on three degree features of the temperature.
The weather share ``b_cooling*cooling + b_heating*heating + b_cold*cold`` is
then removed from every reading (the intercept and lags are fitted but not
subtracted), and the remaining *activity* is summarised per hour by its mean
and population standard deviation, pivoted into two 24-slot arrays.

Groups with fewer than 10 readings (``too_short``) or linearly dependent
design columns (``singular``) get all-zero coefficients, so their activity
is the raw reading.

Every step keys on (meter_id, hour): the models and the statistics share one
hash partitioning, so the chain shuffles the readings once after de-duplication, or not
again if the clean readings were gathered by meter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions.solve import SINGULAR_TOLERANCE
from loadshape.operators.features import (
    DEGREE_COLUMNS,
    GROUP_KEY,
    cold,
    cooling,
    degree_features,
    heating,
    with_lags,
)
from loadshape.operators.hourly_fit import MIN_READINGS, fit_series
from loadshape.operators.regression import ols_intercept, ols_moments, ols_solve

COEFFICIENTS = ["intercept", "b_lag1", "b_lag2", "b_lag3", "b_cooling", "b_heating", "b_cold"]
WEATHER_COEFFICIENTS = ["b_cooling", "b_heating", "b_cold"]
HOURS = 24


def model_table(clean: DataFrame, tol: float = SINGULAR_TOLERANCE) -> DataFrame:
    """All (meter_id, hour) groups of ``clean`` with their model and status.

    Columns: meter_id, hour, n (clean rows), n_design (rows with three
    predecessors), the seven coefficients (0 unless fitted) and status
    ('fit', 'too_short' or 'singular').
    """
    return models_from_lagged(with_lags(clean), tol)


def _design_terms(training: Column | None = None):
    design = F.col("lag3").isNotNull()
    if training is not None:
        design &= training
    t = F.col("temperature")
    xs = [F.when(design, F.col(c)) for c in ("lag1", "lag2", "lag3")]
    xs += [F.when(design, f(t)) for f in (cooling, heating, cold)]
    return F.when(design, F.col("reading")), xs


def _status() -> Column:
    return (
        F.when(F.col("n") < MIN_READINGS, F.lit("too_short"))
        .when(F.col("_singular"), F.lit("singular"))
        .otherwise(F.lit("fit"))
    )


def _coefficient_columns(raw: list[str]) -> list[Column]:
    fitted = F.col("status") == "fit"
    values = [ols_intercept(raw)] + [F.col(c) for c in raw]
    return [F.when(fitted, v).otherwise(F.lit(0.0)).alias(name) for name, v in zip(COEFFICIENTS, values)]


def models_from_lagged(
    lagged: DataFrame,
    tol: float = SINGULAR_TOLERANCE,
    training: Column | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """:func:`model_table` over rows that already carry ``lag1..lag3`` (see ``with_lags``).

    Only rows where ``training`` holds are learned from. ``extra`` names further aggregates of
    each group, which are computed in the same pass and returned as columns.
    """
    y, xs = _design_terms(training)
    extra = extra or {}
    learned = F.lit(1) if training is None else F.when(training, 1)
    moments = lagged.groupBy(*GROUP_KEY).agg(
        F.count(learned).alias("n"), *ols_moments(y, xs), *(value.alias(name) for name, value in extra.items())
    )
    p = len(xs)
    raw = [f"_b{i}" for i in range(p)]
    solved = ols_solve(moments, p, raw, tol).withColumn("status", _status())
    return solved.select(
        *GROUP_KEY,
        F.col("n").cast("long").alias("n"),
        F.col("_n").cast("long").alias("n_design"),
        *_coefficient_columns(raw),
        "status",
        *extra,
    )


def readings_with_models(clean: DataFrame, tol: float = SINGULAR_TOLERANCE, keep: Sequence[str] = ()) -> DataFrame:
    """Every clean row with its (meter_id, hour) model: the clean columns, the lag columns in
    ``keep``, the seven coefficients (0 unless fitted) and ``status``.

    Each group's rows, one per date at most, are gathered once. Its model is solved once, not on
    every row, and the rows are spread out again where they are, without a join.
    """
    rows = with_lags(clean) if keep else clean
    others = [c for c in (*clean.columns, *keep) if c not in (*GROUP_KEY, "read_date")]
    dated = F.sort_array(F.collect_list(F.struct("read_date", *others))).alias("_rows")

    def models(readings: pa.Array, temperatures: pa.Array) -> pa.Array:
        coefficients, statuses = fit_series(readings, temperatures, tol)
        return pa.StructArray.from_arrays([*map(pa.array, coefficients.T.copy()), pa.array(statuses, pa.string())], [*COEFFICIENTS, "status"])

    model = F.arrow_udf(models, ", ".join([*(f"{c} DOUBLE" for c in COEFFICIENTS), "status STRING"]))
    fitted = rows.groupBy(*GROUP_KEY).agg(dated).withColumn("_model", model("_rows.reading", "_rows.temperature"))
    return fitted.select(*GROUP_KEY, "_model", F.inline("_rows")).select(*clean.columns, *keep, "_model.*")


def fit_hourly_models(clean: DataFrame) -> DataFrame:
    """Fitted models only: one row per group with >= 10 readings and independent columns.

    ``n_obs`` is the number of design rows (readings minus 3).
    """
    models = model_table(clean)
    return models.filter(F.col("status") == "fit").select(
        *GROUP_KEY, *COEFFICIENTS, F.col("n_design").alias("n_obs")
    )


def complete_models(clean: DataFrame) -> DataFrame:
    """A model for every (meter_id, hour) with a clean row; zeros where none can be fitted.

    ``n_obs`` is the number of clean readings of the group.
    """
    models = model_table(clean)
    return models.select(*GROUP_KEY, *COEFFICIENTS, F.col("n").alias("n_obs"), "status")


def attach_models(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Equi-join every reading to its (meter_id, hour) model; no reading is lost when
    ``models`` comes from :func:`complete_models` over the same readings."""
    return readings.join(models, on=GROUP_KEY, how="inner")


def weather_share(temperature: Column | None = None) -> Column:
    """The part of a load that a model puts down to the temperature."""
    t = F.col("temperature") if temperature is None else temperature
    return F.col("b_cooling") * cooling(t) + F.col("b_heating") * heating(t) + F.col("b_cold") * cold(t)


def predicted_load(lag1: str, lag2: str, lag3: str) -> Column:
    """A model's load, given the columns of the three readings before."""
    lags = F.col("b_lag1") * F.col(lag1) + F.col("b_lag2") * F.col(lag2) + F.col("b_lag3") * F.col(lag3)
    return F.col("intercept") + lags + weather_share()


def activity_load(clean: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Every clean row with ``activity = reading - weather share``; may be negative.

    Keeps the clean columns and adds the model columns. Without ``models``,
    they are fitted here from the same rows (see :func:`readings_with_models`).
    """
    attached = readings_with_models(clean) if models is None else attach_models(clean, models)
    return attached.withColumn("activity", F.col("reading") - weather_share())


def hourly_stats(df: DataFrame, value: str = "activity") -> DataFrame:
    """Count, mean and population standard deviation of ``value`` per (meter_id, hour)."""
    return df.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"),
    )


def assemble_profiles(stats: DataFrame, mean: str = "mean", stddev: str = "stddev") -> DataFrame:
    """Pivot per-hour statistics into 24-slot ``means`` and ``stddevs`` arrays per meter.

    An hour without statistics is 0.0 in both arrays, like true zero use.
    """
    slots = []
    for h in range(HOURS):
        at_h = F.col("hour") == h
        slots.append(F.max(F.when(at_h, F.col(mean))).alias(f"_m{h}"))
        slots.append(F.max(F.when(at_h, F.col(stddev))).alias(f"_s{h}"))
    pivoted = stats.groupBy("meter_id").agg(*slots)
    zero = F.lit(0.0)
    return pivoted.select(
        "meter_id",
        F.array(*[F.coalesce(F.col(f"_m{h}"), zero) for h in range(HOURS)]).alias("means"),
        F.array(*[F.coalesce(F.col(f"_s{h}"), zero) for h in range(HOURS)]).alias("stddevs"),
    )


def learn_profiles(clean: DataFrame) -> DataFrame:
    """Clean readings to one 24-hour activity profile per meter: meter_id, means, stddevs."""
    return assemble_profiles(hourly_stats(activity_load(clean)))


__all__ = [
    "DEGREE_COLUMNS",
    "activity_load",
    "assemble_profiles",
    "attach_models",
    "complete_models",
    "degree_features",
    "fit_hourly_models",
    "hourly_stats",
    "learn_profiles",
    "model_table",
]
