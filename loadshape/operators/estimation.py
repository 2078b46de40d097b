"""What learned models are used for: filling gaps, forecasting, and telling changed households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions.validity import finite, valid_hour
from loadshape.operators.cleaning import SLOT_KEY
from loadshape.operators.features import GROUP_KEY, with_lags
from loadshape.operators.profiles import WEATHER_COEFFICIENTS, activity_load, models_from_lagged, weather_share
from loadshape.operators.quality import slot_index

WEEK = 7


def profile_drift(clean: DataFrame) -> DataFrame:
    """Distance between the activity profiles of the first and the second half of each meter's history.

    Halves are split by calendar days, the middle day of an odd number going to the second. Each is learned
    as if it were a meter of its own. ``fitted_hours`` counts the hours of day with a fitted model in both.
    Meters with a single day have no row.
    """
    history = Window.partitionBy("meter_id")
    first, last = F.min("read_date").over(history), F.max("read_date").over(history)
    dated = clean.withColumns({"_day": F.datediff("read_date", first), "_days": F.datediff(last, first) + 1})
    later = F.col("_day") >= F.floor(F.col("_days") / 2)
    halves = dated.filter(F.col("_days") > 1).select(
        F.struct("meter_id", later.alias("later")).alias("meter_id"), "read_date", "hour", "reading", "temperature"
    )
    later, fitted = F.col("meter_id.later"), F.col("status") == "fit"
    hours = activity_load(halves).groupBy(F.col("meter_id.meter_id").alias("meter_id"), "hour").agg(
        F.coalesce(F.avg(F.when(~later, F.col("activity"))), F.lit(0.0)).alias("before"),
        F.coalesce(F.avg(F.when(later, F.col("activity"))), F.lit(0.0)).alias("after"),
        (F.coalesce(F.max(fitted & ~later), F.lit(False)) & F.coalesce(F.max(fitted & later), F.lit(False))).alias("fitted"),
    )
    moved = F.col("after") - F.col("before")
    return hours.groupBy("meter_id").agg(
        F.sqrt(F.sum(moved * moved)).alias("distance"), F.sum(F.col("fitted").cast("int")).cast("int").alias("fitted_hours")
    )


def forecast(tests: Column, within: tuple[Column, Column] | None = None) -> Column:
    """Forecasts for test rows in date order, each taking the ones before it for its lags.

    They are kept ``within`` a lowest and a highest load, if given: a model whose lags amplify each other
    would otherwise run away within days.
    """
    start = F.struct(
        F.col("recent.reading").alias("lag1"),
        F.col("recent.lag1").alias("lag2"),
        F.col("recent.lag2").alias("lag3"),
        F.array().cast("array<double>").alias("loads"),
    )

    def step(state: Column, test: Column) -> Column:
        lags = F.col("b_lag1") * state["lag1"] + F.col("b_lag2") * state["lag2"] + F.col("b_lag3") * state["lag3"]
        load = F.when(F.col("status") == "fit", F.col("intercept") + lags + weather_share(test["temperature"]))
        load = F.coalesce(load, F.col("usual"))
        if within:
            load = F.least(F.greatest(load, within[0]), within[1])
        return F.struct(
            load.alias("lag1"),
            state["lag1"].alias("lag2"),
            state["lag2"].alias("lag3"),
            F.concat(state["loads"], F.array(load)).alias("loads"),
        )

    return F.aggregate(tests, start, step, lambda state: state["loads"])


def forecast_backtest(clean: DataFrame) -> DataFrame:
    """Errors of week-ahead forecasts of each meter's last seven days, and of repeating the week before.

    Models are fitted on earlier rows only. Within the week, forecasts stand in for the readings that a
    model's lags would need. Hours without a model are forecast by their mean. Only hours with a reading
    seven days earlier count; meters without one have no row.
    """
    last = F.max("read_date").over(Window.partitionBy("meter_id"))
    rows = clean.select(*SLOT_KEY, "reading", "temperature", F.datediff(last, "read_date").alias("age"))
    earlier, age = F.col("age") >= WEEK, F.col("age")
    test = F.struct("read_date", "reading", "temperature", "age")
    known = {
        "usual": F.avg(F.when(earlier, F.col("reading"))),
        "recent": F.max(F.when(earlier, F.struct("read_date", "reading", "lag1", "lag2"))),
        "week_before": F.map_from_entries(
            F.collect_list(F.when(earlier & (age < 2 * WEEK), F.struct(age - WEEK, "reading")))
        ),
        "tests": F.sort_array(F.collect_list(F.when(~earlier, test))),
    }
    # Lags look back only, so those of earlier rows are the same with the last week present.
    models = models_from_lagged(with_lags(rows), training=earlier, extra=known)
    joined = models.filter(F.col("recent").isNotNull() & (F.size("tests") > 0))
    compared = joined.select(
        "meter_id",
        F.col("tests.reading").alias("reading"),
        forecast(F.col("tests")).alias("load"),
        F.transform("tests", lambda test: F.element_at("week_before", test["age"])).alias("naive"),
    )
    scored = compared.select("meter_id", F.inline(F.arrays_zip("reading", "load", "naive")))
    return scored.filter(F.col("naive").isNotNull()).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(F.col("load") - F.col("reading"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("reading"))).alias("naive_mae"),
    )


def latest_readings(raw: DataFrame) -> DataFrame:
    """For every meter, date and hour its latest whole row, ``clean``, and its latest reading with or without temperature."""
    return raw.filter(valid_hour() & finite("reading")).groupBy(*SLOT_KEY).agg(
        F.max(F.when(finite("temperature"), F.struct("received_at", "reading", "temperature", "station_id"))).alias("clean"),
        F.max(F.struct("received_at", "reading")).alias("latest"),
    )


def fill_missing_readings(slots: DataFrame) -> DataFrame:
    """A reading for every hour from a meter's first to its last day, ``source`` telling 'read' from 'estimated'.

    A finite reading whose temperature is missing still counts as read, but does not feed the models. Other
    missing hours get the meter's mean activity at that hour of day and the weather share of its model. The
    temperature is the mean at the meter's latest station; where none is known, the weather share is left out.
    Hours of day that a meter never reported are estimated as 0.

    ``slots`` come from :func:`latest_readings`. They are read several times, so store them first. Rows that
    were read stay where they are; only the missing hours are looked up and joined.
    """
    clean = slots.filter(F.col("clean").isNotNull()).select(*SLOT_KEY, "clean.reading", "clean.temperature", "clean.station_id")
    usual = activity_load(clean.drop("station_id")).groupBy(*GROUP_KEY).agg(
        F.avg("activity").alias("usual"), *(F.any_value(c).alias(c) for c in WEATHER_COEFFICIENTS), F.collect_list("read_date").alias("dates")
    )
    weather = clean.groupBy("station_id", "read_date", "hour").agg(F.avg("temperature").alias("temperature"))
    meters = clean.groupBy("meter_id").agg(
        F.min("read_date").alias("first"), F.max("read_date").alias("last"), F.max_by("station_id", slot_index()).alias("station_id")
    )
    hours = meters.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(usual, GROUP_KEY, "left")
    absent = F.array_except(F.sequence("first", "last"), F.coalesce("dates", F.array().cast("array<date>")))
    gaps = hours.select(*GROUP_KEY, "station_id", "usual", *WEATHER_COEFFICIENTS, F.explode(absent).alias("read_date"))
    partial = slots.filter(F.col("clean").isNull()).select(*SLOT_KEY, F.col("latest.reading").alias("read"))
    known = gaps.join(partial, SLOT_KEY, "left").join(weather, ["station_id", "read_date", "hour"], "left")
    share = F.when(F.col("temperature").isNotNull(), weather_share()).otherwise(0.0)
    filled = known.select(
        *SLOT_KEY,
        F.coalesce("read", F.col("usual") + share, F.lit(0.0)).alias("reading"),
        "temperature",
        F.when(F.col("read").isNotNull(), "read").otherwise("estimated").alias("source"),
    )
    whole = clean.filter(F.col("read_date").isNotNull()).select(*SLOT_KEY, "reading", "temperature", F.lit("read").alias("source"))
    return whole.unionByName(filled)


def level_and_spread(series: DataFrame) -> DataFrame:
    """Per hour of day, mean and population standard deviation over the meters' own means."""
    means = series.groupBy(*GROUP_KEY).agg(F.avg("reading").alias("level"))
    return means.groupBy("hour").agg(F.avg("level").alias("mean"), F.stddev_pop("level").alias("stddev"))


def compare_series(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Level and spread of real and synthetic load, side by side for each of the 24 hours of day."""
    hours = real.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    for name, series in (("real", real), ("synthetic", synthetic)):
        figures = level_and_spread(series).withColumnsRenamed({"mean": f"{name}_mean", "stddev": f"{name}_stddev"})
        hours = hours.join(figures, "hour", "left")
    return hours
