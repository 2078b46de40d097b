"""Reports on the per meter-hour load models: status, sensitivity, fit quality, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.operators.features import GROUP_KEY, LAG_COLUMNS
from loadshape.operators.profiles import activity_load, predicted_load, readings_with_models
from loadshape.operators.selection import rank_within

HOURS = 24


def model_status_summary(models: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry station and model status: number of meter-hour groups and of meters.

    Meters missing from the registry form the group with a null station.
    """
    reg = registry.select("meter_id", "station_id")
    return (
        models.join(reg, "meter_id", "left")
        .groupBy("station_id", "status")
        .agg(F.count(F.lit(1)).cast("long").alias("groups"), F.countDistinct("meter_id").cast("long").alias("meters"))
    )


def weather_sensitivity(models: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean fitted weather coefficients per registered meter, ranked by cooling within its station.

    ``cooling_rank`` is 1 + the number of meters of the station with a
    strictly larger mean cooling coefficient (ties share a rank); it is
    computed without sorting a station in one task (see ``rank_within``).
    """
    fitted = models.filter(F.col("status") == "fit").groupBy("meter_id").agg(
        F.count(F.lit(1)).cast("int").alias("fit_hours"),
        F.avg("b_cooling").alias("mean_cooling"),
        F.avg("b_heating").alias("mean_heating"),
        F.avg("b_cold").alias("mean_cold"),
    )
    joined = fitted.join(registry.select("meter_id", "station_id"), "meter_id", "inner")
    ranked = rank_within(joined, "station_id", "mean_cooling", "cooling_rank")
    return ranked.select(
        "meter_id", "station_id", "fit_hours", "mean_cooling", "mean_heating", "mean_cold",
        F.col("cooling_rank").cast("int").alias("cooling_rank"),
    )


def _design_with_models(clean: DataFrame) -> DataFrame:
    """Design rows (three predecessors) of fitted groups with their prediction, in one pass over the rows."""
    rows = readings_with_models(clean, keep=LAG_COLUMNS)
    design = rows.filter((F.col("status") == "fit") & F.col("lag3").isNotNull())
    return design.withColumn("predicted", predicted_load(*LAG_COLUMNS)).withColumn(
        "residual", F.col("reading") - F.col("predicted")
    )


def fitted_readings(clean: DataFrame) -> DataFrame:
    """One-step-ahead prediction and residual of each design row of a fitted meter-hour model."""
    return _design_with_models(clean).select("meter_id", "read_date", "hour", "reading", "predicted", "residual")


def model_fit_quality(clean: DataFrame) -> DataFrame:
    """RMSE and R^2 of every fitted meter-hour model on its own design rows (R^2 null for constant readings)."""
    scored = _design_with_models(clean)
    stats = scored.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_obs"),
        F.avg(F.col("residual") * F.col("residual")).alias("_mse"),
        F.var_pop("reading").alias("_var"),
    )
    return stats.select(
        *GROUP_KEY, "n_obs", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def activity_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose activity lies more than ``threshold`` population stddevs from their meter-hour mean."""
    act = activity_load(clean)
    w = Window.partitionBy(*GROUP_KEY)
    scored = act.withColumn("_mean", F.avg("activity").over(w)).withColumn("_sd", F.stddev_pop("activity").over(w))
    dev = F.col("activity") - F.col("_mean")
    return scored.filter((F.col("_sd") > 0) & (F.abs(dev) > F.lit(threshold) * F.col("_sd"))).select(
        "meter_id", "read_date", "hour", "reading", "activity", (dev / F.col("_sd")).alias("z")
    )


def profile_peak_hours(profiles: DataFrame, key: str = "profile_id") -> DataFrame:
    """Peak hour (smallest on ties), peak mean, daily mean and peak-to-mean ratio of each profile."""
    means = F.col("means")
    peak = F.array_max(means)
    day_mean = F.aggregate(means, F.lit(0.0), lambda acc, x: acc + x) / F.size(means)
    return profiles.select(
        key,
        (F.array_position(means, peak) - 1).cast("int").alias("peak_hour"),
        peak.alias("peak"),
        day_mean.alias("day_mean"),
    ).withColumn("peak_ratio", F.when(F.col("day_mean") > 0, F.col("peak") / F.col("day_mean")))
