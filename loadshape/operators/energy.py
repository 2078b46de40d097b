"""Energy and load reports over clean readings.

Inputs are the clean rows of the feed (one row per meter, date and hour; see
``loadshape.operators.cleaning``). Every report is a grouped aggregate or a
window keyed on meters, stations or dates; aggregates are combined partially
before the shuffle, so a busy station or day costs no more than its share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions.validity import clean_tariff, finite, month_start, valid_hour
from loadshape.operators.features import cold, cooling, heating

HOURS = 24


def daily_energy(clean: DataFrame) -> DataFrame:
    """Energy per meter and day with the number of hours behind it and a completeness flag."""
    return (
        clean.groupBy("meter_id", "read_date")
        .agg(F.sum("reading").alias("energy"), F.count(F.lit(1)).cast("int").alias("n_hours"))
        .withColumn("complete", F.col("n_hours") == HOURS)
    )


def monthly_energy(clean: DataFrame) -> DataFrame:
    """Energy per meter and calendar month, compared with the meter's previous reported month."""
    monthly = clean.groupBy("meter_id", month_start().alias("month")).agg(
        F.sum("reading").alias("energy"), F.count(F.lit(1)).cast("long").alias("n_hours")
    )
    prev = F.lag("energy").over(Window.partitionBy("meter_id").orderBy("month"))
    return monthly.withColumn("prev_energy", prev).withColumn("change", F.col("energy") - F.col("prev_energy"))


def station_hourly_load(clean: DataFrame) -> DataFrame:
    """Total, reporting meters, mean per meter and mean temperature per station and hour.

    A meter has at most one clean row per date and hour, so the meters of a
    (station, date, hour) group are its row count; no distinct aggregate is needed.
    """
    return (
        clean.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "read_date", "hour")
        .agg(
            F.sum("reading").alias("total"),
            F.count(F.lit(1)).cast("long").alias("meters"),
            F.avg("temperature").alias("temperature"),
        )
        .select("station_id", "read_date", "hour", "total", "meters",
                (F.col("total") / F.col("meters")).alias("mean_load"), "temperature")
    )


def day_type(date_col: str = "read_date") -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    return F.when(F.dayofweek(date_col).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def station_load_profile(clean: DataFrame) -> DataFrame:
    """Mean 24-hour load shape per station, weekdays and weekends apart."""
    return (
        clean.filter(F.col("station_id").isNotNull())
        .withColumn("day_type", day_type())
        .groupBy("station_id", "day_type", "hour")
        .agg(
            F.avg("reading").alias("mean_load"),
            F.count(F.lit(1)).cast("long").alias("p_rows"),
            F.countDistinct("meter_id").cast("long").alias("meters"),
        )
    )


def degree_days(raw: DataFrame) -> DataFrame:
    """Daily cooling, heating and cold degree-days per station from the attached temperatures.

    The station temperature of an hour is the mean finite temperature of its
    rows (hour 0-23, station known); a day's degree-days sum over its hours / 24.
    """
    hourly = (
        raw.filter(valid_hour() & F.col("station_id").isNotNull() & finite("temperature"))
        .groupBy("station_id", "read_date", "hour")
        .agg(F.avg("temperature").alias("t"))
    )
    t = F.col("t")
    return hourly.groupBy("station_id", "read_date").agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        (F.sum(cooling(t)) / HOURS).alias("cooling_dd"),
        (F.sum(heating(t)) / HOURS).alias("heating_dd"),
        (F.sum(cold(t)) / HOURS).alias("cold_dd"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
    )


def temperature_bin(col: str = "temperature") -> Column:
    """Whole-degree bin: floor of the temperature as an integer (-0.5 falls in -1)."""
    return F.floor(F.col(col)).cast("int")


def temperature_response_curve(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean load by climate zone, hour of day and whole-degree temperature bin."""
    zones = stations.select("station_id", "climate_zone")
    return (
        clean.join(zones, "station_id", "inner")
        .groupBy("climate_zone", "hour", temperature_bin().alias("bin"))
        .agg(F.avg("reading").alias("mean_load"), F.count(F.lit(1)).cast("long").alias("n"))
    )


def meter_temperature_curve(clean: DataFrame) -> DataFrame:
    """Count, mean, min and max reading per meter and whole-degree temperature bin."""
    return clean.groupBy("meter_id", temperature_bin().alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def daily_peak_to_average(clean: DataFrame) -> DataFrame:
    """Peak hour (earliest on ties), peak load and peak-to-average ratio of complete meter-days."""
    days = clean.groupBy("meter_id", "read_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("reading").alias("_energy"),
        F.max(F.struct(F.col("reading"), (-F.col("hour")).alias("neg_hour"))).alias("_peak"),
    )
    day_mean = F.col("_energy") / HOURS
    return days.filter(F.col("_n") == HOURS).select(
        "meter_id",
        "read_date",
        (-F.col("_peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_peak.reading").alias("peak"),
        day_mean.alias("day_mean"),
        F.when(day_mean > 0, F.col("_peak.reading") / day_mean).alias("ratio"),
    )


# Readings are summed as decimals with this many places where the sums are ranked, so
# that equal totals tie exactly whatever order the partial sums are combined in.
EXACT_SUM = "decimal(38,9)"


def exact_sum(col: str) -> Column:
    """Order-independent sum of a double column, returned as a double.

    Values too large for the decimal type are added as doubles, so none leaves the total.
    """
    exact = F.col(col).try_cast(EXACT_SUM)
    beyond = F.sum(F.when(exact.isNull(), F.col(col)))
    return F.coalesce(F.sum(exact).cast("double") + beyond, F.sum(exact).cast("double"), beyond)


def meter_energy(clean: DataFrame) -> DataFrame:
    return clean.groupBy("meter_id").agg(exact_sum("reading").alias("energy"))


def top_consumers(clean: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest energy users of each registry station (ties: smaller meter_id first).

    Spark keeps only the top ``k`` rows per station on each partition before
    the window's shuffle, so a busy station sends ``k`` rows per partition.
    """
    energy = meter_energy(clean).join(registry.select("meter_id", "station_id"), "meter_id", "inner")
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("energy"), "meter_id"))
    return (
        energy.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("station_id", F.col("rank").cast("int").alias("rank"), "meter_id", "energy")
    )


def load_duration_curve(clean: DataFrame) -> DataFrame:
    """Each station's hourly totals ranked from highest to lowest, with rank / slots as share."""
    totals = (
        clean.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "read_date", "hour")
        .agg(exact_sum("reading").alias("total"))
    )
    by_station = Window.partitionBy("station_id")
    rank = F.row_number().over(by_station.orderBy(F.desc("total"), "read_date", "hour"))
    slots = F.count(F.lit(1)).over(by_station)
    return totals.select(
        "station_id",
        rank.cast("long").alias("rank"),
        "read_date",
        "hour",
        "total",
        (rank / slots).alias("share"),
    )


def energy_rollup(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Energy, rows and meters by climate zone, station and month with zone and station subtotals.

    Readings are summed per meter first, so that only these sums are joined and repeated for the subtotals.
    """
    sums = clean.groupBy("station_id", month_start().alias("month"), "meter_id").agg(
        F.sum("reading").alias("energy"), F.count(F.lit(1)).alias("n")
    )
    zoned = sums.join(stations.select("station_id", "climate_zone"), "station_id", "inner")
    return zoned.rollup("climate_zone", "station_id", "month").agg(
        F.sum("energy").alias("energy"),
        F.sum("n").alias("n"),
        F.countDistinct("meter_id").cast("long").alias("meters"),
    ).select("climate_zone", "station_id", "month", "energy", "n", "meters")


def tariff_premise_cube(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy, meters and rows for every combination of tariff and premise, with all subtotals.

    Readings are summed per meter before the join, so the subtotals work on one row per meter.
    """
    reg = registry.select(
        "meter_id", F.coalesce(clean_tariff("tariff"), F.lit("unknown")).alias("tariff"), "premise"
    )
    sums = clean.groupBy("meter_id").agg(F.sum("reading").alias("energy"), F.count(F.lit(1)).alias("rows"))
    return (
        sums.join(reg, "meter_id", "inner")
        .cube("tariff", "premise")
        .agg(
            F.sum("energy").alias("energy"),
            F.countDistinct("meter_id").cast("long").alias("meters"),
            F.sum("rows").alias("rows"),
        )
        .select("tariff", "premise", "energy", "meters", "rows")
    )


def rolling_weekly_mean(clean: DataFrame) -> DataFrame:
    """Trailing seven-day mean of each meter's reading at the same hour (missing days not filled)."""
    w = Window.partitionBy("meter_id", "hour").orderBy(F.unix_date("read_date")).rangeBetween(-6, 0)
    return clean.select(
        "meter_id",
        "read_date",
        "hour",
        "reading",
        F.avg("reading").over(w).alias("week_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def lag_autocorrelation(clean: DataFrame, min_rows: int = 10) -> DataFrame:
    """Pearson correlation of each reading with the previous row's at the same meter and hour."""
    w = Window.partitionBy("meter_id", "hour").orderBy("read_date")
    pairs = clean.withColumn("prev", F.lag("reading").over(w))
    stats = pairs.groupBy("meter_id", "hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_pop("reading", "prev").alias("_c"),
        F.var_pop(F.when(F.col("prev").isNotNull(), F.col("reading"))).alias("_vy"),
        F.var_pop("prev").alias("_vx"),
    )
    ok = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.filter(F.col("_n") >= min_rows).select(
        "meter_id",
        "hour",
        (F.col("_n") - 1).cast("long").alias("pairs"),
        F.when(ok, F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("autocorr"),
    )


def approx_station_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hourly load per station and hour of day.

    ``percentile_approx`` returns readings of the group whose rank is within
    ``n / accuracy`` of the exact one, from mergeable sketches.
    """
    q = F.percentile_approx("reading", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "hour")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select("station_id", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_distinct_meters(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters reporting per station and day (HyperLogLog++)."""
    rows = raw.filter(valid_hour() & finite("reading") & F.col("station_id").isNotNull())
    return rows.groupBy("station_id", "read_date").agg(
        F.approx_count_distinct("meter_id", rsd).cast("long").alias("meters")
    )


def meter_day_shapes(clean: DataFrame) -> DataFrame:
    """Complete meter-days with positive energy as 24 hourly shares of the day's energy."""
    slots = [F.max(F.when(F.col("hour") == h, F.col("reading"))).alias(f"_h{h}") for h in range(HOURS)]
    days = clean.groupBy("meter_id", "read_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reading").alias("energy"), *slots
    )
    keep = (F.col("_n") == HOURS) & (F.col("energy") > 0)
    return days.filter(keep).select(
        "meter_id",
        "read_date",
        "energy",
        F.array(*[F.col(f"_h{h}") / F.col("energy") for h in range(HOURS)]).alias("shares"),
    )


def temperature_conflicts(raw: DataFrame) -> DataFrame:
    """Station hours whose rows carry more than one distinct finite temperature."""
    rows = raw.filter(valid_hour() & F.col("station_id").isNotNull() & finite("temperature"))
    grouped = rows.groupBy("station_id", "read_date", "hour").agg(
        F.countDistinct("temperature").cast("int").alias("values"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    return grouped.filter(F.col("values") > 1)


def estimated_share(clean: DataFrame) -> DataFrame:
    """Per meter and month: rows, estimated ('E') rows, rows without a flag, and the estimated share."""
    return (
        clean.groupBy("meter_id", month_start().alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.sum(F.when(F.col("flag") == "E", 1).otherwise(0)).cast("long").alias("estimated"),
            F.sum(F.when(F.col("flag").isNull(), 1).otherwise(0)).cast("long").alias("unknown"),
        )
        .withColumn("share", F.col("estimated") / F.col("rows"))
    )


def daily_mean_load(clean: DataFrame) -> DataFrame:
    """Every clean row with its meter's mean reading and hour count for that day."""
    w = Window.partitionBy("meter_id", "read_date")
    return clean.select(
        "meter_id",
        "read_date",
        "hour",
        "reading",
        F.avg("reading").over(w).alias("day_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_hours"),
    )


def check_ratio(ratio: float) -> float:
    if ratio is None or not math.isfinite(ratio) or ratio < 0:
        raise ValueError(f"peak ratio must be a finite number >= 0, got {ratio!r}")
    return float(ratio)


def scaled_peak(value: Column, day_mean: Column, ratio: float) -> Column:
    """``m + (value - m) * ratio`` where value exceeds the day mean ``m``; other hours unchanged."""
    return F.when(value > day_mean, day_mean + (value - day_mean) * F.lit(ratio)).otherwise(value)


def scale_peaks(df: DataFrame, ratio: float, value: str = "reading", out: str = "scaled") -> DataFrame:
    """Scale every hour's excess over its meter's daily mean by ``ratio`` (0 shaves, 1 keeps, >1 sharpens)."""
    ratio = check_ratio(ratio)
    m = F.avg(value).over(Window.partitionBy("meter_id", "read_date"))
    return df.withColumn(out, scaled_peak(F.col(value), m, ratio))


def peak_shaving_impact(clean: DataFrame, ratio: float) -> DataFrame:
    """Per meter-day: energy and peak before and after scaling peaks by ``ratio``."""
    scaled = scale_peaks(clean, ratio)
    return scaled.groupBy("meter_id", "read_date").agg(
        F.sum("reading").alias("energy_before"),
        F.sum("scaled").alias("energy_after"),
        F.max("reading").alias("peak_before"),
        F.max("scaled").alias("peak_after"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def series_minimum(clean: DataFrame) -> DataFrame:
    """Every clean row with x0, its meter's lowest temperature over the whole history."""
    x0 = F.min("temperature").over(Window.partitionBy("meter_id"))
    return clean.select("meter_id", "read_date", "hour", "temperature", x0.alias("x0"))


def weather_normalized_daily_energy(activity: DataFrame) -> DataFrame:
    """Split each meter-day's energy into fitted weather-driven and activity parts.

    ``activity`` is the output of ``profiles.activity_load``.
    """
    return activity.groupBy("meter_id", "read_date").agg(
        F.sum("reading").alias("energy"),
        F.sum(F.col("reading") - F.col("activity")).alias("weather_energy"),
        F.sum("activity").alias("activity_energy"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def enriched_readings(clean: DataFrame, registry: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean readings with registry (feeder, premise, normalised tariff) and station attributes."""
    reg = registry.select("meter_id", "feeder", "premise", clean_tariff("tariff").alias("tariff"))
    st = stations.select("station_id", F.col("name").alias("station_name"), "climate_zone")
    return (
        clean.join(reg, "meter_id", "left")
        .join(st, "station_id", "left")
        .select("meter_id", "read_date", "hour", "reading", "temperature", "station_id", "feeder", "premise",
                "tariff", "station_name", "climate_zone")
    )




def feeder_peak_load_factor(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Per distribution feeder and day: the hour of the feeder's peak total load and the load factor.

    The feeder of a meter comes from the registry (unregistered meters are
    left out). Hourly totals are exact decimal sums, so equal totals tie
    exactly; the earliest hour wins a tie. ``load_factor`` is the day's mean
    hourly total over the peak, null when the peak is not positive.
    """
    feeders = registry.select("meter_id", "feeder")
    hourly = clean.join(feeders, "meter_id", "inner").groupBy("feeder", "read_date", "hour").agg(
        exact_sum("reading").alias("total"), F.count(F.lit(1)).cast("long").alias("meters")
    )
    days = hourly.groupBy("feeder", "read_date").agg(
        F.max(F.struct(F.col("total"), (-F.col("hour")).alias("neg_hour"), F.col("meters"))).alias("_peak"),
        F.sum("total").alias("day_energy"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )
    peak = F.col("_peak.total")
    return days.select(
        "feeder",
        "read_date",
        (-F.col("_peak.neg_hour")).cast("int").alias("peak_hour"),
        peak.alias("peak_total"),
        F.col("_peak.meters").alias("peak_meters"),
        "day_energy",
        "hours",
        F.when(peak > 0, F.col("day_energy") / F.lit(HOURS) / peak).alias("load_factor"),
    )


def feeder_coincident_peak(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Each meter's share of its feeder's load in the feeder's peak hour of the day.

    Totals within one part in 10^9 of the day's largest tie with it; the earliest hour wins. Meters without
    a reading in that hour, or without a registry entry, have no row. ``share`` is null unless the peak is positive.
    """
    rows = clean.join(registry.select("meter_id", "feeder"), "meter_id", "inner")
    hourly = rows.groupBy("feeder", "read_date", "hour").agg(exact_sum("reading").alias("total"))
    days = hourly.groupBy("feeder", "read_date").agg(F.sort_array(F.collect_list(F.struct("hour", "total"))).alias("hours"))
    largest = F.array_max("hours.total")
    near = F.filter("hours", lambda h: h["total"] >= largest - F.abs(largest) * 1e-9)
    peaks = days.select("feeder", "read_date", F.get(near, 0).alias("peak"))
    peaks = peaks.select("feeder", "read_date", F.col("peak.hour").alias("hour"), F.col("peak.total").alias("feeder_peak"))
    return rows.join(peaks, ["feeder", "read_date", "hour"], "inner").select(
        "meter_id",
        "read_date",
        "feeder",
        "hour",
        F.col("reading").alias("load"),
        "feeder_peak",
        F.when(F.col("feeder_peak") > 0, F.col("reading") / F.col("feeder_peak")).alias("share"),
    )


def tariff_hours(periods: DataFrame) -> DataFrame:
    """The period that each tariff prices each hour of day in: ``tariff_key``, ``hour``, ``period``.

    A span ends before its ``end_hour``, runs past midnight if it starts after that, and covers the whole
    day if both are equal. Of overlapping spans the one with the smallest id counts.
    """
    start, end = F.col("start_hour"), F.col("end_hour")
    length = F.when(end == start, HOURS).otherwise(F.pmod(end - start, F.lit(HOURS)))
    length = F.when((start == 0) & (end == HOURS), HOURS).otherwise(length)
    hours = F.explode(F.transform(F.sequence(F.lit(0), length - 1), lambda i: (start + i) % HOURS)).alias("hour")
    return (
        periods.select(tariff_key("tariff").alias("tariff_key"), "period_id", "period", hours)
        .groupBy("tariff_key", "hour")
        .agg(F.min_by("period", "period_id").alias("period"))
    )


def tariff_key(column: str) -> Column:
    """A free-typed tariff name in lower case without surrounding white space, no-break space included."""
    return F.lower(F.regexp_replace(column, r"^[\s\x{A0}]+|[\s\x{A0}]+$", ""))


def tariff_time_of_use_split(clean: DataFrame, registry: DataFrame, periods: DataFrame) -> DataFrame:
    """Each registered meter's monthly energy by the periods of its tariff.

    Hours that no period covers, and meters without a tariff, count as ``undefined``. Readings are summed per
    meter, month and hour of day before anything is joined.
    """
    month = F.trunc("read_date", "month").alias("month")
    by_hour = clean.groupBy("meter_id", month, "hour").agg(F.sum("reading").alias("energy"), F.count("*").alias("n_hours"))
    tariffs = registry.select("meter_id", tariff_key("tariff").alias("tariff_key"))
    return (
        by_hour.join(tariffs, "meter_id")
        .join(tariff_hours(periods), ["tariff_key", "hour"], "left")
        .groupBy("meter_id", "month", F.coalesce("period", F.lit("undefined")).alias("period"))
        .agg(F.sum("energy").alias("energy"), F.sum("n_hours").alias("n_hours"))
    )
