"""Feed quality and coverage reports.

Some reports read the raw feed (repeats, corrections, late rows); the
others read the clean rows (one per meter, date and hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions.validity import finite, lateness_hours, valid_hour, valid_reading_row
from loadshape.operators.selection import MICROSECOND_LEVELS, bucket, lower_medians

HOURS = 24


def _count_if(cond: Column, weight: Column | None = None) -> Column:
    w = weight if weight is not None else F.lit(1)
    return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("long")


def reading_quality_report(raw: DataFrame) -> DataFrame:
    """Per meter: rows, exact repeats, keys, corrected keys and counts of invalid or late rows.

    Identical rows are first collapsed with a count (nulls compare equal), so
    a heavily re-sent key shrinks on the map side; per-key and per-meter
    figures are then sums over the collapsed rows.
    """
    flags = {
        "_null_reading": F.col("reading").isNull(),
        "_nan_reading": F.col("reading").isNotNull() & ~finite("reading"),
        "_negative": F.col("reading") < 0,
        "_null_temp": F.col("temperature").isNull(),
        "_bad_hour": ~valid_hour(),
        "_late": lateness_hours() > 24,
        "_valid": valid_reading_row(),
    }
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = distinct_rows.select(
        "meter_id", "read_date", "hour", "reading", "_copies",
        *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()],
    )
    c = F.col("_copies")
    per_key = flagged.groupBy("meter_id", "read_date", "hour").agg(
        F.sum(c).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.size(F.collect_set(F.when(F.col("_valid"), F.col("reading")))).alias("_versions"),
        *[_count_if(F.col(n), c).alias(n) for n in flags if n != "_valid"],
    )
    return per_key.groupBy("meter_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("long").alias("exact_repeats"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        _count_if(F.col("_versions") > 1).alias("corrected_keys"),
        F.sum("_null_reading").cast("long").alias("null_reading"),
        F.sum("_nan_reading").cast("long").alias("nan_reading"),
        F.sum("_negative").cast("long").alias("negative_reading"),
        F.sum("_null_temp").cast("long").alias("null_temperature"),
        F.sum("_bad_hour").cast("long").alias("bad_hour"),
        F.sum("_late").cast("long").alias("late"),
    )


def conflicting_readings(raw: DataFrame) -> DataFrame:
    """Keys delivered with two or more distinct valid readings, first and final version."""
    valid = raw.filter(valid_reading_row())
    grouped = valid.groupBy("meter_id", "read_date", "hour").agg(
        F.size(F.collect_set("reading")).cast("int").alias("versions"),
        F.min(F.struct("received_at", "reading")).alias("_first"),
        F.max(F.struct("received_at", "reading")).alias("_last"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        "meter_id",
        "read_date",
        "hour",
        "versions",
        F.col("_first.reading").alias("first_reading"),
        F.col("_last.reading").alias("final_reading"),
        F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per reading date: rows, rows over 1 and 7 days late, largest and lower-median lateness in hours.

    The lower median (element ceil(rows / 2) in ascending order) is exact; it
    is selected by radix passes over the lateness in microseconds rather than
    by sorting each date's rows in one task.
    """
    end_micros = (F.unix_date("read_date").cast("long") * 86400 + (F.col("hour").cast("long") + 1) * 3600) * 1_000_000
    late = raw.select("read_date", (F.unix_micros("received_at") - end_micros).alias("late_us"))
    hours = F.col("late_us") / F.lit(3.6e9)
    counts = late.groupBy("read_date", bucket(F.col("late_us"), MICROSECOND_LEVELS[0]).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(hours > 24).alias("late_1d"),
        _count_if(hours > 24 * 7).alias("late_7d"),
        F.max(hours).alias("max_lateness_hours"),
    )
    date = Window.partitionBy("read_date")
    totals = {name: F.sum(name).over(date) for name in ("late_1d", "late_7d")}
    totals |= {"rows": F.sum("n").over(date), "max_lateness_hours": F.max("max_lateness_hours").over(date)}
    return lower_medians(counts.withColumns(totals), late, "read_date", "late_us").select(
        "read_date", "rows", "late_1d", "late_7d", "max_lateness_hours",
        (F.col("late_us") / F.lit(3.6e9)).alias("median_lateness_hours"),
    )


def missing_hours(valid: DataFrame) -> DataFrame:
    """Present and missing hours per meter and date of its history, days without rows included.

    Repeats and corrections count once, so ``valid`` may be the feed's valid rows as they came. Each meter-day
    shrinks to one bit per hour before it is shuffled, and the days without rows are those before the meter's next one.
    """
    hours = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour")))
    days = valid.filter(F.col("read_date").isNotNull()).groupBy("meter_id", "read_date").agg(F.bit_count(hours).alias("_p"))
    following = F.lead("read_date").over(Window.partitionBy("meter_id").orderBy("read_date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("read_date"))
    calendar = days.withColumn("_last", last).select(
        "meter_id", F.col("read_date").alias("_day"), "_p", F.explode(F.sequence("read_date", "_last")).alias("read_date")
    )
    p = F.when(F.col("read_date") == F.col("_day"), F.col("_p")).otherwise(0).cast("int")
    return calendar.select("meter_id", "read_date", p.alias("present"), (F.lit(HOURS) - p).alias("missing"))


def slot_index(date_col: str = "read_date", hour_col: str = "hour") -> Column:
    """Hours since 1970-01-01 00:00 of a (date, hour) slot."""
    return F.unix_date(F.col(date_col)).cast("long") * HOURS + F.col(hour_col).cast("long")


def slot_timestamp(slot: Column) -> Column:
    """The local timestamp (without zone) at which an hour slot starts."""
    day = F.date_from_unix_date(F.floor(slot / HOURS).cast("int"))
    hour = (slot - F.floor(slot / HOURS) * HOURS).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def outage_intervals(clean: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hour slots without a clean row, within each meter's span."""
    slots = clean.select("meter_id", slot_index().alias("s"))
    nxt = F.lead("s").over(Window.partitionBy("meter_id").orderBy("s"))
    gaps = slots.withColumn("next_s", nxt).filter(F.col("next_s") - F.col("s") - 1 >= min_hours)
    return gaps.select(
        "meter_id",
        slot_timestamp(F.col("s") + 1).alias("gap_start"),
        slot_timestamp(F.col("next_s") - 1).alias("gap_end"),
        (F.col("next_s") - F.col("s") - 1).cast("int").alias("hours"),
    )


def meter_coverage(clean: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per meter: first and last day, span, days and hours reported, completeness, model-eligible hours."""
    by_day = clean.groupBy("meter_id", "read_date").agg(F.count(F.lit(1)).alias("_h"))
    days = by_day.groupBy("meter_id").agg(
        F.min("read_date").alias("first_date"),
        F.max("read_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("_h").cast("long").alias("hours"),
    )
    by_hour = clean.groupBy("meter_id", "hour").agg(F.count(F.lit(1)).alias("_n"))
    model_hours = by_hour.groupBy("meter_id").agg(_count_if(F.col("_n") >= min_rows).cast("int").alias("model_hours"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return days.join(model_hours, "meter_id", "inner").select(
        "meter_id", "first_date", "last_date", span.alias("span_days"), "days", "hours",
        (F.col("hours") / (F.lit(HOURS) * span)).alias("completeness"), "model_hours",
    )


def orphan_readings(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Meters that send rows but are missing from the registry: row count and date range.

    Rows are summarised per meter first, so the anti-join compares one row per meter.
    """
    per_meter = raw.groupBy("meter_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("read_date").alias("first_date"),
        F.max("read_date").alias("last_date"),
    )
    return per_meter.join(registry.select("meter_id"), "meter_id", "left_anti")


def silent_meters(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered meters without a single valid feed row."""
    reporting = raw.filter(valid_reading_row()).select("meter_id").distinct()
    return registry.join(reporting, "meter_id", "left_anti").select(
        "meter_id", "station_id", "install_date", "removed_date"
    )


def readings_outside_service(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean rows dated before the meter's installation or after its removal."""
    reg = registry.select("meter_id", "install_date", "removed_date")
    problem = (
        F.when(F.col("read_date") < F.col("install_date"), F.lit("before_install"))
        .when(F.col("removed_date").isNotNull() & (F.col("read_date") > F.col("removed_date")), F.lit("after_removal"))
    )
    return (
        clean.join(reg, "meter_id", "inner")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("meter_id", "read_date", "hour", "install_date", "removed_date", "problem")
    )


def temperature_trace_summary(traces: DataFrame) -> DataFrame:
    """Per trace: length, null entries, range and mean, whole days, usability and last date."""
    temps = F.col("temps")
    present = F.filter(temps, lambda x: x.isNotNull())
    length = F.size(temps)
    n_present = F.size(present)
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    nulls = (length - n_present).cast("int")
    return traces.select(
        "trace_id",
        length.cast("int").alias("length"),
        nulls.alias("nulls"),
        F.array_min(present).alias("min_temp"),
        F.array_max(present).alias("max_temp"),
        F.when(n_present > 0, total / n_present).alias("mean_temp"),
        (length % HOURS == 0).alias("whole_days"),
        ((nulls == 0) & (length > 0)).alias("usable"),
        F.date_add("start_date", F.floor((length - 1) / HOURS).cast("int")).alias("end_date"),
    )
