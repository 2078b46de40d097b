"""Report jobs over the hourly feed, the registry and the stations.

Each job reads its input tables from a folder (one ``<table>.parquet`` per
table) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape.operators import cycles, energy, estimation, levels, models, profiles, quality, reconciliation, sketches, weather
from loadshape.operators.cleaning import valid_rows
from loadshape.plans.common import STATION_COLUMNS, clean_from_folder, publish
from loadshape.session import fresh_path
from loadshape.sources import tables, versions
from loadshape.sources.profiles import read_activity_profiles as stored_profiles

# Peak ratio used by the peak-scaling reports: sharpen each day's excess over its mean by half.
DEFAULT_RATIO = 1.5


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per meter and day."""
    return energy.daily_energy(clean_from_folder(spark, folder))


def monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per meter and month with the change from the previous reported month."""
    return energy.monthly_energy(clean_from_folder(spark, folder))


def station_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load per station and hour."""
    return energy.station_hourly_load(clean_from_folder(spark, folder, STATION_COLUMNS))


def station_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 24-hour load shape per station for weekdays and weekends."""
    return energy.station_load_profile(clean_from_folder(spark, folder, STATION_COLUMNS))


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily degree-days per station."""
    return energy.degree_days(tables.meter_readings(spark, folder))


def temperature_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load by climate zone, hour and temperature bin."""
    return energy.temperature_response_curve(clean_from_folder(spark, folder, STATION_COLUMNS), tables.weather_stations(spark, folder))


def meter_temperature_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per meter and temperature bin."""
    return energy.meter_temperature_curve(clean_from_folder(spark, folder))


def daily_peak_to_average(spark: SparkSession, folder: str) -> DataFrame:
    """Peakiness of each complete meter-day."""
    return energy.daily_peak_to_average(clean_from_folder(spark, folder))


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest energy users per station."""
    return energy.top_consumers(clean_from_folder(spark, folder), tables.meter_registry(spark, folder))


def load_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Load duration curve of each station."""
    return energy.load_duration_curve(clean_from_folder(spark, folder, STATION_COLUMNS))


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Energy by zone, station and month with subtotals."""
    return energy.energy_rollup(clean_from_folder(spark, folder, STATION_COLUMNS), tables.weather_stations(spark, folder))


def tariff_premise_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Energy by tariff and premise with all subtotals."""
    return energy.tariff_premise_cube(clean_from_folder(spark, folder), tables.meter_registry(spark, folder))


def rolling_weekly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day mean per meter and hour."""
    return energy.rolling_weekly_mean(clean_from_folder(spark, folder))


def lag_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-one autocorrelation per meter and hour."""
    return energy.lag_autocorrelation(clean_from_folder(spark, folder))


def approx_station_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate load percentiles per station and hour."""
    return energy.approx_station_quantiles(clean_from_folder(spark, folder, STATION_COLUMNS))


def approx_distinct_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate reporting meters per station and day."""
    return energy.approx_distinct_meters(tables.meter_readings(spark, folder))


def meter_day_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly shares of each complete meter-day."""
    return energy.meter_day_shapes(clean_from_folder(spark, folder))


def temperature_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station hours with conflicting attached temperatures."""
    return energy.temperature_conflicts(tables.meter_readings(spark, folder))


def estimated_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of estimated readings per meter and month."""
    return energy.estimated_share(clean_from_folder(spark, folder, ["reading", "flag"]))


def daily_mean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading with its meter-day mean."""
    return energy.daily_mean_load(clean_from_folder(spark, folder))


def scale_peaks(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Each clean reading with its peak-scaled value."""
    clean = clean_from_folder(spark, folder)
    return energy.scale_peaks(clean, ratio).select("meter_id", "read_date", "hour", "reading", "scaled")


def peak_shaving_impact(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Energy and peak per meter-day before and after peak scaling."""
    return energy.peak_shaving_impact(clean_from_folder(spark, folder), ratio)


def series_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading with its meter's lowest temperature."""
    return energy.series_minimum(clean_from_folder(spark, folder))


def weather_normalized_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter-day's energy split into weather-driven and activity parts."""
    return energy.weather_normalized_daily_energy(profiles.activity_load(clean_from_folder(spark, folder, by_meter=True)))


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with registry and station attributes, published partitioned by date."""
    df = energy.enriched_readings(
        clean_from_folder(spark, folder, STATION_COLUMNS), tables.meter_registry(spark, folder), tables.weather_stations(spark, folder)
    )
    return publish(df, fresh_path(spark, "enriched_readings"), partition_by=["read_date"])


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How dirty each meter's raw feed is."""
    return quality.reading_quality_report(tables.meter_readings(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered with several distinct valid readings."""
    return quality.conflicting_readings(tables.meter_readings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per reading date."""
    return quality.late_arrivals(tables.meter_readings(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Present and missing hours per meter and day of its history."""
    return quality.missing_hours(valid_rows(tables.meter_readings(spark, folder)))


def outage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more hours without a clean reading."""
    return quality.outage_intervals(clean_from_folder(spark, folder))


def meter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each meter's reporting history."""
    return quality.meter_coverage(clean_from_folder(spark, folder))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Meters sending rows without a registry entry."""
    return quality.orphan_readings(tables.meter_readings(spark, folder), tables.meter_registry(spark, folder))


def silent_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Registered meters without a valid row."""
    return quality.silent_meters(tables.meter_readings(spark, folder), tables.meter_registry(spark, folder))


def readings_outside_service(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings outside the meter's service period."""
    return quality.readings_outside_service(clean_from_folder(spark, folder), tables.meter_registry(spark, folder))


def temperature_trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of every temperature trace."""
    return quality.temperature_trace_summary(tables.temperature_traces(spark, folder))


def model_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Model status counts per station."""
    return models.model_status_summary(
        profiles.complete_models(clean_from_folder(spark, folder)), tables.meter_registry(spark, folder)
    )


def weather_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Meters ranked by fitted cooling sensitivity within their station."""
    return models.weather_sensitivity(
        profiles.model_table(clean_from_folder(spark, folder)), tables.meter_registry(spark, folder)
    )


def fitted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One-step-ahead predictions of fitted models."""
    return models.fitted_readings(clean_from_folder(spark, folder))


def model_fit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and R^2 of each fitted model."""
    return models.model_fit_quality(clean_from_folder(spark, folder, by_meter=True))


def activity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with outlying activity."""
    return models.activity_outliers(clean_from_folder(spark, folder, by_meter=True))


def profile_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Daily shape figures of each stored profile."""
    stored, _ = stored_profiles(tables.activity_profiles(spark, folder))
    return models.profile_peak_hours(stored)


def nearest_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile closest to each meter's learned profile."""
    from loadshape.operators.similarity import nearest_activity_profile as nearest

    learned = publish(profiles.learn_profiles(clean_from_folder(spark, folder, by_meter=True)), fresh_path(spark, "profiles"))
    stored, _ = stored_profiles(tables.activity_profiles(spark, folder))
    return nearest(learned, publish(stored, fresh_path(spark, "usable-profiles")))


def similar_meters(spark: SparkSession, folder: str) -> DataFrame:
    """The five meters of the same station with the closest average day shape."""
    from loadshape.operators import similarity

    stations = tables.meter_registry(spark, folder).select("meter_id", "station_id")
    shapes = similarity.average_day_shapes(clean_from_folder(spark, folder)).join(stations, "meter_id")
    return similarity.similar_meters(publish(shapes, fresh_path(spark, "day-shapes")))


def profile_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Learned meter profiles grouped into ``k`` typical daily shapes."""
    from loadshape.operators.similarity import profile_clusters as clusters

    learned = publish(profiles.learn_profiles(clean_from_folder(spark, folder, by_meter=True)), fresh_path(spark, "profiles"))
    return clusters(learned, k)


def thermal_parameter_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted thermal response parameters of every real meter."""
    from loadshape.operators.thermal_fit import thermal_parameter_fit as fit

    return fit(clean_from_folder(spark, folder))


def feeder_peak_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peak hour, peak total and load factor of every distribution feeder."""
    return energy.feeder_peak_load_factor(clean_from_folder(spark, folder), tables.meter_registry(spark, folder))


def feeder_coincident_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's share of its feeder's daily peak hour, the basis of demand charges."""
    clean = publish(clean_from_folder(spark, folder, ["reading"]), fresh_path(spark, "clean-loads"))
    return energy.feeder_coincident_peak(clean, tables.meter_registry(spark, folder))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each meter's activity profile moved between the halves of its history."""
    return estimation.profile_drift(clean_from_folder(spark, folder, by_meter=True))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of week-ahead forecasts on each meter's last week."""
    return estimation.forecast_backtest(clean_from_folder(spark, folder))


def fill_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free hourly series per meter, published for later use."""
    slots = publish(estimation.latest_readings(tables.meter_readings(spark, folder)), fresh_path(spark, "latest-readings"))
    return publish(estimation.fill_missing_readings(slots), fresh_path(spark, "filled-readings"))


def tariff_time_of_use_split(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy of every meter by the periods of its tariff, for time-of-use bills."""
    return energy.tariff_time_of_use_split(
        clean_from_folder(spark, folder), tables.meter_registry(spark, folder), spark.read.parquet(f"{folder}/tariff_periods.parquet")
    )


def attach_latest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that came without a temperature, with their station's latest one of the last six hours."""
    slots = publish(weather.reading_slots(tables.meter_readings(spark, folder)), fresh_path(spark, "reading-slots"))
    return weather.attach_latest_temperature(slots)


def usage_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a household's weather-normalised use settled at a new level."""
    return levels.usage_level_changes(profiles.activity_load(clean_from_folder(spark, folder, by_meter=True)))


def reconciled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's hourly load of meters, feeders and stations, with totals that add up."""
    series = reconciliation.load_series(clean_from_folder(spark, folder), tables.meter_registry(spark, folder))
    series = publish(series, fresh_path(spark, "load-series"))
    forecasts = publish(reconciliation.forecast_next_week(series), fresh_path(spark, "forecasts"))
    return reconciliation.reconciled(forecasts)


def load_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and other cycles in each meter's load, for choosing forecast models and spotting timers."""
    return cycles.load_cycles(clean_from_folder(spark, folder, ["reading"]))


def monthly_load_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Load percentiles and reporting meters per station and month, merged from stored daily sketches."""
    table = fresh_path(spark, "daily-sketches")
    versions.replace_dates(sketches.daily_sketches(clean_from_folder(spark, folder, ["reading", "station_id"])), table)
    return sketches.monthly_figures(versions.read_dates(spark, table))
