"""Reference SQL (DuckDB dialect) stating what the report operators compute.

Each constant is a query over the input tables registered as views under
their own names (``meter_readings``, ``meter_registry``, ...). The test
suite runs them with DuckDB over the same parquet files and compares the
results with the Spark operators.
"""

CLEAN_ROWS = """
valid AS (
    SELECT * FROM meter_readings
    WHERE hour BETWEEN 0 AND 23
      AND reading IS NOT NULL AND temperature IS NOT NULL
      AND isfinite(reading) AND isfinite(temperature)
),
clean AS (
    SELECT meter_id, read_date, hour, reading, temperature, station_id, flag, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY meter_id, read_date, hour
            ORDER BY received_at DESC, reading DESC, temperature DESC,
                     station_id DESC NULLS LAST, flag DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
)"""


def _with_clean(body: str) -> str:
    return "WITH " + CLEAN_ROWS + "\n" + body


def _slots(template: str) -> str:
    """A 24-entry list literal, one ``template`` per hour with ``{h}`` replaced by the hour."""
    return "[" + ", ".join(template.format(h=h) for h in range(24)) + "]"


CURATE_READINGS_SQL = _with_clean("SELECT * FROM clean")

DEGREE_FEATURES_SQL = _with_clean("""
SELECT meter_id, read_date, hour, temperature,
       greatest(temperature - 20, 0) AS cooling,
       greatest(16 - temperature, 0) AS heating,
       greatest(5 - temperature, 0) AS cold
FROM clean""")

LAG_FEATURES_SQL = _with_clean("""
SELECT * FROM (
    SELECT meter_id, read_date, hour, reading,
           lag(reading, 1) OVER w AS lag1, lag(reading, 2) OVER w AS lag2, lag(reading, 3) OVER w AS lag3,
           greatest(temperature - 20, 0) AS cooling,
           greatest(16 - temperature, 0) AS heating,
           greatest(5 - temperature, 0) AS cold
    FROM clean
    WINDOW w AS (PARTITION BY meter_id, hour ORDER BY read_date))
WHERE lag3 IS NOT NULL""")

ASSEMBLE_PROFILES_SQL = _with_clean(f"""
, stats AS (
    SELECT meter_id, hour, avg(reading) AS m, stddev_pop(reading) AS s FROM clean GROUP BY 1, 2
)
SELECT meter_id,
       {_slots("coalesce(max(CASE WHEN hour = {h} THEN m END), 0.0)")} AS means,
       {_slots("coalesce(max(CASE WHEN hour = {h} THEN s END), 0.0)")} AS stddevs
FROM stats GROUP BY meter_id""")

SERIES_MINIMUM_SQL = _with_clean("""
SELECT meter_id, read_date, hour, temperature, min(temperature) OVER (PARTITION BY meter_id) AS x0
FROM clean""")

DAILY_MEAN_LOAD_SQL = _with_clean("""
SELECT meter_id, read_date, hour, reading,
       avg(reading) OVER (PARTITION BY meter_id, read_date) AS day_mean,
       CAST(count(*) OVER (PARTITION BY meter_id, read_date) AS INTEGER) AS n_hours
FROM clean""")

SCALE_PEAKS_SQL = _with_clean("""
SELECT meter_id, read_date, hour, reading,
       CASE WHEN reading > m THEN m + (reading - m) * 1.5 ELSE reading END AS scaled
FROM (SELECT *, avg(reading) OVER (PARTITION BY meter_id, read_date) AS m FROM clean)""")

PEAK_SHAVING_IMPACT_SQL = _with_clean("""
SELECT meter_id, read_date, sum(reading) AS energy_before, sum(scaled) AS energy_after,
       max(reading) AS peak_before, max(scaled) AS peak_after, CAST(count(*) AS INTEGER) AS n_hours
FROM (SELECT *, CASE WHEN reading > m THEN m + (reading - m) * 1.5 ELSE reading END AS scaled
      FROM (SELECT *, avg(reading) OVER (PARTITION BY meter_id, read_date) AS m FROM clean))
GROUP BY 1, 2""")

METER_TEMPERATURE_CURVE_SQL = _with_clean("""
SELECT meter_id, CAST(floor(temperature) AS INTEGER) AS bin, count(*) AS n, avg(reading) AS mean_reading,
       min(reading) AS min_reading, max(reading) AS max_reading
FROM clean GROUP BY 1, 2""")

DAILY_ENERGY_SQL = _with_clean("""
SELECT meter_id, read_date, sum(reading) AS energy, CAST(count(*) AS INTEGER) AS n_hours,
       count(*) = 24 AS complete
FROM clean GROUP BY 1, 2""")

MONTHLY_ENERGY_SQL = _with_clean("""
SELECT *, energy - prev_energy AS change FROM (
    SELECT meter_id, month, energy, n_hours, lag(energy) OVER (PARTITION BY meter_id ORDER BY month) AS prev_energy
    FROM (SELECT meter_id, CAST(date_trunc('month', read_date) AS DATE) AS month, sum(reading) AS energy,
                 count(*) AS n_hours
          FROM clean GROUP BY 1, 2))""")

STATION_HOURLY_LOAD_SQL = _with_clean("""
SELECT station_id, read_date, hour, sum(reading) AS total, count(DISTINCT meter_id) AS meters,
       sum(reading) / count(DISTINCT meter_id) AS mean_load, avg(temperature) AS temperature
FROM clean WHERE station_id IS NOT NULL GROUP BY 1, 2, 3""")

STATION_LOAD_PROFILE_SQL = _with_clean("""
SELECT station_id, CASE WHEN isodow(read_date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type, hour,
       avg(reading) AS mean_load, count(*) AS p_rows, count(DISTINCT meter_id) AS meters
FROM clean WHERE station_id IS NOT NULL GROUP BY 1, 2, 3""")

DEGREE_DAYS_SQL = """
WITH hourly AS (
    SELECT station_id, read_date, hour, avg(temperature) AS t
    FROM meter_readings
    WHERE hour BETWEEN 0 AND 23 AND station_id IS NOT NULL AND temperature IS NOT NULL AND isfinite(temperature)
    GROUP BY 1, 2, 3
)
SELECT station_id, read_date, CAST(count(*) AS INTEGER) AS hours,
       sum(greatest(t - 20, 0)) / 24 AS cooling_dd, sum(greatest(16 - t, 0)) / 24 AS heating_dd,
       sum(greatest(5 - t, 0)) / 24 AS cold_dd, min(t) AS min_temp, max(t) AS max_temp
FROM hourly GROUP BY 1, 2"""

TEMPERATURE_RESPONSE_CURVE_SQL = _with_clean("""
SELECT s.climate_zone, c.hour, CAST(floor(c.temperature) AS INTEGER) AS bin, avg(c.reading) AS mean_load,
       count(*) AS n
FROM clean c JOIN weather_stations s USING (station_id) GROUP BY 1, 2, 3""")

DAILY_PEAK_TO_AVERAGE_SQL = _with_clean("""
SELECT meter_id, read_date, CAST(arg_max(hour, (reading, -hour)) AS INTEGER) AS peak_hour,
       max(reading) AS peak, sum(reading) / 24 AS day_mean,
       CASE WHEN sum(reading) / 24 > 0 THEN max(reading) / (sum(reading) / 24) END AS ratio
FROM clean GROUP BY 1, 2 HAVING count(*) = 24""")

TOP_CONSUMERS_SQL = _with_clean("""
SELECT station_id, CAST(rank AS INTEGER) AS rank, meter_id, energy FROM (
    SELECT r.station_id, e.meter_id, e.energy,
           row_number() OVER (PARTITION BY r.station_id ORDER BY e.energy DESC, e.meter_id) AS rank
    FROM (SELECT meter_id, CAST(sum(CAST(reading AS DECIMAL(38, 9))) AS DOUBLE) AS energy FROM clean GROUP BY 1) e
    JOIN meter_registry r USING (meter_id))
WHERE rank <= 10""")

LOAD_DURATION_CURVE_SQL = _with_clean("""
SELECT station_id, rank, read_date, hour, total, rank / count(*) OVER (PARTITION BY station_id) AS share FROM (
    SELECT station_id, read_date, hour, total,
           row_number() OVER (PARTITION BY station_id ORDER BY total DESC, read_date, hour) AS rank
    FROM (SELECT station_id, read_date, hour, CAST(sum(CAST(reading AS DECIMAL(38, 9))) AS DOUBLE) AS total FROM clean
          WHERE station_id IS NOT NULL GROUP BY 1, 2, 3))""")

ENERGY_ROLLUP_SQL = _with_clean("""
SELECT s.climate_zone, c.station_id, CAST(date_trunc('month', c.read_date) AS DATE) AS month,
       sum(c.reading) AS energy, count(*) AS n, count(DISTINCT c.meter_id) AS meters
FROM clean c JOIN weather_stations s USING (station_id)
GROUP BY ROLLUP (s.climate_zone, c.station_id, CAST(date_trunc('month', c.read_date) AS DATE))""")

TARIFF_PREMISE_CUBE_SQL = _with_clean("""
SELECT tariff, premise, sum(reading) AS energy, count(DISTINCT meter_id) AS meters, count(*) AS rows
FROM (SELECT c.*, r.premise,
             coalesce(lower(regexp_replace(r.tariff, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')), 'unknown') AS tariff
      FROM clean c JOIN meter_registry r USING (meter_id))
GROUP BY CUBE (tariff, premise)""")

ROLLING_WEEKLY_MEAN_SQL = _with_clean("""
SELECT meter_id, read_date, hour, reading, avg(reading) OVER w AS week_mean, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM clean
WINDOW w AS (PARTITION BY meter_id, hour ORDER BY read_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

LAG_AUTOCORRELATION_SQL = _with_clean("""
SELECT meter_id, hour, count(*) - 1 AS pairs,
       CASE WHEN var_pop(CASE WHEN prev IS NOT NULL THEN reading END) > 0 AND var_pop(prev) > 0
            THEN covar_pop(reading, prev) / sqrt(var_pop(CASE WHEN prev IS NOT NULL THEN reading END) * var_pop(prev))
       END AS autocorr
FROM (SELECT *, lag(reading) OVER (PARTITION BY meter_id, hour ORDER BY read_date) AS prev FROM clean)
GROUP BY 1, 2 HAVING count(*) >= 10""")

METER_DAY_SHAPES_SQL = _with_clean(f"""
SELECT meter_id, read_date, sum(reading) AS energy,
       {_slots("max(CASE WHEN hour = {h} THEN reading END) / sum(reading)")} AS shares
FROM clean GROUP BY 1, 2 HAVING count(*) = 24 AND sum(reading) > 0""")

TEMPERATURE_CONFLICTS_SQL = """
SELECT station_id, read_date, hour, CAST(count(DISTINCT temperature) AS INTEGER) AS "values",
       min(temperature) AS min_temp, max(temperature) AS max_temp, count(*) AS rows
FROM meter_readings
WHERE hour BETWEEN 0 AND 23 AND station_id IS NOT NULL AND temperature IS NOT NULL AND isfinite(temperature)
GROUP BY 1, 2, 3 HAVING count(DISTINCT temperature) > 1"""

ESTIMATED_SHARE_SQL = _with_clean("""
SELECT meter_id, CAST(date_trunc('month', read_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE flag = 'E') AS estimated, count(*) FILTER (WHERE flag IS NULL) AS unknown,
       count(*) FILTER (WHERE flag = 'E') / count(*) AS share
FROM clean GROUP BY 1, 2""")

ENRICHED_READINGS_SQL = _with_clean("""
SELECT c.meter_id, c.read_date, c.hour, c.reading, c.temperature, c.station_id, r.feeder, r.premise,
       lower(regexp_replace(r.tariff, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')) AS tariff,
       s.name AS station_name, s.climate_zone
FROM clean c LEFT JOIN meter_registry r USING (meter_id) LEFT JOIN weather_stations s ON s.station_id = c.station_id""")

CONFLICTING_READINGS_SQL = """
WITH valid AS (
    SELECT * FROM meter_readings
    WHERE hour BETWEEN 0 AND 23 AND reading IS NOT NULL AND temperature IS NOT NULL
      AND isfinite(reading) AND isfinite(temperature)
)
SELECT meter_id, read_date, hour, CAST(count(DISTINCT reading) AS INTEGER) AS versions,
       arg_min(reading, (received_at, reading)) AS first_reading,
       arg_max(reading, (received_at, reading)) AS final_reading,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM valid GROUP BY 1, 2, 3 HAVING count(DISTINCT reading) >= 2"""

MISSING_HOURS_SQL = _with_clean("""
, span AS (SELECT meter_id, min(read_date) AS f, max(read_date) AS l FROM clean GROUP BY 1),
days AS (SELECT meter_id, CAST(unnest(range(f, l + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS read_date FROM span),
present AS (SELECT meter_id, read_date, count(*) AS p FROM clean GROUP BY 1, 2)
SELECT d.meter_id, d.read_date, CAST(coalesce(p.p, 0) AS INTEGER) AS present,
       CAST(24 - coalesce(p.p, 0) AS INTEGER) AS missing
FROM days d LEFT JOIN present p USING (meter_id, read_date)""")

OUTAGE_INTERVALS_SQL = _with_clean("""
, slots AS (SELECT meter_id, (read_date - DATE '1970-01-01') * 24 + hour AS s FROM clean),
gaps AS (SELECT meter_id, s, lead(s) OVER (PARTITION BY meter_id ORDER BY s) AS nxt FROM slots)
SELECT meter_id,
       CAST(TIMESTAMP '1970-01-01' + to_hours(CAST(s + 1 AS BIGINT)) AS TIMESTAMP) AS gap_start,
       CAST(TIMESTAMP '1970-01-01' + to_hours(CAST(nxt - 1 AS BIGINT)) AS TIMESTAMP) AS gap_end,
       CAST(nxt - s - 1 AS INTEGER) AS hours
FROM gaps WHERE nxt - s - 1 >= 3""")

METER_COVERAGE_SQL = _with_clean("""
, h AS (SELECT meter_id, hour, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT c.meter_id, min(read_date) AS first_date, max(read_date) AS last_date,
       CAST(max(read_date) - min(read_date) + 1 AS INTEGER) AS span_days,
       CAST(count(DISTINCT read_date) AS INTEGER) AS days, count(*) AS hours,
       count(*) / (24.0 * (max(read_date) - min(read_date) + 1)) AS completeness,
       CAST(any_value(m.model_hours) AS INTEGER) AS model_hours
FROM clean c JOIN (SELECT meter_id, count(*) FILTER (WHERE n >= 10) AS model_hours FROM h GROUP BY 1) m
     USING (meter_id)
GROUP BY c.meter_id""")

ORPHAN_READINGS_SQL = """
SELECT meter_id, count(*) AS rows, min(read_date) AS first_date, max(read_date) AS last_date
FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meter_registry) GROUP BY 1"""

SILENT_METERS_SQL = """
SELECT meter_id, station_id, install_date, removed_date FROM meter_registry
WHERE meter_id NOT IN (
    SELECT meter_id FROM meter_readings
    WHERE hour BETWEEN 0 AND 23 AND reading IS NOT NULL AND temperature IS NOT NULL
      AND isfinite(reading) AND isfinite(temperature) AND meter_id IS NOT NULL)"""

READINGS_OUTSIDE_SERVICE_SQL = _with_clean("""
SELECT * FROM (
    SELECT c.meter_id, c.read_date, c.hour, r.install_date, r.removed_date,
           CASE WHEN c.read_date < r.install_date THEN 'before_install'
                WHEN r.removed_date IS NOT NULL AND c.read_date > r.removed_date THEN 'after_removal' END AS problem
    FROM clean c JOIN meter_registry r USING (meter_id))
WHERE problem IS NOT NULL""")

TEMPERATURE_TRACE_SUMMARY_SQL = """
SELECT trace_id, CAST(len(temps) AS INTEGER) AS length,
       CAST(len(temps) - len(list_filter(temps, lambda x: x IS NOT NULL)) AS INTEGER) AS nulls,
       list_min(temps) AS min_temp, list_max(temps) AS max_temp, list_avg(temps) AS mean_temp,
       len(temps) % 24 = 0 AS whole_days,
       len(temps) > 0 AND len(temps) = len(list_filter(temps, lambda x: x IS NOT NULL)) AS usable,
       CAST(start_date + CAST(floor((len(temps) - 1) / 24) AS INTEGER) AS DATE) AS end_date
FROM temperature_traces"""

LATE_ARRIVALS_SQL = """
WITH l AS (
    SELECT read_date,
           (epoch_us(received_at) - ((read_date - DATE '1970-01-01') * 86400 + (hour + 1) * 3600) * 1000000)
               / 3.6e9 AS h
    FROM meter_readings
)
SELECT read_date, count(*) AS rows, count(*) FILTER (WHERE h > 24) AS late_1d,
       count(*) FILTER (WHERE h > 168) AS late_7d, max(h) AS max_lateness_hours,
       quantile_disc(h, 0.5) AS median_lateness_hours
FROM l GROUP BY 1"""

PROFILE_PEAK_HOURS_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY learned_at DESC) AS rn
                   FROM activity_profiles) WHERE rn = 1
),
ok AS (
    SELECT profile_id, means[1:24] AS means FROM latest
    WHERE means IS NOT NULL AND stddevs IS NOT NULL AND len(means) >= 24 AND len(stddevs) >= 24
      AND len(list_filter(means[1:24], lambda x: x IS NOT NULL AND isfinite(x))) = 24
      AND len(list_filter(stddevs[1:24], lambda x: x IS NOT NULL AND isfinite(x))) = 24
)
SELECT profile_id, CAST(list_position(means, list_max(means)) - 1 AS INTEGER) AS peak_hour,
       list_max(means) AS peak, list_avg(means) AS day_mean,
       CASE WHEN list_avg(means) > 0 THEN list_max(means) / list_avg(means) END AS peak_ratio
FROM ok"""

READ_ACTIVITY_PROFILES_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY learned_at DESC) AS rn
                   FROM activity_profiles) WHERE rn = 1
)
SELECT profile_id, means[1:24] AS means, stddevs[1:24] AS stddevs FROM latest
WHERE means IS NOT NULL AND stddevs IS NOT NULL AND len(means) >= 24 AND len(stddevs) >= 24
  AND len(list_filter(means[1:24], lambda x: x IS NOT NULL AND isfinite(x))) = 24
  AND len(list_filter(stddevs[1:24], lambda x: x IS NOT NULL AND isfinite(x))) = 24"""

READ_TEMPERATURE_TRACE_SQL = """
SELECT CAST(generate_subscripts(temps, 1) - 1 AS INTEGER) AS pos, unnest(temps) AS base_temperature
FROM temperature_traces WHERE trace_id = (SELECT min(trace_id) FROM temperature_traces)"""

THERMAL_LOAD_SQL = """
WITH e AS (
    SELECT trace_id, CAST(generate_subscripts(temps, 1) - 1 AS INTEGER) AS pos, unnest(temps) AS t,
           list_min(temps) AS x0
    FROM temperature_traces
)
SELECT trace_id, pos, t AS temperature,
       CASE WHEN t IS NOT NULL THEN least(greatest(
           CASE WHEN t < 12 THEN 0.1 + -0.005900000222027302 * (t - x0)
                WHEN t < 20 THEN 0.1 + -0.005900000222027302 * (12 - x0) + 0.01549999974668026 * (t - 12)
                ELSE 0.1 + -0.005900000222027302 * (12 - x0) + 0.01549999974668026 * (20 - 12)
                     + 0.2232999950647354 * (t - 20) END, 0), 0.2) END AS thermal
FROM e"""

READING_QUALITY_REPORT_SQL = """
WITH f AS (
    SELECT *,
           hour BETWEEN 0 AND 23 AND reading IS NOT NULL AND temperature IS NOT NULL
               AND isfinite(reading) AND isfinite(temperature) AS ok,
           (epoch_us(received_at) - ((read_date - DATE '1970-01-01') * 86400 + (hour + 1) * 3600) * 1000000)
               / 3.6e9 AS h
    FROM meter_readings
),
d AS (SELECT meter_id, count(*) AS n FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY 1),
k AS (
    SELECT meter_id, count(*) AS keys, count(*) FILTER (WHERE v > 1) AS corrected_keys
    FROM (SELECT meter_id, read_date, hour, count(DISTINCT CASE WHEN ok THEN reading END) AS v
          FROM f GROUP BY 1, 2, 3) GROUP BY 1
)
SELECT f.meter_id, count(*) AS rows, count(*) - any_value(d.n) AS exact_repeats,
       any_value(k.keys) AS keys, any_value(k.corrected_keys) AS corrected_keys,
       count(*) FILTER (WHERE reading IS NULL) AS null_reading,
       count(*) FILTER (WHERE reading IS NOT NULL AND NOT isfinite(reading)) AS nan_reading,
       count(*) FILTER (WHERE reading < 0) AS negative_reading,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE NOT (hour BETWEEN 0 AND 23)) AS bad_hour,
       count(*) FILTER (WHERE h > 24) AS late
FROM f JOIN d USING (meter_id) JOIN k USING (meter_id) GROUP BY f.meter_id"""

FEEDER_PEAK_LOAD_FACTOR_SQL = _with_clean("""
, hourly AS (
    SELECT r.feeder, c.read_date, c.hour, CAST(sum(CAST(c.reading AS DECIMAL(38, 9))) AS DOUBLE) AS total,
           count(*) AS meters
    FROM clean c JOIN meter_registry r USING (meter_id) GROUP BY 1, 2, 3
)
SELECT feeder, read_date, CAST(arg_max(hour, (total, -hour)) AS INTEGER) AS peak_hour, max(total) AS peak_total,
       arg_max(meters, (total, -hour)) AS peak_meters, sum(total) AS day_energy, CAST(count(*) AS INTEGER) AS hours,
       CASE WHEN max(total) > 0 THEN sum(total) / 24 / max(total) END AS load_factor
FROM hourly GROUP BY 1, 2""")

ATTACH_LATEST_TEMPERATURE_SQL = _with_clean("""
, known AS (
    SELECT station_id, read_date + to_hours(hour) AS at, avg(temperature) AS temperature
    FROM clean WHERE station_id IS NOT NULL GROUP BY 1, 2
), lost AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY meter_id, read_date, hour
            ORDER BY received_at DESC, reading DESC, station_id DESC NULLS LAST) AS rn
        FROM meter_readings
        WHERE hour BETWEEN 0 AND 23 AND isfinite(reading) AND NOT coalesce(isfinite(temperature), false))
    WHERE rn = 1
)
SELECT l.meter_id, l.read_date, l.hour, any_value(l.reading) AS reading, any_value(l.station_id) AS station_id,
       max_by(k.temperature, k.at) AS temperature,
       min(date_diff('hour', k.at, l.read_date + to_hours(l.hour)))::INT AS age_hours
FROM lost l ANTI JOIN clean c USING (meter_id, read_date, hour)
LEFT JOIN known k ON k.station_id = l.station_id
     AND k.at BETWEEN l.read_date + to_hours(l.hour - 6) AND l.read_date + to_hours(l.hour)
GROUP BY 1, 2, 3""")

ORACLES = {
    "curate_readings": CURATE_READINGS_SQL,
    "degree_features": DEGREE_FEATURES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "assemble_profiles": ASSEMBLE_PROFILES_SQL,
    "series_minimum": SERIES_MINIMUM_SQL,
    "daily_mean_load": DAILY_MEAN_LOAD_SQL,
    "scale_peaks": SCALE_PEAKS_SQL,
    "peak_shaving_impact": PEAK_SHAVING_IMPACT_SQL,
    "meter_temperature_curve": METER_TEMPERATURE_CURVE_SQL,
    "daily_energy": DAILY_ENERGY_SQL,
    "monthly_energy": MONTHLY_ENERGY_SQL,
    "station_hourly_load": STATION_HOURLY_LOAD_SQL,
    "station_load_profile": STATION_LOAD_PROFILE_SQL,
    "degree_days": DEGREE_DAYS_SQL,
    "temperature_response_curve": TEMPERATURE_RESPONSE_CURVE_SQL,
    "daily_peak_to_average": DAILY_PEAK_TO_AVERAGE_SQL,
    "top_consumers": TOP_CONSUMERS_SQL,
    "load_duration_curve": LOAD_DURATION_CURVE_SQL,
    "energy_rollup": ENERGY_ROLLUP_SQL,
    "tariff_premise_cube": TARIFF_PREMISE_CUBE_SQL,
    "rolling_weekly_mean": ROLLING_WEEKLY_MEAN_SQL,
    "lag_autocorrelation": LAG_AUTOCORRELATION_SQL,
    "meter_day_shapes": METER_DAY_SHAPES_SQL,
    "temperature_conflicts": TEMPERATURE_CONFLICTS_SQL,
    "estimated_share": ESTIMATED_SHARE_SQL,
    "enriched_readings": ENRICHED_READINGS_SQL,
    "conflicting_readings": CONFLICTING_READINGS_SQL,
    "missing_hours": MISSING_HOURS_SQL,
    "outage_intervals": OUTAGE_INTERVALS_SQL,
    "meter_coverage": METER_COVERAGE_SQL,
    "orphan_readings": ORPHAN_READINGS_SQL,
    "silent_meters": SILENT_METERS_SQL,
    "readings_outside_service": READINGS_OUTSIDE_SERVICE_SQL,
    "temperature_trace_summary": TEMPERATURE_TRACE_SUMMARY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "profile_peak_hours": PROFILE_PEAK_HOURS_SQL,
    "read_activity_profiles": READ_ACTIVITY_PROFILES_SQL,
    "read_temperature_trace": READ_TEMPERATURE_TRACE_SQL,
    "thermal_load": THERMAL_LOAD_SQL,
    "reading_quality_report": READING_QUALITY_REPORT_SQL,
    "feeder_peak_load_factor": FEEDER_PEAK_LOAD_FACTOR_SQL,
    "attach_latest_temperature": ATTACH_LATEST_TEMPERATURE_SQL,
}
