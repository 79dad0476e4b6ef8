"""DuckDB reference queries that produce the expected results for the weather job tests."""

from terracelake.jobs.maps.sql import CURRENT_DIVISIONS_SQL, DIVISION_DIMENSION_SQL
from terracelake.jobs.wards.sql import CURRENT_WARDS_SQL, WARD_DIMENSION_SQL
from terracelake.spatial.sql import points_within_sql

_MEASURES = (
    "COLUMNS('^(temperature|precipitation|rain|sunshine|shortwave|wind|et0)_.*')"
)
RESPONSE_STEPS_SQL = f"""
SELECT response_id, step_no::INT AS step_no, ma_xa, loaded_at,
       make_timestamp((time_start + step_no * interval_s) * 1000000)::DATE AS date,
       round(weather_code[step_no + 1])::INT AS weather_code, {_MEASURES}[step_no + 1] AS '\\0'
FROM (SELECT *, unnest(range(ceil((time_end - time_start) / interval_s)::BIGINT)) AS step_no
      FROM weather_responses WHERE interval_s > 0)"""

LANDED_WEATHER_SQL = f"""
SELECT response_id, step_no, date, ma_xa, ten_xa, ma_tinh, ten_tinh, centroid_lat AS lat, centroid_long AS long,
       weather_code, {_MEASURES},
       year(loaded_at)::INT AS year, month(loaded_at)::INT AS month, day(loaded_at)::INT AS day
FROM ({RESPONSE_STEPS_SQL}) JOIN ({WARD_DIMENSION_SQL}) USING (ma_xa)"""

# A row is staged if its date is on or after the watermark, the latest date across all earlier loads.
STAGED_WEATHER_SQL = f"""
WITH landed AS MATERIALIZED (SELECT *, make_date(year, month, day) AS loaded FROM ({LANDED_WEATHER_SQL}))
SELECT response_id, date, ma_xa, ten_xa, ma_tinh, ten_tinh, lat, long, year, month, day, weather_code,
       temperature_2m_max, temperature_2m_min, temperature_2m_mean, nullif(precipitation_sum, 0) AS precipitation_sum,
       nullif(rain_sum, 0) AS rain_sum, shortwave_radiation_sum, wind_speed_10m_max, et0_fao_evapotranspiration,
       (round(sunshine_duration / 36)::BIGINT * 0.01)::DECIMAL(18,2) AS sunshine_duration_hours
FROM landed w WHERE date >= (SELECT coalesce(max(date), '-infinity') FROM landed WHERE loaded < w.loaded)"""

WARD_DAYS_SQL = f"""
SELECT DISTINCT ON (ma_xa, date) * FROM ({RESPONSE_STEPS_SQL}) SEMI JOIN ({CURRENT_WARDS_SQL}) USING (ma_xa)
ORDER BY loaded_at DESC, response_id DESC, step_no DESC"""

CROP_WEATHER_SQL = f"""
WITH days AS (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({WARD_DAYS_SQL})),
spells AS (
    SELECT ma_xa, month_start, count(*) AS length
    FROM (SELECT *, date - row_number() OVER (PARTITION BY ma_xa ORDER BY date)::INT AS spell
          FROM days WHERE precipitation_sum < 1)
    GROUP BY ma_xa, month_start, spell)
SELECT ma_xa, month_start, count(*) AS day_count,
       sum(greatest(temperature_2m_mean - 10, 0)) FILTER (temperature_2m_mean IS NOT NULL) AS growing_degree_days,
       sum(precipitation_sum) AS precipitation_mm, sum(et0_fao_evapotranspiration) AS et0_mm,
       count(*) FILTER (temperature_2m_max >= 35) AS heat_days,
       (SELECT coalesce(max(length), 0) FROM spells s WHERE s.ma_xa = d.ma_xa AND s.month_start = d.month_start)
           AS longest_dry_spell
FROM days d GROUP BY ma_xa, month_start"""

MISSING_RANGES_SQL = f"""
WITH wanted AS (
    FROM ({WARD_DIMENSION_SQL}),
         (SELECT max(loaded_at)::DATE - unnest(range(1, 366))::INT AS date FROM weather_responses)),
missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY ma_xa ORDER BY date)::INT AS gap
    FROM wanted ANTI JOIN (FROM ({RESPONSE_STEPS_SQL}) WHERE temperature_2m_mean IS NOT NULL) USING (ma_xa, date))
SELECT ma_xa, centroid_lat AS lat, centroid_long AS long, min(date) AS start_date, max(date) AS end_date,
       count(*)::INT AS day_count
FROM missing WHERE date IS NOT NULL GROUP BY ma_xa, lat, long, gap"""

CLIMATE_MEANS_SQL = f"""
SELECT ma_xa, avg(temperature_2m_mean) AS mean_temp_c, avg(precipitation_sum) AS mean_precip_mm,
       avg(et0_fao_evapotranspiration) AS mean_et0_mm
FROM ({WARD_DAYS_SQL}) GROUP BY ma_xa HAVING mean_temp_c + mean_precip_mm + mean_et0_mm IS NOT NULL"""

LOCALITY_WEATHER_SQL = f"""
WITH localities AS MATERIALIZED (FROM ({CURRENT_DIVISIONS_SQL}) WHERE subtype = 'locality'),
cells AS (SELECT DISTINCT * FROM reanalysis_cells WHERE year(observation_date) >= 2020),
days AS (
    SELECT unnest(generate_series(min(observation_date), max(observation_date), INTERVAL 1 DAY))::DATE
        AS observation_date
    FROM cells),
inside AS (
    FROM cells JOIN ({points_within_sql("SELECT lon, lat FROM cells", "FROM localities")}) ON x = lon AND y = lat)
SELECT id AS location_id, location_name, subtype, observation_date, avg(temperature_2m) - 273.15 AS avg_temp_c,
       avg(temperature_2m_max) - 273.15 AS max_temp_c, 1000 * avg(total_precipitation_sum) AS precip_mm,
       sqrt(avg(u_component_of_wind_10m) ** 2 + avg(v_component_of_wind_10m) ** 2) AS wind_speed_ms,
       avg(volumetric_soil_water_layer_1) AS soil_moisture
FROM (FROM localities, days) LEFT JOIN inside USING (k, observation_date) GROUP BY ALL"""

BACKFILL_RUNS_SQL = f"""
SELECT (days_in // 30 + 1)::INT AS run_no, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*) AS row_count, count(avg_temp_c) AS measured_rows, avg(avg_temp_c) AS mean_temp_c
FROM (SELECT *, observation_date - min(observation_date) OVER () AS days_in FROM ({LOCALITY_WEATHER_SQL})
      QUALIFY observation_date <= max(observation_date) OVER () - 5)
GROUP BY ALL"""

WEATHER_FACT_SQL = f"""
SELECT md5(observation_date || '-' || location_id) AS sk_weather, md5(observation_date::VARCHAR) AS sk_date,
       sk_division_area, sk_ward, observation_date, division_area_id, avg_temp_c, max_temp_c,
       nullif(precip_mm, 0) AS precip_mm, wind_speed_ms, soil_moisture
FROM ({LOCALITY_WEATHER_SQL}) JOIN ({DIVISION_DIMENSION_SQL}) ON location_id = division_area_id
WHERE year(observation_date) BETWEEN 2015 AND 2030"""

ORPHANED_RESPONSES_SQL = f"""
SELECT response_id, ma_xa, loaded_at FROM weather_responses ANTI JOIN ({CURRENT_WARDS_SQL}) USING (ma_xa)
WHERE ma_xa IS NOT NULL AND time_end > time_start"""

STALE_WARDS_SQL = f"""
SELECT ma_xa, max(date) AS latest_date, today - 7 AS threshold_date, (today - latest_date)::INT AS days_behind
FROM ({CURRENT_WARDS_SQL}) LEFT JOIN ({RESPONSE_STEPS_SQL}) USING (ma_xa),
     (SELECT max(loaded_at)::DATE AS today FROM weather_responses)
GROUP BY ma_xa, today HAVING latest_date IS NULL OR days_behind > 7"""

OVERLAPPING_RESPONSES_SQL = """
SELECT response_id, gaps, ma_xa, time_start, time_end, next_start
FROM (SELECT *, lead(time_start) OVER (PARTITION BY ma_xa ORDER BY time_start, time_end, response_id) AS next_start
      FROM weather_responses), (VALUES ('allowed'), ('not_allowed'), ('required')) policies(gaps)
WHERE time_start >= time_end OR CASE gaps WHEN 'allowed' THEN time_end > next_start
    WHEN 'not_allowed' THEN time_end != next_start ELSE time_end >= next_start END"""

IRREGULAR_DATE_INTERVALS_SQL = """
SELECT lon, lat, lag(observation_date) OVER (PARTITION BY lon, lat ORDER BY observation_date) AS previous_date,
       observation_date, (observation_date - previous_date)::INT AS step_days
FROM reanalysis_cells QUALIFY step_days != 1"""
