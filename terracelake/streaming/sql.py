"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from terracelake.jobs.rasters.sql import WARD_PIXELS_SQL
from terracelake.jobs.trips.sql import SILVER_TRIPS_SQL
from terracelake.jobs.weather.sql import RESPONSE_STEPS_SQL

LATEST_PLACES_SQL = """
SELECT DISTINCT ON (id) id, names.primary AS place_name, categories.primary AS primary_category,
       addresses[1].freeform AS address, geometry_wkt, loaded_at
FROM map_places ORDER BY loaded_at DESC"""

LATEST_WEATHER_SQL = f"""
SELECT DISTINCT ON (ma_xa, date) ma_xa, date, * EXCLUDE (ma_xa, date, step_no)
FROM ({RESPONSE_STEPS_SQL}) WHERE ma_xa IS NOT NULL ORDER BY loaded_at DESC, response_id DESC, step_no DESC"""

DISTINCT_TRIP_DAYS_SQL = f"""
SELECT trip_date, taxi_type, count(*) AS total_trips,
       round(sum(total_amount::DECIMAL(24,6)), 2)::DECIMAL(18,2) AS total_revenue,
       sum(trip_duration_minutes) AS total_minutes
FROM (SELECT DISTINCT ON (trip_id) * FROM ({SILVER_TRIPS_SQL})) GROUP BY ALL"""

UNROUNDED_NDVI_SQL = f"""
SELECT image_date, ma_xa, count(*) AS pixel_count, avg(ndvi_raw) / 1e4 AS ndvi_mean, min(ndvi_raw) / 1e4 AS ndvi_min,
       max(ndvi_raw) / 1e4 AS ndvi_max
FROM ({WARD_PIXELS_SQL}) GROUP BY ALL"""
