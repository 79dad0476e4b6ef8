"""DuckDB reference queries that the tests compare the ward and province reports against."""

from terracelake.jobs.maps.sql import (
    CLASSIFIED_LAND_SQL,
    LAND_FACT_SQL,
    PLACE_CATEGORIES_SQL,
    PLACE_FACT_SQL,
)
from terracelake.jobs.wards.sql import WARD_DIMENSION_SQL
from terracelake.jobs.weather.sql import WEATHER_FACT_SQL

PLACE_DISTANCES_SQL = f"""
SELECT place_id, ma_xa,
       2 * 6371 * asin(sqrt(sin(radians(latitude - centroid_lat) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(centroid_lat)) * sin(radians(longitude - centroid_long) / 2) ** 2))
           AS distance_km,
       distance_km / 1.609344 AS distance_mi
FROM ({PLACE_FACT_SQL}) LEFT JOIN ({WARD_DIMENSION_SQL}) USING (sk_ward)"""

PLACE_PROVISION_SQL = f"""
SELECT ma_xa, ma_tinh, category_group, count(*) AS place_count, count(DISTINCT primary_category) AS category_count,
       1000 * count(*) / dan_so AS places_per_thousand
FROM ({PLACE_FACT_SQL}) JOIN ({WARD_DIMENSION_SQL}) USING (sk_ward)
JOIN ({PLACE_CATEGORIES_SQL}) USING (sk_place_category)
GROUP BY ma_xa, ma_tinh, category_group, dan_so"""

WARD_LAND_CLASSES_SQL = f"""
SELECT ma_xa, ma_tinh, subtype, land_class, count(*) AS feature_count, sum(area_km2_in_ward) AS area_km2,
       sum(area_km2_in_ward) / dtich_km2 AS ward_share
FROM ({CLASSIFIED_LAND_SQL}) JOIN ({WARD_DIMENSION_SQL}) USING (sk_ward)
GROUP BY ma_xa, ma_tinh, subtype, land_class, dtich_km2"""

TOP_WARDS_SQL = f"""
WITH weather AS (
    SELECT sk_ward, round(avg(avg_temp_c), 2) AS avg_temp_c_2025
    FROM ({WEATHER_FACT_SQL}) WHERE year(observation_date) = 2025 GROUP BY ALL),
counted AS (SELECT sk_ward, count(*) AS n FROM ({PLACE_FACT_SQL}) GROUP BY ALL),
mapped AS (SELECT sk_ward, round(sum(area_km2_in_ward), 2) AS land_km2_mapped FROM ({LAND_FACT_SQL}) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n DESC, ma_xa)::INT AS ward_rank, ma_xa, ten_xa, ten_tinh, avg_temp_c_2025,
       coalesce(n, 0) AS num_places, land_km2_mapped
FROM ({WARD_DIMENSION_SQL})
LEFT JOIN weather USING (sk_ward) LEFT JOIN counted USING (sk_ward) LEFT JOIN mapped USING (sk_ward)
QUALIFY ward_rank <= 10"""

PROVINCE_WEATHER_SQL = f"""
SELECT ma_tinh, year(observation_date)::INT AS year, month(observation_date)::INT AS month,
       'Q' || quarter(observation_date) AS quarter_label, count(DISTINCT division_area_id) AS locality_count,
       count(f.avg_temp_c) AS measured_rows, avg(f.avg_temp_c) AS avg_temp_c, max(f.max_temp_c) AS max_temp_c,
       avg(coalesce(precip_mm, 0)) FILTER (f.avg_temp_c IS NOT NULL) AS avg_daily_precip_mm
FROM ({WEATHER_FACT_SQL}) f JOIN ({WARD_DIMENSION_SQL}) USING (sk_ward) GROUP BY ALL"""
