"""DuckDB reference queries that give the expected results of the raster jobs in tests."""

from terracelake.jobs.wards.sql import CURRENT_WARDS_SQL
from terracelake.jobs.weather.sql import WARD_DAYS_SQL
from terracelake.spatial.sql import points_within_sql


def _join_wards_sql(relation: str) -> str:
    return f"""
    WITH pixels AS (SELECT DISTINCT * FROM {relation}), wards AS MATERIALIZED ({CURRENT_WARDS_SQL})
    SELECT pixels.*, ma_xa, ten_xa, ma_tinh, ten_tinh
    FROM pixels JOIN ({points_within_sql("SELECT lon, lat FROM pixels", "FROM wards")}) ON x = lon AND y = lat
    JOIN wards USING (k)"""


def _ndvi_statistics_sql(ward_pixels_sql: str) -> str:
    return f"""
    SELECT image_date, ma_xa, ten_xa, ma_tinh, ten_tinh, round(100 * sum(ndvi_raw) / count(*)) / 1e6 AS ndvi_mean,
           min(ndvi_raw) / 1e4 AS ndvi_min, max(ndvi_raw) / 1e4 AS ndvi_max,
           quantile_cont(ndvi_raw, 0.25) / 1e4 AS ndvi_p25, quantile_cont(ndvi_raw, 0.75) / 1e4 AS ndvi_p75,
           count(*) AS pixel_count, 'MODIS/061/MOD13Q1' AS source
    FROM ({ward_pixels_sql}) WHERE year(image_date) >= 2020 GROUP BY ALL"""


def _ndvi_fact_sql(ward_pixels_sql: str) -> str:
    return f"""
    SELECT md5(image_date || '-' || ma_xa) AS sk_ndvi, md5(ma_xa) AS sk_ward, md5(image_date::VARCHAR) AS sk_date,
           * EXCLUDE (ten_xa, ma_tinh, ten_tinh)
    FROM ({_ndvi_statistics_sql(ward_pixels_sql)}) WHERE year(image_date) <= 2030"""


WARD_PIXELS_SQL = _join_wards_sql(
    "ndvi_pixels WHERE summary_qa <= 1 AND ndvi_raw IS NOT NULL"
)
NDVI_STATISTICS_SQL = _ndvi_statistics_sql(WARD_PIXELS_SQL)
NDVI_FACT_SQL = _ndvi_fact_sql(WARD_PIXELS_SQL)

# A pixel is loaded only if its image is newer than every image published in earlier months.
REFRESHED_NDVI_FACT_SQL = _ndvi_fact_sql(
    f"""
WITH seen AS MATERIALIZED (SELECT *, date_trunc('month', published_on) AS run FROM ({WARD_PIXELS_SQL}))
FROM seen p
WHERE image_date > (
    SELECT coalesce(max(image_date), '-infinity') FROM seen WHERE run < p.run AND year(image_date) <= 2030)"""
)

NDVI_WITH_WEATHER_SQL = f"""
SELECT v.ma_xa, image_date, ndvi_mean,
       lag(ndvi_mean) OVER (PARTITION BY v.ma_xa ORDER BY image_date) AS previous_ndvi_mean,
       count(date) AS weather_days, sum(precipitation_sum) AS precipitation_mm, avg(temperature_2m_mean) AS mean_temp_c
FROM ({NDVI_STATISTICS_SQL}) v
LEFT JOIN ({WARD_DAYS_SQL}) w ON v.ma_xa = w.ma_xa AND date >= image_date - 16 AND date < image_date
GROUP BY v.ma_xa, image_date, ndvi_mean"""

_WARD_COVER_SQL = _join_wards_sql("land_cover_pixels WHERE class_code IS NOT NULL")

LAND_COVER_SHARES_SQL = f"""
SELECT image_year, ma_xa, ten_xa, ma_tinh, ten_tinh, class_code, count(*) AS pixel_count, count(*) * 9e-4 AS area_km2,
       round(1000000 * count(*) / sum(count(*)) OVER (PARTITION BY image_year, ma_xa)) / 1e4 AS pct_area,
       'projects/servir-mekong/rlcms/landcover' AS source
FROM ({_WARD_COVER_SQL}) WHERE image_year >= 2015 GROUP BY image_year, ma_xa, ten_xa, ma_tinh, ten_tinh, class_code"""

LAND_COVER_TRANSITIONS_SQL = f"""
WITH cover AS MATERIALIZED ({_WARD_COVER_SQL})
SELECT ma_xa, later.image_year, earlier.class_code AS from_class, later.class_code AS to_class,
       count(*) AS pixel_count, count(*) * 9e-4 AS area_km2
FROM cover earlier JOIN cover later USING (ma_xa, lon, lat)
WHERE later.image_year = earlier.image_year + 1 GROUP BY ALL"""
