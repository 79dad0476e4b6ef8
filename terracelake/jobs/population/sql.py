"""DuckDB reference queries that give the expected results of the population jobs in tests."""

from terracelake.jobs.maps.sql import CURRENT_DIVISIONS_SQL
from terracelake.jobs.wards.sql import CURRENT_WARDS_SQL
from terracelake.spatial.sql import points_within_sql

RUN_IDS_SQL = """strftime(loaded_at + INTERVAL 7 HOUR, '%Y%m') AS year_month_id,
    strftime(loaded_at + INTERVAL 7 HOUR, '%Y%m%d') AS date_id,
    strftime(loaded_at + INTERVAL 7 HOUR, '%H%M%S') AS timestamp_id"""

LANDED_POPULATION_SQL = f"SELECT latitude, longitude, population, source_file, {RUN_IDS_SQL} FROM population_points"

LAKE_PARTITIONS_SQL = f"""
SELECT year_month_id, date_id, timestamp_id, count(*) AS row_count, sum(population) AS population,
       sum(count(*)) OVER (PARTITION BY date_id)::BIGINT AS table_rows
FROM ({LANDED_POPULATION_SQL}) GROUP BY year_month_id, date_id, timestamp_id"""

PROVINCES_SQL = f"FROM ({CURRENT_DIVISIONS_SQL}) WHERE subtype = 'region'"

PROVINCE_CELLS_SQL = f"""
WITH provinces AS MATERIALIZED ({PROVINCES_SQL}),
cells AS (
    SELECT latitude, longitude, population, floor(longitude * 128)::BIGINT AS cell_x,
           floor(latitude * 128)::BIGINT AS cell_y, (2 * cell_x + 1) / 256 AS cell_lon,
           (2 * cell_y + 1) / 256 AS cell_lat
    FROM population_points)
SELECT cells.*, id AS province_id, location_name AS province, country
FROM cells JOIN ({points_within_sql("SELECT cell_lon, cell_lat FROM cells", "FROM provinces")})
  ON x = cell_lon AND y = cell_lat
JOIN provinces USING (k)"""

WARD_POPULATION_SQL = f"""
WITH wards AS MATERIALIZED ({CURRENT_WARDS_SQL}),
people AS (
    SELECT DISTINCT ON (x, y) longitude AS x, latitude AS y, population FROM population_points
    WHERE population IS NOT NULL ORDER BY loaded_at DESC, population DESC),
inside AS (FROM people JOIN ({points_within_sql("SELECT x, y FROM people", "FROM wards")}) USING (x, y))
SELECT ma_xa, ma_tinh, dan_so, count(population) AS point_count, coalesce(sum(population), 0) AS grid_population,
       grid_population / dan_so AS grid_to_declared
FROM wards LEFT JOIN inside USING (k) GROUP BY ma_xa, ma_tinh, dan_so"""
