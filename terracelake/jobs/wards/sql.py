"""DuckDB reference queries that produce the expected results for the ward job tests."""

from terracelake.spatial.sql import (
    connected_components_sql,
    shape_metrics_sql,
    overlaps_sql,
)


def _delivered_wards_sql(edition: str) -> str:
    return f"""
    SELECT DISTINCT ON (ma_xa, delivered_on)
        * REPLACE (nullif(dtich_km2, 0) AS dtich_km2, nullif(dan_so, 0) AS dan_so, nullif(matdo_km2, 0) AS matdo_km2),
        CASE loai WHEN 'Xã' THEN 'Commune' WHEN 'Phường' THEN 'Ward' WHEN 'Thị trấn' THEN 'Township'
            ELSE 'Unknown' END AS loai_en,
        ma_xa AS k, geometry_json AS geometry
    FROM ward_boundaries
    WHERE edition = '{edition}' AND ma_xa IS NOT NULL AND ma_tinh IS NOT NULL AND geometry_json IS NOT NULL
    ORDER BY feature_id DESC"""


def _latest(deliveries_sql: str) -> str:
    return f"SELECT DISTINCT ON (ma_xa) * FROM ({deliveries_sql}) ORDER BY delivered_on DESC"


def _staged_wards_sql(edition: str, columns: str, tracked_columns: str) -> str:
    """Return SQL for the latest delivery in which each ward was new or had a change in its tracked columns."""
    changes_sql = f"""
        FROM ({_delivered_wards_sql(edition)})
        QUALIFY ({tracked_columns}) IS DISTINCT FROM lag(({tracked_columns})) OVER (PARTITION BY ma_xa ORDER BY delivered_on)"""
    return f"""
    WITH kept AS ({_latest(changes_sql)})
    SELECT ma_xa, feature_id, delivered_on, {columns}, geometry_json, y AS lat, x AS long
    FROM kept JOIN ({shape_metrics_sql("FROM kept")}) USING (k)"""


DELIVERED_WARDS_SQL = _delivered_wards_sql("new")
CURRENT_WARDS_SQL = _latest(_delivered_wards_sql("new"))
_OLD_WARDS_SQL = _latest(_delivered_wards_sql("old"))

# The boundary WKT is excluded because its exact formatting is unspecified.
WARD_DIMENSION_SQL = f"""
SELECT md5(ma_xa) AS sk_ward, ma_xa, ten_xa, ma_tinh, ten_tinh, loai, loai_en, dtich_km2, dan_so, matdo_km2,
       y AS centroid_lat, x AS centroid_long
FROM ({CURRENT_WARDS_SQL}) JOIN ({shape_metrics_sql(CURRENT_WARDS_SQL)}) USING (k)"""

STAGED_NEW_WARDS_SQL = _staged_wards_sql(
    "new",
    "ten_xa, ma_tinh, ten_tinh, loai, loai_en, cap, stt, sap_nhap, tru_so, dtich_km2, dan_so, matdo_km2",
    "geometry_json, dan_so, sap_nhap",
)
STAGED_OLD_WARDS_SQL = _staged_wards_sql(
    "old",
    "ten_xa, ma_huyen, ten_huyen, ma_tinh, ten_tinh, loai, loai_en, cap, stt",
    "geometry_json, loai",
)

WARD_CHANGES_SQL = f"""
WITH delivered AS ({_delivered_wards_sql("new")})
SELECT w.ma_xa, w.delivered_on, w.feature_id, IF(p.k IS NULL, 'new', 'changed') AS change_type,
       IF(p.k IS NULL, NULL, w.geometry_json != p.geometry_json) AS geometry_changed,
       IF(p.k IS NULL, NULL, w.dan_so IS DISTINCT FROM p.dan_so) AS population_changed,
       IF(p.k IS NULL, NULL, w.sap_nhap IS DISTINCT FROM p.sap_nhap) AS merger_changed
FROM delivered w ASOF LEFT JOIN delivered p ON w.ma_xa = p.ma_xa AND w.delivered_on > p.delivered_on
WHERE p.k IS NULL OR geometry_changed OR population_changed OR merger_changed"""

REQUEST_BATCHES_SQL = f"""
SELECT ma_xa, ma_tinh, (row_number() OVER (ORDER BY ma_xa) + 19) // 20 AS weather_batch,
       (row_number() OVER (PARTITION BY ma_tinh ORDER BY ma_xa) + 9) // 10 AS raster_chunk
FROM ({CURRENT_WARDS_SQL})"""

CONTRADICTORY_WARDS_SQL = f"""
SELECT rule_name, ma_xa, dtich_km2, dan_so, matdo_km2, km2 AS drawn_km2
FROM ({CURRENT_WARDS_SQL}) JOIN ({shape_metrics_sql(CURRENT_WARDS_SQL)}) USING (k),
     (VALUES ('area_matches_boundary'), ('density_matches_population')) rules(rule_name)
WHERE abs(IF(rule_name = 'area_matches_boundary', dtich_km2 / km2, matdo_km2 * dtich_km2 / dan_so) - 1) > 0.1"""

CROSSWALK_SQL = f"""
SELECT lk AS old_ma_xa, rk AS new_ma_xa, overlap_km2, overlap_km2 / o.km2 AS old_share,
       overlap_km2 / n.km2 AS new_share, count(*) OVER (PARTITION BY lk) > 1 AS is_split
FROM ({overlaps_sql(_OLD_WARDS_SQL, CURRENT_WARDS_SQL)})
JOIN ({shape_metrics_sql(_OLD_WARDS_SQL)}) o ON o.k = lk JOIN ({shape_metrics_sql(CURRENT_WARDS_SQL)}) n ON n.k = rk
WHERE overlap_km2 >= 0.05 * o.km2"""

_REFORM_LINKS = (
    f"SELECT 'old:' || old_ma_xa, 'new:' || new_ma_xa FROM ({CROSSWALK_SQL})"
)
MERGER_GROUPS_SQL = f"""
WITH wards AS (
    SELECT edition, ma_xa, edition || ':' || ma_xa AS node FROM (({_OLD_WARDS_SQL}) UNION ALL ({CURRENT_WARDS_SQL})))
SELECT edition, ma_xa, smallest AS group_id,
       count(*) FILTER (edition = 'old') OVER (PARTITION BY smallest) AS old_wards,
       count(*) FILTER (edition = 'new') OVER (PARTITION BY smallest) AS new_wards
FROM wards JOIN ({connected_components_sql("SELECT node FROM wards", _REFORM_LINKS)}) USING (node)"""

BOUNDARY_EXTRACT_SQL = f"""
SELECT row_number() OVER (ORDER BY ma_tinh, ma_xa) AS row_no, ma_xa, ten_xa, ma_tinh, ten_tinh, geometry_json
FROM ({STAGED_NEW_WARDS_SQL})"""
