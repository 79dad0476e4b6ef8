"""DuckDB reference queries that give the expected results of the map jobs in tests."""

from terracelake.functions.keys import NULL_MARKER
from terracelake.jobs.wards.sql import CURRENT_WARDS_SQL, DELIVERED_WARDS_SQL
from terracelake.spatial.sql import (
    connected_components_sql,
    shape_metrics_sql,
    intersecting_pairs_sql,
    overlaps_sql,
    points_within_sql,
)

_LANDING_COLUMNS_SQL = """geometry_wkt, loaded_at,
    year(loaded_at)::INT AS year, month(loaded_at)::INT AS month, day(loaded_at)::INT AS day"""
_VERSION_KEY_SQL = "id || '@' || loaded_at"


def _geometries_sql(relation: str) -> str:
    return f"SELECT DISTINCT {_VERSION_KEY_SQL} AS k, geometry_wkt AS geometry FROM {relation}"


def _latest_records_sql(features_sql: str, dedup_key: str = "id") -> str:
    return f"SELECT DISTINCT ON ({dedup_key}) * FROM ({features_sql}) ORDER BY loaded_at DESC"


_COUNTRY_SQL = _geometries_sql(
    "division_areas WHERE country = 'VN' AND subtype = 'country'"
)
_FLAT_PLACES_SQL = r"""
SELECT id, names.primary AS place_name, categories.primary AS primary_category, addresses[1].freeform AS address,
       phones[1] AS phone, socials[1] AS social_link,
       regexp_extract_all(geometry_wkt, '[-\d.]+')[2]::DOUBLE AS latitude,
       regexp_extract_all(geometry_wkt, '[-\d.]+')[1]::DOUBLE AS longitude, geometry_wkt, loaded_at
FROM map_places"""

LANDED_DIVISIONS_SQL = f"""
SELECT id, subtype, names.primary AS location_name, country, region_code AS region, y AS latitude, x AS longitude,
       {_LANDING_COLUMNS_SQL}
FROM division_areas JOIN ({shape_metrics_sql(_geometries_sql("division_areas"))}) ON k = {_VERSION_KEY_SQL}
WHERE country = 'VN'"""

CURRENT_DIVISIONS_SQL = f"SELECT *, id AS k, geometry_wkt AS geometry FROM ({_latest_records_sql(LANDED_DIVISIONS_SQL)})"

LANDED_PLACES_SQL = f"""
WITH flat AS ({_FLAT_PLACES_SQL})
SELECT * EXCLUDE (geometry_wkt, loaded_at), {_LANDING_COLUMNS_SQL}
FROM flat SEMI JOIN ({points_within_sql("SELECT longitude, latitude FROM flat", _COUNTRY_SQL, border_counts=True)})
  ON x = longitude AND y = latitude
WHERE place_name IS NOT NULL"""

LANDED_LAND_SQL = f"""
SELECT id, subtype, land_class, names.primary AS land_name, y AS latitude, x AS longitude, {_LANDING_COLUMNS_SQL}
FROM land_features JOIN ({shape_metrics_sql(_geometries_sql("land_features"))}) ON k = {_VERSION_KEY_SQL}
WHERE k IN (SELECT lk FROM ({intersecting_pairs_sql(_geometries_sql("land_features"), _COUNTRY_SQL)}))"""

_LAYERS = (
    ("places", "place_name", LANDED_PLACES_SQL),
    ("land", "land_name", LANDED_LAND_SQL),
    ("divisions", "location_name", LANDED_DIVISIONS_SQL),
)

RAW_VIEWS_SQL = " UNION ALL ".join(f"""(
    WITH landed AS MATERIALIZED ({landed_sql})
    SELECT '{layer}' AS layer, landed_on, count(*) AS row_count, count(DISTINCT id) AS id_count,
           count({name_column}) AS named_rows, count(DISTINCT loaded_at::DATE) AS partition_count
    FROM landed JOIN (SELECT DISTINCT loaded_at::DATE AS landed_on FROM landed) ON loaded_at::DATE <= landed_on
    GROUP BY landed_on)""" for layer, name_column, landed_sql in _LAYERS)

# Keep each id's rows from the latest batch that contains it. A batch spans a load date and the previous one.
STAGED_LAYERS_SQL = " UNION ALL ".join(
    f"""(
    SELECT '{layer}' AS layer, id, {name_column} AS feature_name, latitude, longitude, loaded_at
    FROM (SELECT *, dense_rank() OVER (ORDER BY loaded_at::DATE DESC) AS age FROM ({landed_sql}))
    QUALIFY age <= greatest(min(age) OVER (PARTITION BY id), 2))"""
    for layer, name_column, landed_sql in _LAYERS
)

DIVISION_DIMENSION_SQL = f"""
WITH divisions AS MATERIALIZED ({CURRENT_DIVISIONS_SQL}),
largest AS (
    FROM ({overlaps_sql("FROM divisions", CURRENT_WARDS_SQL)})
    QUALIFY overlap_km2 >= max(overlap_km2) OVER (PARTITION BY lk) - 1e-6)
SELECT DISTINCT ON (id) md5(id) AS sk_division_area, id AS division_area_id, subtype, location_name, country, region,
       latitude AS centroid_lat, longitude AS centroid_long, geometry_wkt, md5(rk) AS sk_ward, rk AS ma_xa,
       overlap_km2 AS area_overlap_km2, overlap_km2 / nullif(km2, 0) AS area_overlap_ratio
FROM divisions JOIN ({shape_metrics_sql("FROM divisions")}) USING (k) JOIN largest ON lk = k
ORDER BY rk"""

PLACE_CATEGORIES_SQL = f"""
SELECT DISTINCT md5(primary_category) AS sk_place_category, primary_category,
       split_part(primary_category, '.', 1) AS category_group
FROM ({LANDED_PLACES_SQL}) WHERE primary_category IS NOT NULL"""

LAND_CLASSES_SQL = f"""
SELECT DISTINCT md5(subtype || '-' || land_class) AS sk_land_class, subtype, land_class
FROM ({LANDED_LAND_SQL}) WHERE subtype IS NOT NULL AND land_class IS NOT NULL"""


def _place_fact_sql(dedup_key: str) -> str:
    return f"""
    WITH places AS MATERIALIZED (
        FROM ({_latest_records_sql(LANDED_PLACES_SQL, dedup_key)})
        WHERE primary_category IS NOT NULL AND year BETWEEN 2015 AND 2030)
    SELECT DISTINCT ON (id) md5(id) AS sk_place, md5(k) AS sk_ward, md5(primary_category) AS sk_place_category,
           md5(loaded_at::DATE::VARCHAR) AS sk_date_ingested, id AS place_id, place_name, address, phone, social_link,
           latitude, longitude, geometry_wkt
    FROM places LEFT JOIN ({points_within_sql("SELECT longitude, latitude FROM places", CURRENT_WARDS_SQL)})
      ON x = longitude AND y = latitude
    ORDER BY loaded_at DESC, sk_ward"""


def _land_fact_sql(dedup_key: str, extra_columns: str = "") -> str:
    return f"""
    WITH land AS MATERIALIZED (
        FROM ({_latest_records_sql(LANDED_LAND_SQL, dedup_key)})
        WHERE subtype IS NOT NULL AND land_class IS NOT NULL AND year BETWEEN 2015 AND 2030)
    SELECT DISTINCT ON (id, rk) md5(id || '-' || rk) AS sk_land_feature, md5(rk) AS sk_ward,
           md5(subtype || '-' || land_class) AS sk_land_class, md5(loaded_at::DATE::VARCHAR) AS sk_date_ingested,
           id AS land_feature_id, land_name, overlap_km2 AS area_km2_in_ward, km2 AS area_km2_total,
           overlap_km2 / nullif(km2, 0) AS overlap_ratio {extra_columns}
    FROM land JOIN ({shape_metrics_sql(_geometries_sql("land"))}) ON k = {_VERSION_KEY_SQL}
    JOIN ({overlaps_sql(_geometries_sql("land"), CURRENT_WARDS_SQL)}) ON lk = k
    ORDER BY loaded_at DESC"""


PLACE_FACT_SQL = _place_fact_sql("id")
LAND_FACT_SQL = _land_fact_sql("id")
CLASSIFIED_LAND_SQL = _land_fact_sql("id", ", subtype, land_class")
# A refresh upserts each day's latest version, so a row remains until a later version produces the same key.
REFRESHED_PLACE_FACT_SQL = _place_fact_sql("id, loaded_at::DATE")
REFRESHED_LAND_FACT_SQL = _land_fact_sql("id, loaded_at::DATE")

PLACE_MOVES_SQL = f"""
WITH places AS MATERIALIZED ({PLACE_FACT_SQL}),
versions AS MATERIALIZED (
    SELECT feature_id::VARCHAR AS k, geometry, ma_xa, delivered_on AS valid_from,
           lead(delivered_on, 1, 'infinity') OVER (PARTITION BY ma_xa ORDER BY delivered_on) AS valid_until
    FROM ({DELIVERED_WARDS_SQL})),
holding AS (
    FROM ({points_within_sql("SELECT longitude, latitude FROM places", "FROM versions")}) JOIN versions USING (k)),
assigned AS (
    SELECT place_id, delivered_on, arg_min(ma_xa, md5(ma_xa)) AS to_ma_xa
    FROM places CROSS JOIN (SELECT DISTINCT valid_from AS delivered_on FROM versions)
    LEFT JOIN holding ON x = longitude AND y = latitude AND delivered_on >= valid_from AND delivered_on < valid_until
    GROUP BY ALL)
SELECT place_id, delivered_on, lag(to_ma_xa) OVER history AS from_ma_xa, to_ma_xa FROM assigned
WINDOW history AS (PARTITION BY place_id ORDER BY delivered_on)
QUALIFY row_number() OVER history > 1 AND from_ma_xa IS DISTINCT FROM to_ma_xa"""

UNIONED_LAYERS_SQL = """
SELECT source_relation, id, subtype, land_class, country, region_code, geometry_wkt, loaded_at::DATE AS loaded_at
FROM (SELECT 'map_places' AS source_relation, * FROM map_places
      UNION ALL BY NAME SELECT 'land_features' AS source_relation, * FROM land_features
      UNION ALL BY NAME SELECT 'division_areas' AS source_relation, * FROM division_areas)
WHERE geometry_wkt IS NOT NULL"""

CATEGORY_FREQUENCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, primary_category)::INT AS value_rank, primary_category,
       count(*) AS row_count, count(DISTINCT id) AS place_count
FROM ({_FLAT_PLACES_SQL}) WHERE primary_category IS NOT NULL GROUP BY primary_category QUALIFY value_rank <= 50"""

PREFIXED_PLACES_SQL = rf"""
SELECT nullif(COLUMNS('^(id|place_name|primary_category|address|phone|social_link)$'), '') AS 'src_\0',
       latitude AS src_latitude, longitude AS src_longitude, loaded_at AS src_loaded_at
FROM ({LANDED_PLACES_SQL})"""

CONTACT_KEYS_SQL = f"""
SELECT address, phone, md5(coalesce(address, '{NULL_MARKER}') || '-' || coalesce(phone, '{NULL_MARKER}')) AS sk_contact,
       count(*) AS row_count
FROM ({_FLAT_PLACES_SQL}) GROUP BY ALL"""

LINK_PARTS_SQL = """
SELECT url, regexp_extract(regexp_replace(url, '(android-app|https?)://', '', 'g'), '^[^/?]*') AS host,
       CASE WHEN '/' IN bare THEN split_part(bare[instr(bare, '/') + 1:], '?', 1) WHEN '?' IN bare THEN ''
            ELSE bare END AS path,
       nullif([p[12:] FOR p IN string_split(query, '&') IF split_part(p, '=', 1) = 'utm_source'][1], '') AS utm_source,
       count(*) AS link_count
FROM (SELECT url, regexp_replace(url, 'https?://', '', 'g') AS bare,
             IF('?' IN url, split_part(url[instr(url, '?') + 1:], '#', 1), '') AS query
      FROM (SELECT unnest(socials) AS url FROM map_places) WHERE url IS NOT NULL)
GROUP BY ALL"""

LAND_MEASURES_SQL = f"""
WITH land AS ({_latest_records_sql("FROM land_features")})
SELECT id, trim(split_part(geometry_wkt, '(', 1)) AS geometry_type, polygon_count, hole_count, position_count,
       min_lon, min_lat, max_lon, max_lat, km2 AS area_km2
FROM land LEFT JOIN ({shape_metrics_sql(_geometries_sql("land"))}) ON k = {_VERSION_KEY_SQL}"""

FOREST_PATCHES_SQL = f"""
WITH forests AS MATERIALIZED (
    SELECT id AS k, geometry_wkt AS geometry FROM ({_latest_records_sql("FROM land_features")})
    WHERE subtype = 'forest' AND geometry_wkt IS NOT NULL)
SELECT node AS id, smallest AS patch_id, count(*) OVER (PARTITION BY smallest) AS patch_features
FROM ({connected_components_sql("SELECT k FROM forests", intersecting_pairs_sql("FROM forests", "FROM forests"))})"""

UNHEALTHY_COLUMNS_SQL = f"""
SELECT primary_category, column_name, count(*) AS row_count, count(value) AS filled_count,
       count(DISTINCT value) AS distinct_count, filled_count / row_count AS filled_share,
       filled_count = 0 AS fails_at_least_one, distinct_count = 1 AS fails_not_constant,
       2 * filled_count < row_count AS fails_proportion
FROM (SELECT primary_category, unnest(['place_name', 'address', 'phone']) AS column_name,
             unnest([place_name, address, phone]) AS value
      FROM ({_FLAT_PLACES_SQL}))
GROUP BY primary_category, column_name HAVING fails_at_least_one OR fails_not_constant OR fails_proportion"""

_PLACES_IN_WARDS_SQL = (
    f"SELECT place_id FROM ({PLACE_FACT_SQL}) WHERE sk_ward IS NOT NULL"
)
_LAND_IN_WARDS_SQL = intersecting_pairs_sql(
    "SELECT id AS k, geometry_wkt AS geometry FROM newest", CURRENT_WARDS_SQL
)
FACT_OUTCOMES_SQL = " UNION ALL ".join(
    f"""(
    WITH newest AS MATERIALIZED ({_latest_records_sql(landed_sql)})
    SELECT '{fact_name}' AS fact_name,
           CASE WHEN loaded_at IS NULL THEN 'not_ingested' WHEN {class_expr} IS NULL THEN 'no_class'
                WHEN year NOT BETWEEN 2015 AND 2030 THEN 'no_date' WHEN id IN ({in_wards_sql}) THEN 'in_ward'
                ELSE 'no_ward' END AS outcome,
           count(*) AS id_count
    FROM (SELECT DISTINCT id FROM {source_table}) LEFT JOIN newest USING (id) GROUP BY ALL)"""
    for fact_name, source_table, landed_sql, class_expr, in_wards_sql in (
        (
            "fact_place",
            "map_places",
            LANDED_PLACES_SQL,
            "primary_category",
            _PLACES_IN_WARDS_SQL,
        ),
        (
            "fact_land_feature",
            "land_features",
            LANDED_LAND_SQL,
            "subtype || land_class",
            f"SELECT lk FROM ({_LAND_IN_WARDS_SQL})",
        ),
    )
)
