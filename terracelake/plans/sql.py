"""DuckDB reference queries that give tests the expected results of the warehouse build reports."""

from terracelake.jobs.calendar import sql as calendar
from terracelake.jobs.maps import sql as maps
from terracelake.jobs.rasters.sql import NDVI_FACT_SQL
from terracelake.jobs.trips import sql as trips
from terracelake.jobs.wards.sql import (
    STAGED_NEW_WARDS_SQL,
    STAGED_OLD_WARDS_SQL,
    WARD_DIMENSION_SQL,
)
from terracelake.jobs.weather.sql import STAGED_WEATHER_SQL, WEATHER_FACT_SQL

TABLES_SQL = {
    "dim_year": calendar.YEAR_DIMENSION_SQL,
    "dim_month": calendar.MONTH_DIMENSION_SQL,
    "dim_date": calendar.DATE_DIMENSION_SQL,
    "dim_ward": WARD_DIMENSION_SQL,
    "dim_division_area": maps.DIVISION_DIMENSION_SQL,
    "dim_place_category": maps.PLACE_CATEGORIES_SQL,
    "dim_land_class": maps.LAND_CLASSES_SQL,
    "trips_silver": trips.SILVER_TRIPS_SQL,
    "fact_place": maps.PLACE_FACT_SQL,
    "fact_land_feature": maps.LAND_FACT_SQL,
    "fact_ndvi": NDVI_FACT_SQL,
    "fact_locality_weather": WEATHER_FACT_SQL,
    "trips_daily_summary": trips.DAILY_SUMMARY_SQL,
    "trips_zone_stats": trips.ZONE_STATS_SQL,
}
_GOLD_TABLES = ("trips_daily_summary", "trips_zone_stats")
_TABLE_CTES = "WITH " + ", ".join(
    f"{name} AS MATERIALIZED ({query})" for name, query in TABLES_SQL.items()
)

ROW_COUNTS_SQL = _TABLE_CTES + " UNION ALL ".join(f"""
    SELECT '{"gold" if name in _GOLD_TABLES else "silver"}' AS layer, '{name}' AS table_name, count(*) AS row_count
    FROM {name}""" for name in TABLES_SQL)

_REVENUE_COLUMNS = {
    "trips_silver": "total_amount",
    "trips_daily_summary": "total_revenue",
    "trips_zone_stats": "pickup_total_revenue",
}


def build_table_summaries_sql(table_queries: dict[str, str]) -> str:
    """Build SQL for each table's row count, latest date and revenue, given a mapping of table name to query."""
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, max(calendar.day) AS latest_date,
               sum({_REVENUE_COLUMNS.get(name, "NULL")}::DECIMAL(24,6))::DECIMAL(18,2) AS revenue
        FROM (SELECT *, {"COLUMNS('^sk_date')" if name.startswith("fact_") else "NULL"} AS dated FROM ({query}))
        LEFT JOIN (SELECT sk_date, date_day FROM ({calendar.DATE_DIMENSION_SQL})) calendar(dated, day) USING (dated)"""
        for name, query in table_queries.items()
    )


TABLE_SUMMARIES_SQL = build_table_summaries_sql(TABLES_SQL)

_PRIMARY_KEYS = [
    ("trips_silver", "trip_id"),
    ("dim_ward", "sk_ward"),
    ("dim_division_area", "sk_division_area"),
    ("fact_place", "sk_place"),
    ("fact_land_feature", "sk_land_feature"),
    ("fact_ndvi", "sk_ndvi"),
    ("fact_locality_weather", "sk_weather"),
]
_FOREIGN_KEYS = [
    *((table, "sk_ward", "sk_ward FROM dim_ward") for table, _ in _PRIMARY_KEYS[2:]),
    ("fact_place", "sk_place_category", "sk_place_category FROM dim_place_category"),
    ("fact_land_feature", "sk_land_class", "sk_land_class FROM dim_land_class"),
    *(
        (table, "sk_date_ingested", "sk_date FROM dim_date")
        for table in ("fact_place", "fact_land_feature")
    ),
    *(
        (table, "sk_date", "sk_date FROM dim_date")
        for table in ("fact_ndvi", "fact_locality_weather")
    ),
]
_FAILING_ROW_CLAUSES = [
    *(
        (table, column, "not_null", f"WHERE {column} IS NULL")
        for table, column in [*_PRIMARY_KEYS, ("dim_ward", "ten_xa")]
    ),
    *(
        (table, column, "unique", f"GROUP BY {column} HAVING count({column}) > 1")
        for table, column in _PRIMARY_KEYS
    ),
    *(
        (
            table,
            column,
            "relationships",
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent})",
        )
        for table, column, parent in _FOREIGN_KEYS
    ),
]

TEST_FAILURES_SQL = _TABLE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name, count(*) AS failures,
           count(*) = 0 AS passed
    FROM (SELECT 1 FROM {table} {failure_clause})"""
    for table, column, test, failure_clause in _FAILING_ROW_CLAUSES
)

_STAGED_LAYER_SQL_PREFIX = (
    f"SELECT *, '' AS geometry_wkt FROM ({maps.STAGED_LAYERS_SQL}) WHERE layer = "
)
# Table name -> (query, primary key column or "", other not-null columns separated by spaces).
_LAYER_TEST_SPECS = {
    "places_staging": (
        f"{_STAGED_LAYER_SQL_PREFIX} 'places'",
        "id",
        "geometry_wkt latitude longitude",
    ),
    "land_staging": (f"{_STAGED_LAYER_SQL_PREFIX} 'land'", "id", "geometry_wkt"),
    "divisions_staging": (
        f"{_STAGED_LAYER_SQL_PREFIX} 'divisions'",
        "id",
        "geometry_wkt",
    ),
    "new_ward_upsert": (STAGED_NEW_WARDS_SQL, "ma_xa", "ten_xa ma_tinh"),
    "old_ward_upsert": (STAGED_OLD_WARDS_SQL, "ma_xa", "ten_xa ma_tinh"),
    "ward_weather_staging": (STAGED_WEATHER_SQL, "", "date ma_xa"),
    "trips_staging": (
        trips.STAGED_TRIPS_SQL,
        "",
        "pickup_datetime dropoff_datetime pu_location_id do_location_id",
    ),
    "trips_silver": (
        trips.SILVER_TRIPS_SQL,
        "",
        "taxi_type pu_location_id do_location_id",
    ),
    "fact_place": (maps.PLACE_FACT_SQL, "", "sk_place_category sk_date_ingested"),
    "fact_land_feature": (
        maps.LAND_FACT_SQL,
        "",
        "sk_ward sk_land_class sk_date_ingested",
    ),
    "fact_locality_weather": (WEATHER_FACT_SQL, "", "sk_date sk_division_area sk_ward"),
    "trips_daily_summary": (trips.DAILY_SUMMARY_SQL, "", "trip_date taxi_type"),
    "trips_zone_stats": (
        trips.ZONE_STATS_SQL,
        "",
        "year month taxi_type pu_location_id",
    ),
}
_FAILURE_COUNT_TEMPLATES = {
    "not_null": "count(*) - count({0})",
    "unique": "count(DISTINCT {0}) FILTER (copies > 1)",
}


def _build_layer_tests_sql(
    table: str, rows: str, key: str, required_columns: str
) -> str:
    tests = [
        *((key, kind) for kind in _FAILURE_COUNT_TEMPLATES if key),
        *((column, "not_null") for column in required_columns.split()),
    ]
    result_structs = ", ".join(
        f"{{column_name: '{column}', test_name: '{kind}', rows_tested: count(*), "
        f"failures: {_FAILURE_COUNT_TEMPLATES[kind].format(column)}}}"
        for column, kind in tests
    )
    return f"""
    SELECT '{table}' AS table_name, unnest([{result_structs}], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY {key or "NULL"}) AS copies FROM ({rows}))"""


LAYER_TEST_FAILURES_SQL = f"""
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_build_layer_tests_sql(table, *spec) for table, spec in _LAYER_TEST_SPECS.items())})"""
