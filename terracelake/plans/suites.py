"""Suites of declared data quality tests that are reported together."""

from terracelake.jobs.wards.deliveries import NEW_WARDS, OLD_WARDS
from terracelake.quality.declared import foreign_keys, not_null, primary_key

_INGESTION_FK_TARGETS = {"sk_ward": "dim_ward", "sk_date_ingested": "dim_date.sk_date"}
_WARD_DATE_FK_TESTS = foreign_keys(sk_ward="dim_ward", sk_date="dim_date")

# Star schema integrity tests: each table's primary key and its foreign keys to the dimensions.
STAR_SCHEMA_TESTS = {
    "trips_silver": primary_key("trip_id"),
    "dim_ward": primary_key("sk_ward") + not_null("ten_xa"),
    "dim_division_area": primary_key("sk_division_area")
    + foreign_keys(sk_ward="dim_ward"),
    "fact_place": primary_key("sk_place")
    + foreign_keys(**_INGESTION_FK_TARGETS, sk_place_category="dim_place_category"),
    "fact_land_feature": primary_key("sk_land_feature")
    + foreign_keys(**_INGESTION_FK_TARGETS, sk_land_class="dim_land_class"),
    "fact_ndvi": primary_key("sk_ndvi") + _WARD_DATE_FK_TESTS,
    "fact_locality_weather": primary_key("sk_weather") + _WARD_DATE_FK_TESTS,
}

# Tests for the staging and gold layers, plus not-null tests for required star schema columns.
LAYER_TESTS = {
    "places_staging": primary_key("id")
    + not_null("geometry_wkt", "latitude", "longitude"),
    "land_staging": primary_key("id") + not_null("geometry_wkt"),
    "divisions_staging": primary_key("id") + not_null("geometry_wkt"),
    **{wards.table.name: wards.table.tests for wards in (NEW_WARDS, OLD_WARDS)},
    "ward_weather_staging": not_null("date", "ma_xa"),
    "trips_staging": not_null(
        "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"
    ),
    "trips_silver": not_null("taxi_type", "pu_location_id", "do_location_id"),
    "fact_place": not_null("sk_place_category", "sk_date_ingested"),
    "fact_land_feature": not_null("sk_ward", "sk_land_class", "sk_date_ingested"),
    "fact_locality_weather": not_null("sk_date", "sk_division_area", "sk_ward"),
    "trips_daily_summary": not_null("trip_date", "taxi_type"),
    "trips_zone_stats": not_null("year", "month", "taxi_type", "pu_location_id"),
}
# The ward staging tables are reported under the names of their upsert jobs.
REPORTED_NAMES = {
    wards.table.name: f"{wards.edition}_ward_upsert" for wards in (NEW_WARDS, OLD_WARDS)
}
