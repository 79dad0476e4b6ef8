"""Compare every job that has a SQL equivalent against DuckDB, using sample and edge-case data."""

import pytest
from pyspark.sql import DataFrameWriter

from terracelake.cli import get_all_jobs
from terracelake.jobs.calendar import sql as calendar
from terracelake.jobs.finance import sql as finance
from terracelake.jobs.maps import sql as maps
from terracelake.jobs.monitoring import sql as monitoring
from terracelake.jobs.population import sql as population
from terracelake.jobs.rasters import sql as rasters
from terracelake.jobs.star import sql as star
from terracelake.jobs.trips import sql as trips
from terracelake.jobs.vectors import sql as vectors
from terracelake.jobs.wards import sql as wards
from terracelake.jobs.weather import sql as weather
from terracelake.streaming import sql as streaming
from tests import awkward
from tests.comparing import assert_matches_sql, physical_plan
from tests.making import add_input_files

EXPECTED_SQL = {
    "trips_landing_ingest": trips.LANDED_TRIPS_SQL,
    "trips_lake_append": trips.LAKE_PARTITIONS_SQL,
    "trips_raw_incremental": trips.RAW_TRIPS_SQL,
    "trips_staging": trips.STAGED_TRIPS_SQL,
    "trips_silver": trips.SILVER_TRIPS_SQL,
    "trips_incremental_refresh": trips.REFRESHED_TRIPS_SQL,
    "trips_daily_summary": trips.DAILY_SUMMARY_SQL,
    "trips_zone_stats": trips.ZONE_STATS_SQL,
    "trips_median_impute": trips.IMPUTED_TRIPS_SQL,
    "trips_dedup_latest": trips.LATEST_TRIPS_SQL,
    "trips_payment_pivot": trips.PAYMENT_PIVOT_SQL,
    "trips_fields_unpivot": trips.TRIP_FIELDS_SQL,
    "trips_fare_reconciliation": trips.FARE_RECONCILIATION_SQL,
    "trips_distance_histogram": trips.DISTANCE_HISTOGRAM_SQL,
    "zone_day_spine": trips.ZONE_DAYS_SQL,
    "zone_top_destination": trips.TOP_DESTINATIONS_SQL,
    "check_trip_loads": trips.LOAD_REPORT_SQL,
    "check_trip_rules": trips.RULE_VIOLATIONS_SQL,
    "check_row_counts": trips.LAYER_COUNTS_SQL,
    "check_incremental_equality": trips.REFRESH_DIFFERENCES_SQL,
    "check_zone_cardinality": trips.UNBALANCED_ZONES_SQL,
    "dim_ward": wards.WARD_DIMENSION_SQL,
    "new_ward_upsert": wards.STAGED_NEW_WARDS_SQL,
    "old_ward_upsert": wards.STAGED_OLD_WARDS_SQL,
    "ward_change_detect": wards.WARD_CHANGES_SQL,
    "ward_request_batches": wards.REQUEST_BATCHES_SQL,
    "check_ward_measures": wards.CONTRADICTORY_WARDS_SQL,
    "ward_crosswalk": wards.CROSSWALK_SQL,
    "ward_merger_groups": wards.MERGER_GROUPS_SQL,
    "dim_date": calendar.DATE_DIMENSION_SQL,
    "dim_month": calendar.MONTH_DIMENSION_SQL,
    "dim_year": calendar.YEAR_DIMENSION_SQL,
    "division_areas_ingest": maps.LANDED_DIVISIONS_SQL,
    "places_ingest": maps.LANDED_PLACES_SQL,
    "land_features_ingest": maps.LANDED_LAND_SQL,
    "map_staging_upsert": maps.STAGED_LAYERS_SQL,
    "dim_division_area": maps.DIVISION_DIMENSION_SQL,
    "dim_place_category": maps.PLACE_CATEGORIES_SQL,
    "dim_land_class": maps.LAND_CLASSES_SQL,
    "fact_place": maps.PLACE_FACT_SQL,
    "fact_land_feature": maps.LAND_FACT_SQL,
    "fact_place_incremental": maps.REFRESHED_PLACE_FACT_SQL,
    "fact_land_feature_incremental": maps.REFRESHED_LAND_FACT_SQL,
    "map_layers_union": maps.UNIONED_LAYERS_SQL,
    "place_category_frequencies": maps.CATEGORY_FREQUENCIES_SQL,
    "places_blank_to_null": maps.PREFIXED_PLACES_SQL,
    "place_contact_keys": maps.CONTACT_KEYS_SQL,
    "place_link_parts": maps.LINK_PARTS_SQL,
    "land_geometry_measures": maps.LAND_MEASURES_SQL,
    "forest_patches": maps.FOREST_PATCHES_SQL,
    "check_place_column_health": maps.UNHEALTHY_COLUMNS_SQL,
    "fact_drop_audit": maps.FACT_OUTCOMES_SQL,
    "ward_weather_ingest": weather.LANDED_WEATHER_SQL,
    "ward_weather_staging": weather.STAGED_WEATHER_SQL,
    "ward_weather_request_plan": weather.MISSING_RANGES_SQL,
    "ward_crop_weather": weather.CROP_WEATHER_SQL,
    "locality_weather_ingest": weather.LOCALITY_WEATHER_SQL,
    "locality_weather_catch_up": weather.BACKFILL_RUNS_SQL,
    "fact_locality_weather": weather.WEATHER_FACT_SQL,
    "check_ward_references": weather.ORPHANED_RESPONSES_SQL,
    "check_weather_recency": weather.STALE_WARDS_SQL,
    "check_response_ranges": weather.OVERLAPPING_RESPONSES_SQL,
    "check_daily_sequence": weather.IRREGULAR_DATE_INTERVALS_SQL,
    "ndvi_zonal_ingest": rasters.NDVI_STATISTICS_SQL,
    "fact_ndvi": rasters.NDVI_FACT_SQL,
    "ndvi_incremental_refresh": rasters.REFRESHED_NDVI_FACT_SQL,
    "ndvi_with_prior_weather": rasters.NDVI_WITH_WEATHER_SQL,
    "land_cover_zonal_ingest": rasters.LAND_COVER_SHARES_SQL,
    "land_cover_change": rasters.LAND_COVER_TRANSITIONS_SQL,
    "population_landing_csv": population.LANDED_POPULATION_SQL,
    "population_lake_overwrite": population.LAKE_PARTITIONS_SQL,
    "population_province_cells": population.PROVINCE_CELLS_SQL,
    "ward_population_estimate": population.WARD_POPULATION_SQL,
    "financial_statements_export": finance.YEARLY_LINES_SQL,
    "statement_text_cleanup": finance.CLEANED_TEXT_SQL,
    "vector_topk": vectors.NEAREST_NEIGHBOURS_SQL,
    "load_watermarks": monitoring.WATERMARKS_SQL,
    "check_unique_keys": monitoring.DUPLICATE_KEYS_SQL,
    "place_ward_distance": star.PLACE_DISTANCES_SQL,
    "ward_place_provision": star.PLACE_PROVISION_SQL,
    "ward_land_area_by_class": star.WARD_LAND_CLASSES_SQL,
    "ward_cross_fact_top": star.TOP_WARDS_SQL,
    "province_monthly_weather": star.PROVINCE_WEATHER_SQL,
    "place_ward_reassignment": maps.PLACE_MOVES_SQL,
    "map_raw_views": maps.RAW_VIEWS_SQL,
    "share_quote_history": finance.SHARE_QUOTES_SQL,
    "ward_boundary_extract": wards.BOUNDARY_EXTRACT_SQL,
    "column_value_lists": trips.VALUE_LISTS_SQL,
    "stream_trips_daily": streaming.DISTINCT_TRIP_DAYS_SQL,
    "stream_places_upsert": streaming.LATEST_PLACES_SQL,
    "stream_weather_upsert": streaming.LATEST_WEATHER_SQL,
    "stream_ndvi_zonal": streaming.UNROUNDED_NDVI_SQL,
}
# Columns whose exact string format is unspecified; other tests cover them.
IGNORED_COLUMNS = {"trips_raw_incremental": ["_filename"], "dim_ward": ["geometry_wkt"]}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source_dir(request, spark, small_sample, tmp_path_factory):
    return (
        small_sample
        if request.param == "sample"
        else add_input_files(tmp_path_factory.mktemp("rows"), **awkward.INPUTS)
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql_without_cartesian_or_nested_loop_joins(
    spark, source_dir, written_plans, name
):
    result = get_all_jobs()[name](spark, source_dir)
    assert_matches_sql(
        result, EXPECTED_SQL[name], source_dir, IGNORED_COLUMNS.get(name, ())
    )
    for plan in [physical_plan(result), *written_plans]:
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
