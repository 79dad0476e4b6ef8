"""Data quality checks for the map layers and an audit of records excluded from their fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from terracelake.concurrency import run_concurrently
from terracelake.jobs import job
from terracelake.jobs.calendar.dimensions import in_calendar
from terracelake.jobs.maps.extracts import (
    get_latest_versions,
    flatten_places,
    read_land,
    read_places,
)
from terracelake.jobs.maps.facts import (
    FACT_LAND_FEATURE,
    FACT_PLACE,
    has_category,
    has_land_class,
)
from terracelake.jobs.wards.boundaries import read_wards, ward_tiles
from terracelake.quality.profile import find_unhealthy_columns
from terracelake.scratch import materialize
from terracelake.sources.inputs import read_input
from terracelake.spatial.joins import join_points, filter_intersecting


@job
def check_place_column_health(
    spark: SparkSession, source_dir: str, min_filled_share: float = 0.5
) -> DataFrame:
    """Report contact columns that are empty, constant or sparsely populated within each place category."""
    places = flatten_places(read_input(spark, source_dir, "map_places"))
    return find_unhealthy_columns(
        places,
        ["place_name", "address", "phone"],
        ["primary_category"],
        min_filled_share,
    )


@job
def fact_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the places and land features included in their fact tables, and the rest by exclusion reason."""
    places, land, wards = run_concurrently(
        spark,
        lambda: _classify_eligibility(
            read_places(spark, source_dir), has_category(), "longitude", "latitude"
        ),
        lambda: _classify_eligibility(
            read_land(spark, source_dir), has_land_class(), "geometry_wkt"
        ),
        lambda: ward_tiles(read_wards(spark, source_dir)),
    )
    is_eligible = col("step") == "eligible"
    places_in_ward = join_points(
        places.filter(is_eligible), wards, "longitude", "latitude", "left_semi"
    )
    land_in_ward = filter_intersecting(land.filter(is_eligible), ["id"], wards)
    return _count_outcomes(
        FACT_PLACE.name,
        read_input(spark, source_dir, "map_places"),
        places,
        places_in_ward,
    ).union(
        _count_outcomes(
            FACT_LAND_FEATURE.name,
            read_input(spark, source_dir, "land_features"),
            land,
            land_in_ward,
        )
    )


def _classify_eligibility(
    ingested: DataFrame, has_class: Column, *location_columns: str
) -> DataFrame:
    """Return the latest version of each id, with ``step`` set to its first failed check or 'eligible'."""
    step = (
        when(~has_class, "no_class")
        .when(~in_calendar("loaded_at"), "no_date")
        .otherwise("eligible")
    )
    return materialize(
        get_latest_versions(ingested).select(
            "id", *location_columns, step.alias("step")
        ),
        "screened",
    )


def _count_outcomes(
    fact_name: str, source: DataFrame, classified: DataFrame, in_ward: DataFrame
) -> DataFrame:
    """Count ids by outcome. Each step filters the previous one, so drop counts can be derived by subtraction."""
    source_steps = source.select("id").distinct().selectExpr("'known' AS step")
    steps = source_steps.union(classified.select("step")).union(
        in_ward.selectExpr("'in_ward'")
    )
    counts = steps.selectExpr(
        f"'{fact_name}' AS fact_name",
        "count_if(step = 'known') - count_if(step IN ('no_class', 'no_date', 'eligible')) AS not_ingested",
        "count_if(step = 'no_class') AS no_class",
        "count_if(step = 'no_date') AS no_date",
        "count_if(step = 'eligible') - count_if(step = 'in_ward') AS no_ward",
        "count_if(step = 'in_ward') AS in_ward",
    )
    return counts.unpivot("fact_name", None, "outcome", "id_count").filter(
        "id_count > 0"
    )
