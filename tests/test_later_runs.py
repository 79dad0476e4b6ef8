"""Tests for job reruns on an existing warehouse after late-arriving files, new loads and boundary changes."""

from datetime import date
from pathlib import Path

import pytest

from terracelake.cli import get_all_jobs
from terracelake.jobs.maps.facts import FACT_PLACE
from terracelake.plans.sql import TABLES_SQL
from terracelake.quality.gates import DataQualityError
from terracelake.sources.warehouse import Warehouse
from tests import awkward
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    add_input_files,
    box,
    make_feature,
    polygon_wkt,
    make_trip,
    ward,
)
from tests.test_jobs_against_sql import EXPECTED_SQL

CAFE = {"categories": {"primary": "food.cafe"}}
TWO_WARDS = [ward(1, "01", box(0, 0, 1, 1)), ward(2, "02", box(1, 0, 2, 1))]
MOVED_BORDER = [
    ward(3, "01", box(0, 0, 0.5, 1), delivered="2025-02-01"),
    ward(4, "02", box(0.5, 0, 2, 1), delivered="2025-02-01"),
]


class PipelineHarness:
    """Run jobs against a source directory and a warehouse that persist between runs."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.source = base_dir / "source"
        self.warehouse = base_dir / "warehouse"

    def deliver(self, **inputs) -> None:
        add_input_files(self.source, **inputs)

    def run(self, name: str, **options):
        return get_all_jobs()[name](
            self.spark, str(self.source), str(self.warehouse), **options
        )

    def table_files(self) -> set[Path]:
        return {
            *self.warehouse.rglob("*.parquet"),
            *self.warehouse.rglob("_versions/*"),
        }


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


def corrupt_parquet_files(
    directory: Path, pattern: str = "*.parquet"
) -> dict[Path, bytes]:
    """Corrupt matching Parquet files so that any read fails, and return their original contents."""
    original_contents = {
        path: path.read_bytes() for path in directory.rglob(pattern) if path.is_file()
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"damaged for the test")
    return original_contents


def make_pixel(image_date: date, lon: float, ndvi_raw: int = 5) -> dict:
    return {
        "image_date": image_date,
        "lon": lon,
        "lat": 0.25,
        "ndvi_raw": ndvi_raw,
        "summary_qa": 0,
        "published_on": image_date,
    }


def test_late_trip_files_are_ingested_exactly_once(site):
    first_trip = make_trip("2025-02-10 08:00", "2025-03-06 02:00")
    trips = [
        first_trip,
        first_trip,
        make_trip("2025-02-10 08:00", "2025-03-06 19:00", taxi_type="green"),
    ]
    for expected_count, row in enumerate(
        [*trips, make_trip("2025-02-11 08:00", "2025-03-01")], 1
    ):
        site.deliver(taxi_trips=[row])
        assert (
            sum(
                count
                for (count,) in collect_sorted_rows(
                    site.run("trips_lake_append"), "row_count"
                )
            )
            == expected_count
        )
        assert site.run("trips_raw_incremental").count() == expected_count
        assert site.run("trips_incremental_refresh").count() == expected_count
        corrupt_parquet_files(site.source)


def test_relocated_source_appends_only_missing_rows(site, tmp_path):
    old_trip = make_trip("2025-02-10 08:00")
    new_trip = make_trip("2025-02-11 08:00")
    for name, rows in {
        "first": [old_trip],
        "second": [old_trip, old_trip, new_trip],
    }.items():
        site.source = tmp_path / name
        site.deliver(taxi_trips=rows)
        assert collect_sorted_rows(site.run("trips_lake_append"), "row_count") == [
            (len(rows),)
        ]
        assert site.run("trips_raw_incremental").count() == len(rows)


def test_staging_refresh_matches_sql_after_daily_raw_loads(site):
    site.deliver(taxi_trips=awkward.TRIPS)
    site.run("trips_raw_incremental")
    job_name = "trips_incremental_refresh"
    assert_matches_sql(site.run(job_name), EXPECTED_SQL[job_name], str(site.source))


def test_late_boundary_file_is_upserted_without_overwriting_newer_records(site):
    late_wards = [
        ward(5, "03", box(2, 0, 3, 1), delivered="2025-02-01"),
        ward(6, "04", box(3, 0, 4, 1)),
    ]
    for wards in (TWO_WARDS + MOVED_BORDER, late_wards):
        site.deliver(ward_boundaries=wards)
        assert_matches_sql(
            site.run("new_ward_upsert"),
            EXPECTED_SQL["new_ward_upsert"],
            str(site.source),
        )


def test_fact_place_incremental_reads_only_new_files(site):
    places = [
        make_feature("a", "POINT(0.75 0.25)", **CAFE),
        make_feature("b", "POINT(1.5 0.25)", **CAFE),
    ]
    site.deliver(
        ward_boundaries=TWO_WARDS,
        division_areas=awkward.DIVISIONS,
        map_places=places[:1],
    )
    site.run("fact_place_incremental")
    corrupt_parquet_files(site.source)
    files_before = site.table_files()
    assert (
        site.run("fact_place_incremental").count() == 1
        and site.table_files() == files_before
    )
    site.deliver(map_places=places[1:])
    assert collect_sorted_rows(site.run("fact_place_incremental"), "place_id") == [
        ("a",),
        ("b",),
    ]
    assert not any("_tiles" in path.parts for path in site.table_files() - files_before)


def test_ndvi_rebuild_drops_stale_ward_after_boundary_change(site):
    site.deliver(
        ward_boundaries=TWO_WARDS, ndvi_pixels=[make_pixel(date(2025, 1, 1), 0.75)]
    )
    assert collect_sorted_rows(site.run("fact_ndvi"), "ma_xa") == [("01",)]
    site.deliver(ward_boundaries=MOVED_BORDER)
    assert (
        collect_sorted_rows(site.run("fact_ndvi"), "ma_xa")
        == collect_sorted_rows(site.run("ndvi_zonal_ingest"), "ma_xa")
        == [("02",)]
    )


def test_facts_are_built_from_and_validated_against_stored_dimensions(site):
    cafe = make_feature("a", "POINT(1.5 0.25)", **CAFE)
    site.deliver(
        ward_boundaries=TWO_WARDS[:1],
        division_areas=awkward.DIVISIONS,
        map_places=[cafe],
    )
    site.run("dim_ward")
    site.run("dim_place_category")
    site.deliver(ward_boundaries=TWO_WARDS[1:])
    assert collect_sorted_rows(site.run("fact_place"), "sk_ward") == [(None,)]
    site.deliver(
        map_places=[
            make_feature("b", "POINT(0.5 0.25)", categories={"primary": "unheard.of"})
        ]
    )
    with pytest.raises(
        DataQualityError, match="sk_place_category fails the relationships test"
    ):
        site.run("fact_place")


def test_land_classes_with_colliding_surrogate_keys_are_counted_separately(site):
    wkt = polygon_wkt(box(0.125, 0.125, 0.25, 0.25))
    features = [
        make_feature("1", wkt, subtype="a-b", land_class="c"),
        make_feature("2", wkt, subtype="a", land_class="b-c"),
    ]
    site.deliver(
        ward_boundaries=TWO_WARDS,
        division_areas=awkward.DIVISIONS,
        land_features=features,
    )
    assert collect_sorted_rows(
        site.run("ward_land_area_by_class"), "subtype", "feature_count"
    ) == [("a", 1), ("a-b", 1)]


def test_places_are_reassigned_when_boundary_changes_span_multiple_files(spark, site):
    places = [
        make_feature(str(x), f"POINT({x} 0.25)", **CAFE)
        for x in (0.25, 0.5, 0.75, 1, 1.5)
    ]
    site.deliver(
        ward_boundaries=TWO_WARDS, division_areas=awkward.DIVISIONS, map_places=places
    )
    for updated_ward in MOVED_BORDER:
        site.deliver(ward_boundaries=[updated_ward])
        assert_matches_sql(
            site.run("place_ward_reassignment"),
            EXPECTED_SQL["place_ward_reassignment"],
            str(site.source),
        )
    files_before = site.table_files()
    assert (
        site.run("place_ward_reassignment").count() == 3
        and site.table_files() == files_before
    )
    fact_df = Warehouse(spark, str(site.warehouse)).table(FACT_PLACE).read()
    assert_matches_sql(fact_df, EXPECTED_SQL["fact_place"], str(site.source))


def test_weather_upsert_reads_and_writes_only_affected_partitions(site):
    site.deliver(weather_responses=awkward.RESPONSES)
    site.run("stream_weather_upsert")
    corrupt_parquet_files(site.warehouse, "date=2025-01-*/*.parquet")
    files_before = site.table_files()
    site.deliver(weather_responses=[{**awkward.RESPONSES[2], "response_id": 99}])
    assert collect_sorted_rows(
        site.run("stream_weather_upsert").filter("date = '2025-02-13'"), "response_id"
    ) == [(99,)]
    assert {path.parent.name for path in site.table_files() - files_before} == {
        "date=2025-02-13",
        "_versions",
    }


def test_refresh_after_build_propagates_only_new_files_to_gold(spark, site):
    site.deliver(**awkward.INPUTS)
    trip_count_before = dict(
        collect_sorted_rows(site.run("warehouse_build"), "table_name", "row_count")
    )["trips_silver"]
    original_contents = corrupt_parquet_files(site.source)
    files_before = site.table_files()
    site.run("warehouse_refresh")
    assert site.table_files() == files_before

    site.deliver(
        taxi_trips=[make_trip("2026-05-01 08:00", "2026-06-01", total_amount=7.5)],
        map_places=[
            make_feature(
                "new",
                "POINT(1.5 1.5)",
                "2026-06-01",
                categories={"primary": "unheard.of"},
            )
        ],
        ndvi_pixels=[
            make_pixel(date(2025, 1, 1), 0.375),
            make_pixel(date(2025, 3, 1), 0.25),
        ],
        reanalysis_cells=[{**awkward.CELLS[1], "observation_date": date(2025, 3, 2)}],
    )
    table_stats = {
        row.table_name: row for row in site.run("warehouse_refresh").collect()
    }
    assert table_stats["trips_silver"].row_count > trip_count_before
    assert table_stats["trips_silver"].revenue == pytest.approx(
        table_stats["trips_zone_stats"].revenue, abs=1
    )
    assert collect_sorted_rows(
        spark.table("trips_daily_summary").filter("year = 2026"), "total_revenue"
    ) == [(7.5,)]
    assert not any(
        {"dim_ward", "fact_land_feature"} & set(path.parts)
        for path in site.table_files() - files_before
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    for name in (
        "dim_place_category",
        "fact_place",
        "fact_ndvi",
        "fact_locality_weather",
    ):
        assert_matches_sql(spark.table(name), TABLES_SQL[name], str(site.source))
