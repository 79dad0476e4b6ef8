"""Tests for the full warehouse build and the CLI."""

from types import SimpleNamespace

import pytest

from terracelake import cli
from terracelake.jobs.star.reports import ward_cross_fact_top
from terracelake.jobs.star.sql import TOP_WARDS_SQL
from terracelake.plans.build import (
    BuildError,
    warehouse_build,
    warehouse_declared_tests,
    warehouse_layer_tests,
)
from terracelake.plans.sql import (
    LAYER_TEST_FAILURES_SQL,
    ROW_COUNTS_SQL,
    TABLES_SQL,
    TEST_FAILURES_SQL,
)
from terracelake.scratch import new_scratch_dir
from terracelake.sources.warehouse import Warehouse
from tests import awkward
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import add_input_files


def test_build_writes_and_validates_all_tables(spark, sample, warehouse_dir, caplog):
    assert_matches_sql(
        warehouse_build(spark, sample, warehouse_dir), ROW_COUNTS_SQL, sample
    )
    assert "trips_silver.trip_id fails the unique test" in caplog.text
    for name, statement in TABLES_SQL.items():
        assert_matches_sql(
            spark.table(name),
            statement,
            sample,
            ["geometry_wkt"] if name == "dim_ward" else [],
        )
    assert_matches_sql(
        warehouse_declared_tests(spark, sample, warehouse_dir),
        TEST_FAILURES_SQL,
        sample,
    )
    assert_matches_sql(
        ward_cross_fact_top(spark, "no source is needed", warehouse_dir),
        TOP_WARDS_SQL,
        sample,
    )


def test_declared_tests_build_missing_tables(spark, tmp_path, warehouse_dir):
    source_dir = add_input_files(tmp_path / "source", **awkward.INPUTS)
    assert_matches_sql(
        warehouse_layer_tests(spark, source_dir, warehouse_dir),
        LAYER_TEST_FAILURES_SQL,
        source_dir,
    )
    assert_matches_sql(
        warehouse_declared_tests(spark, source_dir, warehouse_dir),
        TEST_FAILURES_SQL,
        source_dir,
    )


def test_failed_build_skips_downstream_tables_and_can_be_rerun(
    spark, tmp_path, warehouse_dir
):
    source_dir = add_input_files(
        tmp_path / "source", taxi_trips=awkward.TRIPS, division_areas=awkward.DIVISIONS
    )
    selected_tables = ["trips_zone_stats", "dim_place_category"]
    with pytest.raises(BuildError) as exc_info:
        warehouse_build(spark, source_dir, warehouse_dir, selected_tables)
    assert (exc_info.value.failed, exc_info.value.skipped) == (
        ["map_places_feed"],
        ["places_raw", "dim_place_category"],
    )
    stored_tables = Warehouse(spark, warehouse_dir).register_views()
    assert stored_tables[2:] == [
        "trips_raw",
        "trips_staging",
        "trips_silver",
        "trips_zone_stats",
    ]

    add_input_files(tmp_path / "source", map_places=awkward.PLACES)
    assert ("silver", "dim_place_category", 2) in collect_sorted_rows(
        warehouse_build(spark, source_dir, warehouse_dir, selected_tables)
    )
    with pytest.raises(ValueError, match="unknown"):
        warehouse_build(spark, source_dir, warehouse_dir, ["dim_nothing"])


def test_cli_runs_jobs_and_sql(spark, small_sample, tmp_path, warehouse_dir):
    assert (
        cli.main(
            [
                "dim_year",
                small_sample,
                "--warehouse-dir",
                warehouse_dir,
                "--build-date",
                "2020-02-29",
            ]
        )
        == 0
    )
    statement = "SELECT year FROM dim_year WHERE is_current_year"
    assert (
        cli.main(
            [
                "sql",
                warehouse_dir,
                statement,
                "--output",
                str(tmp_path / "out"),
                "--expect-empty",
            ]
        )
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(2020,)]


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["warehouse_build", "in", "--tables", "a", "b"]
    ).tables == ["a", "b"]
    assert (
        parser.parse_args(["ward_weather_staging", "in", "--full-refresh"]).full_refresh
        is True
    )
    assert all(name in parser.format_help() for name in cli.get_all_jobs())


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "x")
