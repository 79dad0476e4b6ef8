"""Tests for physical plan properties that affect performance at scale but not results."""

import re

import pytest

from terracelake.jobs.maps.reports import place_category_frequencies
from terracelake.jobs.trips import gold
from terracelake.jobs.trips.checks import check_trip_rules
from terracelake.jobs.trips.cleaning import conform_trips, read_staged_trips
from terracelake.jobs.wards.boundaries import read_wards
from terracelake.sources.inputs import read_input
from terracelake.spatial.joins import deduplicate_and_join_grid
from terracelake.spatial.shapes import parse_shapes
from terracelake.spatial.tiles import tile_rows
from tests.comparing import physical_plan


def shuffles(plan: str) -> list[str]:
    return re.findall(r"Arguments: (\w+artition\w*)", plan)


@pytest.mark.parametrize("summarize", [gold.summarize_days, gold.summarize_zones])
def test_gold_summary_uses_one_pruned_scan_and_one_hash_aggregation(
    spark, small_sample, summarize
):
    plan = physical_plan(
        summarize(conform_trips(read_staged_trips(spark, small_sample)))
    )
    assert shuffles(plan) == ["hashpartitioning", "rangepartitioning"]
    assert "GreaterThan(total_amount,0.0)" in plan
    assert not re.search("md5|mta_tax|ObjectHashAggregate|SortAggregate", plan)


def test_row_rules_share_one_scan_without_shuffle(spark, small_sample):
    plan = physical_plan(check_trip_rules(spark, small_sample))
    assert (plan.count("ReadSchema"), shuffles(plan)) == (1, [])


def test_top_values_prune_nested_fields_and_avoid_global_sort(spark, small_sample):
    plan = physical_plan(place_category_frequencies(spark, small_sample))
    assert "ReadSchema: struct<id:string,categories:struct<primary:string>>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_boundaries_are_parsed_once_and_only_if_needed(spark, small_sample):
    wards_df = read_wards(spark, small_sample)
    assert physical_plan(wards_df).count("$.coordinates") <= 2
    assert "$.coordinates" not in physical_plan(wards_df.select("sk_ward", "ten_xa"))


def test_tiling_uses_one_shuffle_and_no_python_udfs(spark, small_sample):
    plan = physical_plan(
        tile_rows(parse_shapes(read_wards(spark, small_sample), ["ma_xa"]), 1 / 128)
    )
    assert len(shuffles(plan)) == 1 and "Python" not in plan


def test_pixel_dedup_and_large_grid_join_shuffle_each_input_once(
    spark, small_sample, cluster_scale
):
    pixels_df = read_input(spark, small_sample, "ndvi_pixels")
    grid_df = read_input(spark, small_sample, "land_cover_pixels").select(
        "lon", "lat", "class_code"
    )
    assert len(
        shuffles(physical_plan(deduplicate_and_join_grid(pixels_df, grid_df)))
    ) == len([pixels_df, grid_df])
