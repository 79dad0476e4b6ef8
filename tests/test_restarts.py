"""Tests for restarting incremental and streaming jobs after failures and with new input files."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest

from terracelake.cli import get_all_jobs
from terracelake.jobs.wards.deliveries import NEW_WARDS, OLD_WARDS
from terracelake.jobs.weather.localities import (
    LOCALITY_WEATHER_STAGING,
    locality_weather_catch_up,
)
from terracelake.operators.incremental import latest_date
from terracelake.sources import files
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import Warehouse
from tests import awkward
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import add_input_files, make_trip
from tests.test_jobs_against_sql import EXPECTED_SQL, IGNORED_COLUMNS


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Make the nth table commit fail after its data is written, just before it would be published."""

    def inject_failure(nth: int) -> None:
        original_publish = files.publish_text
        call_counter = count(1)

        def publish_or_fail(*args):
            if next(call_counter) == nth:
                raise OSError("stopped for the test")
            original_publish(*args)

        monkeypatch.setattr(files, "publish_text", publish_or_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("name", "nth"),
    [
        ("trips_lake_append", 2),
        ("trips_raw_incremental", 3),
        ("trips_incremental_refresh", 6),
        ("new_ward_upsert", 1),
        ("ward_weather_staging", 5),
        ("map_staging_upsert", 8),
        ("fact_place_incremental", 10),
        ("fact_land_feature_incremental", 9),
        ("place_ward_reassignment", 6),
        ("ndvi_incremental_refresh", 2),
        ("fact_locality_weather", 1),
        ("fact_ndvi", 1),
        ("population_lake_overwrite", 2),
    ],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, stop_at_publish, name, nth
):
    source_dir = add_input_files(tmp_path / "source", **awkward.INPUTS)
    warehouse_dir = str(tmp_path / "warehouse")
    stop_at_publish(nth)
    with pytest.raises(Exception, match="stopped for the test"):
        get_all_jobs()[name](spark, source_dir, warehouse_dir)
    for _ in range(2):
        result_df = get_all_jobs()[name](spark, source_dir, warehouse_dir)
        assert_matches_sql(
            result_df, EXPECTED_SQL[name], source_dir, IGNORED_COLUMNS.get(name, ())
        )


def test_restart_retries_failed_batch_before_loading_new_files(
    spark, tmp_path, stop_at_publish
):
    def add_trip_and_refresh(day: int) -> int:
        source_dir = add_input_files(
            tmp_path / "source",
            taxi_trips=[make_trip("2025-02-10 08:00", f"2025-03-0{day}")],
        )
        return get_all_jobs()["trips_raw_incremental"](
            spark, source_dir, str(tmp_path / "warehouse")
        ).count()

    add_trip_and_refresh(1)
    stop_at_publish(1)
    with pytest.raises(Exception, match="stopped for the test"):
        add_trip_and_refresh(3)
    assert add_trip_and_refresh(2) == 3


@pytest.mark.parametrize("staging", [NEW_WARDS, OLD_WARDS], ids=["new", "old"])
def test_reapplying_latest_delivery_is_idempotent(
    spark, sample, warehouse_dir, staging
):
    job_name = f"{staging.edition}_ward_upsert"
    warehouse = Warehouse(spark, warehouse_dir)
    get_all_jobs()[job_name](spark, sample, warehouse_dir)
    table = warehouse.table(staging.table)
    boundaries_df = read_input(spark, sample, "ward_boundaries")
    last_delivery_date = latest_date(
        boundaries_df.filter(boundaries_df.edition == staging.edition), "delivered_on"
    )
    staging.apply(
        table, boundaries_df.filter(boundaries_df.delivered_on == last_delivery_date)
    )
    assert_matches_sql(table.read(), EXPECTED_SQL[job_name], sample)


def test_catch_up_resumes_after_last_loaded_date(
    spark, tmp_path, warehouse_dir, stop_at_publish
):
    source_dir = add_input_files(tmp_path / "source", **awkward.INPUTS)
    stop_at_publish(2)
    with pytest.raises(OSError, match="stopped"):
        locality_weather_catch_up(spark, source_dir, warehouse_dir)
    resumed_df = locality_weather_catch_up(spark, source_dir, warehouse_dir)
    assert [
        (str(start), str(end))
        for start, end in collect_sorted_rows(resumed_df, "start_date", "end_date")
    ] == [("2024-12-31", "2025-01-05")]
    assert locality_weather_catch_up(spark, source_dir, warehouse_dir).isEmpty()
    staged_df = Warehouse(spark, warehouse_dir).table(LOCALITY_WEATHER_STAGING).read()
    assert (
        collect_sorted_rows(staged_df.groupBy("location_id").count(), "count")
        == [(36,)] * 3
    )
    assert (
        spark.read.parquet(f"{warehouse_dir}/landing/locality_weather").count()
        == staged_df.count()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_places_upsert", "map_places"),
        ("stream_weather_upsert", "weather_responses"),
        ("stream_trips_daily", "taxi_trips"),
        ("stream_ndvi_zonal", "ndvi_pixels"),
    ],
)
def test_stream_output_is_independent_of_order_batching_and_restarts(
    spark, small_sample, tmp_path, warehouse_dir, stop_at_publish, name, table
):
    rows = pq.read_table(f"{small_sample}/{table}.parquet")
    shuffled_indices = random.Random(9).sample(range(len(rows)), len(rows))
    first_batch, second_batch, third_batch = (
        rows.take(shuffled_indices[start::3]) for start in range(3)
    )
    source_dir = add_input_files(
        tmp_path / "source",
        ward_boundaries=pq.read_table(f"{small_sample}/ward_boundaries.parquet"),
    )
    for batch in (first_batch, second_batch):
        add_input_files(tmp_path / "source", **{table: batch})
    stop_at_publish(2)
    with pytest.raises(Exception, match="stopped"):
        get_all_jobs()[name](spark, source_dir, warehouse_dir, files_per_batch=1)
    for batch in (third_batch, first_batch):
        add_input_files(tmp_path / "source", **{table: batch})
    assert_matches_sql(
        get_all_jobs()[name](spark, source_dir, warehouse_dir, files_per_batch=2),
        EXPECTED_SQL[name],
        small_sample,
    )
