"""Tests for the shuffle cost of reconciling incrementally refreshed trips with a full rebuild."""

from terracelake.jobs.trips.checks import check_incremental_equality
from tests import test_jobs_against_sql
from tests.comparing import physical_plan, collect_sorted_rows
from tests.making import add_input_files, make_trip
from tests.test_plans import shuffles

written_plans = test_jobs_against_sql.written_plans


def test_detects_missing_late_arriving_trip_with_one_shuffle(
    spark, tmp_path, cluster_scale, written_plans
):
    trips = [
        make_trip("2025-01-10 08:00", "2025-02-01"),
        make_trip("2025-01-09 08:00"),
        make_trip("2025-02-10 08:00"),
    ]
    diff_df = check_incremental_equality(
        spark, add_input_files(tmp_path, taxi_trips=trips)
    )
    assert shuffles("".join([*written_plans, physical_plan(diff_df)])) == [
        "hashpartitioning"
    ]
    assert collect_sorted_rows(diff_df, "full_rows", "incremental_rows") == [(1, 0)]
