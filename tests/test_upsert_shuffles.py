"""Tests that deleting a few keys during an upsert does not shuffle unaffected target rows."""

from pyspark.sql.functions import col

from terracelake import scratch
from terracelake.jobs.trips.layers import trips_incremental_refresh
from terracelake.sources.table import Table
from tests import test_jobs_against_sql
from tests.comparing import collect_sorted_rows
from tests.making import add_input_files, make_trip
from tests.test_plans import shuffles

written_plans = test_jobs_against_sql.written_plans


def test_incremental_refresh_does_not_shuffle_trips(
    spark, tmp_path, cluster_scale, written_plans
):
    trips = [
        make_trip("2025-01-10 08:00", "2025-02-01"),
        make_trip("2025-02-10 08:00", "2025-03-01"),
    ]
    assert (
        trips_incremental_refresh(
            spark, add_input_files(tmp_path, taxi_trips=trips)
        ).count()
        == 2
    )
    assert any("LeftAnti" in plan for plan in written_plans) and not any(
        map(shuffles, written_plans)
    )


def test_upsert_above_broadcast_limit_joins_only_potentially_conflicting_rows(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    table = Table(spark, str(tmp_path))
    schema = "k int, v string"
    table.overwrite(
        spark.createDataFrame([(key, "old") for key in (None, 1, 2, 3)], schema)
    )
    stored_df = table.upsert(
        spark.createDataFrame([(3, "new")] * 2, schema), ["k"], clashes=col("k") >= 2
    )
    assert collect_sorted_rows(stored_df) == [
        (None, "old"),
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (3, "new"),
    ]
    assert "Union" in written_plans[-1]
