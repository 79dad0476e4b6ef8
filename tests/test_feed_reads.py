"""Query plan tests for incremental feed reads and partitioned writes."""

from pathlib import Path

from terracelake.jobs.trips.ingest import land_trips
from terracelake.sources.warehouse import Warehouse
from tests import test_jobs_against_sql
from tests.making import add_input_files, make_trip

written_plans = test_jobs_against_sql.written_plans


def test_feed_read_pushes_down_filters_and_prunes_columns(
    spark, tmp_path, warehouse_dir, written_plans
):
    source = add_input_files(
        tmp_path / "a source", taxi_trips=[make_trip("2025-02-10 08:00")]
    )
    (source_file,) = Path(source).glob("*/*.parquet")
    source_file.with_name("copy [1] {a} 100%.parquet").write_bytes(
        source_file.read_bytes()
    )
    assert land_trips(Warehouse(spark, warehouse_dir), source).read().count() == 2
    (plan,) = written_plans
    assert "GreaterThan(fare_amount,0.0)" in plan and "file_month" not in plan


def test_partitioned_write_does_not_sort_rows(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE by_day (k bigint, day bigint) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}'"
    )
    try:
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO by_day SELECT id, id % 3 FROM range(9)"
        ).first()
    finally:
        spark.sql("DROP TABLE by_day")
    assert "WriteFiles" in plan and "Sort" not in plan
