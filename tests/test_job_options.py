"""Tests for job parameters and input validation."""

import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from terracelake.jobs.finance.statements import (
    append_delimited_statements,
    financial_statements_export,
)
from terracelake.jobs.maps.facts import fact_place
from terracelake.jobs.maps.reports import map_layers_union
from terracelake.jobs.monitoring.tables import column_values, table_extract
from terracelake.jobs.population.ingest import (
    population_lake_overwrite,
    population_landed_files,
)
from terracelake.jobs.rasters.land_cover import land_cover_zonal_ingest
from terracelake.jobs.rasters.vegetation import ndvi_zonal_ingest
from terracelake.jobs.trips.checks import check_incremental_equality, check_trip_loads
from terracelake.jobs.trips.ingest import trips_landing_ingest, trips_raw_incremental
from terracelake.jobs.trips.layers import trips_incremental_refresh
from terracelake.jobs.trips.sql import LANDED_TRIPS_SQL
from terracelake.jobs.weather.localities import locality_weather_ingest
from terracelake.jobs.weather.responses import ward_weather_ingest, ward_weather_staging
from terracelake.quality.gates import DataQualityError
from terracelake.sources.warehouse import TableSpec, Warehouse
from tests import awkward
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import add_input_files


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return add_input_files(tmp_path_factory.mktemp("source"), **awkward.INPUTS)


def test_trip_ingest_lands_selected_month_as_csv(spark, source):
    landed_df = trips_landing_ingest(
        spark,
        source,
        taxi_type="yellow",
        file_year=2025,
        file_month=3,
        file_format="csv",
    )
    expected_sql = f"FROM ({LANDED_TRIPS_SQL}) WHERE taxi_type = 'yellow' AND month(pickup_datetime) = 3"
    assert_matches_sql(landed_df, expected_sql, source)


@pytest.mark.parametrize(
    "options",
    [
        {"taxi_type": "purple"},
        {"dataset": ""},
        {"file_format": "xml"},
        {"file_year": 1},
    ],
)
def test_trip_ingest_rejects_invalid_arguments_and_empty_selections(
    spark, source, options
):
    with pytest.raises(ValueError):
        trips_landing_ingest(spark, source, **options)


def test_full_refresh_includes_rows_skipped_by_watermarks(spark, source, warehouse_dir):
    raw_df = trips_raw_incremental(spark, source, warehouse_dir, full_refresh=True)
    assert_matches_sql(
        raw_df.filter("_filename LIKE '%/landing/%'"),
        LANDED_TRIPS_SQL,
        source,
        ["_filename"],
    )
    trips_incremental_refresh(spark, source, warehouse_dir, full_refresh=True)
    assert check_incremental_equality(spark, source, warehouse_dir).isEmpty()
    assert (
        ward_weather_staging(spark, source, full_refresh=True).count()
        == ward_weather_ingest(spark, source).count()
    )


def test_trip_load_check_rejects_empty_input_and_invalid_schema(
    spark, source, tmp_path
):
    trips = pq.read_table(f"{source}/taxi_trips.parquet")
    invalid_inputs = {
        "is empty": trips.slice(0, 0),
        "lacks": trips.drop_columns("pu_location_id"),
        "must not": trips.append_column("year", trips["file_year"]),
    }
    for index, (expected_error, table) in enumerate(invalid_inputs.items()):
        with pytest.raises(DataQualityError, match=expected_error):
            check_trip_loads(
                spark, add_input_files(tmp_path / str(index), taxi_trips=table)
            )


def test_weather_ingest_requires_wards_with_coordinates(spark, tmp_path):
    with pytest.raises(DataQualityError, match="no wards"):
        ward_weather_ingest(
            spark,
            add_input_files(
                tmp_path, ward_boundaries=[], weather_responses=awkward.RESPONSES
            ),
        )


def test_raster_jobs_filter_by_date_range(spark, source):
    assert ndvi_zonal_ingest(
        spark, source, start_date=date(2026, 1, 1), end_date=date(2026, 12, 31)
    ).isEmpty()
    weather_df = locality_weather_ingest(
        spark, source, start_date=date(2024, 11, 30), end_date=date(2024, 12, 1)
    )
    assert (weather_df.count(), weather_df.dropna(subset=["avg_temp_c"]).count()) == (
        6,
        1,
    )


def test_land_cover_ingest_resumes_from_latest_landed_year(
    spark, source, warehouse_dir
):
    land_cover_zonal_ingest(
        spark, source, warehouse_dir, start_year=2014, end_year=2016
    )
    landed_df = land_cover_zonal_ingest(spark, source, warehouse_dir).filter(
        "ma_xa = '01'"
    )
    assert collect_sorted_rows(landed_df, "image_year") == [(2014,), (2015,), (2017,)]


def test_population_lake_partitions_by_local_run_date(spark, source):
    summary_df = population_lake_overwrite(
        spark, source, run_time=datetime(2024, 12, 31, 18)
    )
    assert collect_sorted_rows(summary_df, "date_id", "timestamp_id", "table_rows") == [
        ("20250101", "000000", 5)
    ]


def test_landed_files_are_listed_by_local_date(spark, source, warehouse_dir):
    assert (
        sum(
            count
            for (count,) in collect_sorted_rows(
                population_landed_files(spark, source, warehouse_dir), "row_count"
            )
        )
        == 10
    )
    landed_files = population_landed_files(
        spark, source, warehouse_dir, datetime(2024, 12, 31, 16)
    ).collect()
    assert all("/date_id=20241231/" in row["_filename"] for row in landed_files)
    assert sum(row.located_rows for row in landed_files) == 4


def test_statement_export_validates_and_filters_by_report_type(spark, source):
    assert financial_statements_export(
        spark, source, report_type="IncomeStatement"
    ).isEmpty()
    with pytest.raises(ValueError, match="report type"):
        financial_statements_export(spark, source, report_type="CashFlow")


@pytest.mark.parametrize(
    "record",
    ["A|B|c|1|n/a|2025-01-01T00:00:00", "A|B|c|1", "A|B|c|1|2|2025-01-01T00:00:00|x"],
)
def test_delimited_load_fails_on_single_malformed_record(
    spark, tmp_path, warehouse_dir, record
):
    # Synthetic statement lines; the last record of the second load is deliberately malformed.
    valid_record = 'A|B|"c|d"||2|2025-01-01T00:00:00\n'
    for name, text in {"good": valid_record, "bad": valid_record + record}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.txt").write_text(text)
    append_delimited_statements(
        spark, str(tmp_path / "good"), warehouse_dir, date(2025, 1, 1)
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        append_delimited_statements(spark, str(tmp_path / "bad"), warehouse_dir)
    statements_df = append_delimited_statements(
        spark, str(tmp_path / "good"), warehouse_dir, date(2025, 1, 1)
    )
    assert collect_sorted_rows(statements_df) == [
        ("A", "B", "c|d", None, 2.0, datetime(2025, 1, 1))
    ]


def test_map_layers_are_selected_by_pattern(spark, source):
    union_df = map_layers_union(
        spark, source, like=["land%", "MAP%"], not_like=["%pixels"]
    )
    assert collect_sorted_rows(union_df.select("source_relation").distinct()) == [
        ("land_features",),
        ("map_places",),
    ]


def test_fact_place_logs_dropped_id_count(spark, source, caplog):
    with caplog.at_level(logging.INFO, "terracelake"):
        fact_place(spark, source)
    assert "fact_place leaves out 1 ids" in caplog.text


def test_table_reads_by_name_support_filter_order_and_default(
    spark, warehouse_dir, many_partitions
):
    sales_df = spark.createDataFrame(
        [(10, 1), (9, 1), (None, 1), (3, 5), (3, 0)], "code int, amount int"
    )
    Warehouse(spark, warehouse_dir).rebuild(TableSpec("gold", "sales"), sales_df)

    def get_codes(table: str = "sales", **options) -> list:
        return [
            value
            for _, value in collect_sorted_rows(
                column_values(spark, warehouse_dir, table, "code", **options)
            )
        ]

    assert get_codes() == ["3", "9", "10", None]
    assert get_codes(order_by="sum(amount)", ascending=True, limit=3) == [
        "9",
        "10",
        None,
    ]
    assert (
        get_codes(where="false", default=["x"]),
        get_codes("absent", default=["b", "a"]),
    ) == ([], ["b", "a"])
    extract_df = table_extract(
        spark, warehouse_dir, "sales", ["amount"], "code < 10", ["code", "amount"]
    )
    assert extract_df.collect() == [(1, 0), (2, 5), (3, 1)]
