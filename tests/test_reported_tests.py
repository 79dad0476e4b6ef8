"""Tests for the data quality report when it has to build its tables first."""

from collections import Counter

from terracelake.jobs.trips.layers import TRIPS_SILVER, TRIPS_STAGING
from terracelake.plans import build
from terracelake.quality import declared
from tests.comparing import collect_sorted_rows
from tests.making import add_input_files, make_trip


def test_each_declared_test_runs_exactly_once(spark, tmp_path, monkeypatch):
    executed_tests = []
    original_run_tests = declared.run_tests

    def record_and_run(tests, tables):
        executed_tests.extend(
            (table, test.column, test.kind) for table in tests for test in tests[table]
        )
        return original_run_tests(tests, tables)

    for module in (build, declared):
        monkeypatch.setattr(module, "run_tests", record_and_run)
    monkeypatch.setattr(
        build, "STAR_SCHEMA_TESTS", {"trips_silver": declared.primary_key("trip_id")}
    )
    report_df = build.warehouse_declared_tests(
        spark, add_input_files(tmp_path, taxi_trips=[make_trip("2025-02-10 08:00")] * 2)
    )
    assert collect_sorted_rows(report_df, "test_name", "failures") == [
        ("not_null", 0),
        ("unique", 1),
    ]
    specs = TRIPS_STAGING, TRIPS_SILVER
    assert Counter(executed_tests) == {
        (spec.name, test.column, test.kind): 1 for spec in specs for test in spec.tests
    }
