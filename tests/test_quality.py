"""Tests for data quality checks, each with passing and failing rows."""

import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from terracelake.quality import comparison, declared, profile, rules, sequences
from terracelake.quality.gates import DataQualityError, require_columns
from tests.comparing import collect_sorted_rows

TESTS = declared.primary_key("k") + declared.foreign_keys(k="parents.id")


def make_numbers_df(spark, *values, name="k", kind="int"):
    return spark.createDataFrame([(value,) for value in values], f"{name} {kind}")


def test_declared_tests_report_failure_counts(spark):
    tables = {
        "bad": make_numbers_df(spark, None, None, 1, 1, 1, 2, 3, 3),
        "empty": make_numbers_df(spark),
        "parents": make_numbers_df(spark, 2, 2, None, name="id"),
    }
    report_df = declared.run_tests({"bad": TESTS, "empty": TESTS}, tables)
    assert collect_sorted_rows(
        report_df, "table_name", "test_name", "failures", "passed"
    ) == [
        ("bad", "not_null", 2, False),
        ("bad", "relationships", 5, False),
        ("bad", "unique", 2, False),
        ("empty", "not_null", 0, True),
        ("empty", "relationships", 0, True),
        ("empty", "unique", 0, True),
    ]


def test_audit_raises_only_for_blocking_tests(spark, caplog):
    with caplog.at_level(logging.WARNING):
        declared.audit("t", declared.unique("k", blocking=False))(
            make_numbers_df(spark, 1, 1)
        )
    assert "t.k fails the unique test" in caplog.text
    with pytest.raises(DataQualityError, match="unique"):
        declared.audit("t", declared.unique("k"))(make_numbers_df(spark, 1, 1))


def test_required_and_forbidden_columns(spark):
    require_columns(make_numbers_df(spark), "t", ["K"], ["year"])
    with pytest.raises(DataQualityError, match="lacks"):
        require_columns(make_numbers_df(spark), "t", ["other"])
    with pytest.raises(DataQualityError, match="must not"):
        require_columns(make_numbers_df(spark), "t", [], ["k"])


def test_in_range_with_lower_bound_only(spark):
    violations_df = rules.find_rule_violations(
        make_numbers_df(spark, -1, 0, 9, None), {"positive": rules.in_range("k", low=0)}
    )
    assert collect_sorted_rows(violations_df) == [("positive", -1)]


def test_row_count_comparisons(spark):
    small_df = make_numbers_df(spark, 1, 2)
    large_df = make_numbers_df(spark, 1, 1, None)
    assert (
        collect_sorted_rows(comparison.find_row_count_mismatches(small_df, small_df))
        == []
    )
    assert (
        collect_sorted_rows(comparison.find_fewer_rows_violations(small_df, large_df))
        == []
    )
    assert collect_sorted_rows(
        comparison.find_fewer_rows_violations(small_df, large_df, ["k"])
    ) == [(2, 1, 0)]


def test_table_comparison_respects_precision(spark):
    left_df = make_numbers_df(spark, 1.001, None, kind="double")
    right_df = make_numbers_df(spark, 1.002, None, kind="double")
    assert comparison.differing_rows(left_df, right_df, precision=2).isEmpty()
    assert collect_sorted_rows(comparison.differing_rows(left_df, right_df)) == [
        (1.001, 1, 0),
        (1.002, 0, 1),
    ]


def test_non_null_proportion_above_maximum_fails(spark):
    df = make_numbers_df(spark, 1, 2, None, None)
    assert profile.find_unhealthy_columns(df, ["k"], at_least=0.5).isEmpty()
    assert (
        profile.find_unhealthy_columns(df, ["k"], at_most=0.4).first().fails_proportion
    )


def test_freshness_check_without_grouping(spark):
    assert (
        collect_sorted_rows(
            profile.find_stale_groups(make_numbers_df(spark, 3, 7), "k", 7)
        )
        == []
    )
    assert collect_sorted_rows(
        profile.find_stale_groups(make_numbers_df(spark), "k", 7)
    ) == [(None,)]


def test_numeric_and_timestamp_sequence_violations(spark, many_partitions):
    series_df = make_numbers_df(spark, 0, 2, 2, 2, 4, 9, None, 11)
    assert collect_sorted_rows(
        sequences.find_sequence_violations(series_df, "k", step=2)
    ) == [(2, 2), (2, 2), (4, 9)]
    timestamps = [datetime(2025, 1, 1, hour) for hour in (1, 2, 4)]
    violations_df = sequences.find_sequence_violations(
        make_numbers_df(spark, *timestamps, kind="timestamp_ntz"),
        "k",
        step=expr("INTERVAL 1 HOUR"),
    )
    assert collect_sorted_rows(violations_df) == [(timestamps[1], timestamps[2])]


def test_zero_length_ranges_pass_only_if_allowed(spark):
    ranges_df = spark.createDataFrame([(0, 1), (1, 1), (1, 3)], "low int, high int")
    assert collect_sorted_rows(
        sequences.find_range_violations(ranges_df, "low", "high"), "low", "high"
    ) == [(1, 1)]
    assert sequences.find_range_violations(
        ranges_df, "low", "high", gaps=["not_allowed"], zero_length_allowed=True
    ).isEmpty()
    with pytest.raises(ValueError, match="gaps"):
        sequences.find_range_violations(ranges_df, "low", "high", gaps=["sometimes"])
