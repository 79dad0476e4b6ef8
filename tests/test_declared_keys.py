"""Test that uniqueness checks compare hashes first and remain exact under hash collisions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from terracelake import scratch
from terracelake.quality import declared
from tests.comparing import physical_plan, collect_sorted_rows


def test_valid_primary_key_is_checked_without_shuffling_values(spark):
    report_df = declared.run_tests(
        {"t": declared.primary_key("id")}, {"t": spark.range(50)}
    )
    assert "value#" not in physical_plan(report_df)
    assert collect_sorted_rows(report_df, "test_name", "rows_tested", "failures") == [
        ("not_null", 50, 0),
        ("unique", 50, 0),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.MAX_BROADCAST_BYTES])
def test_hash_collisions_are_not_reported_as_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(F, "xxhash64", lambda _, value: length(value))
    keys_df = spark.createDataFrame(
        [(key,) for key in ("a", "a", "a", "b", "c", "dd", None, None)], "k string"
    )
    report_df = declared.run_tests({"t": declared.primary_key("k")}, {"t": keys_df})
    assert collect_sorted_rows(report_df, "test_name", "rows_tested", "failures") == [
        ("not_null", 8, 2),
        ("unique", 8, 1),
    ]
