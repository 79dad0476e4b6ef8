"""Tests for table operators, including on skewed keys."""

import random
from datetime import date
from operator import ge

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, count_distinct, lead, row_number

from terracelake.operators import columns, ordering, reshape, statistics
from terracelake.operators.components import label_components
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.incremental import get_next_load_window
from terracelake.operators.joins import with_group_aggregates
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, many_partitions):
    rng = random.Random(2)
    groups = [
        rng.choice([None, "hot", "hot", f"g{rng.randrange(30)}"]) for _ in range(400)
    ]
    rows = [(group, n, rng.choice([None, n % 7])) for n, group in enumerate(groups)]
    return spark.createDataFrame(rows, "g string, n int, v int")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_blockwise_ordering_matches_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("n")
    expected_row_number_df = skewed.withColumn(
        "p", row_number().over(window).cast("bigint")
    )
    assert_same_rows(
        ordering.with_row_number(skewed, "p", ["n"], by), expected_row_number_df
    )
    expected_lead_df = skewed.withColumn("next", lead("v").over(window))
    assert_same_rows(
        ordering.with_lead(skewed, "next", col("v"), ["n"], by), expected_lead_df
    )


def test_dedup_keeps_null_keys_and_limits_rows_before_shuffle(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", None), ("b", None), ("b", 0)], "k string, v int"
    )
    latest_df = latest_per_key(df, ["k"], ["v"])
    assert "Partial" in physical_plan(latest_df)
    assert collect_sorted_rows(latest_df) == [(None, 2), ("a", None), ("b", 0)]


def test_group_aggregates_use_skew_join_for_hot_key(spark, cluster_scale):
    df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        "id", "IF(id < 100, id, -1) AS g"
    )
    result_df = with_group_aggregates(df, ["g"], count("*").alias("size"))
    assert (
        sorted(row.size for row in result_df.collect()) == [1] * 100 + [49_900] * 49_900
    )
    assert "skew=true" in physical_plan(result_df)


def test_upper_median_does_not_interpolate(spark, many_partitions):
    values = [(float(n * n), 5.0 if n % 3 else float(n), None) for n in range(100)] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(values, "a double, b double, c double")
    assert statistics.upper_medians(df, df.columns) == {"a": 2500.0, "b": 5.0}
    assert (2500.0, 5.0, None) in collect_sorted_rows(
        statistics.impute_median(df, df.columns)
    )


@pytest.mark.parametrize(("shuffled", "broadcast_bytes"), [(True, 0), (False, 1 << 20)])
def test_components_of_long_chain_star_and_isolated_nodes(
    spark, cluster_scale, monkeypatch, shuffled, broadcast_bytes
):
    monkeypatch.setattr("terracelake.scratch.MAX_BROADCAST_BYTES", broadcast_bytes)
    chain = random.Random(3).sample(range(200), 200) if shuffled else list(range(200))
    edges = [
        *zip(chain, chain[1:]),
        *((350, spoke) for spoke in range(300, 400)),
        (500, 500),
    ]
    nodes = [*range(200), *range(300, 400), 500, 501]
    labelled_df = label_components(
        spark.createDataFrame([(node,) for node in nodes], "id int"),
        "id",
        spark.createDataFrame(edges, "x int, y int"),
        "component",
    )
    assert collect_sorted_rows(labelled_df) == [
        (node, 0 if node < 200 else 300 if node < 400 else node) for node in nodes
    ]


def test_pivot_with_custom_comparison_and_aggregate(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b")], "size int, colour string"
    )
    pivot_exprs = reshape.pivot_columns(
        "size", [1, 3], count_distinct, col("colour"), None, ge, prefix="from"
    )
    assert df.agg(*pivot_exprs).first().asDict() == {"from_1": 2, "from_3": 1}


def test_unpivot_keeps_nulls_and_drops_removed_columns(spark):
    df = spark.createDataFrame(
        [(1, True, None, "x")], "id int, open boolean, `a.b` int, note string"
    )
    assert collect_sorted_rows(reshape.unpivot(df, ["id"], remove=["NOTE"])) == [
        (1, "a.b", None),
        (1, "open", "true"),
    ]


def test_union_tables_by_name(spark):
    tables = {
        "one": spark.sql("SELECT 1 AS id, 'a' AS x"),
        "two": spark.sql("SELECT 2 AS y"),
    }
    union_df = reshape.union_tables(
        tables, include=["ID", "y"], column_types={"Y": "string"}
    )
    assert collect_sorted_rows(union_df, "source_relation", "id", "y") == [
        ("one", 1, None),
        ("two", None, "2"),
    ]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_tables(tables, include=["id"], exclude=["x"])


def test_match_table_names_with_like_patterns():
    names = ["map_places", "map_places_old", "MAPS", "land.map"]
    assert reshape.match_table_names(names, ["map%"], exclude=["%old"]) == [
        "map_places",
        "MAPS",
    ]
    assert reshape.match_table_names(names, ["map_", "land.___"]) == [
        "MAPS",
        "land.map",
    ]


def test_date_spine_steps_and_empty_range(spark):
    quarters = reshape.date_spine(date(2024, 1, 1), date(2024, 7, 1), "quarter")
    assert [
        day.month for (day,) in collect_sorted_rows(spark.range(1).select(quarters))
    ] == [1, 4, 7]
    assert (
        spark.range(1)
        .select(reshape.date_spine(date(2024, 1, 2), date(2024, 1, 1)))
        .isEmpty()
    )


def test_select_except_and_empty_strings_to_null(spark):
    df = spark.createDataFrame(
        [("", " ", 0, "x")], "`a.b` string, b string, n int, Secret string"
    )
    result_df = columns.empty_strings_to_null(
        columns.select_except(df, ["SECRET"], suffix="_in")
    )
    assert result_df.first().asDict() == {"a.b_in": None, "b_in": " ", "n_in": 0}


def test_get_next_load_window():
    start_date = date(2024, 12, 1)
    end_date = date(2025, 1, 5)
    assert get_next_load_window(None, start_date, end_date, 30) == (
        start_date,
        date(2024, 12, 30),
    )
    assert get_next_load_window(date(2024, 12, 30), start_date, end_date, 30) == (
        date(2024, 12, 31),
        end_date,
    )
    assert get_next_load_window(end_date, start_date, end_date, 30) is None
