"""Tests for how table comparisons are partitioned across Spark tasks."""

from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException

from terracelake.operators.partitioning import with_shuffle_partitions
from terracelake.quality import comparison
from tests import test_jobs_against_sql
from tests.comparing import collect_sorted_rows
from tests.test_plans import shuffles

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

written_plans = test_jobs_against_sql.written_plans


@pytest.fixture
def small_tasks(monkeypatch, many_partitions):
    """Set the target task size to 100 values."""
    monkeypatch.setattr(comparison, "VALUES_PER_TASK", 100, raising=False)


def compare_and_count_tasks(left_df, right_df) -> tuple[list[tuple], int]:
    """Return the differing rows and the maximum task count across the comparison's stages."""
    sc = left_df.sparkSession.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_sorted_rows(comparison.differing_rows(left_df, right_df))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return rows, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.mark.parametrize("size, least_tasks", [(500, 10), (2000, 40)])
def test_task_count_scales_with_table_size(spark, small_tasks, size, least_tasks):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    rows, n_tasks = compare_and_count_tasks(spark.range(size), spark.range(1, size + 1))
    assert rows == [(0, 1, 0), (size, 0, 1)]
    assert n_tasks >= least_tasks
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(INITIAL_PARTITIONS_KEY),
    ) == (original_partitions, None)


def test_low_initial_partition_count_does_not_limit_parallelism(
    spark, small_tasks, configure
):
    configure(INITIAL_PARTITIONS_KEY, "5")
    rows, n_tasks = compare_and_count_tasks(spark.range(500), spark.range(500))
    assert rows == []
    assert n_tasks >= 10
    assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "5"


def test_duplicates_and_nulls_are_partially_aggregated_before_single_shuffle(
    spark, small_tasks, written_plans
):
    left_df = spark.createDataFrame(
        [(None, "a")] * 500 + [(1, None), (2, "b")], "k int, v string"
    )
    right_df = spark.createDataFrame(
        [(None, "a")] * 499 + [(1, None), (2, "")], "k int, v string"
    )
    assert collect_sorted_rows(comparison.differing_rows(left_df, right_df)) == [
        (None, "a", 500, 499),
        (2, "", 0, 1),
        (2, "b", 1, 0),
    ]
    (plan,) = written_plans
    assert shuffles(plan) == ["hashpartitioning"]
    assert plan.index("partial_count") < plan.index("Arguments: hashpartitioning")


def test_small_comparison_is_not_materialized(spark, written_plans):
    assert collect_sorted_rows(
        comparison.differing_rows(spark.range(3), spark.range(2))
    ) == [(2, 1, 0)]
    assert written_plans == []


def test_shuffle_partitions_are_restored_after_failure(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with pytest.raises(SparkRuntimeException, match="broken"):
        with_shuffle_partitions(
            spark.range(1).filter("raise_error('broken') IS NULL"), "failing", 50
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_partitions
