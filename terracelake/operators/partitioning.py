"""Partitioning for work Spark under-parallelizes: it sizes tasks by bytes and never adds any to a large aggregation."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from terracelake.scratch import materialize
from terracelake.sources import files

# The second setting, if set, overrides the first.
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_settings_lock = Lock()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition evenly across all cores if the input has fewer files than there are cores.

    A large input already has many files and is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if files.count_input_files(rows) < num_cores
        else rows
    )


def compute_task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the task count for ``work_units``: one task per core, subject to the per-task minimum and maximum."""
    return max(
        min(work_units // min_per_task, spark.sparkContext.defaultParallelism),
        work_units // max_per_task + 1,
    )


def with_shuffle_partitions(
    rows: DataFrame, label: str, min_partitions: int
) -> DataFrame:
    """Compute ``rows`` with at least ``min_partitions`` partitions in each shuffle.

    Unlike ``repartition``, this preserves partial aggregation before the shuffle, so a hot key does not cause a
    skewed task. An aggregation's partition count can only be set through the session config. If it is too low, it is
    raised temporarily while the rows are materialized; otherwise the rows are returned unchanged.
    """
    conf = rows.sparkSession.conf
    with _settings_lock:
        current = {name: conf.get(name) for name in PARTITION_SETTINGS}
        below_minimum = {
            name: value
            for name, value in current.items()
            if value and int(value) < min_partitions
        }
        try:
            for name in below_minimum:
                conf.set(name, min_partitions)
            return materialize(rows, label) if below_minimum else rows
        finally:
            for name, value in below_minimum.items():
                conf.set(name, value)
