"""Spark session defaults tuned for the warehouse jobs. These settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spatial joins are CPU-heavy per byte, so split skewed partitions at a lower threshold than Spark's default.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Without a concurrent writer per output partition, a task sorts and spills all its rows before writing any.
WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster's skew and write settings override the defaults."""
    return apply_job_defaults(
        SparkSession.builder.config(
            map={**STARTUP_DEFAULTS, **(settings or {})}
        ).getOrCreate()
    )


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SKEW_DEFAULTS`` and ``WRITE_DEFAULTS`` for any keys that are not already set."""
    for key, value in (SKEW_DEFAULTS | WRITE_DEFAULTS).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
