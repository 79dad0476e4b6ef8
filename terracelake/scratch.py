"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from terracelake.operators.columns import quoted
from terracelake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16
_scratch_dirs: list[str] = []


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.bytes <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame for the lookup side of a join, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory and register it for cleanup."""
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/terracelake/{label}-{uuid4().hex}"
    )
    _scratch_dirs.append(scratch_dir)
    return scratch_dir


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process. DataFrames that still read them become unusable."""
    while _scratch_dirs:
        fs, path = files.resolve_path(spark, _scratch_dirs.pop())
        fs.delete(path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark accurate size statistics.

    ``compact`` uses the same compression as warehouse tables instead of the session's codec.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, label)
    rows.write.options(
        **(files.PARQUET_COMPRESSION_OPTIONS if compact else {})
    ).partitionBy(*partition_by).parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, label: str, compact: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, compact=compact), observation.get


def materialize_with_size(rows: DataFrame, label: str) -> SizedDataFrame:
    """Materialize ``rows`` and compute their count and estimated size in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, count=F.count("*"), bytes=_total_bytes(rows)
    )
    return SizedDataFrame(
        materialized_df, metrics.get("count", 0), metrics.get("bytes") or 0
    )


def estimate_size(rows: DataFrame) -> SizedDataFrame:
    """Compute the count and estimated size of rows that are already materialized and therefore cheap to rescan."""
    row_count, size_bytes = rows.agg(F.count("*"), _total_bytes(rows)).first()
    return SizedDataFrame(rows, row_count, size_bytes or 0)


def _total_bytes(rows: DataFrame) -> Column:
    return F.sum(
        sum(
            map(_variable_bytes, rows.schema),
            lit(_FIELD_BYTES * len(rows.columns)).cast("bigint"),
        )
    )


def _variable_bytes(column: StructField) -> Column:
    value = col(quoted(column.name))
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(column.dataType, StringType | BinaryType):
        return lit(0)
    return coalesce(octet_length(value), lit(0))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="terracelake-"))
    return sc.getCheckpointDir()
