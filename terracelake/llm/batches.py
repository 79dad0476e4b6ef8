"""Resize Arrow batches so that a task's memory usage depends on a byte budget instead of a row count."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
# Spark's default batch sizes assume small rows. With full documents, each task would hold tens of megabytes in each
# of three places: the Parquet reader, off-heap Arrow buffers and the Python worker.
TEXT_SPARK_DEFAULTS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def apply_text_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TEXT_SPARK_DEFAULTS`` that are not already set. These settings never affect results."""
    for name, value in TEXT_SPARK_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_key(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Return slices covering about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_key((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``SLICE_BYTES`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch[column])
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Groups must be of bounded size."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        remainder = rows[last_group_start:]
    if remainder is not None:
        yield remainder


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer row tuples into record batches of about ``SLICE_BYTES``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, str | bytes | list) else 8 for value in row
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
