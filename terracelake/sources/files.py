"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Hashed keys and coordinates are digits with few repeated sequences, which Spark's default codec cannot compress.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the URI with its scheme and authority, so other libraries resolve it the same way as Spark."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of all paths that match a glob, in path order."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths that match a glob. Both the pattern and the results are relative to ``folder``."""
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in _glob(spark, f"{folder}/{pattern}")
    ]


def get_file_signature(spark: SparkSession, location: str) -> str:
    """Return a file's size and modification time, or an empty string for a directory."""
    fs, path = resolve_path(spark, location)
    status = fs.getFileStatus(path)
    return (
        ""
        if status.isDirectory()
        else f"{status.getLen()}@{status.getModificationTime()}"
    )


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last entry of ``list_matching_names`` without fetching the others from the JVM."""
    statuses = _glob(spark, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching each name from the JVM."""
    return len(rows._jdf.inputFiles())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, path = resolve_path(spark, pattern)
    return fs.globStatus(path) or []
