"""Read and write WACZ packages: ZIP archives containing WARC files and their indexes.

Reading has two steps. ``read_entries`` lists the members in each package's central directory and parses its indexes
into a DataFrame of byte ranges, which callers can filter. ``read_records`` then fetches only those ranges. Nothing
is extracted, and multiple tasks can read a large package in parallel.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain
from string import ascii_uppercase, digits
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    json_tuple,
    lit,
    lpad,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    translate,
    when,
)

from terracelake.functions import ColumnOrName
from terracelake.llm import warc
from terracelake.llm.arrays import let
from terracelake.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    rows_to_batches,
    slice_by_key,
    split_batches,
)
from terracelake.llm.storage import create_file, open_file
from terracelake.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    read_directory,
    read_lines,
)
from terracelake.operators.joins import join_lookup
from terracelake.operators.partitioning import (
    repartition_small_input,
    compute_task_count,
)
from terracelake.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)
from terracelake.sources import files

PACKAGE_BYTES = 256 << 20
# Minimum and maximum package bytes read per task. The minimum applies when there is enough data for every core.
TASK_BYTES_RANGE = 1 << 20, 128 << 20

_WARC_NAME = "data.warc.gz"
_PACKAGE_SCHEMA = "package string, n_records bigint"
_MEMBER_SCHEMA = "package string, name string, method int, start bigint, size bigint"
_INDEX_LINE_SCHEMA = "package string, line string"
_RECORD_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in _RECORD_FIELDS) + ", payload binary"
)


def sha1_base32(payload: ColumnOrName) -> Column:
    """Compute the Base32 SHA-1 digest used by WARC files. Every ten hex digits map to eight Base32 characters."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            )
        )

    return translate(
        let(sha1(payload), hex_to_base32),
        digits + ascii_uppercase[:22],
        ascii_uppercase + "234567",
    )


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``package`` with its ``n_records``.

    The result is saved to ``output_dir/manifest``, which must not exist yet. Only packages in the manifest are valid.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is stored and
    the others become revisit records. Rows that tie for the largest id are all stored.

    Null HTML is treated as empty, null ids sort lowest, and a missing URL becomes ``about:blank``. Empty input
    produces no packages, and extra columns are ignored. ``captured_at`` is in UTC and defaults to the current time.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed_df = repartition_small_input(
        pages.select("page_id", "url", payload)
    ).withColumn("digest", sha1_base32("payload"))
    digest_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = digest_groups.agg(
        F.max("page_id").alias("page_id"), count("*").alias("copies")
    ).filter("copies > 1")
    originals = materialize_with_size(
        duplicates.select("digest", _record_id().alias("original")), "originals"
    )
    records = hashed_df.join(originals.for_join(), "digest", "left").withColumn(
        "record_id", _record_id()
    )
    records = records.withColumn("refers_to", nullif("original", "record_id")).drop(
        "original"
    )
    output_uri = files.get_qualified_uri(spark, output_dir)
    schema = arrow_schema(_PACKAGE_SCHEMA)
    timestamp = captured_at or datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            package = f"{output_uri}/{uuid4().hex}.wacz"
            n_records = _write_package(
                package,
                chain([first_row], rows),
                timestamp,
                package_bytes,
                compression_level,
            )
            yield pa.record_batch([[package], [n_records]], schema=schema)

    records.mapInArrow(write_partition, _PACKAGE_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(_PACKAGE_SCHEMA).parquet(f"{output_dir}/manifest")


def read_entries(packages: DataFrame) -> DataFrame:
    """Read the index entries of each ``package`` URI: ``url``, ``mime``, ``digest``, byte ``start`` and ``length``.

    Null and duplicate URIs are skipped. Fails if a package is corrupt, contains WARC files but no index, or has an
    index entry that points outside an uncompressed member.
    """
    spark = packages.sparkSession
    member_schema = arrow_schema(_MEMBER_SCHEMA)
    line_schema = arrow_schema(_INDEX_LINE_SCHEMA)
    package_uris = (
        packages.select("package")
        .dropna()
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    listing_df = package_uris.mapInArrow(
        lambda batches: rows_to_batches(_iter_members(batches), member_schema),
        _MEMBER_SCHEMA,
    )
    is_index = col("name").rlike(r"\.cdxj?(\.gz)?$")
    members, metrics = materialize_with_metrics(
        listing_df, "members", bytes=F.sum(when(is_index, col("size")))
    )
    index_df = members.filter(is_index).repartition(
        compute_task_count(spark, metrics["bytes"] or 0, 1, TASK_BYTES_RANGE[1])
    )
    index_df = index_df.mapInArrow(
        lambda batches: rows_to_batches(_iter_index_lines(batches), line_schema),
        _INDEX_LINE_SCHEMA,
    )
    fields = "filename", "offset", "length", "url", "mime", "digest"
    entries = index_df.select(
        "package",
        json_tuple(regexp_extract("line", r"(?s) (\{.*)", 1), *fields).alias(*fields),
    )
    member_lookup = members.withColumn("filename", substring_index("name", "/", -1))
    joined_df = entries.join(member_lookup, ["package", "filename"], "left")
    offset = col("offset").cast("bigint")
    length = col("length").cast("bigint")
    is_readable = (
        (col("method") == STORED) & (offset >= 0) & (offset + length <= col("size"))
    )
    error_message = concat(
        lit("an index points outside the uncompressed members of "), "package"
    )
    start = when(is_readable, col("start") + offset).otherwise(
        raise_error(error_message)
    )
    return joined_df.select(
        "package", "url", "mime", "digest", start.alias("start"), length.alias("length")
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read each entry's WARC record: the main header fields as strings, and the ``payload`` (empty for revisits)."""
    spark = entries.sparkSession
    schema = arrow_schema(_RECORD_SCHEMA)
    ranges, metrics = materialize_with_metrics(
        entries.select("package", "start", "length"), "ranges", bytes=F.sum("length")
    )
    sorted_df = ranges.repartitionByRange(
        compute_task_count(spark, metrics["bytes"] or 0, *TASK_BYTES_RANGE),
        "package",
        "start",
    )
    sorted_df = sorted_df.sortWithinPartitions("package", "start")
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(_iter_records(batches), schema), _RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, or with null if it is not in ``records``."""
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe(warc.REVISIT)
    originals = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to"), *columns
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved_df = join_lookup(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return records.filter(~is_revisit).unionByName(resolved_df)


def _record_id() -> Column:
    id_hash = md5(concat_ws("/", "page_id", "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_package(
    uri: str,
    pages: Iterator[Mapping],
    captured_at: datetime,
    max_bytes: int,
    compression_level: int,
) -> int:
    """Write pages until the WARC data reaches ``max_bytes`` or the input is exhausted, and return the record count."""
    index_lines: list[str] = []

    def encode_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = warc.encode_record(page, captured_at, compression_level)
            index_lines.append(
                warc.format_cdxj_line(
                    page, captured_at, _WARC_NAME, offset, len(record)
                )
            )
            yield record
            if (offset := offset + len(record)) >= max_bytes:
                return

    with create_file(uri) as file, ZipFile(file, "w") as package:
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", encode_records(), ZIP_STORED)
        ]
        resources.append(
            _add_member(
                package,
                "indexes/index.cdxj",
                map(str.encode, sorted(index_lines)),
                ZIP_DEFLATED,
            )
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _add_member(
    package: ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    """Stream a member into the package and return its resource descriptor for ``datapackage.json``."""
    info, digest = ZipInfo(path), hashlib.sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": info.file_size,
    }


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for package in (
        package for batch in batches for package in batch["package"].to_pylist()
    ):
        with open_file(package) as file:
            members = list(read_directory(file))
        if any(".warc" in member.name for member in members) and not any(
            ".cdx" in member.name for member in members
        ):
            raise CorruptArchiveError(f"{package} has no index")
        yield from ((package, *member) for member in members)


def _iter_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(package := row.pop("package")) as file:
            lines = read_lines(file, ZipMember(**row))
            yield from (
                (package, line.decode())
                for line in lines
                if line.strip() and not line.startswith(b"!")
            )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for entries in (
        batch[group]
        for batch in batches
        for group in slice_by_key(batch["package"].to_numpy(zero_copy_only=False))
    ):
        starts = entries["start"].to_numpy()
        ends = starts + entries["length"].to_numpy()
        # Coalesce contiguous records into range requests of up to roughly SLICE_BYTES each.
        request_ids = np.cumsum(starts != np.roll(ends, 1)) + starts // SLICE_BYTES
        with open_file(entries["package"][0].as_py()) as file:
            for request in slice_by_key(request_ids):
                base_offset = starts[request.start]
                data = file.read_at(ends[request.stop - 1] - base_offset, base_offset)
                for start, end in zip(
                    starts[request] - base_offset, ends[request] - base_offset
                ):
                    fields, payload = warc.decode_record(data[start:end])
                    yield (*map(fields.get, _RECORD_FIELDS.values()), payload)
