"""Tests for WACZ package round trips and for reading ZIP files written by the standard library."""

import base64
import gzip
import hashlib
import json
import zipfile
from io import BytesIO
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from terracelake.llm.web_archives import (
    read_entries,
    read_records,
    resolve_revisits,
    write_packages,
)
from terracelake.llm.zip_directory import (
    CorruptArchiveError,
    read_directory,
    read_lines,
)
from tests.comparing import collect_sorted_rows
from tests.llm.making import make_pages_df, generate_text


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content = b"first line\nsecond line" * 9
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("é/stored", content)
        archive.writestr("deflated", content, zipfile.ZIP_DEFLATED)
        archive.writestr(
            "two.gz", gzip.compress(content[:5]) + gzip.compress(content[5:])
        )
        archive.comment = b"PK\x05\x06" + b" a comment that looks like the end record"
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    members = {
        member.name: b"\n".join(read_lines(file, member))
        for member in read_directory(file)
    }
    assert members == dict.fromkeys(["é/stored", "deflated", "two.gz"], content)
    # These archives are deliberately corrupted.
    for corrupt_bytes in (b"", buffer.getvalue()[:-50], buffer.getvalue()[3:]):
        with pytest.raises(CorruptArchiveError):
            list(read_directory(pa.BufferReader(corrupt_bytes)))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    edge_case_text = "é😀\x00\r\n\r\nWARC/1.1\r\n\r\n"
    long_text = generate_text(1, 400_000)
    rows = [
        (1, "http://a.test/1", edge_case_text),
        (2, "http://a.test/\r\nWARC-Type: x", edge_case_text),
        (None, None, edge_case_text),
    ]
    rows += [
        (3, "", None),
        (4, "x", ""),
        (5, "http://a.test/5", long_text),
        (5, "http://a.test/5", long_text),
    ]
    packages_df = write_packages(
        make_pages_df(spark, rows),
        str(tmp_path),
        min_revisit_bytes=1,
        package_bytes=500,
    )
    records_df = resolve_revisits(
        read_records(read_entries(packages_df.union(packages_df)))
    )
    expected = [
        (None, "revisit", edge_case_text),
        ("1", "revisit", edge_case_text),
        ("2", "response", edge_case_text),
        ("3", "response", ""),
    ]
    expected += [
        ("4", "response", ""),
        ("5", "response", long_text),
        ("5", "response", long_text),
    ]
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "payload", "declared_digest"
    ) == [
        (
            page_id,
            record_type,
            html.encode(),
            f"sha1:{base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()}",
        )
        for page_id, record_type, html in expected
    ]
    for package, n_records in packages_df.collect():
        with zipfile.ZipFile(urlparse(package).path) as archive:
            assert (
                gzip.decompress(archive.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == n_records
            )


def test_reads_only_selected_byte_ranges_from_third_party_package(spark, tmp_path):
    body = gzip.compress(b"wanted")
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    http += b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (body[:5], len(body) - 5, body[5:])
    record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(http)
        + http
    )
    # The first record is deliberately corrupted, and the last extends past the end of its file.
    byte_ranges = {"damaged": (0, 7), "wanted": (7, len(record)), "beyond": (7, 10_000)}
    index_lines = [
        json.dumps(
            {
                "url": url,
                "offset": str(offset),
                "length": str(length),
                "filename": "a.warc",
            }
        )
        for url, (offset, length) in byte_ranges.items()
    ]
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as archive:
        archive.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(
                "".join(f"key 2024 {line}\n" for line in index_lines).encode()
            ),
        )
        archive.writestr("archive/a.warc", b"garbage" + record)
    entries_df = read_entries(
        spark.createDataFrame(
            [(str(tmp_path / "foreign.wacz"),), (None,)], "package string"
        )
    )
    assert collect_sorted_rows(
        read_records(entries_df.filter("url = 'wanted'")), "payload"
    ) == [(b"wanted",)]
    with pytest.raises(PySparkException, match="points outside"):
        entries_df.collect()
