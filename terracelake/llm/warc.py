"""Encode and decode individual WARC 1.1 records and format their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote

from terracelake.llm.zip_directory import CorruptArchiveError

RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = zlib.MAX_WBITS | 16
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"://(?:www\.)?([^/?#]*)([^#]*)")


def encode_record(
    page: Mapping, captured_at: datetime, compression_level: int
) -> bytes:
    """Encode a page's WARC record as one gzip member. If ``refers_to`` is set, encode a revisit with no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode()
        + _BLANK_LINE
        + (b"" if page["refers_to"] else page["payload"])
    )
    fields = {
        "WARC-Type": REVISIT if page["refers_to"] else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP
    )


def format_cdxj_line(
    page: Mapping, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line. Its SURT-style key reverses the host so that a site's pages sort together."""
    url = _encode_target_uri(page)
    parts = _HOST_AND_REST.search(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else url
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["refers_to"] else "text/html",
        "status": "200",
    }
    entry |= {
        "digest": f"sha1:{page['digest']}",
        "length": length,
        "offset": offset,
        "filename": filename,
    }
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a plain or gzipped record into its headers (keyed by lowercase name) and payload without HTTP framing."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, _GZIP)
    fields, rest = _split_header(data)
    if not data.startswith(b"WARC/") or not 0 <= int(
        fields.get("content-length", -1)
    ) <= len(rest):
        raise CorruptArchiveError("the index does not point at a whole WARC record")
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, block
    http_headers, body = _split_header(block)
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if body and http_headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        body = zlib.decompress(body, _GZIP_OR_ZLIB)
    return fields, body


def _encode_target_uri(page: Mapping) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"] or NO_URL)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (line_end := body.find(b"\r\n", offset)) > offset and (
        size := int(body[offset:line_end].partition(b";")[0], 16)
    ):
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        offset = line_end + size + 4
    return b"".join(chunks)
