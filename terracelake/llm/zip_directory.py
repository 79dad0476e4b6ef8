"""List and read the members of a ZIP or ZIP64 archive using byte-range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed."""


class ZipMember(NamedTuple):
    """A file in an archive, whose stored data occupies ``size`` bytes at offset ``start``."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> list[int]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise CorruptArchiveError(
                f"expected a ZIP record that starts with {self.signature!r}"
            )
        return list(struct.unpack_from(self.layout, data, offset)[1:])


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4s6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4s28xQQQ")
_CENTRAL_ENTRY = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_ENCRYPTED_FLAG = 0x0001
_UTF8_FLAG = 0x0800
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 1 << 20


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    n_entries, size, start = _locate_central_directory(file)
    directory, offset = file.read_at(size, start), 0
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_ENTRY.unpack(directory, offset)
        offset += _CENTRAL_ENTRY.size
        name = directory[offset : offset + name_size].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset],
            directory[offset + name_size : offset + name_size + extra_size],
        )
        # The local header has its own name and extra field, whose sizes may differ from the central directory's.
        local_sizes = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_sizes),
            compressed_size,
        )
        offset += name_size + extra_size + comment_size


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a gzip file."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.start + member.size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(member.start, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and start offset."""
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    # The signature may also occur in the archive comment. The real EOCD record is the one whose comment ends at EOF.
    while (offset := tail.rfind(_EOCD.signature, 0, offset)) >= 0:
        *directory_info, comment_size = _EOCD.unpack(tail, offset)
        if offset + _EOCD.size + comment_size != len(tail):
            continue
        if offset < locator_size or not tail.startswith(
            _ZIP64_LOCATOR.signature, offset - locator_size
        ):
            return directory_info
        (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(tail, offset - locator_size)
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise CorruptArchiveError("no central directory: not a ZIP file, or cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values stored, in the same order, in the ZIP64 extra field."""
    offset = 0
    while _SEE_ZIP64 in values and offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += 4 + size
    return values


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("a compressed member is cut short")
