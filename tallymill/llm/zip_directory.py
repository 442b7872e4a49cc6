"""Locate and read ZIP members using range reads, following the ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is malformed or unsupported."""


class _RecordFormat(NamedTuple):
    """A ZIP record's signature and struct layout. Pad bytes ('x') skip the signature and unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"A ZIP record with the signature {self.signature!r} is missing."
            )
        return struct.unpack_from(self.layout, data, offset)


_EOCD = _RecordFormat(b"PK\x05\x06", "<10xHLLH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIR_HEADER = _RecordFormat(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
_LOCAL_FILE_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A file in the archive. Its raw, possibly compressed data starts at ``offset``."""

    name: str
    method: int
    offset: int
    stored_size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory, reading each local header to find the data offset."""
    n_entries, size, start = _find_central_directory(file)
    directory = file.read_at(size, start)
    pos = 0
    members = []
    for _ in range(n_entries):
        flags, method, stored_size, size, *lengths, header_offset = (
            _CENTRAL_DIR_HEADER.unpack(directory, pos)
        )
        name_end = pos + _CENTRAL_DIR_HEADER.size + lengths[0]
        name = directory[pos + _CENTRAL_DIR_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted.")
        _, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset],
            directory[name_end : name_end + lengths[1]],
        )
        data_offset = (
            header_offset
            + _LOCAL_FILE_HEADER.size
            + sum(
                _LOCAL_FILE_HEADER.unpack(
                    file.read_at(_LOCAL_FILE_HEADER.size, header_offset)
                )
            )
        )
        members.append(Member(name, method, data_offset, stored_size))
        pos += _CENTRAL_DIR_HEADER.size + sum(lengths)
    return members


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks. Members with a .gz suffix are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}."
        )
    end = member.offset + member.stored_size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.offset, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    return (
        _inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    )


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, preferring the ZIP64 EOCD record if present."""
    start = max(file.size() - _ZIP64_EOCD_LOCATOR.size - _EOCD.size - _MAX_COMMENT, 0)
    tail = file.read_at(file.size() - start, start)
    pos = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    )
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    while pos >= 0 and pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] != len(tail):
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ArchiveError(
            "There is no ZIP directory; the file may have been cut short."
        )
    if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
    ):
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, pos - _ZIP64_EOCD_LOCATOR.size)
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, offset))
    return _EOCD.unpack(tail, pos)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values using the ZIP64 extra field, which stores only those values, in order."""
    while _SEE_ZIP64 in values:
        if len(extra) < 4:
            raise ArchiveError("A directory entry lacks its ZIP64 field.")
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
