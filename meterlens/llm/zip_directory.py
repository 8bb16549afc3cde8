"""Locate and read ZIP members using byte-range reads. Follows PKWARE's APPNOTE specification, including ZIP64."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"the ZIP record {self.signature.hex()} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, offset)


# The signature and struct format of each record type. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\5\6", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\6\6", "<40xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\1\2", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<26xHH")
_ZIP64_EXTRA = 1
_OVERFLOWED = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11

_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries. Raise ValueError if the file is corrupt."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        fields = _CENTRAL_HEADER.fields(directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = fields
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[pos + name_size : pos + name_size + extra_size]
        )
        _, stored_size, offset = [
            next(zip64_values, n) if n == _OVERFLOWED else n
            for n in (size, stored_size, offset)
        ]
        yield ZipMember(name, method, crc, stored_size, offset)
        pos += name_size + extra_size + comment_size


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, whose extra field may differ from the directory's."""
    size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + size
        + sum(_LOCAL_HEADER.fields(_read_range(file, size, member.header_offset)))
    )


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks, verifying its CRC-32 after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    start = get_data_offset(file, member)
    size = member.stored_size
    chunks = (
        _read_range(file, min(_CHUNK_BYTES, size - pos), start + pos)
        for pos in range(0, size, _CHUNK_BYTES)
    )
    crc = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _read_range(file: pa.NativeFile, size: int, offset: int) -> bytes:
    if offset + size > file.size():
        raise ValueError("the ZIP directory points beyond the end of the file")
    return file.read_at(size, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment, so look for the EOCD record whose comment ends at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    )
    while pos >= 0 and pos + _EOCD.size + _EOCD.fields(tail, pos)[2] != len(tail):
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("not a ZIP file, or cut off")
    size, offset, _ = _EOCD.fields(tail, pos)
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (eocd_offset,) = _ZIP64_LOCATOR.fields(tail, pos - _ZIP64_LOCATOR.size)
        size, offset = _ZIP64_EOCD.fields(
            _read_range(file, _ZIP64_EOCD.size, eocd_offset)
        )
    if offset + size > file.size():
        raise ValueError("the ZIP directory lies beyond the end of the file")
    return size, offset


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values that replace an entry's overflowed 32-bit fields, in field order."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from (
                int.from_bytes(extra[pos : pos + 8], "little")
                for pos in range(4, 4 + size, 8)
            )
        extra = extra[4 + size :]
