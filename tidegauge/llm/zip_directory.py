"""Locate the members of a ZIP or ZIP64 file using a few range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from tidegauge.llm.binary_files import read_range

STORED, DEFLATED = 0, 8


class _RecordFormat:
    def __init__(self, signature: bytes, layout: str):
        self.signature = signature
        self.layout = layout
        self.size = struct.calcsize(layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"the ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(read_range(file, offset, self.size))


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    name: str
    method: int
    checksum: int
    stored_size: int
    header_offset: int


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, length and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also appear in the archive comment. The real EOCD record is the one whose comment ends at EOF.
    pos = tail.rfind(_EOCD.signature)
    while pos >= 0 and (
        pos + _EOCD.size > tail_size
        or pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] != tail_size
    ):
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("it is not a complete ZIP file")
    disk_no, *directory_info, _ = _EOCD.unpack(tail, pos)
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        disk_no, *directory_info = _ZIP64_EOCD.read(
            file, *_ZIP64_LOCATOR.unpack(tail, pos - _ZIP64_LOCATOR.size)
        )
    if disk_no:
        raise ValueError("ZIP files that span several disks are not supported")
    return tuple(directory_info)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace sizes and offsets that overflow 32 bits with the values in the entry's ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + length
    return values


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    num_entries, length, offset = _locate_directory(file)
    directory = read_range(file, offset, length)
    pos = 0
    for _ in range(num_entries):
        flags, method, checksum, stored_size, size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        yield ZipMember(
            name,
            method,
            checksum,
            *_apply_zip64_extra([size, stored_size, header_offset], extra)[1:],
        )


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the member's data offset. Requires the local header, whose length may differ from the directory entry."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.read(file, member.header_offset))
    )


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks and verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} uses the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end, checksum = start + member.stored_size, 0
    chunks = (
        read_range(file, pos, min(_CHUNK_BYTES, end - pos))
        for pos in range(start, end, _CHUNK_BYTES)
    )
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise ValueError(f"the member {member.name} fails its checksum")
