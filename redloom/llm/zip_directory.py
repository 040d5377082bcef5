"""Locate the members of a ZIP file from its central directory, using a few range reads and no extraction."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, position: int = 0) -> tuple:
        if len(data) < position + self.size or not data.startswith(
            self.signature, position
        ):
            raise ValueError("its ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, position)[1:]


# Signatures and struct layouts of the ZIP records. Unused fields are skipped as padding.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4sH4xHIIH")
_EOCD64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4s4xQ4x")
_EOCD64 = _RecordFormat(b"PK\x06\x06", "<4s12xI12xQQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<4s22xHH")

STORED, DEFLATED = 0, 8
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive. Its local header is followed by ``size`` bytes of data compressed with ``method``."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Read the data offset from the local header, whose extra fields can differ from the central directory's."""
        lengths = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, self.header_offset)
        )
        return self.header_offset + _LOCAL_HEADER.size + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.data_offset(file)
        decompress = (
            zlib.decompressobj(-zlib.MAX_WBITS).decompress
            if self.method == DEFLATED
            else bytes
        )
        for bytes_read in range(0, self.size, _CHUNK_BYTES):
            yield decompress(
                file.read_at(
                    min(_CHUNK_BYTES, self.size - bytes_read), start + bytes_read
                )
            )


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a ZIP or ZIP64 file."""
    n_entries, size, offset = _locate_central_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = []
    for _ in range(n_entries):
        header = _CENTRAL_HEADER.unpack(directory, position)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = header
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + name_length
        position = extra_start + extra_length + comment_length
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, size, offset = _apply_zip64_extra(
            [uncompressed_size, size, offset],
            directory[extra_start : extra_start + extra_length],
        )
        members.append(ZipMember(name, method, size, offset))
    return members


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _EOCD64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD's comment length matches the remaining bytes.
    position = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    )
    while position >= 0 and position + _EOCD.size + _EOCD.unpack(tail, position)[
        -1
    ] != len(tail):
        position = tail.rfind(_EOCD.signature, 0, position)
    if position < 0:
        raise ValueError("it has no ZIP directory")

    disk_number, *directory_info, _ = _EOCD.unpack(tail, position)
    locator_start = position - _EOCD64_LOCATOR.size
    if locator_start >= 0 and tail.startswith(_EOCD64_LOCATOR.signature, locator_start):
        (offset,) = _EOCD64_LOCATOR.unpack(tail, locator_start)
        disk_number, *directory_info = _EOCD64.unpack(
            file.read_at(_EOCD64.size, offset)
        )
    if disk_number:
        raise ValueError("it is one of several volumes")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits. The ZIP64 extra field stores only those values, in order."""
    position = 0
    while position + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_FIELD and length >= 8 * values.count(_SEE_ZIP64):
            zip64_values = iter(
                struct.unpack_from(f"<{length // 8}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        position += 4 + length
    return values
