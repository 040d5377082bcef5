"""Reader and writer for the HDF5 subset used to exchange catalogs and ensembles.

The subset covers groups of contiguous, uncompressed datasets in the original file layout, which the
HDF5 library writes by default. Each such dataset occupies a single byte range, so any task can read
any range of its rows. Field names follow the HDF5 File Format Specification. Files that use other
features, such as compression, are read with ``h5py`` if it is installed on the executors.
"""

import math
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import numpy as np

SIGNATURE = b"\x89HDF\r\n\x1a\n"

# Object header message types.
DATASPACE = 0x01
DATATYPE = 0x03
FILL_VALUE = 0x05
LAYOUT = 0x08
CONTINUATION = 0x10
SYMBOL_TABLE = 0x11
# Datatype classes and data layout classes.
INTEGER, FLOAT, STRING, ENUM = 0, 1, 3, 8
CONTIGUOUS = 1

UNDEFINED_ADDRESS = 2**64 - 1
END_OF_FREE_LIST = 1
SUPERBLOCK_BYTES = 96
BTREE_RANK = 16


class UnsupportedFeature(ValueError):
    """Raised when an HDF5 file uses a feature outside the supported subset."""


@dataclass(frozen=True)
class Dataset:
    """A dataset in an open file. Slicing reads only the requested rows."""

    stream: BinaryIO
    shape: tuple[int, ...]
    dtype: np.dtype
    address: int

    def __getitem__(self, rows: slice) -> np.ndarray:
        start, stop, _ = rows.indices(self.shape[0])
        shape = (max(stop - start, 0), *self.shape[1:])
        if self.address == UNDEFINED_ADDRESS:
            return np.zeros(shape, self.dtype)
        row_bytes = self.dtype.itemsize * math.prod(shape[1:])
        content = _read_bytes(
            self.stream, self.address + start * row_bytes, shape[0] * row_bytes
        )
        return np.frombuffer(content, self.dtype).reshape(shape)


@dataclass(frozen=True)
class StreamedDataset:
    """A dataset to write, with its rows supplied in chunks."""

    shape: tuple[int, ...]
    dtype: np.dtype
    chunks: Iterable[np.ndarray]


def open_datasets(stream: BinaryIO) -> dict[str, Dataset]:
    """Return all datasets in a file, keyed by path (e.g. ``data/yvals``). Only headers are read."""
    try:
        superblock = _read_bytes(stream, 0, SUPERBLOCK_BYTES)
        if not superblock.startswith(SIGNATURE):
            raise ValueError("not an HDF5 file")
        if (superblock[8], superblock[13], superblock[14]) != (0, 8, 8):
            raise UnsupportedFeature("a newer HDF5 file layout")
        eof_address, root_header_address = struct.unpack_from("<Q16xQ", superblock, 40)
        _read_bytes(stream, eof_address - 1, 1)
        return dict(_walk_datasets(stream, root_header_address, ""))
    except UnsupportedFeature as error:
        return _open_with_h5py(stream, error)


def write_datasets(
    stream: BinaryIO, datasets: Mapping[str, np.ndarray | StreamedDataset]
) -> None:
    """Write the datasets to an HDF5 file, creating the parent groups in their paths."""
    root: dict = {}
    for path, values in datasets.items():
        *groups, name = path.split("/")
        members = root
        for group in groups:
            members = members.setdefault(group, {})
        members[name] = values
    # A symbol table node holds 2 * leaf_rank entries, so every group fits in a single node.
    leaf_rank = max(4, math.ceil(len(datasets) / 2))
    file_layout = _FileLayout(SUPERBLOCK_BYTES)
    root_header_address = _append_group(file_layout, root, leaf_rank)
    superblock = [
        SIGNATURE,
        struct.pack("<5x2Bx2H4x", 8, 8, leaf_rank, BTREE_RANK),
        struct.pack("<4Q", 0, UNDEFINED_ADDRESS, file_layout.end, UNDEFINED_ADDRESS),
        struct.pack("<2Q24x", 0, root_header_address),
    ]
    for buffer in chain(superblock, *file_layout.parts):
        stream.write(buffer)


class _FileLayout:
    """The ordered parts of a file to be written. Arrays are held by reference, not copied."""

    def __init__(self, start: int):
        self.parts: list[Iterable[bytes | np.ndarray]] = []
        self.end = start

    def put(self, content: bytes) -> int:
        """Append bytes, padded to an 8-byte boundary, and return their address."""
        return self.put_pieces([content], len(content))

    def put_pieces(self, buffers: Iterable[bytes | np.ndarray], size: int) -> int:
        """Like ``put``, but for buffers of a known total size that are produced lazily at write time."""
        address, padding = self.end, bytes(-size % 8)
        self.parts += [buffers, [padding]] if padding else [buffers]
        self.end += size + len(padding)
        return address


def _open_with_h5py(stream: BinaryIO, feature_error: UnsupportedFeature) -> dict:
    try:
        import h5py
    except ImportError:
        raise UnsupportedFeature(
            f"reading {feature_error} needs the package h5py on the executors"
        ) from None
    file, paths = h5py.File(stream, "r"), []
    file.visit(paths.append)
    return {
        path: file[path]
        for path in paths
        if isinstance(file[path], h5py.Dataset) and file[path].shape
    }


def _read_bytes(stream: BinaryIO, address: int, size: int) -> bytes:
    stream.seek(address)
    content = stream.read(size)
    if len(content) < size:
        raise ValueError("the HDF5 file is cut short")
    return content


def _walk_datasets(
    stream: BinaryIO, header_address: int, path: str
) -> Iterator[tuple[str, Dataset]]:
    messages = _read_header_messages(stream, header_address)
    if SYMBOL_TABLE in messages:
        btree_address, heap_address = struct.unpack_from("<2Q", messages[SYMBOL_TABLE])
        names_size, names_address = struct.unpack(
            "<8xQ8xQ", _read_bytes(stream, heap_address, 32)
        )
        names = _read_bytes(stream, names_address, names_size)
        for name_offset, member_address in _members(stream, btree_address):
            name = names[name_offset : names.index(0, name_offset)].decode()
            yield from _walk_datasets(
                stream, member_address, f"{path}/{name}".lstrip("/")
            )
    elif messages.get(LAYOUT, b"")[:2] == bytes([3, CONTIGUOUS]):
        version, rank = messages[DATASPACE][:2]
        shape = struct.unpack_from(
            f"<{rank}Q", messages[DATASPACE], 8 if version == 1 else 4
        )
        if shape:
            (address,) = struct.unpack_from("<Q", messages[LAYOUT], 2)
            yield path, Dataset(
                stream, shape, _decode_type(messages[DATATYPE]), address
            )
    else:
        raise UnsupportedFeature(
            f"{path or 'the root'}, which is neither a plain group nor a contiguous array,"
        )


def _read_header_messages(stream: BinaryIO, header_address: int) -> dict[int, bytes]:
    version, size = struct.unpack("<B7xI4x", _read_bytes(stream, header_address, 16))
    if version != 1:
        raise UnsupportedFeature("a newer object header")
    messages = {}
    chunks = [(header_address + 16, size)]
    while chunks:
        chunk = _read_bytes(stream, *chunks.pop())
        offset = 0
        while offset + 8 <= len(chunk):
            message_type, length = struct.unpack_from("<2H", chunk, offset)
            messages[message_type] = chunk[offset + 8 : offset + 8 + length]
            if message_type == CONTINUATION:
                chunks.append(struct.unpack_from("<2Q", messages[message_type]))
            offset += 8 + length
    return messages


def _members(stream: BinaryIO, node_address: int) -> Iterator[tuple[int, int]]:
    signature, n_entries = struct.unpack("<4s2xH", _read_bytes(stream, node_address, 8))
    if signature == b"SNOD":
        yield from struct.iter_unpack(
            "<2Q24x", _read_bytes(stream, node_address + 8, 40 * n_entries)
        )
    else:
        for (child_address,) in struct.iter_unpack(
            "<8xQ", _read_bytes(stream, node_address + 24, 16 * n_entries)
        ):
            yield from _members(stream, child_address)


def _decode_type(message: bytes) -> np.dtype:
    type_class = message[0] & 0x0F
    flags = message[1]
    size = int.from_bytes(message[4:8], "little")
    byte_order = ">" if flags & 1 else "<"
    if type_class == INTEGER:
        return np.dtype(f"{byte_order}{'i' if flags & 8 else 'u'}{size}")
    if type_class == FLOAT:
        return np.dtype(f"{byte_order}f{size}")
    if type_class == STRING:
        return np.dtype(f"S{size}")
    if (
        type_class == ENUM
        and size == 1
        and b"FALSE\0" in message
        and b"TRUE\0" in message
    ):
        return np.dtype(bool)
    raise UnsupportedFeature(f"HDF5 datatypes of class {type_class}")


def _encode_type(dtype: np.dtype) -> bytes:
    size, bits = dtype.itemsize, 8 * dtype.itemsize
    if dtype.kind in "iu":
        return struct.pack(
            "<2B2xI2H", 0x10 | INTEGER, 8 if dtype.kind == "i" else 0, size, 0, bits
        )
    if dtype.kind == "f":
        finfo = np.finfo(dtype)
        fields = (finfo.nmant, finfo.nexp, 0, finfo.nmant, finfo.maxexp - 1)
        return struct.pack(
            "<3BxI2H4BI", 0x10 | FLOAT, 0x20, bits - 1, size, 0, bits, *fields
        )
    if dtype.kind == "S":
        return struct.pack("<2B2xI", 0x10 | STRING, 1, size)
    if dtype.kind == "b":
        members = (
            _pad_to_alignment(b"FALSE\0") + _pad_to_alignment(b"TRUE\0") + bytes([0, 1])
        )
        return (
            struct.pack("<BHxI", 0x10 | ENUM, 2, size)
            + _encode_type(np.dtype("i1"))
            + members
        )
    raise ValueError(f"Values of the type {dtype} cannot be stored in HDF5")


def _pad_to_alignment(content: bytes) -> bytes:
    return content + bytes(-len(content) % 8)


def _append_object_header(
    file_layout: _FileLayout, messages: Mapping[int, bytes]
) -> int:
    body = b"".join(
        struct.pack("<2H4x", message_type, len(_pad_to_alignment(data)))
        + _pad_to_alignment(data)
        for message_type, data in messages.items()
    )
    return file_layout.put(
        struct.pack("<BxH2I4x", 1, len(messages), 1, len(body)) + body
    )


def _append_dataset(
    file_layout: _FileLayout, values: np.ndarray | StreamedDataset
) -> int:
    shape = values.shape
    dtype = values.dtype.newbyteorder("<")
    chunks = values.chunks if isinstance(values, StreamedDataset) else [values]
    size = math.prod(shape) * dtype.itemsize
    buffers = (
        chunk.astype(dtype, copy=False).ravel().view(np.uint8) for chunk in chunks
    )
    address = file_layout.put_pieces(buffers, size) if size else UNDEFINED_ADDRESS
    messages = {
        DATASPACE: struct.pack(f"<2B6x{len(shape)}Q", 1, len(shape), *shape),
        DATATYPE: _encode_type(dtype),
        FILL_VALUE: struct.pack("<4BI", 2, 2, 2, 1, 0),
        LAYOUT: struct.pack("<2B2Q", 3, CONTIGUOUS, address, size),
    }
    return _append_object_header(file_layout, messages)


def _append_group(file_layout: _FileLayout, members: dict, leaf_rank: int) -> int:
    """Append a group as a local heap of member names, one symbol table node and a B-tree pointing to that node."""
    names, entries, name_offset = bytes(8), b"", 0
    for name in sorted(members, key=str.encode):
        member = members[name]
        header_address = (
            _append_group(file_layout, member, leaf_rank)
            if isinstance(member, dict)
            else _append_dataset(file_layout, member)
        )
        name_offset = len(names)
        names = names + _pad_to_alignment(name.encode() + b"\0")
        entries += struct.pack("<2Q24x", name_offset, header_address)
    data_segment = names + struct.pack("<2Q", END_OF_FREE_LIST, 16)
    heap_address = file_layout.put(
        b"HEAP"
        + struct.pack("<4x3Q", len(data_segment), len(names), file_layout.end + 32)
        + data_segment
    )
    leaf_address = file_layout.put(
        b"SNOD"
        + struct.pack("<BxH", 1, len(members))
        + entries.ljust(80 * leaf_rank, b"\0")
    )
    btree_node = struct.pack(
        "<2xH5Q",
        min(len(members), 1),
        UNDEFINED_ADDRESS,
        UNDEFINED_ADDRESS,
        0,
        leaf_address,
        name_offset,
    )
    btree_address = file_layout.put(
        (b"TREE" + btree_node).ljust(32 + 32 * BTREE_RANK, b"\0")
    )
    return _append_object_header(
        file_layout, {SYMBOL_TABLE: struct.pack("<2Q", btree_address, heap_address)}
    )
