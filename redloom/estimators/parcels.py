"""Compact binary encodings for transferring a forest's cells and leaves between tasks.

A *cell* is an object's bin indices across all features, and a *parcel* is a bounded batch of neighbouring cells.
"""

import numpy as np
import pyarrow as pa

_LENGTH_PREFIX_BYTES = 4


def encode_cell_keys(bins: np.ndarray) -> pa.Array:
    """Encode each row of bins as a Z-order (bit-interleaved) key, so that sorting by key groups nearby cells."""
    n_cells, width = bins.shape
    keys = np.packbits(
        np.unpackbits(bins[:, None, :], axis=1).reshape(n_cells, 8 * width), axis=1
    )
    return pa.Array.from_buffers(
        pa.binary(width), n_cells, [None, pa.py_buffer(keys.tobytes())]
    ).cast(pa.binary())


def decode_cell_keys(keys: pa.Array) -> np.ndarray:
    """Decode the output of ``encode_cell_keys`` into rows of bins. Requires at least one key."""
    bits = np.unpackbits(
        np.frombuffer(b"".join(keys.to_numpy(zero_copy_only=False)), np.uint8)
    )
    return np.packbits(bits.reshape(len(keys), 8, -1), axis=1)[:, 0]


def pack_cells(bins: np.ndarray) -> bytes:
    """Delta-encode and compress rows of bins. Deltas between neighbouring cells are small."""
    return pack_integers(*np.diff(bins, axis=0, prepend=np.uint8(0)).T)


def unpack_cells(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_cells`` into rows of bins."""
    return np.column_stack(unpack_integers(packed)).cumsum(axis=0, dtype=np.uint8)


def pack_integers(*vectors: np.ndarray) -> bytes:
    """Compress non-negative integer vectors with zstd, after downcasting and byte-shuffling each one."""
    downcast = [
        vector.astype(np.min_scalar_type(vector.max(initial=0))) for vector in vectors
    ]
    header = np.uint32(
        [len(downcast), *map(len, downcast), *(vector.itemsize for vector in downcast)]
    )
    byte_planes = (
        vector.view(np.uint8).reshape(-1, vector.itemsize).T for vector in downcast
    )
    payload = b"".join(part.tobytes() for part in (header, *byte_planes))
    return len(payload).to_bytes(_LENGTH_PREFIX_BYTES) + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpack_integers(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack_integers`` into int64 vectors."""
    payload = pa.decompress(
        packed[_LENGTH_PREFIX_BYTES:],
        int.from_bytes(packed[:_LENGTH_PREFIX_BYTES]),
        "zstd",
        asbytes=True,
    )
    header = np.frombuffer(
        payload, np.uint32, 1 + 2 * np.frombuffer(payload, np.uint32, 1).item()
    )
    vectors, offset = [], header.nbytes
    for length, width in header[1:].reshape(2, -1).T.tolist():
        byte_planes = np.frombuffer(payload, np.uint8, length * width, offset).reshape(
            width, length
        )
        vectors.append(
            np.frombuffer(byte_planes.T.tobytes(), f"u{width}").astype(np.int64)
        )
        offset += byte_planes.size
    return vectors
