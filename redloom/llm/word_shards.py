"""Sharded aggregation and lookup of per-word values, for a vocabulary of any size.

Each word is identified by a 64-bit hash, its *key*, and a *shard* is a range of keys. A block of documents sends
each shard one *message*: a row with the block's distinct keys in that range and their values, compressed. Shards
either sum the messages or answer them as lookups against their totals. A word is therefore shuffled once per block
regardless of its frequency, no task holds more than one block or shard, and no word is broadcast or collected to
the driver.
"""

import math
import struct
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redloom.llm.texts import release_memory

# Maps each value column of a shard message to the dtype of one word's entry.
ArrayLayout = Mapping[str, np.dtype]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A shard aggregates its buffered messages once they exceed this many keys.
_WAITING_KEYS = 2**17
# Target number of words per shard.
SHARD_WORDS = 2**17
# Size of the k-minimum-values (KMV) sketch used to estimate the vocabulary size.
SMALLEST_KEYS = 256

# Header of a compressed array: element count, bytes stored per element, and whether it is zigzag-encoded.
_HEADER = "<IB?"


def estimate_shard_count(sketches: DataFrame) -> int:
    """Estimate the shard count from each block's ``SMALLEST_KEYS`` smallest ``key`` values, as fractions of 2**64."""
    min_keys = sketches.distinct().orderBy("key").take(SMALLEST_KEYS)
    n_words = (
        len(min_keys) / min_keys[-1].key
        if len(min_keys) == SMALLEST_KEYS
        else len(min_keys)
    )
    return max(
        math.ceil(n_words / SHARD_WORDS),
        sketches.sparkSession.sparkContext.defaultParallelism,
    )


def compress(values: np.ndarray) -> bytes:
    """Compress a numeric array with zstd, split into byte planes because bytes at the same position are most similar.

    Integers are zigzag-encoded if any is negative, and high-order bytes that are zero in every value are dropped.
    """
    values, width = np.ravel(values), values.itemsize
    if is_zigzag := values.dtype.kind == "i" and values.min(initial=0) < 0:
        values = values << 1 ^ values >> 8 * width - 1
    n_planes = max(
        math.ceil(int(values.view(f"u{width}").max(initial=0)).bit_length() / 8), 1
    )
    planes = values.view(np.uint8).reshape(-1, width).T[:n_planes].tobytes()
    return struct.pack(_HEADER, len(values), n_planes, is_zigzag) + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode an array produced by ``compress``."""
    (size, n_planes, is_zigzag), width = (
        struct.unpack_from(_HEADER, packed),
        np.dtype(dtype).base.itemsize,
    )
    planes = np.frombuffer(
        pa.decompress(packed[struct.calcsize(_HEADER) :], size * n_planes, "zstd"),
        np.uint8,
    )
    values = np.zeros(size, f"u{width}")
    for byte_index, plane in enumerate(planes.reshape(n_planes, size)):
        values.view(np.uint8)[byte_index::width] = plane
    return np.frombuffer(values >> 1 ^ -(values & 1) if is_zigzag else values, dtype)


def shard_message_schema(layout: ArrayLayout) -> str:
    """Return the DDL schema for a DataFrame of shard messages."""
    return ", ".join(["shard int", *(f"{name} binary" for name in ["keys", *layout])])


def parcels(
    keys: np.ndarray, n_shards: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Range-partition sorted unsigned keys and their values into one message per non-empty shard."""
    shards = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    bounds = list(pairwise([*starts.tolist(), len(keys)]))
    return {"shard": pa.array(shards[starts])} | {
        name: pa.array(
            [compress(values[start:end]) for start, end in bounds], pa.binary()
        )
        for name, values in {"keys": keys, **columns}.items()
    }


def build_shard_message(shard: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Compress arrays into a single message for the given shard."""
    packed = {
        name: pa.array([compress(values)], pa.binary())
        for name, values in columns.items()
    }
    return {"shard": pa.array([shard], pa.int32())} | packed


def unpack(rows: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    """Decompress one column of a block's messages or lookup results into a single array in key order."""
    shard_order = np.argsort(rows["shard"].to_numpy())
    return np.concatenate(
        [decompress(rows[name][row].as_py(), dtype) for row in shard_order]
    )


def find_keys(
    keys: np.ndarray, known_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``keys`` and in the sorted ``known_keys``. Searches in order for cache locality."""
    order = np.argsort(keys)
    positions = np.searchsorted(known_keys, keys[order])
    in_bounds = np.flatnonzero(positions < len(known_keys))
    matched = in_bounds[known_keys[positions[in_bounds]] == keys[order[in_bounds]]]
    return order[matched], positions[matched]


def sum_by_key(
    parts: list[dict[str, np.ndarray]], layout: ArrayLayout | None = None
) -> dict[str, np.ndarray]:
    """Return the sorted distinct ``keys`` and per-key sums of the other arrays, as float64 or the ``layout`` dtypes."""
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    keys, group_ids = np.unique(columns.pop("keys"), return_inverse=True)
    sums = {"keys": keys}
    for name, values in columns.items():
        sums[name] = np.empty(
            (len(keys), *values.shape[1:]), layout[name].base if layout else float
        )
        for column, total in zip(np.atleast_2d(values.T), np.atleast_2d(sums[name].T)):
            total[:] = np.bincount(group_ids, column)
    return sums


def aggregate_shard_messages(messages: DataFrame, layout: ArrayLayout) -> DataFrame:
    """Sum the messages by key, returning one message of totals per shard."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_messages(batches), itemgetter("shard")):
            buffered, n_keys = [], 0
            for row in rows:
                buffered.append(_decode_message(row, layout))
                if (n_keys := n_keys + len(buffered[-1]["keys"])) > _WAITING_KEYS:
                    buffered, n_keys = [sum_by_key(buffered)], 0
            yield pa.record_batch(
                build_shard_message(shard, **sum_by_key(buffered, layout))
            )

    return (
        messages.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(aggregate_partition, shard_message_schema(layout))
    )


def lookup_shard_totals(
    requests: DataFrame, totals: DataFrame, layout: ArrayLayout
) -> DataFrame:
    """Look up the ``layout`` columns of ``totals`` for the keys each ``block`` requests. Unknown keys get zeros."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_messages(batches), itemgetter("shard")):
            shard_totals = {
                name: np.empty(0, dtype)
                for name, dtype in {"keys": np.uint64, **layout}.items()
            }
            for row in rows:
                if row["block"] is None:
                    shard_totals = _decode_message(row, layout)
                    continue
                results = _look_up(decompress(row["keys"], np.uint64), shard_totals)
                yield pa.record_batch(
                    {"block": [row["block"]]} | build_shard_message(shard, **results)
                )

    combined = requests.select("block", "shard", "keys").unionByName(
        totals.select("shard", "keys", *layout), True
    )
    totals_first = combined.repartition("shard").sortWithinPartitions(
        "shard", F.asc_nulls_first("block")
    )
    return totals_first.mapInArrow(
        lookup_partition,
        "block bigint, shard int" + "".join(f", {name} binary" for name in layout),
    )


def _iter_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield {
                name: column[row_index].as_py()
                for name, column in zip(batch.column_names, batch.columns)
            }
    release_memory()


def _decode_message(parcel: dict, layout: ArrayLayout) -> dict[str, np.ndarray]:
    return {
        name: decompress(parcel[name], dtype)
        for name, dtype in {"keys": np.uint64, **layout}.items()
    }


def _look_up(keys: np.ndarray, totals: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    matched, positions = find_keys(keys, totals["keys"])
    results = {
        name: np.zeros((len(keys), *col.shape[1:]), col.dtype)
        for name, col in totals.items()
        if name != "keys"
    }
    for name, values in results.items():
        values[matched] = totals[name].take(positions, axis=0)
    return results
