"""Arrow and NumPy helpers for processing text within a task: size-bounded blocks, byte views and tokenization."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 2**20
WHITE_SPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(default: int, classes: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table that maps each byte value to its class id."""
    table = np.full(256, default, dtype=np.uint8)
    for byte_values, class_id in classes.items():
        table[list(byte_values)] = class_id
    return table


NOT_SPACE = build_byte_class_table(1, {WHITE_SPACE: 0})


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class id of each byte. Avoids NumPy indexing, which would first upcast every byte to 64 bits."""
    return np.frombuffer(data.tobytes().translate(class_table.tobytes()), np.uint8)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, and Arrow and NumPy each retain freed memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_block_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` bounds of consecutive blocks, each exceeding ``max_size`` by at most one item."""
    block_ids = sizes_to_offsets(sizes)[:-1] // max_size
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    )


def blocks(
    batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch that each hold about ``max_bytes`` of a text column."""
    for start, end in iter_block_bounds(_value_sizes(batch[column]), max_bytes):
        yield batch[start:end]
    release_memory()


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded blocks of whole texts, regardless of Spark's batch size.

    ``func`` may be a bound method of a model, in which case Spark broadcasts the model with it.
    """

    def apply_by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in iter_block_bounds(_value_sizes(values), max_bytes):
                yield func(values[start:end])
            release_memory()

    return F.arrow_udf(apply_by_block, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans two batches. The caller must bound the group size."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending
    release_memory()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into a binary array at the given offsets, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. The words of text i are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)


def split_words(texts: pa.Array, class_table: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Tokenize texts into maximal runs of bytes of the same class, dropping runs of class 0."""
    data, offsets = byte_view(texts)
    byte_classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    words = split_buffer(data, boundaries).take(word_indices).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[word_indices], offsets),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply one round of a bijective 64-bit hash mixer to unsigned integers."""
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word by mixing every byte with its position and summing the results."""
    data, offsets = byte_view(words)
    sizes = np.diff(offsets)
    bytes_with_position = (
        concat_ranges(np.ones_like(sizes), sizes).view(np.uint64) << np.uint64(8) | data
    )
    return mix64(
        segment_sums(mix64(mix64(mix64(bytes_with_position))), offsets, np.uint64)
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
