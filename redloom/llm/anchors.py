"""Content-based bucketing of sliding text windows, processed in runs of consecutive windows.

The *anchor* of a window is a substring slightly over half its length, determined only by the window's own
bytes (the mod-minimizer of Groot Koerkamp and Pibiri 2024). Identical windows therefore have the same anchor
at the same offset. Consecutive windows usually share an anchor, in which case they form a *run*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from redloom.llm.texts import (
    iter_block_bounds,
    byte_view,
    split_buffer,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

SHORTEST_WINDOW = 16
BLOCK_WINDOWS = 2**16

_SEED_BYTES = 8
_POSITION_BITS = np.uint64(2**24 - 1)


class TextSpans(NamedTuple):
    """Half-open position ranges, each within the text of a single row."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class AnchorRuns(NamedTuple):
    """Ranges of consecutive window start positions that share an anchor.

    ``anchors`` holds the anchor hashes and ``leads`` each anchor's offset within its run's first window.
    ``positions`` holds the offset of that window in ``data``.
    """

    windows: TextSpans
    anchors: np.ndarray
    leads: np.ndarray
    data: np.ndarray
    positions: np.ndarray

    def contexts(self, length: int) -> pa.Array:
        """Return the bytes covered by each run's windows."""
        sizes = self.windows.ends - self.windows.starts + length - 1
        return split_buffer(
            self.data[concat_ranges(self.positions, sizes)], sizes_to_offsets(sizes)
        )


def count_windows(texts: pa.Array, length: int) -> np.ndarray:
    """Return the number of sliding windows of ``length`` bytes in each text."""
    return np.maximum(np.diff(byte_view(texts)[1]) - length + 1, 0)


def find_anchor_runs(
    texts: pa.Array, spans: TextSpans, length: int
) -> Iterator[AnchorRuns]:
    """Yield the runs of the windows in ``spans`` in order, in blocks of bounded size regardless of text length."""
    data, offsets = byte_view(texts)
    chunk_counts = -((spans.starts - spans.ends) // BLOCK_WINDOWS)
    span_ids = sizes_to_segment_ids(chunk_counts)
    starts = spans.starts[span_ids] + BLOCK_WINDOWS * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    rows = spans.rows[span_ids]
    ends = np.minimum(starts + BLOCK_WINDOWS, spans.ends[span_ids])
    byte_starts = offsets[rows] + starts
    byte_ends = offsets[rows] + ends + length - 1
    for low, high in iter_block_bounds(byte_ends - byte_starts, BLOCK_WINDOWS):
        block = np.concatenate(
            [
                data[start:end]
                for start, end in zip(byte_starts[low:high], byte_ends[low:high])
            ]
        )
        yield _find_runs_in_block(
            block, TextSpans(rows[low:high], starts[low:high], ends[low:high]), length
        )


def _find_runs_in_block(data: np.ndarray, chunks: TextSpans, length: int) -> AnchorRuns:
    n_candidates = (length - _SEED_BYTES + 1) // 2
    seeds = np.ndarray(len(data) - _SEED_BYTES + 1, "<u8", data, strides=1).copy()
    sort_keys = (mix64(seeds) & ~_POSITION_BITS) | np.arange(
        len(seeds), dtype=np.uint64
    )
    min_positions = (
        _sliding_minimum(sort_keys, 2 * n_candidates) & _POSITION_BITS
    ).view(np.int64)
    anchor_starts = min_positions - n_candidates * (
        min_positions - np.arange(len(min_positions)) >= n_candidates
    )

    window_counts = chunks.ends - chunks.starts
    chunk_offsets = sizes_to_offsets(window_counts + length - 1)[:-1]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1 : len(anchor_starts)] = anchor_starts[1:] != anchor_starts[:-1]
    is_boundary[chunk_offsets] = is_boundary[chunk_offsets + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids = np.searchsorted(chunk_offsets, boundaries, side="right") - 1
    # Exclude boundaries whose window would cross into the next chunk.
    valid_indices = np.flatnonzero(
        boundaries < (chunk_offsets + window_counts)[chunk_ids]
    )
    positions = boundaries[valid_indices]
    chunk_ids = chunk_ids[valid_indices]

    anchor_starts = anchor_starts[positions]
    last_seed_offset = length - n_candidates + 1 - _SEED_BYTES
    anchor_hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, last_seed_offset, _SEED_BYTES), last_seed_offset]:
        anchor_hashes = mix64(anchor_hashes ^ seeds[anchor_starts + offset])
    shift = (chunks.starts - chunk_offsets)[chunk_ids]
    windows = TextSpans(
        chunks.rows[chunk_ids], positions + shift, boundaries[valid_indices + 1] + shift
    )
    return AnchorRuns(
        windows,
        anchor_hashes.view(np.int64),
        anchor_starts - positions,
        data,
        positions,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
