"""Histograms for split finding in boosted trees: sums of per-row statistics by feature, leaf and bin.

A deep leaf spans few bins, so most cells are empty. Histograms are sent between tasks in a sparse format.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np

from redloom.estimators.parcels import pack_integers, unpack_integers

# Every per-row statistic is a multiple of this step, so all sums are exact.
QUANTIZATION_STEP = 2.0**-20

_WORD_BITS = 64
_ALL_BINS = np.arange(256)[:, None]


class SparseHistograms(NamedTuple):
    """A mask of non-empty cells and their sums per statistic, pickled as compressed integer counts of ``QUANTIZATION_STEP``."""

    occupied: np.ndarray
    sums: np.ndarray

    def __reduce__(self) -> tuple:
        quantized = (self.sums / QUANTIZATION_STEP).astype(np.int64)
        # Zigzag encoding moves the sign to the lowest bit, so small negative sums also map to small integers.
        zigzag = (quantized << 1) ^ (quantized >> 63)
        return _deserialize_histograms, (
            self.occupied.shape,
            pack_integers(np.packbits(self.occupied), *zigzag),
        )


def find_rows_in_boxes(
    bins: np.ndarray, boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows that fall in any box, and the box index of each such row.

    ``boxes`` must be disjoint and in the format returned by ``trees.compute_node_boxes``. Each feature bin gets a
    bitmask of the boxes that span it, and the bitwise AND of a row's masks identifies its box (based on
    Lucchese et al. 2015). Unlike tree traversal, the cost does not depend on depth.
    """
    row_indices, box_indices = [], []
    for offset in range(0, len(boxes), _WORD_BITS):
        lower, upper = boxes[offset : offset + _WORD_BITS].transpose(1, 2, 0)[
            :, :, None
        ]
        in_range = (lower <= _ALL_BINS) & (_ALL_BINS < upper)
        bin_masks = in_range @ 2 ** np.arange(in_range.shape[2], dtype=np.uint64)
        row_masks = reduce(np.bitwise_and, map(np.take, bin_masks, bins.T))
        row_indices.append(np.flatnonzero(row_masks != 0))
        box_indices.append(
            offset + np.bitwise_count(row_masks[row_indices[-1]] - 1).astype(int)
        )
    return np.concatenate(row_indices), np.concatenate(box_indices)


def build_histograms(
    row_stats: list[np.ndarray],
    bins: np.ndarray,
    leaves: np.ndarray,
    n_leaves: int,
    n_bins: int,
) -> np.ndarray:
    """Build dense histograms for the given rows. When rows far outnumber cells, features are aggregated in pairs."""
    sums = np.empty((len(row_stats), bins.shape[1], n_leaves, n_bins))
    n_pairs = bins.shape[1] // 2 if len(bins) > 2 * n_leaves * n_bins**2 else 0
    for feature in range(0, 2 * n_pairs, 2):
        cells = (leaves * n_bins + bins[:, feature]) * n_bins + bins[:, feature + 1]
        for histogram, stat in zip(sums, row_stats):
            joint = np.bincount(cells, stat, n_leaves * n_bins**2).reshape(
                n_leaves, n_bins, n_bins
            )
            histogram[feature], histogram[feature + 1] = joint.sum(axis=2), joint.sum(
                axis=1
            )
    for feature in range(2 * n_pairs, bins.shape[1]):
        cells = leaves * n_bins + bins[:, feature]
        for histogram, stat in zip(sums, row_stats):
            histogram[feature] = np.bincount(cells, stat, n_leaves * n_bins).reshape(
                n_leaves, n_bins
            )
    return sums


def to_sparse(sums: np.ndarray) -> SparseHistograms:
    """Convert dense histograms to sparse format, dropping cells whose weight (the first statistic) is 0."""
    occupied = sums[0] != 0
    return SparseHistograms(
        occupied, sums.reshape(len(sums), -1).compress(occupied.ravel(), axis=1)
    )


def to_dense(histograms: SparseHistograms) -> np.ndarray:
    """Convert sparse histograms to a dense array. This is the inverse of ``to_sparse``."""
    shape = histograms[0].shape
    return _gather_cell_sums(np.ones(shape, bool), histograms).reshape(-1, *shape)


def add_packed(left: SparseHistograms, right: SparseHistograms) -> SparseHistograms:
    """Merge two sets of sparse histograms by summing them cell by cell."""
    occupied = left[0] | right[0]
    return SparseHistograms(
        occupied, _gather_cell_sums(occupied, left) + _gather_cell_sums(occupied, right)
    )


def _deserialize_histograms(shape: tuple[int, ...], content: bytes) -> SparseHistograms:
    packed_mask, *encoded_sums = unpack_integers(content)
    occupied = np.unpackbits(packed_mask.astype(np.uint8), count=np.prod(shape))
    zigzag = np.array(encoded_sums)
    return SparseHistograms(
        occupied.astype(bool).reshape(shape),
        ((zigzag >> 1) ^ -(zigzag & 1)) * QUANTIZATION_STEP,
    )


def _gather_cell_sums(
    cell_mask: np.ndarray, histograms: SparseHistograms
) -> np.ndarray:
    occupied, sums = histograms
    indices = occupied.cumsum().reshape(occupied.shape) * occupied
    return np.pad(sums, [(0, 0), (1, 0)]).take(indices[cell_mask], axis=1)
