"""Branch-and-bound search on vertically decomposed vectors: BOND (de Vries, Mamoulis, Nes and Kersten 2002).

A block of integer vectors is stored in columnar form. A query scans the dimensions in descending order of its absolute
weights and accumulates a partial inner product for each candidate. The minimum and maximum of each unread dimension
bound the remaining contribution, so a candidate is pruned once it can no longer reach the top k of any score window.
Later dimensions are read only for the remaining candidates, whose final scores are exact.
"""

from dataclasses import dataclass

import numpy as np

# Sentinel that exceeds the magnitude of any score or score bound.
UNBOUNDED = 2**62


@dataclass
class TopKWindow:
    """The top ``size`` rows so far with ``low <= score <= high``, ordered by descending score, then ascending id."""

    low: int
    high: int
    size: int

    def __post_init__(self) -> None:
        self.ids = self.scores = np.empty(0, np.int64)

    def contenders(
        self, partial_scores: np.ndarray, min_remaining: int, max_remaining: int
    ) -> np.ndarray:
        """Return a mask of the candidates that can still qualify, given bounds on the rest of their scores. May increase ``low``."""
        guaranteed_scores = partial_scores[
            (partial_scores >= self.low - min_remaining)
            & (partial_scores <= self.high - max_remaining)
        ]
        if len(guaranteed_scores) >= self.size:
            self.low = (
                int(np.partition(guaranteed_scores, -self.size)[-self.size])
                + min_remaining
            )
        return (partial_scores >= self.low - max_remaining) & (
            partial_scores <= self.high - min_remaining
        )

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in rows with exact scores. Once the window is full, its lowest score becomes the threshold."""
        in_range = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(in_range):
            ids = np.concatenate([self.ids, ids[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_k = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[top_k], scores[top_k]
            if len(top_k) == self.size:
                self.low = max(self.low, int(self.scores[-1]))


class VerticalBlock:
    """A block of vectors stored as one column per dimension, with min/max statistics for each column."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self._ranges = np.array([vectors.min(axis=0), vectors.max(axis=0)])
        min_dtype = np.min_scalar_type(-int(np.abs(self._ranges).max(initial=0)) - 1)
        self._columns = np.ascontiguousarray(vectors.T, min_dtype)
        self.values_read = 0

    def search(
        self, query: np.ndarray, candidate_mask: np.ndarray, windows: list[TopKWindow]
    ) -> None:
        """Update each window with the top-scoring rows in ``candidate_mask``. Missing dimensions are treated as zero."""
        query = query[: len(self._columns)]
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        weights = query[order]
        contributions = np.sort(self._ranges[:, order] * weights, axis=0)
        min_remaining, max_remaining = (
            contributions[:, ::-1].cumsum(axis=1)[:, ::-1].tolist()
        )
        rows = np.flatnonzero(candidate_mask)
        partial_scores, dims_read = np.zeros(len(rows), np.int64), 0
        while dims_read < len(order) and len(rows):
            # Pruning is only effective once few dimensions remain, so each step reads three quarters of the unread ones.
            step = slice(
                dims_read, dims_read := len(order) - (len(order) - dims_read) // 4
            )
            partial_scores += self._products(weights[step], order[step], rows)
            if dims_read < len(order):
                masks = [
                    window.contenders(
                        partial_scores,
                        min_remaining[dims_read],
                        max_remaining[dims_read],
                    )
                    for window in windows
                ]
                unpruned = np.flatnonzero(np.logical_or.reduce(masks))
                rows, partial_scores = rows[unpruned], partial_scores[unpruned]
        for window in windows:
            window.offer(self.ids[rows], partial_scores)

    def _products(
        self, weights: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        # While many rows remain, scanning whole columns is faster than gathering individual values.
        is_dense = 4 * len(rows) > len(self.ids)
        column_offsets = dimensions[:, None] * len(self.ids)
        values = (
            self._columns[dimensions]
            if is_dense
            else self._columns.take(column_offsets + rows)
        )
        self.values_read += values.size
        sums = np.einsum("i,ij->j", weights, values)
        return sums[rows] if is_dense else sums
