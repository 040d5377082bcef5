"""Vectorised byte-pair encoding (BPE) merges over many words, using an inverted index from pairs to positions.

Each merge rule is applied once across all words, lowest rank first, and only if its pair occurs.
A merge touches only the pair's positions and their two neighbours, so one word of a million characters
costs no more than a million characters of short words.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from redloom.llm.texts import sizes_to_offsets

_NONE = -1
_POSITIONS_PER_BATCH = 2**17


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules indexed by rank: rule r merges tokens ``left[r]`` and ``right[r]`` into ``merged[r]``."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray

    def __post_init__(self):
        ranks = np.arange(len(self.merged))
        producer_ranks = np.full(
            max(
                token_ids.max(initial=0)
                for token_ids in (self.left, self.right, self.merged)
            )
            + 1,
            _NONE,
        )
        np.maximum.at(producer_ranks, self.merged, ranks)
        if (
            np.maximum(producer_ranks[self.left], producer_ranks[self.right]) >= ranks
        ).any():
            raise ValueError(
                "Merges can be applied in the order of their ranks only if none needs a later one's token"
            )


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merge rules to the words delimited by ``offsets``. Return the tokens and the updated word offsets."""
    index = _PairIndex(symbols, offsets, rules)
    while index.active_ranks:
        index.apply(heappop(index.active_ranks))
    is_token = index.symbols[:-1] != _NONE
    return index.symbols[:-1][is_token], sizes_to_offsets(is_token)[offsets]


class _PairIndex:
    """Words stored as doubly linked lists of symbols. The last position is a sentinel for word boundaries.

    ``places`` maps each rank to the positions where its pair has been seen, packed as int32. An entry is
    stale if ``ranks`` no longer holds that rank at its position.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules):
        sentinel = len(symbols)
        self.rules = rules
        keys = np.append(
            _pack_pair_keys(rules.left, rules.right), np.iinfo(np.int64).max
        )
        self.ranks_by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks_by_key]

        self.symbols = np.append(symbols, _NONE).astype(np.int32)
        self.following = np.minimum(
            np.arange(1, sentinel + 2, dtype=np.int32), sentinel
        )
        self.preceding = np.arange(-1, sentinel, dtype=np.int32)
        self.following[offsets[1:] - 1] = self.preceding[offsets[:-1]] = sentinel
        self.ranks = np.full(sentinel + 1, _NONE, np.int32)
        self.places: dict[int, bytearray] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, _POSITIONS_PER_BATCH):
            self._enter(
                np.arange(
                    start, min(start + _POSITIONS_PER_BATCH, sentinel), dtype=np.int32
                )
            )

    def apply(self, rank: int) -> None:
        """Merge all remaining occurrences of the pair with this rank, and index the resulting new pairs."""
        positions = np.frombuffer(self.places.pop(rank), np.int32)
        positions = positions[self.ranks[positions] == rank]
        if len(positions) == 0:
            return
        if self.rules.left[rank] == self.rules.right[rank]:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self.following[positions]
        self.symbols[positions] = self.rules.merged[rank]
        self.symbols[right_positions] = self.ranks[right_positions] = _NONE
        self.following[positions] = self.following[right_positions]
        self.preceding[self.following[positions]] = positions
        self._enter(np.concatenate([self.preceding[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of identical symbols by keeping every other position from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        keys = _pack_pair_keys(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        key_indices = np.searchsorted(self.keys, keys)
        ranks = self.ranks[positions] = np.where(
            self.keys[key_indices] == keys, self.ranks_by_key[key_indices], _NONE
        )
        order = np.argsort(ranks)
        packed_positions = positions[order].tobytes()
        ranks = ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self.places:
                self.places[rank] = bytearray()
                heappush(self.active_ranks, rank)
            self.places[rank] += packed_positions[4 * start : 4 * end]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
