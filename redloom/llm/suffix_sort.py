"""Deep-shallow suffix sorting (Manzini and Ferragina 2004) of the buckets within a single task.

Multikey quicksort orders the suffixes by their leading bytes. Groups that are still tied at the shallow
depth have long common prefixes, on which quicksort would make many passes without progress.
Each such group is sorted with a blind trie, which inspects only the bits where suffixes branch.

Both steps are vectorized across all groups, so the inner loops run in NumPy.
"""

import numpy as np

SHALLOW_DEPTH = 24
_WORD_BYTES = 8


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Return the number of suffixes that sort before each suffix, by bucket id and then by the first ``length`` bytes.

    Suffixes that tie on both have the same rank, and ``argsort`` of the ranks is the suffix array.
    Every suffix must have at least ``length`` bytes.
    """
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    shallow_depth = min(SHALLOW_DEPTH, (length - 1) // _WORD_BYTES * _WORD_BYTES)

    bucket_sizes = np.bincount(buckets)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[buckets]
    # Randomize pivot selection and trie insertion order to avoid worst-case inputs.
    unsorted = np.random.default_rng(0).permutation(
        np.flatnonzero(bucket_sizes[buckets] > 1)
    )
    _multikey_quicksort(words, starts, ranks, unsorted, shallow_depth)

    tied = unsorted[np.bincount(ranks)[ranks[unsorted]] > 1]
    tails = words[starts[tied, None] + np.arange(shallow_depth, length, _WORD_BYTES)]
    tails[:, -1] >>= np.uint64(8 * (-length % _WORD_BYTES))
    ranks[tied] += _BlindTries(tails, ranks[tied]).smaller_in_group()
    return ranks


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    active: np.ndarray,
    max_depth: int,
):
    """Refine ranks in place up to ``max_depth`` bytes. Keys are eight bytes, and suffixes of equal rank form a partition."""
    depth = np.zeros(len(active), np.int64)
    pivots = np.zeros(len(ranks), np.uint64)
    while max_depth and len(active):
        rank = ranks[active]
        keys = words[starts[active] + depth]
        pivots[rank] = keys
        pivot = pivots[rank]
        ge_pivot, gt_pivot = keys >= pivot, keys > pivot
        partition_ids = 3 * rank + ge_pivot + gt_pivot
        sizes = np.bincount(partition_ids, minlength=3 * len(ranks))
        ranks[active] = (
            rank + ge_pivot * sizes[3 * rank] + gt_pivot * sizes[3 * rank + 1]
        )
        depth += _WORD_BYTES * (keys == pivot)
        is_active = (sizes[partition_ids] > 1) & (depth < max_depth)
        active = active[is_active]
        depth = depth[is_active]


class _BlindTries:
    """One binary Patricia trie per group. An internal node stores only the index of the bit at which it branches.

    Internal node i is created when string i is inserted, and owns links 2i and 2i + 1. The root links
    come after these. A link holds the index of an internal node, or ``~i`` for the leaf of string i.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        self.strings = strings
        self.roots = 2 * len(strings) + groups
        self.branch_bits = np.zeros(len(strings), np.int64)
        self.links = np.zeros(self.roots.max(initial=0) + 1, np.int64)
        pending = np.arange(len(strings))
        self.links[self.roots] = ~pending
        pending = pending[self.links[self.roots] != ~pending]
        links = self.roots[pending]
        while len(pending):
            pending, links = self._insert(pending, links)

    def smaller_in_group(self) -> np.ndarray:
        """Return each string's rank within its group: the number of strings to the left of its leaf."""
        ranks = np.zeros(len(self.strings), np.int64)
        string_ids = np.arange(len(self.strings))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            string_ids = string_ids[is_internal]
            nodes = nodes[is_internal]
            is_right = self._bit(string_ids, self.branch_bits[nodes])
            ranks[string_ids] += is_right * np.bincount(2 * nodes + is_right)[2 * nodes]
            nodes = self.links[2 * nodes + is_right]
        return ranks

    def _insert(
        self, string_ids: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert strings below the given links. If several contend for a link, insert one and return the rest to retry."""
        leaves = ~self.links[
            self._descend(
                string_ids, links, np.full(len(string_ids), 64 * self.strings.shape[1])
            )
        ]
        diffs = self.strings[string_ids] ^ self.strings[leaves]
        word_index = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(string_ids)), word_index]
        # A string that equals the leaf it reached shares that leaf.
        is_new = first_diff != 0
        string_ids = string_ids[is_new]
        bits = 64 * word_index[is_new] + _count_leading_zeros(first_diff[is_new])
        links = self._descend(string_ids, links[is_new], bits)

        subtrees = self.links[links]
        self.links[links] = string_ids
        is_inserted = self.links[links] == string_ids
        nodes = string_ids[is_inserted]
        side = self._bit(string_ids[is_inserted], bits[is_inserted])
        self.branch_bits[nodes] = bits[is_inserted]
        self.links[2 * nodes + side] = ~nodes
        self.links[2 * nodes + 1 - side] = subtrees[is_inserted]
        return string_ids[~is_inserted], links[~is_inserted]

    def _descend(
        self, string_ids: np.ndarray, links: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each string's bits down to a leaf, or to a node that branches at or after its stop bit."""
        links = links.copy()
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[links[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(
                string_ids[active], self.branch_bits[nodes]
            )
        return links

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.strings[string_ids, bits >> 6].view(np.int64) >> (63 - (bits & 63))
        ) & 1


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return 64 - np.bitwise_count(values).astype(np.int64)
