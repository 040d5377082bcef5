"""Distributed training of regression trees of arbitrary depth.

Spark ML's trees are limited to a depth of 30 and are built in driver memory. Here all trees of a forest
are trained together, in two phases that select identical splits (following Panda et al. 2009).

* Large nodes form the top trees (``Trunks``) and are split level by level. Each task aggregates its targets by
  node, feature and bin, the shuffle merges these histograms, and only the best splits are collected to the
  driver. Each row's current node is stored between levels.
* Once a node is small, its rows are shuffled to a single task, which grows its whole subtree (*branch*) locally.

Features are discretized into bins. Trees are stored as node arrays, roots first. Each node holds its split
feature, the last bin routed left, and the index of its left child; the right child has the next index.
A leaf routes every row left and is its own left child.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from redloom.estimators.training import Block, TrainingSet, feature_moments

FEATURE, LAST_LEFT, LEFT_CHILD = range(3)
NO_SPLIT = 255

# Maximum total row weight of a small node, whose subtree is grown in a single task.
SMALL_NODE = 50_000
# Each task merges the histograms of this many large nodes, or grows subtrees for about this many small nodes.
NODES_PER_TASK = 16

# Bin edges are estimated from a histogram with this many cells, spanning the mean +/- this many standard deviations.
_FINE_CELLS, _FINE_REACH = 16_384, 8

# An open leaf is one that may still be split. ``seed`` determines its feature order, and ``turn`` counts the
# feature subsets already tried without finding a valid split.
_OPEN = np.dtype(
    [
        ("node", int),
        ("seed", np.uint64),
        ("depth", int),
        ("turn", int),
        ("weight", float),
    ]
)

# Returns a block's bins, row weights and targets for the given tree index.
TreeRows = Callable[[Block, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Sparse histogram: the non-empty cell ids, and the per-cell sums of weights and weighted targets.
Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GrowthOptions:
    """Hyperparameters for feature sampling and stopping.

    A node is split on the best of ``tried`` random features; further features are tried if none gives a valid split.
    It stays a leaf if no split gives both children at least ``min_leaf`` weight, or at ``max_depth`` (0 is unlimited).
    """

    n_features: int
    tried: int
    min_leaf: float
    max_depth: int = 0

    def offers(self, leaves: np.ndarray) -> np.ndarray:
        """Return each open leaf's next candidate features, which are deterministic given its position in its tree."""
        feature_order = derive_seeds(leaves["seed"], 2 + self.n_features)[
            :, 2:
        ].argsort(axis=1)
        n_candidates = min(self.tried, self.n_features)
        return np.take_along_axis(
            feature_order,
            (leaves["turn"][:, None] * n_candidates + np.arange(n_candidates))
            % self.n_features,
            axis=1,
        )

    def still_open(self, leaves: np.ndarray) -> np.ndarray:
        """Return the leaves that are still eligible for splitting."""
        has_min_weight = leaves["weight"] >= 2 * self.min_leaf
        below_max_depth = leaves["depth"] < (self.max_depth or math.inf)
        return leaves[
            has_min_weight
            & below_max_depth
            & (leaves["turn"] * self.tried < self.n_features)
        ]


def quantile_edges(training: TrainingSet, n_bins: int) -> np.ndarray:
    """Compute approximate equal-frequency bin edges for each column of ``features``."""
    if not 2 <= n_bins <= NO_SPLIT:
        raise ValueError(
            f"Trees need between 2 and {NO_SPLIT} bins per feature, not {n_bins}"
        )
    mean, covariance = feature_moments(training)
    half_range = _FINE_REACH * np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    lower_bound = mean - half_range
    cell_width = 2 * half_range / _FINE_CELLS

    def count_by_cell(block: Block) -> list[np.ndarray]:
        cells = np.clip(
            (block["features"] - lower_bound) / cell_width, 0, _FINE_CELLS - 1
        ).astype(int)
        return [np.bincount(column, block["weight"], _FINE_CELLS) for column in cells.T]

    ranks = np.arange(1, n_bins) * training.n_rows / n_bins
    cells = np.array(
        [
            np.searchsorted(np.cumsum(counts), ranks) + 1
            for counts in training.total(count_by_cell)
        ]
    )
    return lower_bound[:, None] + cells * cell_width[:, None]


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each feature value to its bin index."""
    return np.column_stack(list(map(np.searchsorted, edges, features.T))).astype(
        np.uint8
    )


def find_leaves(bins: np.ndarray, nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the leaf each row reaches from each root, as a matrix of shape (n_roots, n_rows)."""
    leaf_ids = np.repeat(roots, len(bins))
    active = np.arange(len(leaf_ids))
    node_ids = leaf_ids
    rows = np.tile(np.arange(len(bins)), len(roots))
    while len(active):
        # Descend several levels at a time: a step is cheaper than filtering out finished rows, and is a no-op for them.
        for _ in range(8 if len(active) == len(leaf_ids) else 3):
            node_ids = step(bins, rows, nodes, node_ids)
        leaf_ids[active] = node_ids
        is_internal = nodes[node_ids, LEFT_CHILD] != node_ids
        active = active[is_internal]
        node_ids = node_ids[is_internal]
        rows = rows[is_internal]
    return leaf_ids.reshape(len(roots), len(bins))


def grow_top_trees(
    training: TrainingSet,
    tree_rows: TreeRows,
    seeds: np.ndarray,
    options: GrowthOptions,
) -> "Trunks":
    """Grow one tree per seed until all its open leaves are small, choosing splits that minimise the squared error."""
    nodes = make_leaves(0, len(seeds))
    leaves = np.zeros(len(seeds), _OPEN)
    leaves["node"], leaves["seed"], leaves["weight"] = (
        np.arange(len(seeds)),
        seeds,
        training.n_rows,
    )
    leaves = options.still_open(leaves)
    rows = _PlacedRows(tree_rows, len(seeds), at_roots=True)
    while (is_large := leaves["weight"] > SMALL_NODE).any():
        large_leaves = leaves[is_large]
        candidates = options.offers(large_leaves)
        build_histograms = partial(rows.histograms, large_leaves, candidates)
        select_splits = partial(_best_splits, candidates.shape[1], options.min_leaf)
        splits_by_key = training.by_key(
            build_histograms,
            merge,
            select_splits,
            math.ceil(len(large_leaves) / NODES_PER_TASK),
        )
        leaves = leaves[~is_large]
        if splits_by_key:
            best_splits = map(
                np.concatenate,
                zip(*(splits for _, splits in sorted(splits_by_key.items()))),
            )
            nodes, next_leaves = _apply_splits(
                nodes, large_leaves, candidates, tuple(best_splits)
            )
            leaves = np.concatenate([leaves, options.still_open(next_leaves)])
        training.extend(partial(rows.moved_on, nodes))
        rows = _PlacedRows(tree_rows, len(seeds), at_roots=False)
    return Trunks(nodes, np.sort(leaves, order="node"), options, rows)


@dataclass(frozen=True)
class Trunks:
    """The top trees of a forest, with the state that tasks need to grow a subtree from each leaf."""

    nodes: np.ndarray
    open_leaves: np.ndarray
    growth: GrowthOptions
    rows: "_PlacedRows"

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return self.rows.n_trees

    def is_leaf(self, node: int) -> bool:
        """Check whether a node is a leaf of a top tree, and thus the root of a subtree."""
        return self.nodes[node, LAST_LEFT] == NO_SPLIT

    def may_split(self, leaf: int) -> bool:
        """Check whether a leaf is open. Open leaves are always small; closed leaves may hold any number of rows."""
        return len(self._open(leaf)) > 0

    def tasks(self, n_cores: int) -> int:
        """Return the number of tasks to use for growing all subtrees."""
        n_tasks_by_weight = math.ceil(
            self.open_leaves["weight"].sum() / SMALL_NODE / NODES_PER_TASK
        )
        return max(min(len(self.open_leaves), n_cores), n_tasks_by_weight, 1)

    def rows_by_leaf(self, block: Block) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield the bins, weights and targets of a block's rows, grouped by leaf."""
        for leaf, _, columns in self.rows.grouped(np.arange(len(self.nodes)), 1, block):
            yield leaf, columns

    def grow_branch(
        self, leaf: int, bins: np.ndarray, weight: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Grow a leaf's subtree from all of its rows. The leaf becomes node 0 of the result."""
        nodes = make_leaves(0, 1)
        node_ids = np.zeros(len(bins), int)
        stats = _weighted_terms(weight, targets)
        leaves = self._open(leaf)
        leaves["node"] = 0
        while len(leaves):
            node_to_slot = np.full(len(nodes), -1)
            node_to_slot[leaves["node"]] = np.arange(len(leaves))
            if not (is_open := node_to_slot[node_ids] >= 0).all():
                bins = bins[is_open]
                stats = stats.compress(is_open, axis=1)
                node_ids = node_ids[is_open]
            candidates = self.growth.offers(leaves)
            best_splits = _best_splits(
                candidates.shape[1],
                self.growth.min_leaf,
                _build_histogram(bins, stats, node_to_slot[node_ids], candidates),
            )
            nodes, next_leaves = _apply_splits(nodes, leaves, candidates, best_splits)
            leaves = self.growth.still_open(next_leaves)
            node_ids = step(bins, np.arange(len(bins)), nodes, node_ids)
        return nodes

    def _open(self, leaf: int) -> np.ndarray:
        start, end = np.searchsorted(self.open_leaves["node"], [leaf, leaf + 1])
        return self.open_leaves[start:end].copy()


def attach_subtrees(
    trunks: np.ndarray, leaves: np.ndarray, branches: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Attach subtrees to the leaves of the top trees. Return the combined nodes and each subtree's index offset."""
    offsets = (
        len(trunks)
        - 1
        + np.cumsum([0, *(len(subtree) - 1 for subtree in branches[:-1])])
    )
    reindexed = [
        subtree + np.int32([0, 0, offset]) for subtree, offset in zip(branches, offsets)
    ]
    nodes = np.concatenate([trunks, *(subtree[1:] for subtree in reindexed)])
    for leaf, subtree in zip(leaves, reindexed):
        if len(subtree) > 1:
            nodes[leaf] = subtree[0]
    return nodes, offsets


def compute_node_boxes(
    nodes: np.ndarray, root_boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root and bounding box, given as a half-open range of bins per feature."""
    roots = np.zeros(len(nodes), np.int32)
    boxes = np.zeros((len(nodes), *root_boxes.shape[1:]), np.uint8)
    level = np.arange(len(root_boxes))
    roots[level], boxes[level] = level, root_boxes
    while len(parents := level[nodes[level, LAST_LEFT] != NO_SPLIT]):
        feature, last_left, left_child = nodes[parents].T
        level = np.concatenate([left_child, left_child + 1])
        roots[level], boxes[level] = (
            roots[np.tile(parents, 2)],
            boxes[np.tile(parents, 2)],
        )
        boxes[left_child, 1, feature] = boxes[left_child + 1, 0, feature] = (
            last_left + 1
        )
    return roots, boxes


def make_leaves(first: int, count: int) -> np.ndarray:
    """Create ``count`` leaf nodes with consecutive indices starting at ``first``."""
    return np.column_stack(
        [np.zeros(count), np.full(count, NO_SPLIT), first + np.arange(count)]
    ).astype(np.int32)


def step(
    bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Route the given rows one level down from their current nodes and return the new node indices."""
    feature, last_left, left_child = nodes.take(node_ids, axis=0).T
    return left_child + (bins.take(rows * bins.shape[1] + feature) > last_left)


def derive_seeds(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` outputs of the SplitMix64 generator for each seed."""
    values = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in [
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ]:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def sum_by_cell(cells: np.ndarray, stats: np.ndarray) -> Histogram:
    """Sum each row of ``stats`` by cell, returning only the non-empty cells in ascending order.

    ``cells`` may have several rows, each of which assigns a cell to every column of ``stats``.
    """
    unique_cells, inverse = np.unique(cells.ravel(), return_inverse=True)
    return unique_cells, np.array(
        [np.bincount(inverse, np.resize(stat, len(inverse))) for stat in stats]
    )


def merge(left: Histogram, right: Histogram) -> Histogram:
    """Merge two histograms by summing matching cells."""
    return sum_by_cell(
        np.concatenate([left[0], right[0]]), np.hstack([left[1], right[1]])
    )


@dataclass(frozen=True)
class _PlacedRows:
    """Access to a block's rows by their current node in each tree."""

    tree_rows: TreeRows
    n_trees: int
    at_roots: bool

    def moved_on(self, nodes: np.ndarray, block: Block) -> Block:
        rows = np.arange(len(block["weight"]))
        trees = range(self.n_trees)
        return {
            "nodes": [
                step(self.tree_rows(block, tree)[0], rows, nodes, self._at(block, tree))
                for tree in trees
            ]
        }

    def histograms(
        self, leaves: np.ndarray, candidates: np.ndarray, block: Block
    ) -> Iterator[tuple[int, Histogram]]:
        for key, slots, (bins, weight, targets) in self.grouped(
            leaves["node"], NODES_PER_TASK, block
        ):
            yield key, _build_histogram(
                bins, _weighted_terms(weight, targets), slots, candidates
            )

    def grouped(
        self, leaves: np.ndarray, group_size: int, block: Block
    ) -> Iterator[tuple]:
        """Yield rows in groups of ``group_size`` leaves, with each row's *slot*: its leaf's index in ``leaves``."""
        node_to_slot = np.full(leaves.max(initial=0) + 2, -1)
        node_to_slot[leaves] = np.arange(len(leaves))
        for tree in range(self.n_trees):
            columns, slots = self.tree_rows(block, tree), node_to_slot.take(
                self._at(block, tree), mode="clip"
            )
            selected_rows = np.flatnonzero((slots >= 0) & (columns[1] > 0))
            selected_rows = selected_rows[
                np.argsort(slots[selected_rows], kind="stable")
            ]
            keys, group_starts = np.unique(
                slots[selected_rows] // group_size, return_index=True
            )
            for key, rows in zip(
                keys.tolist(), np.split(selected_rows, group_starts[1:])
            ):
                yield key, slots[rows], [column[rows] for column in columns]

    def _at(self, block: Block, tree: int) -> np.ndarray:
        return (
            np.full(len(block["weight"]), tree)
            if self.at_roots
            else block["nodes"][tree]
        )


def _apply_splits(
    nodes: np.ndarray, leaves: np.ndarray, candidates: np.ndarray, best_splits: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the result of ``_best_splits``. Return the updated nodes, and the new leaves plus those left unsplit."""
    slot, candidate_idx, last_left, weights = best_splits
    has_split = last_left != NO_SPLIT
    parents = leaves[slot[has_split]]
    unsplit = leaves[slot[~has_split]]
    unsplit["turn"] += 1
    children = np.zeros(2 * len(parents), _OPEN)
    children["node"], children["weight"] = (
        len(nodes) + np.arange(len(children)),
        weights[has_split].ravel(),
    )
    children["seed"], children["depth"] = derive_seeds(
        parents["seed"], 2
    ).ravel(), np.repeat(parents["depth"] + 1, 2)
    nodes = np.concatenate([nodes, make_leaves(len(nodes), len(children))])
    nodes[parents["node"]] = np.column_stack(
        [
            candidates[slot, candidate_idx][has_split],
            last_left[has_split],
            children["node"][::2],
        ]
    )
    return nodes, np.concatenate([children, unsplit])


def _weighted_terms(weight: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return weight * np.vstack([np.ones(len(weight)), np.ascontiguousarray(targets.T)])


def _build_histogram(
    bins: np.ndarray, stats: np.ndarray, slots: np.ndarray, candidates: np.ndarray
) -> Histogram:
    segment_ids = slots[:, None] * candidates.shape[1] + np.arange(candidates.shape[1])
    return sum_by_cell(
        (segment_ids * 256 + np.take_along_axis(bins, candidates[slots], axis=1)).T,
        stats,
    )


def _best_splits(
    tried: int, min_leaf: float, histogram: Histogram
) -> tuple[np.ndarray, ...]:
    """Return each open leaf's slot and best split: the candidate index, the last left bin and both child weights."""
    cells, sums = histogram
    segment_starts = np.flatnonzero(np.diff(cells >> 8, prepend=-1))
    segment_lengths = np.diff(segment_starts, append=len(cells))

    def sum_left_and_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(values)
        start_sums = cumulative[segment_starts] - values[segment_starts]
        end_sums = cumulative[segment_starts + segment_lengths - 1]
        return (
            cumulative - np.repeat(start_sums, segment_lengths),
            np.repeat(end_sums, segment_lengths) - cumulative,
        )

    weights = np.array(sum_left_and_right(sums[0]))
    squared_sums = np.zeros((2, len(cells)))
    for values in sums[1:]:
        for squared_sum, child_sum in zip(squared_sums, sum_left_and_right(values)):
            squared_sum += child_sum * child_sum
    is_valid = weights.min(axis=0) >= max(min_leaf, 1)
    # Round to single precision so that equally good splits tie regardless of summation order.
    scores = np.where(
        is_valid, (squared_sums / np.maximum(weights, 1)).sum(axis=0), -1.0
    ).astype(np.float32)

    slot, candidate_idx = np.divmod(cells >> 8, tried)
    slot_starts = np.flatnonzero(np.diff(slot, prepend=-1))
    is_best = scores == np.repeat(
        np.maximum.reduceat(scores, slot_starts),
        np.diff(slot_starts, append=len(cells)),
    )
    best_idx = np.minimum.reduceat(
        np.where(is_best, np.arange(len(cells)), len(cells)), slot_starts
    )
    return (
        slot[best_idx],
        candidate_idx[best_idx],
        np.where(is_valid[best_idx], cells[best_idx] & 255, NO_SPLIT),
        weights[:, best_idx].T,
    )
