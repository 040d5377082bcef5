"""Gradient-boosted trees with vector-valued leaves, trained without per-round shuffles.

Trees grow level-wise from histograms: sums of row weights and residuals by node, feature and bin. Only the smaller
of two siblings is aggregated; the other is derived by histogram subtraction from the parent (Ke et al. 2017). Leaf
values come from the histogram that created the leaf. Residuals are multiples of ``QUANTIZATION_STEP``, so all these
sums and differences are exact and the model does not depend on partitioning or aggregation order.

Rows are partitioned once, with one region of feature space per core, so each partition overlaps few leaves of any
tree. Each partition is aggregated in one pass per level, into histograms whose size is bounded regardless of row count.
The task that merges a tree's histograms also splits its leaves and holds the tree's state, so the driver receives
only nodes and their values. A training set smaller than the histograms is instead replicated once, to one task
per tree, which then builds all levels in a single pass. Both strategies produce identical trees.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np

from redloom.estimators import trees
from redloom.estimators.histograms import (
    QUANTIZATION_STEP,
    SparseHistograms,
    add_packed,
    to_sparse,
    find_rows_in_boxes,
    build_histograms,
    to_dense,
)
from redloom.estimators.training import Block, KeyedStateCache, TrainingSet

# Each level's histograms have an entry for every bin, so those of a deeper tree would not fit in a task's memory.
MAX_DEPTH = 12
# Maximum size of one training set replica in a task, regardless of histogram size.
MAX_COPY_BYTES = 64 * 2**20
# Size of a row, excluding its residuals.
_ROW_BYTES = 100
# Partitions consist of Z-order cells, indexed by the leading bits of the feature bins.
_CELL_BITS = 12

# Nodes in the format used by ``trees``, and the vector each node adds to a prediction.
Tree = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingOptions:
    """Boosting hyperparameters. Each round adds the mean of several trees grown in parallel.

    This converges in fewer rounds, and so fewer passes over the data, than one tree per round. Each tree randomly
    weights a row by 1 or 2. Unlike bootstrap sampling, this lets every row contribute to the leaf values.
    """

    objective: str = "reg:squarederror"
    max_depth: int = 8
    # Stop early when the relative drop in validation error is at most this, or after ``rounds`` rounds if nonzero.
    tolerance: float = 0.001
    rounds: int = 0
    trees_per_round: int = 4
    learning_rate: float = 0.3
    min_leaf: float = 5
    leaf_penalty: float = 2.0
    features_per_split: int = 4
    max_bins: int = 64

    def __post_init__(self) -> None:
        if self.objective != BoostingOptions.objective:
            raise ValueError(
                f"Only the objective {BoostingOptions.objective} is available"
            )
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosted trees need a max_depth from 1 to {MAX_DEPTH}, not {self.max_depth}"
            )


@dataclass(frozen=True)
class Boosted:
    """The validated ``trial`` ensemble and the ``final`` ensemble, in the format ``predict`` expects."""

    trial: dict[str, np.ndarray]
    final: dict[str, np.ndarray]
    validation_errors: np.ndarray


def fit_boosted_trees(
    training: TrainingSet,
    targets: Callable[[Block], np.ndarray],
    options: BoostingOptions,
    seed: int,
    refit: bool,
) -> Boosted:
    """Fit on the ``features`` of rows where ``trains`` is 1, using the remaining rows for early stopping.

    With ``refit``, the final ensemble is fitted on all rows. Validation only determines its number of rounds,
    so both fits run in lockstep and share passes over the data. Targets must lie between -4 and 4.
    """
    edges = trees.quantile_edges(training, options.max_bins)
    n_fits = 1 + refit
    trees_per_fit = options.trees_per_round

    def compute_moments(block: Block) -> list[np.ndarray]:
        weights = np.array([_sample_weights(block, fit) for fit in range(n_fits)])
        return [weights.sum(axis=1), weights @ targets(block)]

    weights, sums = training.total(compute_moments)
    means = _quantize(sums / np.maximum(weights, 1)[:, None])
    n_held_out = max(training.n_rows - weights[0], 1)
    histogram_bytes = (
        8
        * (1 + means.shape[1])
        * edges.size
        * 2 ** (options.max_depth - 1)
        * trees_per_fit
    )
    is_replicated = training.n_rows * (means[0].nbytes + _ROW_BYTES) <= min(
        histogram_bytes, MAX_COPY_BYTES
    )

    def init_residuals(block: Block) -> Block:
        fits = [block["number"] // trees_per_fit] if is_replicated else range(n_fits)
        return {
            "features": None,
            "residuals": {fit: _quantize(targets(block)) - means[fit] for fit in fits},
        }

    training.extend(partial(_bin_features, edges))
    rounds, errors = [], []
    with (
        training.copies(n_fits * trees_per_fit)
        if is_replicated
        else training.regions(_make_z_order_key(training, options))
    ) as rows:
        rows.extend(init_residuals)
        for round_index in count():
            seeds = np.random.default_rng([seed, round_index]).integers(
                2**63, size=trees_per_fit, dtype=np.uint64
            )
            builders = [
                _TreeBuilder(options, fit, tree_seed)
                for fit in range(n_fits)
                for tree_seed in seeds
            ]
            current_error, grow_trees = (
                _grow_on_replicas if is_replicated else _grow_level_wise
            )(rows, builders)
            errors += [current_error / n_held_out] if rounds else []
            has_plateaued = (
                len(errors) > 1 and errors[-1] >= (1 - options.tolerance) * errors[-2]
            )
            if has_plateaued or 0 < options.rounds == len(errors):
                break
            new_trees = grow_trees()
            rounds.append(
                [
                    new_trees[fit * trees_per_fit : (fit + 1) * trees_per_fit]
                    for fit in range(n_fits)
                ]
            )
            rows.extend(partial(_update_residuals, rounds[-1]))
    best_rounds = rounds[: int(np.argmin(errors)) + 1]
    trial, final = (
        _assemble_ensemble(
            edges, means[fit], [tree for fits in best_rounds for tree in fits[fit]]
        )
        for fit in (0, -1)
    )
    return Boosted(trial, final, np.array(errors))


def predict(ensemble: dict[str, np.ndarray], features: np.ndarray) -> np.ndarray:
    """Predict the targets for each row with a fitted ensemble."""
    bins = trees.to_bins(features, ensemble["edges"])
    return ensemble["mean"] + _sum_leaf_values(
        bins, ensemble["nodes"], ensemble["values"], ensemble["roots"]
    )


@dataclass(frozen=True)
class _HistogramRequest:
    """A request for the histograms of the given ``leaves``, which a tree needs to grow its next level."""

    fit: int
    seed: np.uint64
    n_bins: int
    nodes: np.ndarray
    leaves: np.ndarray

    def histograms(self, block: Block) -> np.ndarray:
        """Sum a block's weights and weighted residuals by feature, leaf and bin."""
        root_box = np.tile([[0], [self.n_bins]], (1, 1, block["bins"].shape[1]))
        rows, slots = find_rows_in_boxes(
            block["bins"],
            trees.compute_node_boxes(self.nodes, root_box)[1][self.leaves],
        )
        weights = _sample_weights(block, self.fit)[rows]
        active = np.flatnonzero(weights > 0)
        rows, slots = rows[active], slots[active]
        tree_weights = weights[active] * (
            1 + (trees.derive_seeds(block["row_seed"][rows] ^ self.seed, 1)[:, 0] & 1)
        )
        terms = [
            tree_weights,
            *np.multiply(
                block["residuals"][self.fit].take(rows, axis=0).T,
                tree_weights,
                order="C",
            ),
        ]
        return build_histograms(
            terms,
            block["bins"].take(rows, axis=0),
            slots,
            len(self.leaves),
            self.n_bins,
        )


class _TreeBuilder:
    """Builds one tree level by level. ``request`` is None once the tree is complete."""

    def __init__(self, options: BoostingOptions, fit: int, seed: np.uint64):
        self._options = options
        self._nodes = trees.make_leaves(0, 1)
        self._seeds = np.array([seed])
        self._depth = 0
        # Per-node sums, and the parent histograms of the requested leaves.
        self._totals = self._parents = None
        self.request: _HistogramRequest | None = _HistogramRequest(
            fit, seed, options.max_bins, self._nodes, np.array([0])
        )

    def grow_level(self, histograms: np.ndarray) -> None:
        """Split the requested leaves and their siblings, then request histograms for the smaller child of each."""
        leaves = self.request.leaves
        options = self._options
        if self._parents is None:
            self._totals = histograms[:, 0].sum(axis=2).T
        else:
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=2
            )
            # Left children have odd node IDs.
            leaves = np.concatenate([leaves, leaves + 2 * (leaves % 2) - 1])
        slots, feature, split_bin, left_sums = self._best_splits(histograms, leaves)
        parents = leaves[slots]
        left_children = len(self._nodes) + 2 * np.arange(len(slots))
        child_sums = np.stack([left_sums, self._totals[parents] - left_sums], axis=1)

        self._nodes = np.concatenate(
            [self._nodes, trees.make_leaves(len(self._nodes), 2 * len(parents))]
        )
        self._nodes[parents] = np.column_stack([feature, split_bin, left_children])
        self._totals = np.concatenate([self._totals, *child_sums])
        self._seeds = np.concatenate(
            [self._seeds, trees.derive_seeds(self._seeds[parents], 2).ravel()]
        )
        self._depth += 1
        can_grow = (child_sums[:, :, 0].max(axis=1) >= 2 * options.min_leaf) & (
            self._depth < options.max_depth
        )
        next_leaves = (left_children + child_sums[:, :, 0].argmin(axis=1))[can_grow]
        previous = self.request
        self._parents = histograms.take(slots[can_grow], axis=2)
        self.request = (
            _HistogramRequest(
                previous.fit, previous.seed, previous.n_bins, self._nodes, next_leaves
            )
            if len(next_leaves)
            else None
        )

    def tree(self) -> Tree:
        """Return the completed tree. Leaf values are regularized mean residuals, scaled by the per-tree learning rate."""
        options = self._options
        weights = self._totals[:, :1]
        sums = self._totals[:, 1:]
        step_size = options.learning_rate / options.trees_per_round
        return self._nodes, _quantize(
            step_size * sums / np.maximum(weights + options.leaf_penalty, 1)
        )

    def _best_splits(
        self, histograms: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the slot, split feature, last left-hand bin and left-child sums for each splittable leaf.

        Each leaf uses the best of a random feature subset, falling back to further subsets if it has no valid split.
        """
        totals, (_, n_features, _, n_bins) = self._totals[leaves], histograms.shape
        left_sums = (
            histograms.reshape(-1, n_bins) @ np.triu(np.ones((n_bins, n_bins)))
        ).reshape(histograms.shape)
        weights = np.array([left_sums[0], totals[:, :1] - left_sums[0]])
        left_squares = np.einsum("kflb,kflb->flb", left_sums[1:], left_sums[1:])
        right_squares = left_squares - 2 * np.einsum(
            "kflb,lk->flb", left_sums[1:], totals[:, 1:]
        )
        right_squares += (totals[:, 1:] ** 2).sum(axis=1, keepdims=True)
        scores = (np.array([left_squares, right_squares]) / np.maximum(weights, 1)).sum(
            axis=0
        )

        is_valid = weights.min(axis=0) >= max(self._options.min_leaf, 1)
        feature_ranks = (
            trees.derive_seeds(self._seeds[leaves], 2 + n_features)[:, 2:]
            .argsort(axis=1)
            .T
        )
        subset_ids = np.where(
            is_valid.any(axis=2),
            feature_ranks // self._options.features_per_split,
            n_features,
        )
        is_valid &= (subset_ids == subset_ids.min(axis=0))[:, :, None]
        slots = np.flatnonzero(is_valid.any(axis=(0, 2)))
        best = (
            np.where(is_valid, scores, -np.inf)
            .swapaxes(0, 1)
            .reshape(len(leaves), -1)
            .argmax(axis=1)
        )
        feature, split_bin = np.divmod(best[slots], n_bins)
        return slots, feature, split_bin, left_sums[:, feature, slots, split_bin].T


def _grow_level_wise(
    rows: TrainingSet, saplings: Sequence[_TreeBuilder]
) -> tuple[float, Callable[[], list[Tree]]]:
    """Return the current validation error and a function that grows the next round. Histograms stay on the executors."""

    def grow_trees() -> list[Tree]:
        requests, completed = {
            tree_id: builder.request for tree_id, builder in enumerate(saplings)
        }, {}
        with closing(KeyedStateCache(saplings)) as builder_cache:
            while requests:
                results = rows.by_key(
                    partial(_answers, requests),
                    add_packed,
                    _grow_next_level,
                    len(saplings),
                    builder_cache,
                )
                completed |= {
                    tree_id: tree for tree_id, (_, tree) in results.items() if tree
                }
                requests = {
                    tree_id: replace(requests[tree_id], **updates)
                    for tree_id, (updates, _) in results.items()
                    if updates
                }
        return [completed[tree_id] for tree_id in range(len(saplings))]

    return sum(rows.total(_validation_error)), grow_trees


def _make_z_order_key(
    training: TrainingSet, options: BoostingOptions
) -> Callable[[Block], np.ndarray]:
    """Build a Z-order partition key function, uniform from 0 to 1, that keeps similar bins close (after Morton 1966).

    Rows in the same cell are spread randomly over its key range, so a dense cell does not cause partition skew.
    """

    def compute_cell_ids(block: Block) -> np.ndarray:
        scaled_bins = (block["bins"].astype(int) * 256 // options.max_bins).astype(
            np.uint8
        )
        bits = np.unpackbits(scaled_bins[:, None, :], axis=1).reshape(
            len(scaled_bins), 8 * scaled_bins.shape[1]
        )
        return bits[:, :_CELL_BITS] @ 2 ** np.arange(_CELL_BITS)[::-1][: bits.shape[1]]

    (counts,) = training.total(
        lambda block: [np.bincount(compute_cell_ids(block), minlength=2**_CELL_BITS)]
    )
    fractions = counts / max(counts.sum(), 1)
    starts = np.cumsum(fractions) - fractions

    def compute_keys(block: Block) -> np.ndarray:
        cell_ids = compute_cell_ids(block)
        return starts[cell_ids] + fractions[cell_ids] * (block["row_seed"] / 2**63)

    return compute_keys


def _answers(
    requests: dict[int, _HistogramRequest], block: Block
) -> Iterator[tuple[int, SparseHistograms]]:
    return (
        (tree_id, to_sparse(request.histograms(block)))
        for tree_id, request in requests.items()
    )


def _grow_next_level(
    sapling: _TreeBuilder, histograms: SparseHistograms
) -> tuple[tuple[dict | None, Tree | None], _TreeBuilder | None]:
    """Grow one level. Return the updated request fields and the builder, or the tree if it is complete."""
    sapling.grow_level(to_dense(histograms))
    if request := sapling.request:
        return ({"nodes": request.nodes, "leaves": request.leaves}, None), sapling
    return (None, sapling.tree()), None


def _grow_on_replicas(
    copies: TrainingSet, saplings: Sequence[_TreeBuilder]
) -> tuple[float, Callable[[], list[Tree]]]:
    """Single-pass equivalent of ``_grow_level_wise``, in which each replica of the training set grows one tree."""

    def grow_tree(block: Block) -> tuple[float, Tree]:
        builder = saplings[block["number"]]
        while builder.request:
            builder.grow_level(builder.request.histograms(block))
        return (
            sum(_validation_error(block)) if block["number"] == 0 else 0.0
        ), builder.tree()

    errors, new_trees = zip(*copies.each(grow_tree))
    return errors[0], partial(list, new_trees)


def _bin_features(edges: np.ndarray, block: Block) -> Block:
    seeds = np.random.default_rng(block["number"]).integers(
        2**63, size=len(block["weight"]), dtype=np.uint64
    )
    return {"bins": trees.to_bins(block["features"], edges), "row_seed": seeds}


def _sample_weights(block: Block, fit: int) -> np.ndarray:
    """Return the row weights for a fit. Fit 0 is the trial fit, which excludes the validation rows."""
    return block["weight"] if fit else block["weight"] * block["trains"]


def _validation_error(block: Block) -> list[float]:
    """Return the squared error as a coarse and a fine part. Each sums exactly, so partitioning does not affect it."""
    validation_rows = np.flatnonzero(block["trains"] == 0)
    errors = np.square(block["residuals"][0][validation_rows], dtype=float).sum(axis=1)
    fine = errors % QUANTIZATION_STEP
    return [block["weight"][validation_rows] @ part for part in (errors - fine, fine)]


def _update_residuals(grown: Sequence[Sequence[Tree]], block: Block) -> Block:
    def compute_residuals(fit: int) -> np.ndarray:
        return block["residuals"][fit] - sum(
            _sum_leaf_values(block["bins"], *tree, np.array([0])) for tree in grown[fit]
        )

    return {"residuals": {fit: compute_residuals(fit) for fit in block["residuals"]}}


def _sum_leaf_values(
    bins: np.ndarray, nodes: np.ndarray, values: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    first, *rest = trees.find_leaves(bins, nodes, roots)
    sums = values.take(first, axis=0)
    for leaves in rest:
        sums += values.take(leaves, axis=0)
    return sums


def _assemble_ensemble(
    edges: np.ndarray, mean: np.ndarray, grown: Sequence[Tree]
) -> dict[str, np.ndarray]:
    nodes, values = zip(*grown)
    roots = np.cumsum([0, *map(len, nodes[:-1])])
    nodes = np.concatenate(
        [tree_nodes + np.int32([0, 0, root]) for tree_nodes, root in zip(nodes, roots)]
    )
    values = np.concatenate(values)
    return {
        "edges": edges,
        "mean": mean.astype(float),
        "nodes": nodes,
        "roots": roots,
        "values": values,
    }


def _quantize(values: np.ndarray) -> np.ndarray:
    return (np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP).astype(np.float32)
