"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001), trained on an in-memory sample."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from redloom.llm.network import sigmoid

N_BINS = 32
LEARNING_RATE = 0.25
L2_REGULARIZATION = 5.0

# Fraction of the features sampled for each tree.
FEATURE_FRACTION = 0.3


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order. Node i routes values above its threshold to node 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(inputs), np.int64)
        row_starts = np.arange(len(inputs)) * inputs.shape[1]
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs.take(row_starts + self.features[nodes])
                    > self.thresholds[nodes]
                )
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log odds of label 1."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 120,
        depth: int = 6,
        rows_per_tree: int = 8_000,
        seed: int = 0,
    ) -> Self:
        """Fit each tree with a Newton step on the log loss of the ensemble so far.

        Each tree trains on about ``rows_per_tree`` rows, sampled in proportion to their gradient magnitude and
        weighted by inverse probability to represent the full data set.
        """
        rng = np.random.default_rng(seed)
        edges = np.full((inputs.shape[1], N_BINS), np.inf, np.float32)
        binned = np.empty(inputs.shape, np.uint8)
        for feature, values in enumerate(
            column.astype(np.float32) for column in inputs.T
        ):
            edges[feature, :-1] = np.quantile(
                values, np.arange(N_BINS - 1) / (N_BINS - 1), method="lower"
            )
            binned[:, feature] = np.searchsorted(edges[feature], values)
        logits, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probabilities = sigmoid(logits)
            gradients = probabilities - labels
            hessians = probabilities * (1 - probabilities)
            sample_probs = np.minimum(
                rows_per_tree * np.abs(gradients) / np.abs(gradients).sum(), 1
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            features = rng.permutation(inputs.shape[1])[
                : int(np.ceil(FEATURE_FRACTION * inputs.shape[1]))
            ]
            derivatives = (
                np.stack([gradients[rows], hessians[rows]]) / sample_probs[rows]
            )
            split_features, bins, leaves = _grow_tree(
                binned[rows][:, features], derivatives, depth
            )
            trees.append(
                Tree(
                    features[split_features],
                    edges[features[split_features], bins],
                    LEARNING_RATE * leaves,
                )
            )
            logits += Tree(
                features[split_features], bins.astype(np.uint8), trees[-1].leaves
            ).predict(binned)
        return cls(tuple(trees))

    def parts(self) -> dict[str, np.ndarray]:
        """Serialize the trees as three matrices: features, thresholds and leaves."""
        return {
            name: np.array([vars(tree)[name] for tree in self.trees])
            for name in vars(self.trees[0])
        }

    @classmethod
    def of_parts(cls, arrays: dict[str, np.ndarray]) -> Self:
        """Rebuild a model from the output of ``parts``."""
        return cls(
            tuple(map(Tree, arrays["features"], arrays["thresholds"], arrays["leaves"]))
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return sum(tree.predict(inputs) for tree in self.trees)


def _grow_tree(
    binned: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and highest left bin, and the leaf values.

    A split at the last bin means that the node is not split.
    """
    n_rows, n_features = binned.shape
    flat_bins, nodes, splits = (
        binned + np.arange(n_features) * N_BINS,
        np.zeros(n_rows, np.int64),
        [],
    )
    for level in range(depth):
        indices = (flat_bins + (nodes * n_features * N_BINS)[:, None]).ravel()
        histograms = [
            np.bincount(
                indices, np.repeat(values, n_features), 2**level * n_features * N_BINS
            )
            for values in derivatives
        ]
        left = np.reshape(histograms, (2, 2**level, n_features, N_BINS)).cumsum(axis=3)
        gains = sum(
            side[0] ** 2 / (side[1] + L2_REGULARIZATION)
            for side in (left, left[..., -1:] - left)
        )
        splits.append(gains.reshape(2**level, -1).argmax(axis=1))
        feature, split_bin = np.divmod(splits[-1][nodes], N_BINS)
        nodes = 2 * nodes + (binned[np.arange(n_rows), feature] > split_bin)
    gradients, hessians = (
        np.bincount(nodes, values, 2**depth) for values in derivatives
    )
    return *np.divmod(np.concatenate(splits), N_BINS), -gradients / (
        hessians + L2_REGULARIZATION
    )
