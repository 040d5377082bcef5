"""Distributed k-means (Lloyd 1982). Each pass aggregates per-cluster sums without shuffling any rows."""

from functools import partial

import numpy as np

from redloom.estimators.training import Block, TrainingSet

# Initial offset between centres that split the same cluster, in standard deviations.
_INIT_PERTURBATION = 0.01


def fit_kmeans(
    training: TrainingSet, name: str, initial_directions: np.ndarray, passes: int
) -> tuple[np.ndarray, ...]:
    """Cluster the standardized matrix ``name`` and return the cluster weights, centres and scatter matrices.

    ``initial_directions`` holds one random direction per cluster, and the first pass assigns each row to the nearest.
    An empty cluster is reinitialized so that it splits one of the highest-weight clusters in the next pass.
    """
    centres = (
        _INIT_PERTURBATION
        * initial_directions
        / np.linalg.norm(initial_directions, axis=1, keepdims=True)
    )
    for _ in range(max(passes, 1)):
        weights, sums, outer_product_sums = training.total(
            partial(_cluster_sums, name, centres), chunk_rows=4_096
        )
        centres = sums / np.maximum(weights, 1)[:, None]
        scatters = outer_product_sums - sums[:, :, None] * centres[:, None, :]
        is_empty = weights == 0
        largest_clusters = np.argsort(-weights, kind="stable")[
            : max(np.count_nonzero(weights), 1)
        ]
        centres[is_empty] = (
            centres[np.resize(largest_clusters, is_empty.sum())]
            + _INIT_PERTURBATION * initial_directions[is_empty]
        )
    return weights, centres, scatters


def _cluster_sums(name: str, centres: np.ndarray, block: Block) -> list[np.ndarray]:
    points = block[name]
    assignments = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    membership = (assignments == np.arange(len(centres))[:, None]) * block["weight"]
    return [
        membership.sum(axis=1),
        membership @ points,
        np.tensordot(membership, points[:, :, None] * points[:, None, :], 1),
    ]
