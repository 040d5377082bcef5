"""A cone tree over the colours of a library's models, for branch-and-bound template fitting.

Using an object's weights as the metric, its chi2 against a model is ``zero_flux_chi2`` times the squared sine of
the angle between their fluxes. Each node is a bounding cone: a centre, plus the maximum per-band deviation of its
models from that centre. For any weights, these half-widths bound the cone's opening angle. By the triangle
inequality, the angle to any model in the cone is at least the angle to the centre minus the opening angle. This
gives a lower bound on the node's chi2, and the node is pruned if the bound is too far above the best chi2 found
so far. Results match those of an exhaustive search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from redloom.estimators.template_fit import (
    MIN_EXPONENT,
    LOG_LIKELIHOOD_CUTOFF,
    ModelGrid,
    zero_flux_chi2,
    prepare_fit_inputs,
)

# Fitting is vectorized over a leaf's models, and bound computation over a node's children.
LEAF_MODELS, FAN_OUT = 128, 16
# Number of (object, model) pairs per batch, sized to fit in the CPU cache.
_TERMS_AT_ONCE = 2**15
# Tolerance, well above the relative rounding error of a bound.
_SLACK = 1e-6


@dataclass(frozen=True)
class FitResults:
    """Per-object best fit (``point``, ``variant``, ``chi2``; first on ties) and likelihoods summed by grid point."""

    point: np.ndarray
    variant: np.ndarray
    chi2: np.ndarray
    density: np.ndarray
    # Number of (object, model) pairs evaluated.
    n_fitted: int


class ModelIndex:
    """Indexes model fluxes of shape (grid point, variant, band). Duplicates, e.g. dust-free models, are fitted once."""

    def __init__(self, fluxes: np.ndarray):
        self._n_points, self._n_variants, n_bands = fluxes.shape
        fluxes = fluxes.reshape(-1, n_bands)
        distinct, group_ids = np.unique(
            fluxes / fluxes.max(axis=1, keepdims=True), axis=0, return_inverse=True
        )
        model_ids = np.argsort(group_ids, kind="stable")
        group_starts = np.searchsorted(
            group_ids[model_ids], np.arange(len(distinct) + 1)
        )
        colours = np.log(np.maximum(distinct, 1e-30))
        normalized = distinct / np.exp(colours.mean(axis=1, keepdims=True))
        colours -= colours.mean(axis=1, keepdims=True)

        def build_node(indices: np.ndarray) -> _InnerNode | _Leaf:
            if len(indices) > LEAF_MODELS:
                parts = _parts(colours, indices)
                return _InnerNode(
                    [normalized[part] for part in parts], list(map(build_node, parts))
                )
            indices = indices[np.argsort(model_ids[group_starts[indices]])]
            duplicate_groups = [
                model_ids[group_starts[index] : group_starts[index + 1]]
                for index in indices
            ]
            return _Leaf(distinct[indices], duplicate_groups, self._n_variants)

        self._root = build_node(np.arange(len(distinct)))

    def fit(self, features: np.ndarray, with_density: bool = False) -> FitResults:
        """Fit rows of six fluxes and six weights. Densities are unnormalized but exact to machine precision."""
        inputs = prepare_fit_inputs(features)
        all_rows = np.arange(len(features))
        max_loglik = zero_flux_chi2(features) / 2
        best = np.empty(len(features))
        for leaf, rows in self._root.likely_leaves(inputs, all_rows):
            best[rows] = leaf.models.log_likelihoods(*inputs.take(rows, axis=1)).max(
                axis=1
            )

        # The greedy descent sets the initial threshold; each better fit raises it, pruning more of the search.
        margin = _SLACK * max_loglik + (LOG_LIKELIHOOD_CUTOFF if with_density else 0)
        threshold, n_fitted = best - margin, 0
        # Only fits that reach the greedy result, within tolerance, can be the best, so worse ones are not tracked.
        best = np.fmax(best - _SLACK * max_loglik, -np.inf)
        best_id = np.zeros(len(features), int)
        density = np.zeros((len(features), self._n_points if with_density else 0))
        for leaf, rows in self._root.possible_leaves(
            inputs, all_rows, max_loglik, threshold
        ):
            logliks = leaf.models.log_likelihoods(*inputs.take(rows, axis=1))
            leaf_argmax = logliks.argmax(axis=1)
            n_fitted = n_fitted + logliks.size
            leaf_max = logliks[np.arange(len(rows)), leaf_argmax]
            if len(improved := np.flatnonzero(leaf_max >= best[rows])):
                update_rows = rows[improved]
                new_best = leaf_max[improved]
                new_ids = leaf.numbers[leaf_argmax[improved]]
                gains = new_best - best[update_rows]
                best[update_rows], best_id[update_rows] = new_best, np.where(
                    gains > 0, new_ids, np.minimum(new_ids, best_id[update_rows])
                )
                threshold[update_rows] = np.maximum(
                    threshold[update_rows], new_best - margin[update_rows]
                )
                if with_density:
                    density[update_rows] *= np.exp(-gains)[:, None]
            if with_density:
                logliks -= best[rows][:, None]
                np.exp(logliks.clip(MIN_EXPONENT, np.inf, out=logliks), out=logliks)
                leaf.add_by_point(logliks, density, rows)
        return FitResults(
            *np.divmod(best_id, self._n_variants),
            np.maximum(2 * (max_loglik - best), 0),
            density,
            n_fitted,
        )


class _Leaf:
    """Deduplicated models sorted by ``numbers``, the index of each model's first occurrence in the library."""

    def __init__(self, fluxes: np.ndarray, copies: list[np.ndarray], n_variants: int):
        self.models = ModelGrid(fluxes)
        self.numbers = np.array([group[0] for group in copies])
        model_indices = np.repeat(np.arange(len(copies)), list(map(len, copies)))
        self._points, point_indices = np.unique(
            np.concatenate(copies) // n_variants, return_inverse=True
        )
        # Count occurrences by model and grid point. The matrix is sparse, so store only its nonzero entries.
        self._cells, self._counts = np.unique(
            model_indices * len(self._points) + point_indices, return_counts=True
        )

    def add_by_point(
        self, likelihoods: np.ndarray, density: np.ndarray, rows: np.ndarray
    ) -> None:
        """Add each model's likelihood to the given rows of ``density``, at the grid point of each of its occurrences."""
        counts = np.zeros((len(self.numbers), len(self._points)))
        counts.put(self._cells, self._counts)
        flat_indices = rows * density.shape[1] + self._points[:, None]
        np.add.at(
            density.ravel(), flat_indices.ravel(), (counts.T @ likelihoods.T).ravel()
        )

    def likely_leaves(
        self, inputs: np.ndarray, rows: np.ndarray, *_: np.ndarray
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield this leaf with each batch of ``rows``."""
        batch_size = max(_TERMS_AT_ONCE // len(self.numbers), 1)
        return (
            (self, rows[start : start + batch_size])
            for start in range(0, len(rows), batch_size)
        )

    possible_leaves = likely_leaves


class _InnerNode:
    """An inner node that stores the bounding cone of each child."""

    def __init__(self, fluxes: list[np.ndarray], children: list):
        lows, highs = (
            np.array([agg(child_fluxes, axis=0) for child_fluxes in fluxes])
            for agg in (np.min, np.max)
        )
        centres = (highs + lows) / 2
        half_widths = (highs - lows) / 2
        self._centres = centres.T
        self._squares = centres.T**2
        self._reach_squares = half_widths.T**2
        self._children = children

    def likely_leaves(
        self, inputs: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[_Leaf, np.ndarray]]:
        """Route each row to one leaf by greedily following the best-fitting centre, and yield (leaf, rows) pairs."""
        nearest = self._overlaps(*inputs.take(rows, axis=1)).argmax(axis=1)
        for child_index in np.unique(nearest):
            yield from self._children[child_index].likely_leaves(
                inputs, rows[nearest == child_index]
            )

    def possible_leaves(
        self,
        inputs: np.ndarray,
        rows: np.ndarray,
        max_loglik: np.ndarray,
        threshold: np.ndarray,
    ) -> Iterator[tuple[_Leaf, np.ndarray]]:
        """Yield each leaf with the rows that may reach ``threshold`` in it. A perfect fit scores ``max_loglik``."""
        weighted_fluxes, weights = inputs.take(rows, axis=1)
        cosines = np.sqrt(
            np.minimum(
                self._overlaps(weighted_fluxes, weights)
                / np.maximum(2 * max_loglik[rows, None], 1e-300),
                1,
            )
        )
        sin2_opening = np.minimum(
            (weights @ self._reach_squares) / (weights @ self._squares), 1
        )
        cos_opening = np.sqrt(1 - sin2_opening)
        max_cosines = np.where(
            cosines >= cos_opening,
            1,
            cosines * cos_opening + np.sqrt((1 - cosines**2) * sin2_opening),
        )
        for child, upper_bounds in zip(
            self._children, max_loglik[rows] * max_cosines.T**2
        ):
            if len(candidate_rows := rows[upper_bounds >= threshold[rows]]):
                yield from child.possible_leaves(
                    inputs, candidate_rows, max_loglik, threshold
                )

    def _overlaps(self, weighted_fluxes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (weighted_fluxes @ self._centres) ** 2 / (weights @ self._squares)


def _parts(colours: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Repeatedly bisect the models along their principal axis, so that lower inner nodes have ``FAN_OUT`` children."""
    parts, split_depth = [indices], math.ceil(math.log2(len(indices) / LEAF_MODELS))
    for _ in range((split_depth - 1) % int(math.log2(FAN_OUT)) + 1):
        axes = [
            np.linalg.eigh(np.cov(colours[part].T, bias=True))[1][:, -1]
            for part in parts
        ]
        sorted_parts = [
            part[np.argsort(colours[part] @ axis, kind="stable")]
            for part, axis in zip(parts, axes)
        ]
        parts = [
            half
            for part in sorted_parts
            for half in np.array_split(part, 2)
            if len(half)
        ]
    return parts
