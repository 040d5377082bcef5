"""Compact representation of densities as cosine series coefficients, which can be evaluated on any grid."""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np

from redloom.grid import trapezoid_weights, normalize_densities


@dataclass(frozen=True)
class SeriesSpec:
    """Parameters for reconstructing a density from ``length`` coefficients.

    The spec is stored once per ensemble, so densities can be read without the model.

    The series is evaluated on the grid and negative values are clipped to 0. Bumps (contiguous positive regions) with
    less than ``bump_threshold`` of the total area are removed, except for the largest. The result is raised to the
    power ``sharpening`` and normalized to unit area.
    """

    zmin: float
    zmax: float
    length: int
    bump_threshold: float
    sharpening: float

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a spec produced by ``to_json``."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the spec to the JSON stored in file metadata."""
        return json.dumps(asdict(self))

    def densities(self, coefficients: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """Evaluate each row of coefficients as a density on the grid."""
        weights = trapezoid_weights(grid)
        clipped = clip_negative(
            coefficients
            @ evaluate_cosine_basis(grid, (self.zmin, self.zmax), self.length).T,
            weights,
        )
        return sharpen(
            remove_bumps(clipped, weights, self.bump_threshold),
            weights,
            self.sharpening,
        )


def evaluate_cosine_basis(
    redshifts: np.ndarray, domain: np.ndarray | tuple[float, float], n_terms: int
) -> np.ndarray:
    """Evaluate the first ``n_terms`` orthonormal cosine basis functions at each redshift; 0 outside the domain."""
    zmin, zmax = domain
    basis = np.cos(
        np.pi * np.outer((redshifts - zmin) / (zmax - zmin), np.arange(n_terms))
    ) / np.sqrt(zmax - zmin)
    basis[:, 1:] *= np.sqrt(2)
    return basis * ((zmin <= redshifts) & (redshifts <= zmax))[:, None]


def clip_negative(densities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Clip negative values to 0 and normalize each row to unit area."""
    return normalize_densities(np.maximum(densities, 0), weights)


def compute_bump_masses(densities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mass of the bump (contiguous positive region) containing each grid point.

    The largest bump in each row is assigned infinite mass. Ties go to the first.
    """
    is_positive = densities > 0
    is_bump_start = is_positive.copy()
    is_bump_start[:, 1:] &= ~is_positive[:, :-1]
    is_bump_start[:, 0] = True
    start_indices = np.flatnonzero(is_bump_start)
    masses = np.add.reduceat((densities * weights).ravel(), start_indices)
    row_indices, column_indices = np.divmod(start_indices, densities.shape[1])
    masses[np.lexsort((-masses, row_indices))[column_indices == 0]] = np.inf
    return np.repeat(masses, np.diff(start_indices, append=densities.size)).reshape(
        densities.shape
    )


def remove_bumps(
    densities: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Remove bumps with mass below the threshold and renormalize. The largest bump in each row is always kept."""
    return normalize_densities(
        densities * (compute_bump_masses(densities, weights) >= threshold), weights
    )


def sharpen(densities: np.ndarray, weights: np.ndarray, power: float) -> np.ndarray:
    """Raise each row to the given power and normalize it to unit area."""
    return normalize_densities(
        np.power(densities, power, out=np.zeros_like(densities), where=densities > 0),
        weights,
    )
