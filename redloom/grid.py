"""Redshift grids, and vectorized operations on batches of densities within tasks.

Densities are piecewise linear between grid points, so they are integrated with the trapezoidal rule.
A batch is a matrix with one row per object and one column per grid point.
"""

import numpy as np

# Smaller values are flushed to 0 so that subnormal floats do not slow down later sums.
MIN_DENSITY = 1e-300


def uniform_grid(zmin: float = 0.0, zmax: float = 3.0, points: int = 301) -> np.ndarray:
    """Return evenly spaced redshifts, including both endpoints."""
    if points < 2 or not zmin < zmax:
        raise ValueError(
            f"A grid needs two or more points and zmin < zmax, not {points} on {zmin}..{zmax}"
        )
    return np.linspace(zmin, zmax, points)


DEFAULT_GRID = uniform_grid()


def stepped_grid(zmin: float, zmax: float, step: float) -> np.ndarray:
    """Return redshifts from zmin to zmax with a fixed step. The last step is shortened if needed to end at zmax."""
    return np.append(
        zmin + step * np.arange(max(np.ceil((zmax - zmin) / step - 1e-9), 1)), zmax
    )


def trapezoid_weights(grid: np.ndarray) -> np.ndarray:
    """Return trapezoidal quadrature weights, whose dot product with values on the grid gives the integral."""
    padded = np.concatenate([grid[:1], grid, grid[-1:]])
    return (padded[2:] - padded[:-2]) / 2


def normalize_densities(densities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalize non-negative rows to unit area. Rows with zero mass become uniform."""
    areas = densities @ weights
    has_zero_mass = areas <= 0
    normalized = densities * (1 / np.where(has_zero_mass, 1.0, areas))[:, None]
    normalized[has_zero_mass] = 1 / weights.sum()
    return normalized


def pdf_at(
    densities: np.ndarray, grid: np.ndarray, redshifts: np.ndarray
) -> np.ndarray:
    """Evaluate each row's PDF at that row's redshift. Returns 0 outside the grid."""
    left, left_weight, right_weight = _interpolation_weights(grid, redshifts)
    rows = np.arange(len(densities))
    return (
        left_weight * densities[rows, left] + right_weight * densities[rows, left + 1]
    )


def cdf_at(
    densities: np.ndarray, grid: np.ndarray, redshifts: np.ndarray
) -> np.ndarray:
    """Evaluate each row's CDF at that row's redshift. ``redshifts`` may stack several sets along a leading axis."""
    redshifts = np.clip(redshifts, grid[0], grid[-1])
    rows = np.arange(len(densities))
    right = _interpolation_weights(grid, redshifts)[0] + 1
    cumulative_areas = np.cumsum(
        (densities[:, :-1] + densities[:, 1:]) * (np.diff(grid) / 2), axis=1
    )
    excess_area = (
        (pdf_at(densities, grid, redshifts) + densities[rows, right])
        * (grid[right] - redshifts)
        / 2
    )
    return cumulative_areas[rows, right - 1] - excess_area


def interpolate(
    densities: np.ndarray, grid: np.ndarray, target_grid: np.ndarray
) -> np.ndarray:
    """Linearly interpolate each density onto the target grid. Returns 0 outside the source grid."""
    left, left_weight, right_weight = _interpolation_weights(grid, target_grid)
    return left_weight * densities.take(left, axis=1) + right_weight * densities.take(
        left + 1, axis=1
    )


def rebinning_matrix(source_grid: np.ndarray, target_grid: np.ndarray) -> np.ndarray:
    """Build the matrix that averages a density over the bin of redshifts nearest to each target grid point.

    Unlike interpolation, this conserves area, even for peaks narrower than the target grid spacing.
    """
    edges = np.concatenate(
        [target_grid[:1], (target_grid[:-1] + target_grid[1:]) / 2, target_grid[-1:]]
    )
    steps = np.diff(source_grid)[:, None]
    edge_fractions = np.clip((edges - source_grid[:-1, None]) / steps, 0, 1)
    areas = np.zeros((len(source_grid), len(target_grid)))
    areas[:-1] -= steps / 2 * np.diff((1 - edge_fractions) ** 2)
    areas[1:] += steps / 2 * np.diff(edge_fractions**2)
    return areas / np.diff(edges)


def density_losses(
    densities: np.ndarray, grid: np.ndarray, redshifts: np.ndarray
) -> np.ndarray:
    """Return each row's conditional density estimation (CDE) loss, integral(p**2) - 2 p(redshift).

    Up to a constant, its mean is the integrated squared error of the densities.
    """
    return densities**2 @ trapezoid_weights(grid) - 2 * pdf_at(
        densities, grid, redshifts
    )


def gaussian_densities(
    means: np.ndarray, sigmas: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Evaluate normal densities on a grid. Values below ``MIN_DENSITY`` are set to 0."""
    with np.errstate(over="ignore"):
        deviations = (grid - means[:, None]) / sigmas[:, None]
        values = np.exp(-0.5 * deviations**2) / (sigmas[:, None] * np.sqrt(2 * np.pi))
    return np.where(values < MIN_DENSITY, 0.0, values)


def gaussian_kernel(
    source_grid: np.ndarray, target_grid: np.ndarray, sigma: float
) -> np.ndarray:
    """Build the unnormalized Gaussian smoothing matrix from the source redshifts to the target grid."""
    distance = (target_grid[None, :] - source_grid[:, None]) / sigma
    return np.where(np.abs(distance) < 8, np.exp(-0.5 * distance**2), 0.0)


def _interpolation_weights(
    grid: np.ndarray, redshifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each redshift's left grid index and the linear interpolation weights of that point and the next."""
    left = np.clip(np.searchsorted(grid, redshifts, side="right") - 1, 0, len(grid) - 2)
    fraction = (redshifts - grid[left]) / (grid[left + 1] - grid[left])
    in_range = (grid[0] <= redshifts) & (redshifts <= grid[-1])
    return (
        left,
        np.where(in_range, 1 - fraction, 0.0),
        np.where(in_range, fraction, 0.0),
    )
