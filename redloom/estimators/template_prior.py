"""Magnitude-dependent prior on galaxy type and redshift (after Benitez 2000).

Let d (``delta_mag``) be an object's magnitude minus the pivot magnitude, floored at 0. Each type except
the last has probability fo * exp(-kt * d), and the last takes the remainder. Within a type, the
redshift density is proportional to z**alpha * exp(-(z / (zo + km * d))**alpha).

A prior is stored as a matrix with one row per type and one column per entry in ``PRIOR_PARAMETERS``.
"""

import logging
import math
from functools import partial

import numpy as np

from redloom.estimators.training import Block, TrainingSet
from redloom.grid import trapezoid_weights

log = logging.getLogger(__name__)

PRIOR_PARAMETERS = ("fo", "kt", "zo", "km", "alpha")

# Lower bounds on type fractions and redshift scales when extrapolating beyond the training magnitude range.
LEAST_SHARE, LEAST_SCALE = 1e-300, 1e-3

MIN_GAIN_PER_ROW = 1e-7
# Candidate step sizes evaluated in a single pass.
STEP_SIZES = (1.0, 2.5, 0.5, 0.2, 0.03, 0.002)
# Lower bound on type fractions and redshift scales during fitting.
MIN_CONSTRAINT_MARGIN = 1e-6


def initial_prior(
    n_types: int, kt: float, zo: float, km: float, alpha: float
) -> np.ndarray:
    """Return a prior in which all types have the same parameters and are equally likely at the pivot magnitude."""
    return np.tile([1 / n_types, kt, zo, km, alpha], (n_types, 1))


def log_prior(prior: np.ndarray, delta_mag: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Return log(type probability * normalized redshift density), indexed by object, type and grid point."""
    fractions, scales = _type_fractions_and_scales(prior, delta_mag)
    alpha = prior[:, 4:]
    with np.errstate(divide="ignore"):
        log_density = (
            alpha * np.log(grid)
            - np.maximum(scales, LEAST_SCALE)[:, :, None] ** -alpha * grid**alpha
        )
    log_density -= log_density.max(axis=2, keepdims=True)
    areas = np.exp(np.maximum(log_density, -600)) @ trapezoid_weights(grid)
    return log_density + np.log(np.maximum(fractions, LEAST_SHARE) / areas)[:, :, None]


def fit_prior(
    training: TrainingSet, init_prior: np.ndarray, max_steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood prior and the row count per type.

    Blocks must contain ``faintness``, ``redshift`` and ``type``. Each Newton step takes one pass and
    approximates the Hessian by the outer product of the per-row gradients (Berndt, Hall, Hall & Hausman 1974).
    Logs a warning if the fit does not converge within ``max_steps``.
    """
    (type_counts,) = training.total(
        lambda block: [
            np.bincount(block["type"].astype(int), block["weight"], len(init_prior))
        ]
    )
    best_prior, best_log_likelihood, candidates, delta_mag_range = (
        init_prior,
        -np.inf,
        [init_prior],
        training.extremes("faintness"),
    )
    if not training.n_rows:
        return init_prior, type_counts.astype(np.int64)
    for _ in range(max_steps):
        log_likelihoods, gradients, hessians = training.total(
            partial(_evaluate_candidates, candidates), chunk_rows=4_096
        )
        best_idx = log_likelihoods.argmax()
        if (
            not log_likelihoods[best_idx]
            > best_log_likelihood + MIN_GAIN_PER_ROW * training.n_rows
        ):
            break
        best_prior, best_log_likelihood = (
            candidates[best_idx],
            log_likelihoods[best_idx],
        )
        with np.errstate(all="ignore"):
            steps = [
                _newton_step(
                    best_prior,
                    size * gradients[best_idx],
                    hessians[best_idx],
                    delta_mag_range,
                )
                for size in STEP_SIZES
            ]
        candidates = [best_prior + step for step in steps]
    else:
        log.warning(
            "The prior was still improving after %d steps; max_prior_steps allows more",
            max_steps,
        )
    return best_prior, type_counts.astype(np.int64)


def _newton_step(
    prior: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    delta_mag_range: np.ndarray,
) -> np.ndarray:
    """Compute a Newton step constrained to keep all type fractions and redshift scales positive.

    Constraining both endpoints of ``delta_mag_range`` also covers the values in between. The optimum may lie
    on a constraint boundary, so each constraint gets a Lagrange multiplier that projects the step onto it.
    The multipliers are found by coordinate descent on the linearized constraints (Hildreth 1957).
    """

    def margins(step: np.ndarray) -> np.ndarray:
        return np.ravel(
            _type_fractions_and_scales(
                prior + step.reshape(prior.shape), delta_mag_range
            )
        )

    inv_hessian = np.linalg.inv(hessian + 1e-9 * np.diag(np.diag(hessian) + 1))
    unconstrained_step, step = inv_hessian @ gradient, np.zeros(prior.size)
    min_margins = np.maximum(margins(step) / 10, MIN_CONSTRAINT_MARGIN)
    multipliers = np.zeros(len(min_margins))
    if np.all(margins(unconstrained_step) >= min_margins):
        return unconstrained_step.reshape(prior.shape)
    for _ in range(5):
        jacobian = (
            np.column_stack(
                [
                    margins(step + eps) - margins(step)
                    for eps in 1e-7 * np.eye(prior.size)
                ]
            )
            / 1e-7
        )
        slack = margins(step) + jacobian @ (unconstrained_step - step) - min_margins
        coupling = jacobian @ inv_hessian @ jacobian.T
        for k in [*range(len(min_margins))] * 20:
            multipliers[k] = max(
                0,
                multipliers[k]
                - (slack[k] + coupling[k] @ multipliers) / coupling[k, k],
            )
        step = unconstrained_step + inv_hessian @ jacobian.T @ multipliers
    return step.reshape(prior.shape)


def _type_fractions_and_scales(
    prior: np.ndarray, delta_mag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fo, kt, zo, km, _ = prior.T
    fractions = fo * np.exp(-kt * delta_mag[:, None])
    fractions[:, -1] = 1 - fractions[:, :-1].sum(axis=1)
    return fractions, zo + km * delta_mag[:, None]


def _evaluate_candidates(
    candidates: list[np.ndarray], block: Block
) -> list[np.ndarray]:
    with np.errstate(all="ignore"):
        return [
            np.array(values)
            for values in zip(
                *(_evaluate_likelihood(prior, block) for prior in candidates)
            )
        ]


def _evaluate_likelihood(
    prior: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's log-likelihood, its gradient, and the summed outer products of the per-row gradients."""
    infeasible = -np.inf, np.zeros(prior.size), np.zeros((prior.size, prior.size))
    delta_mag = block["faintness"]
    types = block["type"].astype(int)
    rows = np.arange(len(block["type"]))
    fractions, scales = _type_fractions_and_scales(prior, delta_mag)
    if not (
        np.all(fractions > 0) and np.all(scales > 0) and np.all(prior[:, 4] > 0.01)
    ):
        return infeasible

    fraction = fractions[rows, types]
    scale = scales[rows, types]
    alpha = prior[types, 4]
    log_ratio = np.log(block["redshift"] / scale)
    power = np.exp(alpha * log_ratio)
    log_norm, log_norm_grad = np.array(
        [_log_normalizer(value) for value in prior[:, 4]]
    )[types].T
    log_likelihood = block["weight"] @ (
        np.log(fraction / scale) + alpha * log_ratio - power + log_norm
    )

    gradients = np.zeros((len(rows), *prior.shape))
    last_type = len(prior) - 1
    log_fraction_grad = np.where(
        types[:, None] == last_type,
        -fractions / fraction[:, None],
        types[:, None] == np.arange(len(prior)),
    )
    gradients[:, :last_type, 0] = (
        log_fraction_grad[:, :last_type] / prior[:last_type, 0]
    )
    gradients[:, :last_type, 1] = -log_fraction_grad[:, :last_type] * delta_mag[:, None]
    gradients[rows, types, 2] = (alpha * (power - 1) - 1) / scale
    gradients[rows, types, 3] = gradients[rows, types, 2] * delta_mag
    gradients[rows, types, 4] = log_ratio * (1 - power) + log_norm_grad
    gradients = gradients.reshape(len(rows), prior.size)
    hessian = (gradients.T * block["weight"]) @ gradients
    return (
        (log_likelihood, block["weight"] @ gradients, hessian)
        if np.isfinite(hessian).all()
        else infeasible
    )


def _log_normalizer(alpha: float) -> tuple[float, float]:
    """Return the log normalization factor of x**alpha * exp(-x**alpha) and its derivative with respect to alpha."""
    below, value, above = (
        math.log(a) - math.lgamma(1 + 1 / a)
        for a in alpha * np.array([1 - 1e-5, 1, 1 + 1e-5])
    )
    return value, (above - below) / (2e-5 * alpha)
