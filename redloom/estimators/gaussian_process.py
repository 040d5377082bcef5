"""Sparse Gaussian process regression with heteroscedastic noise (based on Almosallam, Jarvis & Roberts 2016).

The mean redshift is a weighted sum of radial basis functions plus a linear trend, and the log noise
precision is another weighted sum of the same basis functions. Each basis function has its own centre
and distance metric, so it can widen along uninformative directions.

Basis centres and shapes are initialized from k-means clusters. Training then maximizes a lower bound on the
marginal likelihood with a quasi-Newton optimizer. Each iteration is one pass over the data that aggregates
the bound, its gradient and an approximate curvature.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from redloom.bands import BANDS
from redloom.estimators.base import RedshiftEstimator, RedshiftModel, Scorer
from redloom.estimators.kmeans import fit_kmeans
from redloom.estimators.quasi_newton import QuasiNewtonOptimizer
from redloom.estimators.settings import Settings
from redloom.estimators.training import (
    Block,
    TrainingSet,
    feature_moments,
    training_set,
)
from redloom.operators.features import DEFAULT_ERROR, Photometry, is_training

log = logging.getLogger(__name__)

Parameters = dict[str, np.ndarray]

# The metric is global (G) or varies per basis function (V), and is a single length scale (L), diagonal (D) or full covariance (C).
METHODS = ("GL", "VL", "GD", "VD", "GC", "VC")
WEIGHTINGS = ("normal", "normalized", "balanced")

# Clip standardized features to this many standard deviations so that corrupt values cannot dominate the linear trend.
FEATURE_CLIP_LIMIT = 8.0
LOG_PRECISION_RANGE = (-5.0, 14.0)
# Precisions of the Gaussian priors on the mean and noise weights, and on each basis function's change from its initial state.
PRIOR_PRECISION = {
    "weights": 80.0,
    "noise": 1.0,
    "noise_level": 0.0,
    "metrics": 10.0,
    "centres": 0.1,
}
# Sets the initial width: a basis function's log value drops by this much from its centre to a typical cluster member.
INITIAL_BASIS_DECAY = 2.0
# Probability mass of a normal distribution within one standard deviation of the mean.
ONE_SIGMA_COVERAGE = 0.6827
# Number of recent iterations used in the convergence check.
CONVERGENCE_WINDOW = 15


@dataclass(frozen=True)
class GaussianProcessSettings(Settings):
    """Model hyperparameters and stopping criteria for the Gaussian process."""

    trainfrac: float = 0.75
    seed: int = 87
    gpz_method: str = "VC"
    n_basis: int = 50
    # Whether to fit a linear trend jointly with the basis functions, and whether the noise is input-dependent.
    learn_jointly: bool = True
    hetero_noise: bool = True
    # Sample weighting: uniform, 1 / (1 + z)**2, or balanced across redshift bins of width csl_binwidth.
    csl_method: str = "normal"
    csl_binwidth: float = 0.1
    pca_decorrelate: bool = True
    log_errors: bool = True
    replace_error_vals: tuple[float, ...] = (DEFAULT_ERROR,) * len(BANDS)
    # Training stops after max_iter iterations, or after max_attempt iterations without a better validation score.
    max_iter: int = 200
    max_attempt: int = 100
    # Minimum log-likelihood gain per validation row over the last CONVERGENCE_WINDOW iterations; 0 disables the check.
    tolerance: float = 0.03
    kmeans_passes: int = 6
    # Minimum number of validation rows for width calibration. With fewer, calibration is skipped with a warning.
    calibration_rows: int = 30
    # Expected fraction of outlier labels. Training downweights these rows.
    outlier_share: float = 0.02

    def __post_init__(self) -> None:
        super().__post_init__()
        self.require_per_band("replace_error_vals")
        if self.gpz_method not in METHODS or self.csl_method not in WEIGHTINGS:
            raise ValueError(
                f"gpz_method must be one of {METHODS}, and csl_method one of {WEIGHTINGS}"
            )

    def features(self, photometry: Photometry) -> list[str]:
        """Return SQL expressions for the six magnitudes and their errors (log errors if ``log_errors`` is set)."""
        errors = photometry.filled_errors(self.replace_error_vals)
        return photometry.filled_mags() + [
            f"ln({error})" if self.log_errors else f"least({error}, 99D)"
            for error in errors
        ]


class GaussianProcessModel(RedshiftModel):
    """Predicts a Gaussian for each object, whose variance is the model variance plus the noise variance."""

    algorithm = "gaussian"
    settings_type = GaussianProcessSettings
    results = "gauss_mean double, gauss_std double, zmode double"
    point_estimate = "gauss_mean"
    chunk_rows = 768

    def features(self, photometry: Photometry) -> list[str]:
        return self.settings.features(photometry)

    def scorer(self) -> Scorer:
        state = self.state
        zmin = self.settings.zmin
        zmax = self.settings.zmax

        def score(features: np.ndarray) -> dict[str, np.ndarray]:
            mean, std = _predict(_standardize_features(features, state), state)
            return {
                "gauss_mean": mean,
                "gauss_std": state["width_scale"] * std,
                "zmode": np.clip(mean, zmin, zmax),
            }

        return score


class GaussianProcessEstimator(RedshiftEstimator):
    """Fits the basis functions and noise model, keeping the iteration with the best validation score."""

    model_type = GaussianProcessModel

    def _fit(self, dataset: DataFrame) -> GaussianProcessModel:
        settings, schema = self.settings, dataset.schema
        labelled_df = dataset.filter(settings.labelled(schema))
        features = settings.features(settings.photometry(schema))
        train_condition = is_training(
            settings.identity(schema), settings.trainfrac, settings.seed
        )
        with training_set(
            labelled_df,
            features=features,
            redshift=settings.redshift(schema),
            trains=train_condition,
        ) as training:
            scaler = _fit_scaler(training, settings.pca_decorrelate)
            sample_weight_fn = _make_sample_weight_fn(training, settings)

            def prepare_block(block: Block) -> Block:
                # Sort validation rows last so that most chunks hold only training rows or only validation rows.
                order = np.argsort(-block["trains"], kind="stable")
                is_train, row_weight, redshift = (
                    block[name][order] for name in ("trains", "weight", "redshift")
                )
                return {
                    "features": None,
                    "trains": None,
                    "inputs": np.column_stack(
                        [np.ones(len(order)), block["features"][order]]
                    ),
                    "redshift": redshift,
                    "weight": is_train * row_weight * sample_weight_fn(redshift),
                    "validates": (1 - is_train) * row_weight,
                }

            training.extend(
                lambda block: {
                    "features": _standardize_features(block["features"], scaler)[:, 1:]
                }
            )
            directions = np.random.default_rng(settings.seed).normal(
                size=(settings.n_basis, len(features))
            )
            initial = _initialize_parameters(
                *fit_kmeans(training, "features", directions, settings.kmeans_passes),
                settings,
            )
            training.extend(prepare_block)
            fitted = _optimize(training, initial, settings)
            width_scale = _calibrate_width_scale(
                training, fitted, settings.calibration_rows
            )
            return GaussianProcessModel(
                settings, scaler | fitted | {"width_scale": width_scale}
            )


def _standardize_features(features: np.ndarray, scaler: Parameters) -> np.ndarray:
    """Standardize and clip the features, and prepend an intercept column."""
    scaled = np.clip(
        (features - scaler["shift"]) @ scaler["rotation"],
        -FEATURE_CLIP_LIMIT,
        FEATURE_CLIP_LIMIT,
    )
    return np.column_stack([np.ones(len(features)), scaled])


def _products(inputs: np.ndarray) -> np.ndarray:
    """Return all pairwise products of the inputs. Each basis function's exponent is linear in these terms."""
    row_idx, col_idx = np.triu_indices(inputs.shape[1])
    columns = np.ascontiguousarray(inputs.T)
    return (columns[row_idx] * columns[col_idx]).T


def _affine_maps(parameters: Parameters) -> np.ndarray:
    """Return one matrix per basis function that maps inputs to their scaled offsets from its centre."""
    metrics = parameters["metrics"]
    return np.concatenate(
        [-metrics @ parameters["centres"][:, :, None], metrics], axis=2
    )


def _exponent_coefficients(parameters: Parameters) -> np.ndarray:
    maps = _affine_maps(parameters)
    row_idx, col_idx = np.triu_indices(maps.shape[2])
    return (
        (maps.transpose(0, 2, 1) @ maps)[:, row_idx, col_idx]
        * np.where(row_idx == col_idx, -0.5, -1.0)
    ).T


def _evaluate_bases(products: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(products @ coefficients, -100.0))


def _design_matrix(bases: np.ndarray, inputs: np.ndarray, n_columns: int) -> np.ndarray:
    return np.hstack([bases, inputs[:, : n_columns - bases.shape[1]]])


def _log_precision(bases: np.ndarray, parameters: Parameters) -> np.ndarray:
    return np.clip(
        bases @ parameters["noise"] + parameters["noise_level"], *LOG_PRECISION_RANGE
    )


def _predict(
    inputs: np.ndarray, parameters: Parameters
) -> tuple[np.ndarray, np.ndarray]:
    bases = _evaluate_bases(_products(inputs), _exponent_coefficients(parameters))
    design = _design_matrix(bases, inputs, len(parameters["weights"]))
    model_variance = np.einsum("ij,ij->i", design @ parameters["covariance"], design)
    return design @ parameters["weights"], np.sqrt(
        model_variance + np.exp(-_log_precision(bases, parameters))
    )


def _calibrate_width_scale(
    training: TrainingSet, parameters: Parameters, min_rows: int
) -> np.ndarray:
    """Return the scale factor for predicted standard deviations that gives nominal one-sigma validation coverage."""
    factors = np.geomspace(0.1, 10, 461)

    def build_residual_histogram(block: Block) -> list[np.ndarray]:
        mean, std = _predict(block["inputs"], parameters)
        factor_idx = np.searchsorted(
            factors[:-1], np.abs(block["redshift"] - mean) / std
        )
        return [np.bincount(factor_idx, block["validates"], len(factors))]

    cumulative_counts = np.cumsum(training.total(build_residual_histogram)[0])
    if cumulative_counts[-1] < max(min_rows, 1):
        log.warning(
            "The widths stay uncalibrated, since there are only %d validation rows",
            cumulative_counts[-1],
        )
        return np.ones(())
    return factors[
        np.searchsorted(cumulative_counts, ONE_SIGMA_COVERAGE * cumulative_counts[-1])
    ]


def _fit_scaler(training: TrainingSet, decorrelate: bool) -> Parameters:
    mean, covariance = feature_moments(training)
    variances, axes = (
        np.linalg.eigh(covariance)
        if decorrelate
        else (np.diag(covariance), np.eye(len(mean)))
    )
    return {"shift": mean, "rotation": axes / np.sqrt(np.maximum(variances, 1e-6))}


def _make_sample_weight_fn(
    training: TrainingSet, settings: GaussianProcessSettings
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps training redshifts to sample weights."""
    if settings.csl_method == "normal":
        return np.ones_like
    if settings.csl_method == "normalized":
        return lambda redshift: (1 + redshift) ** -2.0
    edges = np.arange(settings.zmin, settings.zmax, settings.csl_binwidth)[1:]
    (counts,) = training.total(
        lambda block: [
            np.bincount(
                np.digitize(block["redshift"], edges), block["weight"], len(edges) + 1
            )
        ]
    )
    bin_weights = counts.sum() / np.maximum(counts * np.count_nonzero(counts), 1)
    return lambda redshift: bin_weights[np.digitize(redshift, edges)]


def _initialize_parameters(
    cluster_weights: np.ndarray,
    centres: np.ndarray,
    scatters: np.ndarray,
    settings: GaussianProcessSettings,
) -> Parameters:
    """Initialize one basis function per cluster.

    Cluster covariances are regularized with a few pseudo-observations that have the spread of the full sample,
    so they are well defined even for empty clusters.
    """
    (n_basis, n_inputs), method = centres.shape, settings.gpz_method
    covariances = (scatters + (n_inputs + 1) * np.eye(n_inputs)) / (
        cluster_weights + n_inputs + 1
    )[:, None, None]
    variances, axes = np.linalg.eigh(_constrain_matrices(covariances, method))
    metrics = (
        axes
        * np.sqrt(2 * INITIAL_BASIS_DECAY / n_inputs / variances)[:, None, :]
        @ axes.transpose(0, 2, 1)
    )
    n_weights = n_basis + 1 + (n_inputs if settings.learn_jointly else 0)
    return {
        "centres": centres,
        "metrics": _constrain_matrices(metrics, method),
        "noise": np.zeros(n_basis),
        "noise_level": np.array([-2 * np.log((settings.zmax - settings.zmin) / 10)]),
        "weights": np.eye(n_weights)[n_basis] * (settings.zmin + settings.zmax) / 2,
        "covariance": np.zeros((n_weights, n_weights)),
    }


def _constrain_matrices(matrices: np.ndarray, method: str) -> np.ndarray:
    """Project the per-basis matrices onto the structure that ``method`` allows."""
    identity = np.eye(matrices.shape[1])
    if method[0] == "G":
        matrices = np.broadcast_to(matrices.mean(axis=0), matrices.shape)
    if method[1] == "L":
        return (
            np.trace(matrices, axis1=1, axis2=2)[:, None, None]
            * identity
            / len(identity)
        )
    return matrices * identity if method[1] == "D" else matrices


class _SufficientStats(NamedTuple):
    """Statistics aggregated in one pass. Gradients and curvatures refer to ``fit``, the bound's training data term."""

    validation_rows: float
    validation: float
    fit: float = 0.0
    # Normal equations for the mean weights.
    gram: np.ndarray | float = 0.0
    target: np.ndarray | float = 0.0
    # Per basis function: the gradient for its exponent, and the input moments weighted by the curvature in that exponent.
    by_product: np.ndarray | float = 0.0
    sensitivities: np.ndarray | float = 0.0
    # Gradient and curvature for the noise weights, with the noise level as the last entry.
    by_noise: np.ndarray | float = 0.0
    noise_curvature: np.ndarray | float = 0.0


def _compute_block_stats(
    parameters: Parameters, outlier_density: float, block: Block
) -> _SufficientStats:
    products = _products(block["inputs"])
    bases = _evaluate_bases(products, _exponent_coefficients(parameters))
    n_basis = bases.shape[1]
    design = _design_matrix(bases, block["inputs"], len(parameters["weights"]))
    design_cov = design @ parameters["covariance"]
    model_variance = np.einsum("ij,ij->i", design_cov, design)
    precision = np.exp(_log_precision(bases, parameters))
    residual = block["redshift"] - design @ parameters["weights"]

    variance = model_variance + 1 / precision
    likelihood = np.exp(np.maximum(-0.5 * residual**2 / variance, -600)) / np.sqrt(
        2 * np.pi * variance
    )
    validation_stats = block["validates"].sum(), block["validates"] @ np.log(
        likelihood + outlier_density
    )
    if block["validates"].all() and block["validates"].any():
        return _SufficientStats(*validation_stats)
    scaled_sq_error = precision * (residual**2 + model_variance)
    inlier_density = np.exp(np.maximum(-0.5 * scaled_sq_error, -600)) * np.sqrt(
        precision / (2 * np.pi)
    )
    inlier_weight = (
        block["weight"] * inlier_density / (inlier_density + outlier_density)
    )

    weights = parameters["weights"][:n_basis]
    noise = parameters["noise"]
    weighted_precision = inlier_weight * precision
    weighted_design = design * weighted_precision[:, None]
    noise_design = design[:, : n_basis + 1]
    grad_log_precision = 0.5 * inlier_weight * (1 - scaled_sq_error)
    grad_bases = np.column_stack(
        [weighted_precision * residual, grad_log_precision]
    ) @ np.vstack([weights, noise])
    grad_bases -= weighted_precision[:, None] * design_cov[:, :n_basis]
    second_moments = np.vstack(
        [weights**2 + np.diag(parameters["covariance"])[:n_basis], noise**2]
    )
    return _SufficientStats(
        *validation_stats,
        fit=block["weight"] @ np.log(inlier_density + outlier_density),
        gram=weighted_design.T @ design,
        target=block["redshift"] @ weighted_design,
        by_product=(grad_bases * bases).T @ products,
        sensitivities=(
            np.column_stack([weighted_precision, inlier_weight / 2])
            @ second_moments
            * bases**2
        ).T
        @ products,
        by_noise=grad_log_precision @ noise_design,
        noise_curvature=noise_design.T * (inlier_weight / 2) @ noise_design,
    )


def _evaluate_lower_bound(
    present: Parameters, initial: Parameters, sums: _SufficientStats, method: str
) -> tuple[float, Parameters]:
    """Return the lower bound, including prior terms, and its gradients under the constraints of ``method``."""
    grad_maps = -_affine_maps(present) @ _symmetric_from_triu(sums.by_product)
    metrics = present["metrics"]
    gradients = {
        "weights": sums.target - sums.gram @ present["weights"],
        "noise": sums.by_noise[:-1],
        "noise_level": sums.by_noise[-1:],
        "metrics": _constrain_matrices(
            grad_maps[:, :, 1:] - grad_maps[:, :, :1] * present["centres"][:, None, :],
            method,
        ),
        "centres": -(metrics.transpose(0, 2, 1) @ grad_maps[:, :, :1])[:, :, 0],
    }
    covariance = present["covariance"]
    lower_bound = (
        sums.fit
        + (
            np.linalg.slogdet(covariance)[1]
            - PRIOR_PRECISION["weights"] * np.trace(covariance)
        )
        / 2
    )
    for name, precision in PRIOR_PRECISION.items():
        deviation = present[name] - (0 if name == "weights" else initial[name])
        lower_bound, gradients[name] = (
            lower_bound - precision / 2 * np.sum(deviation**2),
            gradients[name] - precision * deviation,
        )
    return lower_bound, gradients


def _precondition_gradient(
    present: Parameters,
    sums: _SufficientStats,
    settings: GaussianProcessSettings,
    gradient: np.ndarray,
) -> np.ndarray:
    """Apply the inverse Gauss-Newton curvature: the full matrix for each set of weights, the diagonal for metrics and centres."""
    gradients = _unflatten_parameters(gradient, present)
    metrics = present["metrics"]
    moments = _symmetric_from_triu(sums.sensitivities)
    offset_maps = _affine_maps(present | {"metrics": _identity_like(metrics)})
    offset_moments = offset_maps @ moments @ offset_maps.transpose(0, 2, 1)
    scaled_moments = metrics @ offset_moments @ metrics.transpose(0, 2, 1)
    metric_curvature = np.einsum("jaa,jbb->jab", scaled_moments, offset_moments) / (
        moments[:, :1, :1] + 1e-9
    )
    centre_curvature = np.einsum("jab,jac,jcb->jb", metrics, scaled_moments, metrics)
    trainable = slice(0 if settings.hetero_noise else -1, None)
    noise_step = np.zeros(len(sums.by_noise))
    noise_curvature = (sums.noise_curvature + np.eye(len(noise_step)))[
        trainable, trainable
    ]
    noise_step[trainable] = np.linalg.solve(
        noise_curvature,
        np.append(gradients["noise"], gradients["noise_level"])[trainable],
    )
    return _flatten_parameters(
        {
            "weights": _posterior_covariance(sums) @ gradients["weights"],
            "noise": noise_step[:-1],
            "noise_level": noise_step[-1:],
            "metrics": gradients["metrics"]
            / (
                _constrain_matrices(metric_curvature, settings.gpz_method)
                + PRIOR_PRECISION["metrics"]
            ),
            "centres": gradients["centres"] / (centre_curvature + 1),
        }
    )


def _optimize(
    training: TrainingSet, initial: Parameters, settings: GaussianProcessSettings
) -> Parameters:
    """Maximize the lower bound and return the parameters with the best validation score.

    The first pass only solves for the mean weights, because the initial weights cannot identify outlier labels.
    """

    def aggregate_stats(
        parameters: Parameters, outlier_fraction: float
    ) -> _SufficientStats:
        stats_fn = partial(
            _compute_block_stats,
            parameters,
            outlier_fraction / (settings.zmax - settings.zmin),
        )
        return _SufficientStats(*training.total(stats_fn, chunk_rows=1_536))

    sums = aggregate_stats(initial, 0.0)
    covariance = _posterior_covariance(sums)
    best = initial | {"weights": covariance @ sums.target, "covariance": covariance}
    optimizer = QuasiNewtonOptimizer(_flatten_parameters(best))
    best_scores = [-np.inf]
    while len(best_scores) < settings.max_iter:
        current = _unflatten_parameters(optimizer.point, initial) | {
            "covariance": covariance
        }
        sums = aggregate_stats(current, settings.outlier_share)
        best = current if sums.validation >= best_scores[-1] else best
        best_scores.append(max(best_scores[-1], sums.validation))
        recent_gain = (
            best_scores[-1]
            - best_scores[max(len(best_scores) - 1 - CONVERGENCE_WINDOW, 0)]
        )
        if (
            best_scores.count(best_scores[-1]) > settings.max_attempt
            or recent_gain < settings.tolerance * sums.validation_rows
        ):
            break
        lower_bound, gradients = _evaluate_lower_bound(
            current, initial, sums, settings.gpz_method
        )
        if optimizer.report(
            lower_bound,
            _flatten_parameters(gradients),
            partial(_precondition_gradient, current, sums, settings),
        ):
            covariance = _posterior_covariance(sums)
    return best | {
        "validation_score": np.array(best_scores[-1]),
        "iterations": np.array(len(best_scores)),
    }


def _posterior_covariance(sums: _SufficientStats) -> np.ndarray:
    return np.linalg.inv(
        sums.gram + PRIOR_PRECISION["weights"] * np.eye(len(sums.gram))
    )


def _symmetric_from_triu(triu_values: np.ndarray) -> np.ndarray:
    """Build one symmetric matrix per basis function from its flattened upper triangle."""
    size = int(np.sqrt(2 * triu_values.shape[1]))
    (row_idx, col_idx), matrices = np.triu_indices(size), np.zeros(
        (len(triu_values), size, size)
    )
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = triu_values
    return matrices


def _identity_like(matrices: np.ndarray) -> np.ndarray:
    return np.broadcast_to(np.eye(matrices.shape[1]), matrices.shape)


def _flatten_parameters(parameters: Parameters) -> np.ndarray:
    return np.concatenate([np.ravel(parameters[name]) for name in PRIOR_PRECISION])


def _unflatten_parameters(values: np.ndarray, template: Parameters) -> Parameters:
    parts = np.split(
        values, np.cumsum([template[name].size for name in PRIOR_PRECISION])
    )
    return {
        name: part.reshape(template[name].shape)
        for name, part in zip(PRIOR_PRECISION, parts)
    }
