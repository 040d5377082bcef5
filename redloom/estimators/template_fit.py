"""Bayesian fitting of galaxy templates (after Benitez 2000).

An object's redshift density is the sum over templates of prior * exp(-chi2 / 2), where chi2 compares
its fluxes with the template's at each redshift, at the best-fit amplitude. The model fluxes are a small
static table shipped with each task, so comparing every object with every model needs no join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redloom.bands import BANDS
from redloom.estimators import model_fluxes, template_prior
from redloom.estimators.base import (
    RedshiftEstimator,
    RedshiftModel,
    Scorer,
    compute_point_estimates,
)
from redloom.estimators.persistence import State
from redloom.estimators.settings import Settings
from redloom.estimators.training import Block, training_set
from redloom.functions.expressions import double
from redloom.grid import (
    gaussian_kernel,
    rebinning_matrix,
    stepped_grid,
    trapezoid_weights,
    normalize_densities,
)
from redloom.operators.features import ERROR_FLOOR, ZERO_POINT_ERROR, Photometry
from redloom.operators.templates import template_fluxes
from redloom.sources.type_files import join_types

# A single band fits any model exactly, so a fit requires at least two.
MIN_BANDS = 2
# Exponents are clipped to this minimum, where exp is still fast and its result is negligible.
MIN_EXPONENT = -600.0
# Models this far below the maximum log-likelihood contribute less than double precision can represent.
LOG_LIKELIHOOD_CUTOFF = 45.0


@dataclass(frozen=True)
class FitSettings(Settings):
    """Settings for converting magnitudes to weighted fluxes, shared by all template algorithms."""

    mag_err_min: float = ERROR_FLOOR
    zp_errors: tuple[float, ...] = (ZERO_POINT_ERROR,) * len(BANDS)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.require_per_band("zp_errors")

    def fluxes_and_weights(self, photometry: Photometry) -> list[str]:
        """Return SQL expressions for the six fluxes, followed by their six weights."""
        return photometry.fit_fluxes() + photometry.fit_weights(
            self.mag_err_min, self.zp_errors
        )


@dataclass(frozen=True)
class TemplateSettings(FitSettings):
    """Settings for template selection, prior training and density post-processing."""

    # Galaxy templates to use, by name or curve_id. Defaults to all templates, ordered by ID.
    templates: tuple[str | int, ...] = ()
    # Whether to apply intergalactic hydrogen absorption to the templates. Also accepts 'yes' or 'no'.
    madau_flag: bool | str = False
    # Redshift step for template fitting, or 0 to use the output grid. With a different step, each output grid point
    # gets the local mean of the fitted density, while zmode, z_mean and peak still come from the fitted density.
    dz: float = 0.0
    no_prior: bool = False
    # Density values below this fraction of the peak are set to 0.
    p_min: float = 0.005
    # Width in redshift of the Gaussian smoothing kernel, or 0 to disable smoothing.
    gauss_kernel: float = 0.0
    # The prior's pivot magnitude, training magnitude range and initial parameter values.
    m0: float = 20.0
    mmin: float = 18.0
    mmax: float = 29.0
    init_kt: float = 0.3
    init_zo: float = 0.4
    init_alpha: float = 1.8
    init_km: float = 0.1
    max_prior_steps: int = 100
    # Number of templates of each type, in template order. Overrides the curves' sed_type.
    nt_array: tuple[int, ...] = ()
    # Galaxy type column of the training set. If absent, each row gets the type of its best-fit template.
    type_col: str = "sed_type"
    # File with one type per training row, in row order. Overrides the type column.
    type_file: str = ""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.madau_flag not in (True, False, "yes", "no"):
            raise ValueError(f"madau_flag must be yes or no, not {self.madau_flag!r}")
        object.__setattr__(self, "madau_flag", self.madau_flag in (True, "yes"))
        if not self.dz >= 0:
            raise ValueError(f"dz must not be negative, but is {self.dz}")

    @property
    def fit_grid(self) -> np.ndarray:
        """The redshifts at which templates are fitted."""
        grid = stepped_grid(self.zmin, self.zmax, self.dz) if self.dz else self.grid
        return (
            self.grid
            if len(grid) == self.nzbins
            and np.allclose(grid, self.grid, rtol=0, atol=1e-9)
            else grid
        )

    def nearest_model(self, schema: StructType) -> str:
        """Return a SQL expression for the index of the nearest ``fit_grid`` point, analogous to ``nearest_point``."""
        if not self.dz:
            return self.nearest_point(schema)
        redshift = self.redshift(schema)
        grid = self.fit_grid
        index_expr = (
            f"floor(({redshift} - {double(self.zmin)}) / {double(self.dz)} + 0.5D)"
        )
        return f"if({redshift} < {double(grid[-2:].mean())}, {index_expr}, {len(grid) - 1})"

    @property
    def template_options(self) -> tuple:
        """The settings that, together with the curves, determine the model fluxes and their types."""
        return tuple(self.fit_grid), self.templates, self.madau_flag, self.nt_array

    def faintness(self, photometry: Photometry) -> str:
        """Return a SQL expression for the reference magnitude minus the pivot magnitude, floored at 0."""
        return f"greatest({photometry.reference_mag()} - {double(self.m0)}, 0D)"


class ModelGrid:
    """Model fluxes arranged so that fitting a batch of objects to every model takes two matrix products."""

    def __init__(self, fluxes: np.ndarray, dtype: type = np.float64):
        fluxes = fluxes.reshape(-1, len(BANDS))
        self._fluxes = np.ascontiguousarray(
            (fluxes / fluxes.max(axis=1, keepdims=True)).T, dtype=dtype
        )
        self._squares = 2 * self._fluxes**2

    def log_likelihoods(
        self, weighted_fluxes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return (``zero_flux_chi2`` - chi2) / 2 at the best-fit amplitude for each object and model."""
        log_likelihoods = weighted_fluxes @ self._fluxes
        log_likelihoods *= log_likelihoods
        log_likelihoods /= weights @ self._squares
        return log_likelihoods


def prepare_fit_inputs(features: np.ndarray) -> np.ndarray:
    """Return the weighted fluxes and weights for ``log_likelihoods``, scaled to a maximum weight of 1.

    The scaling does not affect the fit. An object whose weights are all zero fits every model equally well.
    """
    fluxes = features[:, : len(BANDS)]
    weights = features[:, len(BANDS) : 2 * len(BANDS)]
    max_weight = weights.max(axis=1, keepdims=True)
    scale = np.where(max_weight > 0, max_weight, 1.0)
    return np.array(
        [fluxes * weights / np.sqrt(scale), weights / scale + (max_weight == 0)]
    )


def zero_flux_chi2(features: np.ndarray) -> np.ndarray:
    """Return each object's chi2 against a zero-flux model."""
    return (
        features[:, : len(BANDS)] ** 2 * features[:, len(BANDS) : 2 * len(BANDS)]
    ).sum(axis=1)


def best_template_at_redshift(
    fluxes: np.ndarray, weights: np.ndarray, models: np.ndarray, z_indices: np.ndarray
) -> tuple:
    """Return each row's minimum-chi2 template at its known redshift grid index, and the best-fit fluxes.

    Ties resolve to the first template.
    """
    best_idx = np.zeros(len(z_indices), int)
    best_gain = np.full(len(z_indices), -1.0)
    fitted_fluxes = fluxes.copy()
    for template_idx, fluxes_by_redshift in enumerate(models):
        model = fluxes_by_redshift[z_indices]
        dot_product = (weights * fluxes * model).sum(axis=1)
        norm = (weights * model**2).sum(axis=1)
        amplitude = np.divide(
            dot_product, norm, out=np.zeros_like(norm), where=norm > 0
        )
        is_better = (amplitude * dot_product > best_gain) & (norm > 0)
        best_idx[is_better], best_gain[is_better] = (
            template_idx,
            (amplitude * dot_product)[is_better],
        )
        fitted_fluxes[is_better] = (amplitude[:, None] * model)[is_better]
    return best_idx, fitted_fluxes


class TemplateModel(RedshiftModel):
    """Redshift model holding the galaxy template fluxes on the grid, the template types and a prior."""

    algorithm = "template"
    settings_type = TemplateSettings
    chunk_rows = 96

    def can_score(self, photometry: Photometry) -> str:
        return f"{photometry.measured_bands()} >= {MIN_BANDS}"

    def features(self, photometry: Photometry) -> list[str]:
        return [
            *self.settings.fluxes_and_weights(photometry),
            self.settings.faintness(photometry),
        ]

    def scorer(self) -> Scorer:
        settings = self.settings
        types = self.state["types"]
        grid = settings.fit_grid
        p_min = settings.p_min
        models = ModelGrid(self.state["fluxes"])
        weights = trapezoid_weights(grid)
        prior = None if settings.no_prior else self.state["prior"]
        smoothing = (
            gaussian_kernel(grid, grid, settings.gauss_kernel)
            if settings.gauss_kernel > 0
            else None
        )
        rebinning = (
            None
            if np.array_equal(grid, settings.grid)
            else rebinning_matrix(grid, settings.grid)
        )
        log_type_counts = np.log(
            np.maximum(np.bincount(types, minlength=len(self.state["prior"])), 1)
        )[:, None]
        # Skip grid points whose largest term is more than this below the object's maximum:
        # they would be zeroed by p_min or be negligible.
        cutoff = (
            np.log(2 * len(types) / p_min)
            if p_min > 0 and smoothing is None
            else LOG_LIKELIHOOD_CUTOFF
        )

        def score(features: np.ndarray) -> dict[str, np.ndarray]:
            log_terms = models.log_likelihoods(*prepare_fit_inputs(features)).reshape(
                len(features), len(types), len(grid)
            )
            if prior is not None:
                log_terms += (
                    template_prior.log_prior(prior, features[:, -1], grid)
                    - log_type_counts
                ).take(types, axis=1)
            max_per_redshift = log_terms.max(axis=1)
            max_per_object = max_per_redshift.max(axis=1, keepdims=True)
            rows, z_indices = np.nonzero(max_per_redshift >= max_per_object - cutoff)
            # Subtract the maximum so the density does not underflow, even for an object that fits no template.
            shifted_terms = np.maximum(
                log_terms[rows, :, z_indices] - max_per_object[rows], MIN_EXPONENT
            )
            densities = np.zeros_like(max_per_redshift)
            densities[rows, z_indices] = np.exp(shifted_terms).sum(axis=1)
            if smoothing is not None:
                densities = densities @ smoothing
            densities[densities < p_min * densities.max(axis=1, keepdims=True)] = 0
            densities = normalize_densities(densities, weights)
            if rebinning is None:
                return {"yvals": densities}
            return compute_point_estimates(densities, grid) | {
                "yvals": densities @ rebinning
            }

        return score

    def configured(
        self, overrides: Mapping[str, Any], cache: str | None = None
    ) -> Self:
        settings = self.settings.updated(overrides)
        state = self.state
        if settings.template_options != self.settings.template_options:
            state = state | _build_templates(
                SparkSession.active().createDataFrame(state["curves"]), settings, cache
            )
        return type(self)(settings, state)

    def prior_table(self) -> pa.Table:
        """Return the prior parameters and training row count (``objects``) for each ``sed_type``."""
        types = np.arange(len(self.state["prior"]), dtype=np.int32)
        parameters = {
            name: pa.array(values, mask=(types == types[-1]) & (name in ("fo", "kt")))
            for name, values in zip(
                template_prior.PRIOR_PARAMETERS, self.state["prior"].T
            )
        }
        return pa.table(
            {"sed_type": types, "objects": self.state["objects"], **parameters}
        )


class TemplateEstimator(RedshiftEstimator):
    """Estimator that fits the prior for a fixed set of templates."""

    model_type = TemplateModel

    def untrained(self) -> TemplateModel:
        """Return a model whose prior uses the initial parameter values."""
        settings = self.settings
        state = _build_templates(self.curves, settings, self.cache)
        n_types = state["types"].max() + 1
        init_params = (
            settings.init_kt,
            settings.init_zo,
            settings.init_km,
            settings.init_alpha,
        )
        state |= {
            "prior": template_prior.initial_prior(n_types, *init_params),
            "objects": np.zeros(n_types, np.int64),
        }
        return TemplateModel(settings, state)

    def _fit(self, dataset: DataFrame) -> TemplateModel:
        if self.settings.type_file:
            dataset = join_types(
                dataset, self.settings.type_file, self.settings.type_col
            )
        settings, schema = self.settings, dataset.schema
        photometry = settings.photometry(schema)
        redshift = settings.redshift(schema)
        state = self.untrained().state
        in_range = f"{photometry.mags[photometry.reference]} BETWEEN {double(settings.mmin)} AND {double(settings.mmax)}"
        train_df = dataset.filter(
            f"{settings.labelled(schema)} AND {redshift} > 0 AND {in_range}"
        )
        columns = {"faintness": settings.faintness(photometry), "redshift": redshift}
        if type_col := next(
            iter(settings.find_all(schema, [settings.type_col]).values()), None
        ):
            train_df, columns["type"] = (
                train_df.filter(f"{type_col} BETWEEN 0 AND {len(state['prior']) - 1}"),
                type_col,
            )
        else:
            columns |= {
                "photometry": settings.fluxes_and_weights(photometry),
                "point": settings.nearest_model(schema),
            }
        models, types = state["fluxes"], state["types"]

        def classify(block: Block) -> Block:
            best_idx, _ = best_template_at_redshift(
                *np.hsplit(block["photometry"], 2), models, block["point"].astype(int)
            )
            return {"type": types[best_idx]}

        with training_set(train_df, **columns) as training:
            if not type_col:
                training.extend(classify)
            prior, type_counts = template_prior.fit_prior(
                training, state["prior"], settings.max_prior_steps
            )
        return TemplateModel(settings, state | {"prior": prior, "objects": type_counts})


def _build_templates(
    curves_df: DataFrame | None, settings: TemplateSettings, cache: str | None
) -> State:
    curves_table = model_fluxes.collect_curves(curves_df)
    grid = settings.fit_grid
    template_ids = _resolve_template_ids(curves_table, settings.templates)
    selected_df = curves_df.filter(
        (curves_df.kind == "filter") | curves_df.curve_id.isin(template_ids)
    )
    selected_table = curves_table.filter(
        (pc.field("kind") == "filter") | pc.field("curve_id").isin(template_ids)
    )
    fluxes = model_fluxes.collect_fluxes(
        template_fluxes, selected_df, selected_table, cache, grid, settings.madau_flag
    )
    rows, matrix = model_fluxes.flux_matrix(fluxes, "galaxy", ["curve_id", "bin"])
    order = np.argsort(np.argsort(template_ids))
    types = rows["sed_type"].to_numpy()[:: len(grid)][order]
    if settings.nt_array:
        if sum(settings.nt_array) != len(types):
            raise ValueError(
                f"nt_array {settings.nt_array} does not add up to the {len(types)} galaxy templates"
            )
        types = np.repeat(np.arange(len(settings.nt_array)), settings.nt_array)
    return {
        "curves": curves_table,
        "types": types,
        "fluxes": matrix.reshape(len(types), len(grid), len(BANDS))[order],
    }


def _resolve_template_ids(curves: pa.Table, names: Sequence[str | int]) -> list[int]:
    """Resolve template names or IDs to galaxy curve IDs in the given order, defaulting to all galaxy curves."""
    galaxies = (
        curves.filter(pc.field("kind") == "galaxy")
        .select(["curve_id", "curve_name"])
        .to_pylist()
    )
    ids_by_name = {
        name: [curve["curve_id"] for curve in galaxies if name in curve.values()]
        for name in names
    }
    if unknown := [str(name) for name, ids in ids_by_name.items() if not ids]:
        raise ValueError(
            f"The spectral curves have no galaxy template {', '.join(unknown)}"
        )
    return list(dict.fromkeys(chain(*ids_by_name.values()))) or [
        curve["curve_id"] for curve in galaxies
    ]
