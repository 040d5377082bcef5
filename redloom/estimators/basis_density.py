"""The default estimator: a cosine series with boosted-tree coefficients (after Izbicki & Lee 2017).

The coefficient of a basis function in an object's density is the expected value of that function
at the object's redshift. Regressing the basis functions on the photometry with squared-error loss therefore
estimates the density. All coefficients share the same multi-output trees, which store one vector per leaf.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from redloom.estimators.base import (
    DENSITY_RESULTS,
    RedshiftEstimator,
    RedshiftModel,
    Scorer,
)
from redloom.estimators.boosting import BoostingOptions, fit_boosted_trees, predict
from redloom.estimators.persistence import State
from redloom.estimators.settings import Settings
from redloom.estimators.training import Block, TrainingSet, training_set
from redloom.grid import density_losses, trapezoid_weights, normalize_densities
from redloom.operators.features import Photometry, is_training
from redloom.series import (
    SeriesSpec,
    compute_bump_masses,
    clip_negative,
    evaluate_cosine_basis,
    remove_bumps,
    sharpen,
)

# Output column for each density representation (grid values or series coefficients) and its conventional alias.
REPRESENTATIONS = {
    "grid": "yvals",
    "interp": "yvals",
    "series": "coefficients",
    "flexzboost": "coefficients",
}


@dataclass(frozen=True)
class BasisSettings(Settings):
    """Settings for the series, its regression, and the hyperparameter search space."""

    trainfrac: float = 0.75
    seed: int = 1138
    # Whether the final trees are fitted on all rows or only on the training split.
    retrain_full: bool = True
    max_basis: int = 35
    basis_system: str = "cosine"
    # Overrides for any fields of ``BoostingOptions``.
    regression_params: dict = field(default_factory=dict)
    # Candidate mass thresholds. Isolated bumps in a density with less mass than the threshold are removed.
    bumpmin: float = 0.02
    bumpmax: float = 0.35
    nbump: int = 20
    # Candidate exponents. A density is sharpened by raising it to a power.
    sharpmin: float = 0.7
    sharpmax: float = 2.1
    nsharp: int = 15
    # Output 'grid' values or 'series' coefficients. Coefficients take a ninth of the space and work with any grid.
    qp_representation: str = "grid"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.basis_system != "cosine":
            raise ValueError("Only the cosine basis is available")
        if self.qp_representation not in REPRESENTATIONS:
            raise ValueError(
                f"qp_representation must be one of {list(REPRESENTATIONS)}, not {self.qp_representation}"
            )
        known = [option.name for option in fields(BoostingOptions)]
        if unknown := set(self.regression_params) - set(known):
            raise ValueError(
                f"Unknown regression_params {sorted(unknown)}; choose from {known}"
            )
        BoostingOptions(**self.regression_params)


class BasisModel(RedshiftModel):
    """Boosted trees that predict the coefficients, plus a validation loss table marking the chosen hyperparameters."""

    algorithm = "basis"
    settings_type = BasisSettings
    chunk_rows = 384

    @property
    def results(self) -> str:
        return DENSITY_RESULTS.replace(
            "yvals", REPRESENTATIONS[self.settings.qp_representation]
        )

    @property
    def series(self) -> SeriesSpec:
        """The tuned parameters for converting coefficients to densities."""
        best_params = {
            row["stage"]: row["setting"]
            for row in self.state["tuning"].to_pylist()
            if row["chosen"]
        }
        return SeriesSpec(
            *self.state["domain"].tolist(),
            int(best_params["basis"]),
            best_params["bump"],
            best_params["sharpen"],
        )

    def file_properties(self) -> dict[str, str]:
        return super().file_properties() | (
            {"series": self.series.to_json()} if "coefficients" in self.results else {}
        )

    def features(self, photometry: Photometry) -> list[str]:
        return _feature_expressions(photometry)

    def scorer(self) -> Scorer:
        series, grid = self.series, self.settings.grid
        trees = {name: self.state[name] for name in ("edges", "nodes", "roots")}
        trees |= {
            name: np.ascontiguousarray(self.state[name][..., : series.length])
            for name in ("mean", "values")
        }

        def score(features: np.ndarray) -> dict[str, np.ndarray]:
            coefficients = predict(trees, features)
            return {
                "coefficients": coefficients,
                "yvals": series.densities(coefficients, grid),
            }

        return score


class BasisEstimator(RedshiftEstimator):
    """Tunes boosting rounds, series length, bump threshold and sharpening on held-out rows and fits the final trees."""

    model_type = BasisModel

    def tune(self, dataset: DataFrame) -> pa.Table:
        """Return the validation ``loss`` per ``stage`` and ``candidate``, with its ``setting`` and ``chosen`` flag."""
        return self._fit_and_validate(dataset, retrain=False)["tuning"]

    def _fit(self, dataset: DataFrame) -> BasisModel:
        return BasisModel(
            self.settings, self._fit_and_validate(dataset, self.settings.retrain_full)
        )

    def _fit_and_validate(self, dataset: DataFrame, retrain: bool) -> State:
        settings, schema = self.settings, dataset.schema
        domain = np.array([settings.zmin, settings.zmax])
        n_basis = settings.max_basis
        # Scale the basis functions to unit RMS for tree fitting, regardless of the redshift range.
        scale = np.sqrt(settings.zmax - settings.zmin)

        def compute_targets(block: Block) -> np.ndarray:
            return scale * evaluate_cosine_basis(block["redshift"], domain, n_basis)

        def rescale_to_coefficients(trees: State) -> State:
            return (
                trees
                | {"domain": domain}
                | {name: trees[name] / float(scale) for name in ("mean", "values")}
            )

        with training_set(
            dataset.filter(settings.labelled(schema)),
            features=_feature_expressions(settings.photometry(schema)),
            redshift=settings.redshift(schema),
            trains=is_training(
                settings.identity(schema), settings.trainfrac, settings.seed
            ),
        ) as samples:
            boosted = fit_boosted_trees(
                samples,
                compute_targets,
                BoostingOptions(**settings.regression_params),
                settings.seed,
                retrain,
            )
            samples.keep(lambda block: block["trains"] == 0)
            tuning = _tune_hyperparameters(
                samples, rescale_to_coefficients(boosted.trial), settings
            )
        return rescale_to_coefficients(boosted.final) | {
            "tuning": tuning,
            "validation_errors": boosted.validation_errors,
        }


def _feature_expressions(photometry: Photometry) -> list[str]:
    return [photometry.reference_mag(), *photometry.colours()]


def _tune_hyperparameters(
    validation: TrainingSet, trees: State, settings: BasisSettings
) -> pa.Table:
    """Tune series length, bump threshold and sharpening in turn, with one pass over the validation set for each."""
    grid, rows = settings.grid, []
    grid_basis = evaluate_cosine_basis(grid, trees["domain"], settings.max_basis).T
    weights = trapezoid_weights(grid)
    validation.extend(lambda block: {"coefficients": predict(trees, block["features"])})

    def select_best(
        stage: str,
        candidates: np.ndarray,
        density_fn: Callable[[np.ndarray], Iterator[np.ndarray]],
    ) -> float:
        loss_sums = validation.total(
            partial(_sum_candidate_losses, density_fn, grid), chunk_rows=256
        )
        losses = np.array(loss_sums) / max(validation.n_rows, 1)
        for index, (setting, loss) in enumerate(
            zip(candidates.tolist(), losses.tolist())
        ):
            rows.append(
                (stage, index, float(setting), loss, index == int(losses.argmin()))
            )
        return candidates[losses.argmin()]

    def evaluate_series(coefficients: np.ndarray, n_terms: int) -> np.ndarray:
        return clip_negative(coefficients[:, :n_terms] @ grid_basis[:n_terms], weights)

    def iter_thresholded_densities(coefficients: np.ndarray) -> Iterator[np.ndarray]:
        densities = evaluate_series(coefficients, best_length)
        masses = compute_bump_masses(densities, weights)
        return (
            normalize_densities(densities * (masses >= candidate), weights)
            for candidate in thresholds
        )

    def iter_sharpened_densities(coefficients: np.ndarray) -> Iterator[np.ndarray]:
        densities = remove_bumps(
            evaluate_series(coefficients, best_length), weights, best_threshold
        )
        return (sharpen(densities, weights, power) for power in powers)

    lengths = np.arange(1, settings.max_basis + 1)
    thresholds = np.linspace(settings.bumpmin, settings.bumpmax, settings.nbump)
    powers = np.linspace(settings.sharpmin, settings.sharpmax, settings.nsharp)
    best_length = select_best(
        "basis",
        lengths,
        lambda coefficients: (
            evaluate_series(coefficients, n_terms) for n_terms in lengths
        ),
    )
    best_threshold = select_best("bump", thresholds, iter_thresholded_densities)
    select_best("sharpen", powers, iter_sharpened_densities)
    column_types = {
        "stage": "string",
        "candidate": "int32",
        "setting": "double",
        "loss": "double",
        "chosen": "bool",
    }
    return pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))


def _sum_candidate_losses(
    candidates: Callable, grid: np.ndarray, block: Block
) -> list[float]:
    """Return each candidate's weighted sum of density losses over a block."""
    losses = (
        density_losses(densities, grid, block["redshift"])
        for densities in candidates(block["coefficients"])
    )
    return [block["weight"] @ loss for loss in losses]
