"""Template fitting with galaxy, quasar and star libraries and zero-point calibration (after Ilbert et al. 2006)."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from redloom.bands import BANDS
from redloom.estimators.base import (
    DENSITY_RESULTS,
    RedshiftEstimator,
    RedshiftModel,
    Scorer,
)
from redloom.estimators.model_fluxes import (
    MAX_CURVES,
    collect_curves,
    collect_fluxes,
    flux_matrix,
)
from redloom.estimators.model_index import ModelIndex
from redloom.estimators.persistence import State
from redloom.estimators.template_fit import (
    MIN_BANDS,
    FitSettings,
    best_template_at_redshift,
)
from redloom.estimators.training import Block, training_set
from redloom.functions.expressions import double
from redloom.functions.photometry import is_detected
from redloom.grid import trapezoid_weights, normalize_densities
from redloom.operators.features import Photometry
from redloom.operators.templates import (
    LIBRARY_EBVS,
    LINE_SCALES,
    LibrarySpec,
    reddened_fluxes,
    template_fluxes,
)

# Available best-fit output columns, each mapped to (library, model attribute, SQL type).
BEST_FIT_COLUMNS = {
    "Z_BEST": ("galaxies", "z", "double"),
    "CHI_BEST": ("galaxies", "chi2", "double"),
    "MOD_BEST": ("galaxies", "curve_id", "bigint"),
    "EBV_BEST": ("galaxies", "ebv", "double"),
    "ZQ_BEST": ("quasars", "z", "double"),
    "CHI_QSO": ("quasars", "chi2", "double"),
    "MOD_QSO": ("quasars", "curve_id", "bigint"),
    "MOD_STAR": ("stars", "curve_id", "bigint"),
    "CHI_STAR": ("stars", "chi2", "double"),
}
# Valid EM_LINES values: no emission lines, lines from the emission curves, or lines derived from the UV luminosity.
EMISSION_LINE_METHODS = ("NO", "YES", "EMP_UV")


@dataclass(frozen=True)
class LibrarySettings(FitSettings):
    """Settings for the library parameter grids and the zero-point calibration."""

    ebv_values: tuple[float, ...] = LIBRARY_EBVS
    line_scales: tuple[float, ...] = LINE_SCALES
    # Per-library overrides. Values are lists or comma-separated strings. EXTINC_LAW lists dust laws, MOD_EXTINC
    # the first and last template for each law, EB_V reddening values and EM_DISPERSION line scales;
    # EM_LINES is one of EMISSION_LINE_METHODS.
    gal_config: dict = field(default_factory=dict)
    qso_config: dict = field(default_factory=dict)
    # Magnitude offsets to subtract from each band. If set, they override the trained offsets.
    offsets: tuple[float, ...] = ()
    calibration_steps: int = 10
    # Whether to calibrate against the full galaxy library instead of the base templates.
    calibrate_on_library: bool = False
    # The BEST_FIT_COLUMNS to output, in order. Quasars and stars are fitted only if requested here.
    output_keys: tuple[str, ...] = (
        "Z_BEST",
        "CHI_BEST",
        "ZQ_BEST",
        "CHI_QSO",
        "MOD_STAR",
        "CHI_STAR",
    )

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.offsets:
            self.require_per_band("offsets")
        object.__setattr__(
            self, "output_keys", tuple(dict.fromkeys(map(str.upper, self.output_keys)))
        )
        if unknown := [key for key in self.output_keys if key not in BEST_FIT_COLUMNS]:
            raise ValueError(
                f"Unknown output_keys {', '.join(unknown)}; choose from {', '.join(BEST_FIT_COLUMNS)}"
            )

    @property
    def library_options(self) -> tuple:
        """The options that, together with the spectral curves, determine the model fluxes."""
        return (
            tuple(self.grid),
            self._span(self.gal_config),
            self._span(self.qso_config),
        )

    def _span(self, config: Mapping[str, Any]) -> LibrarySpec:
        def parse_list(key: str, item_type: type, default: tuple = ()) -> tuple:
            values = config.get(key, default)
            items = (
                values if isinstance(values, list | tuple) else str(values).split(",")
            )
            return tuple(item_type(str(item).strip()) for item in items)

        laws = parse_list("EXTINC_LAW", str)
        bounds = parse_list("MOD_EXTINC", int, (1, MAX_CURVES) * len(laws))
        if len(bounds) != 2 * len(laws):
            raise ValueError(
                "MOD_EXTINC needs a first and a last template for each law in EXTINC_LAW"
            )
        line_method = config.get("EM_LINES", True)
        if (
            line_method := (
                EMISSION_LINE_METHODS[line_method]
                if isinstance(line_method, bool)
                else str(line_method).upper()
            )
        ) not in EMISSION_LINE_METHODS:
            raise ValueError(
                f"Unknown EM_LINES {line_method}; choose from {', '.join(EMISSION_LINE_METHODS)}"
            )
        return LibrarySpec(
            parse_list("EB_V", float, self.ebv_values),
            (
                parse_list("EM_DISPERSION", float, self.line_scales)
                if line_method != "NO"
                else (0.0,)
            ),
            (
                tuple(zip(laws, bounds[::2], bounds[1::2]))
                if "EXTINC_LAW" in config
                else None
            ),
            ultraviolet_lines=line_method == "EMP_UV",
        )


class LibraryModel(RedshiftModel):
    """Computes a redshift density from the galaxy models, plus the best-fit galaxy, quasar and star with their chi2.

    Ties are broken by lowest redshift, then curve id, then reddening.
    """

    algorithm = "libraries"
    settings_type = LibrarySettings
    # The index does its own batching when it routes rows to its leaves.
    chunk_rows, pads_chunks = 2_048, False

    @property
    def results(self) -> str:
        best_fit_fields = (
            f"{key.lower()} {BEST_FIT_COLUMNS[key][2]}"
            for key in self.settings.output_keys
        )
        return ", ".join([DENSITY_RESULTS, *best_fit_fields])

    @property
    def point_estimate(self) -> str:
        return "z_best" if "Z_BEST" in self.settings.output_keys else "zmode"

    @property
    def offsets(self) -> np.ndarray:
        """The configured zero-point offsets, or the trained ones if none are configured."""
        return (
            np.array(self.settings.offsets)
            if self.settings.offsets
            else self.state["offsets"]
        )

    def can_score(self, photometry: Photometry) -> str:
        return f"{photometry.measured_bands()} >= {MIN_BANDS}"

    def features(self, photometry: Photometry) -> list[str]:
        mags = [
            (
                f"if({is_detected(mag)}, {mag} - {double(offset)}, {mag})"
                if offset
                else mag
            )
            for mag, offset in zip(photometry.mags, self.offsets)
        ]
        return self.settings.fluxes_and_weights(replace(photometry, mags=mags))

    def scorer(self) -> Scorer:
        grid = self.settings.grid
        weights = trapezoid_weights(self.settings.grid)
        output_columns = {
            key.lower(): BEST_FIT_COLUMNS[key][:2] for key in self.settings.output_keys
        }
        libraries = {"galaxies", *(library for library, _ in output_columns.values())}
        indexes = {library: ModelIndex(self.state[library]) for library in libraries}
        variants = {
            library: self.state[f"variants_of_{library}"] for library in libraries
        }

        def score(features: np.ndarray) -> dict[str, np.ndarray]:
            fits = {
                library: index.fit(features, library == "galaxies")
                for library, index in indexes.items()
            }
            attributes = {
                library: {
                    name: variants[library][name].to_numpy()[fit.variant]
                    for name in ("curve_id", "ebv")
                }
                | {"z": grid[fit.point], "chi2": fit.chi2}
                for library, fit in fits.items()
            }
            best_fits = {
                name: attributes[library][attribute]
                for name, (library, attribute) in output_columns.items()
            }
            return best_fits | {
                "yvals": normalize_densities(fits["galaxies"].density, weights)
            }

        return score

    def configured(
        self, overrides: Mapping[str, Any], cache: str | None = None
    ) -> Self:
        settings = self.settings.updated(overrides)
        state = self.state
        if settings.library_options != self.settings.library_options:
            state = state | _build_libraries(
                SparkSession.active().createDataFrame(state["curves"]), settings, cache
            )
        return type(self)(settings, state)

    def zero_point_table(self) -> pa.Table:
        """Return the ``zero_point`` offset of each ``band``, with the number of training ``objects``."""
        object_counts = np.full(len(BANDS), self.state["objects"])
        return pa.table(
            {"band": BANDS, "zero_point": self.offsets, "objects": object_counts}
        )


class LibraryEstimator(RedshiftEstimator):
    """Calibrates each band's zero point against galaxy models at known redshifts."""

    model_type = LibraryModel

    def untrained(self) -> LibraryModel:
        """Return an uncalibrated model with zero offsets."""
        state = _build_libraries(self.curves, self.settings, self.cache)
        return LibraryModel(
            self.settings,
            state | {"offsets": np.zeros(len(BANDS)), "objects": np.int64(0)},
        )

    def _fit(self, dataset: DataFrame) -> LibraryModel:
        settings, schema = self.settings, dataset.schema
        photometry = settings.photometry(schema)
        grid_index = settings.nearest_point(schema)
        training_df = dataset.filter(
            f"{settings.labelled(schema)} AND {photometry.measured_bands()} = {len(BANDS)}"
        )
        state = self.untrained().state
        offsets = state["offsets"]
        models = (
            state["galaxies"].swapaxes(0, 1)
            if settings.calibrate_on_library
            else state["templates"]
        )
        with training_set(
            training_df,
            photometry=settings.fluxes_and_weights(photometry),
            point=grid_index,
        ) as training:
            for _ in range(settings.calibration_steps):
                (residuals,) = training.total(
                    partial(_sum_band_residuals, models, offsets)
                )
                offsets = offsets + residuals / max(training.n_rows, 1)
                offsets = offsets - offsets[photometry.reference]
        return LibraryModel(
            settings, state | {"offsets": offsets, "objects": np.int64(training.n_rows)}
        )


def _sum_band_residuals(
    templates: np.ndarray, offsets: np.ndarray, block: Block
) -> list[np.ndarray]:
    """Sum the magnitude residuals (offset-corrected observation minus best-fit template) for each band."""
    fluxes, weights = np.hsplit(block["photometry"], 2)
    gain = 10 ** (0.4 * offsets)
    _, fitted = best_template_at_redshift(
        fluxes * gain, weights / gain**2, templates, block["point"].astype(int)
    )
    return [block["weight"] @ (2.5 * np.log10(fitted / (fluxes * gain)))]


def _build_libraries(
    curves: DataFrame | None, settings: LibrarySettings, cache: str | None
) -> State:
    curve_table = collect_curves(curves)
    grid = settings.grid
    unreddened = collect_fluxes(template_fluxes, curves, curve_table, cache, grid)
    reddened = collect_fluxes(
        reddened_fluxes, curves, curve_table, cache, grid, *settings.library_options[1:]
    )
    templates = flux_matrix(unreddened, "galaxy", ["curve_id", "bin"])[1].reshape(
        -1, len(grid), len(BANDS)
    )
    stars = unreddened.append_column("ebv", pa.repeat(0.0, len(unreddened)))
    sort_keys = ["bin", "curve_id", "ebv", "law", "line_scale"]
    state = {"curves": curve_table, "templates": templates}
    for library, kind in {
        "galaxies": "galaxy",
        "quasars": "quasar",
        "stars": "star",
    }.items():
        models = stars if kind == "star" else reddened
        rows, fluxes = flux_matrix(
            models, kind, [name for name in sort_keys if name in models.column_names]
        )
        variants = (
            rows.filter(pc.field("bin") == 0)
            .select(["curve_id", "ebv"])
            .combine_chunks()
        )
        state |= {
            library: fluxes.reshape(-1, len(variants), len(BANDS)),
            f"variants_of_{library}": variants,
        }
    return state
