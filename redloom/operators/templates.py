"""Model fluxes: synthetic photometry of each template spectrum in the six bands at each redshift.

``curves`` is a table of ``curve_id, kind, curve_name, sed_type, wavelength, amount``. ``kind`` is 'galaxy',
'quasar' or 'star' for spectra, 'emission' for emission lines, 'extinction' for dust laws, or 'filter' for
filter curves (one per band). Curves are interpolated linearly and held constant outside their sampled range.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from redloom.bands import BANDS, band_columns
from redloom.functions.expressions import with_columns, double_array
from redloom.grid import DEFAULT_GRID, trapezoid_weights
from redloom.operators.joins import collect_bounded

FLUX_COLUMNS = band_columns("flux_{band}")

# Default E(B-V) reddening values and emission line scale factors for a template library.
LIBRARY_EBVS = (0.0, 0.1, 0.2, 0.3)
LINE_SCALES = (0.5, 0.75, 1.0, 1.5, 2.0)

MAX_DUST_LAWS = 100

# Intergalactic medium (IGM) absorption (Madau 1995): Lyman line wavelengths (nm) and strengths, and the Lyman limit.
LYMAN_LINES = {121.6: 0.0036, 102.6: 0.0017, 97.3: 0.0012, 95.0: 0.00093}
LYMAN_LIMIT = 91.2

# Emission lines derived from the UV luminosity (Kennicutt 1998; Ilbert et al. 2009): Lyman alpha, [O II],
# H beta, [O III] and H alpha. Maps rest-frame wavelength (nm) to luminosity relative to [O II].
EMISSION_LINES = {121.6: 2.0, 372.7: 1.0, 486.1: 0.61, 500.7: 0.36, 656.3: 1.77}
# The [O II] luminosity is the spectral density at this wavelength times 10 THz. The speed of light is in nm * 10 THz.
ULTRAVIOLET, SPEED_OF_LIGHT = 230.0, 29979.0

_SED_COLUMNS = ("spectrum", "emission", "extinction")
_VARIANT_SPEC_SCHEMA = pa.schema(
    {
        "kind": "string",
        "law_id": "int64",
        "ebv": "double",
        "first": "int64",
        "last": "int64",
    }
)
_ALL_TEMPLATES_RANGE = 1, 2**31 - 1


@dataclass(frozen=True)
class LibrarySpec:
    """Specification of the variants to generate for each template in a library.

    If ``laws`` is None, each template is combined with every dust law and reddening value. Otherwise it appears
    once unreddened, and once per positive reddening value for each ``(law, first, last)`` whose range includes
    its number. Templates and laws are numbered from 1 in ``curve_id`` order; a law can also be given by name.

    If ``ultraviolet_lines`` is set, ``EMISSION_LINES`` are added to every galaxy and emission curves are ignored.
    """

    ebvs: tuple[float, ...] = LIBRARY_EBVS
    line_scales: tuple[float, ...] = LINE_SCALES
    laws: tuple[tuple[str, int, int], ...] | None = None
    ultraviolet_lines: bool = False

    def recipes(self, known_laws: Sequence[dict]) -> list[tuple]:
        """Return ``(law_id, ebv, first, last)`` for each reddening variant, skipping unknown law numbers."""
        if self.laws is None:
            return [
                (law["curve_id"], ebv, *_ALL_TEMPLATES_RANGE)
                for law in known_laws
                for ebv in self.ebvs
            ]
        law_ids = {
            str(number): law["curve_id"] for number, law in enumerate(known_laws, 1)
        }
        law_ids |= {law["curve_name"]: law["curve_id"] for law in known_laws}
        if unknown := [
            law for law, *_ in self.laws if law not in law_ids and not law.isdigit()
        ]:
            raise ValueError(
                f"The spectral curves have no dust law {', '.join(unknown)}"
            )
        reddened = [
            (law_ids[law], ebv, *bounds)
            for law, *bounds in self.laws
            if law in law_ids
            for ebv in self.ebvs
            if ebv > 0
        ]
        return [(None, 0.0, *_ALL_TEMPLATES_RANGE), *reddened]


def template_fluxes(
    curves: DataFrame, grid: np.ndarray = DEFAULT_GRID, absorbed: bool = False
) -> DataFrame:
    """Compute band fluxes, one row per base template and grid point. Stars are evaluated only at redshift 0.

    If ``absorbed`` is set, apply absorption by intergalactic hydrogen.
    """
    filters, _ = _collect_filters_and_dust_laws(curves)
    templates = _select_curves(
        curves, ["galaxy", "quasar", "star"], "spectrum", "curve_id", "kind", "sed_type"
    )
    return _compute_band_fluxes(templates, filters, grid, absorbed)


def reddened_fluxes(
    curves: DataFrame,
    grid: np.ndarray = DEFAULT_GRID,
    galaxies: LibrarySpec = LibrarySpec(),
    quasars: LibrarySpec = LibrarySpec(),
) -> DataFrame:
    """Compute galaxy and quasar fluxes for each dust ``law``, ``ebv`` and ``line_scale`` in their library specs.

    Unless lines are derived from the UV luminosity, only galaxies with an emission curve of the same name get
    emission lines. All other templates have a ``line_scale`` of 0.
    """
    filters, known_laws = _collect_filters_and_dust_laws(curves)
    libraries = {"galaxy": galaxies, "quasar": quasars}
    variant_specs = [
        (kind, *spec)
        for kind, library in libraries.items()
        for spec in library.recipes(known_laws)
    ]
    variant_specs = pa.table(
        list(map(list, zip(*variant_specs))) or [[]] * 5, schema=_VARIANT_SPEC_SCHEMA
    )
    number_expr = "row_number() OVER (PARTITION BY kind ORDER BY curve_id) AS number"
    variants = curves.selectExpr("curve_id", "kind", number_expr).join(
        curves.sparkSession.createDataFrame(variant_specs), "kind"
    )
    variants = (
        variants.filter("number BETWEEN first AND last")
        .select("curve_id", "law_id", "ebv")
        .distinct()
    )

    templates = _select_curves(
        curves, list(libraries), "spectrum", "curve_id", "kind", "curve_name"
    )
    lines = _select_curves(
        curves, ["emission"], "emission", "curve_name", "'galaxy' AS kind"
    )
    laws = _select_curves(
        curves, ["extinction"], "extinction", "curve_id AS law_id", "curve_name AS law"
    )
    variants = variants.join(templates, "curve_id").join(laws, "law_id", "left")
    if galaxies.ultraviolet_lines:
        has_lines = "kind = 'galaxy'"
        sed_cols = ["spectrum", "extinction"]
    else:
        variants = variants.join(lines, ["kind", "curve_name"], "left")
        has_lines = "emission IS NOT NULL"
        sed_cols = _SED_COLUMNS
    variants = with_columns(
        variants,
        line_scale=f"explode(if({has_lines}, {double_array(galaxies.line_scales)}, array(0D)))",
    )
    variants = variants.select(
        "curve_id", "law", "ebv", "line_scale", "kind", *sed_cols
    )
    return _compute_band_fluxes(
        variants, filters, grid, ultraviolet_lines=galaxies.ultraviolet_lines
    )


def compute_igm_optical_depth(
    wavelengths: np.ndarray, redshifts: np.ndarray
) -> np.ndarray:
    """Compute the optical depth of intergalactic hydrogen for each source redshift and observed wavelength."""
    one_plus_z = 1 + redshifts[:, None]
    x = wavelengths / LYMAN_LIMIT
    lyman_forest = sum(
        strength
        * (wavelengths / line) ** 3.46
        * (wavelengths + 1e-6 < line * one_plus_z)
        for line, strength in LYMAN_LINES.items()
    )
    lyman_continuum = (
        0.25 * x**3 * (one_plus_z**0.46 - x**0.46)
        + 9.4 * x**1.5 * (one_plus_z**0.18 - x**0.18)
        - 0.7 * x**3 * (x**-1.32 - one_plus_z**-1.32)
        - 0.023 * (one_plus_z**1.68 - x**1.68)
    )
    return lyman_forest + lyman_continuum * (x < one_plus_z)


def _select_curves(
    curves: DataFrame, kinds: Sequence[str], alias: str, *columns: str
) -> DataFrame:
    return curves.filter(curves.kind.isin(*kinds)).selectExpr(
        *columns, f"struct(wavelength, amount) AS {alias}"
    )


def _collect_filters_and_dust_laws(
    curves: DataFrame,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[dict]]:
    """Collect each band's filter wavelengths and normalized weights, and the dust laws sorted by ``curve_id``."""
    selected = curves.filter("kind IN ('filter', 'extinction')")
    collected = collect_bounded(
        selected, len(BANDS) + MAX_DUST_LAWS, "filters and dust laws"
    )
    collected = collected.sort_by("curve_id").to_pylist()
    throughputs = {
        curve["curve_name"]: curve for curve in collected if curve["kind"] == "filter"
    }
    if missing := [band for band in BANDS if band not in throughputs]:
        raise ValueError(
            f"The spectral curves have no filter for the bands {', '.join(missing)}"
        )
    filters = []
    for band in BANDS:
        wavelengths = np.array(throughputs[band]["wavelength"])
        response = (
            trapezoid_weights(wavelengths) * throughputs[band]["amount"] / wavelengths
        )
        filters.append((wavelengths, response / response.sum()))
    return filters, [curve for curve in collected if curve["kind"] == "extinction"]


def _compute_line_responses(
    filters: list[tuple[np.ndarray, np.ndarray]], grid: np.ndarray
) -> np.ndarray:
    """Compute the flux each of the ``EMISSION_LINES`` adds per unit UV flux, indexed by redshift, band and line."""
    rest_wavelengths, ratios = np.array(list(EMISSION_LINES.items())).T
    band_responses = [
        np.interp(
            np.outer(1 + grid, rest_wavelengths),
            samples,
            weights * samples / trapezoid_weights(samples),
            left=0,
            right=0,
        )
        for samples, weights in filters
    ]
    return np.stack(band_responses, axis=1) * ratios * rest_wavelengths / SPEED_OF_LIGHT


def _compute_band_fluxes(
    variants: DataFrame,
    filters: list[tuple[np.ndarray, np.ndarray]],
    grid: np.ndarray,
    absorbed: bool = False,
    ultraviolet_lines: bool = False,
) -> DataFrame:
    metadata_cols = [name for name in variants.columns if name not in _SED_COLUMNS]
    wavelengths, weights = (np.concatenate(arrays) for arrays in zip(*filters))
    band_starts = np.cumsum([0, *(len(samples) for samples, _ in filters[:-1])])

    def interpolate(
        curve: pa.StructScalar, target_wavelengths: np.ndarray
    ) -> np.ndarray:
        return np.interp(
            target_wavelengths,
            curve["wavelength"].values.to_numpy(),
            curve["amount"].values.to_numpy(),
        )

    def compute_dust_transmission(
        variant: pa.StructScalar, rest_wavelengths: np.ndarray
    ) -> np.ndarray:
        if "extinction" not in variant or not variant["extinction"].is_valid:
            return np.ones_like(rest_wavelengths)
        return 10 ** (
            -0.4
            * variant["ebv"].as_py()
            * interpolate(variant["extinction"], rest_wavelengths)
        )

    def integrate_fluxes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_responses = _compute_line_responses(filters, grid)
        for batch in batches:
            for row_index, variant in enumerate(batch.to_struct_array()):
                redshifts = np.zeros(1) if variant["kind"].as_py() == "star" else grid
                rest_wavelengths = wavelengths / (1 + redshifts[:, None])
                spectrum = interpolate(variant["spectrum"], rest_wavelengths)
                if "emission" in batch.column_names and variant["emission"].is_valid:
                    spectrum += variant["line_scale"].as_py() * interpolate(
                        variant["emission"], rest_wavelengths
                    )
                spectrum *= compute_dust_transmission(variant, rest_wavelengths)
                if absorbed:
                    spectrum *= np.exp(
                        -compute_igm_optical_depth(wavelengths, redshifts)
                    )
                fluxes = np.add.reduceat(spectrum * weights, band_starts, axis=1)
                if ultraviolet_lines:
                    strength = variant["line_scale"].as_py() * interpolate(
                        variant["spectrum"], ULTRAVIOLET
                    )
                    fluxes += (
                        strength
                        * line_responses
                        @ compute_dust_transmission(
                            variant, np.array(list(EMISSION_LINES))
                        )
                    )
                metadata = batch.select(metadata_cols).take(
                    np.full(len(redshifts), row_index)
                )
                columns = [
                    *metadata.columns,
                    np.arange(len(redshifts), dtype=np.int32),
                    redshifts,
                    *fluxes.T,
                ]
                yield pa.record_batch(
                    columns, names=[*metadata_cols, "bin", "z", *FLUX_COLUMNS]
                )

    flux_schema = StructType.fromDDL(
        "bin int, z double, " + ", ".join(f"{name} double" for name in FLUX_COLUMNS)
    )
    repartitioned = variants.repartition(
        variants.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        integrate_fluxes,
        StructType([*variants.select(*metadata_cols).schema, *flux_schema]),
    )
