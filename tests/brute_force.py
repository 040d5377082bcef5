"""Brute-force reference implementations of the template estimators, evaluated one object at a time."""

import math

import numpy as np
import pyarrow.parquet as pq

BANDS = "ugrizy"
MAG_LIMITS = [27.79, 29.04, 29.06, 28.62, 27.98, 27.05]
GRID = np.arange(301) * 0.01


def read_rows(folder, name):
    """Read a table as a list of dicts, flattening ``nested_objects`` to the standard column names."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    if name != "nested_objects":
        return rows
    column_map = {f"mag_{b}_lsst": f"mag_{b}" for b in BANDS} | {
        f"mag_err_{b}_lsst": f"magerr_{b}" for b in BANDS
    }
    column_map["redshift"] = "redshift"
    return [
        {"id": row["id"]}
        | {new: (row["photometry"] or {}).get(old) for old, new in column_map.items()}
        for row in rows
    ]


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_detected(mag):
    return is_finite(mag) and -99 < mag < 99


def is_labelled(row):
    return is_finite(row["redshift"]) and 0 <= row["redshift"] <= 3


def read_labelled_rows(folder, name="spec_objects"):
    return list(filter(is_labelled, read_rows(folder, name)))


def detected_bands(row):
    return sum(is_detected(row[f"mag_{b}"]) for b in BANDS)


def measured_bands(row):
    return sum(
        is_detected(row[f"mag_{b}"]) and is_finite(row[f"magerr_{b}"]) for b in BANDS
    )


def mag_to_flux(mag):
    return 10 ** (0.4 * (31.4 - mag))


def fluxes_and_weights(row, offsets=(0,) * 6):
    pairs = []
    for band, limit, offset in zip(BANDS, MAG_LIMITS, offsets):
        mag = row[f"mag_{band}"]
        error = row[f"magerr_{band}"]
        if not is_finite(mag) or mag >= 99:
            pairs.append((0, mag_to_flux(limit) ** -2))
        elif mag <= -99 or not is_finite(error):
            pairs.append((0, 0))
        else:
            flux = mag_to_flux(mag - offset)
            pairs.append(
                (
                    flux,
                    (0.4 * math.log(10) * flux * math.hypot(max(error, 0.005), 0.01))
                    ** -2,
                )
            )
    return np.array(pairs, dtype=float).T


def fit(row, models, offsets=(0,) * 6):
    """Return the chi2 and best-fit amplitude of each model. Bands are on the last axis of ``models``."""
    fluxes, weights = fluxes_and_weights(row, offsets)
    amplitude = (weights * fluxes * models).sum(axis=-1) / (weights * models**2).sum(
        axis=-1
    )
    return (weights * (fluxes - amplitude[..., None] * models) ** 2).sum(
        axis=-1
    ), amplitude


def mean_redshift(density, grid=GRID):
    return float(np.trapezoid(grid * density, grid) / np.trapezoid(density, grid))


def loss(density, redshift):
    return np.trapezoid(np.square(density), GRID) - 2 * np.interp(
        redshift, GRID, density
    )


@np.vectorize
def through_hydrogen(w, z):
    s, x = 1 + z, w / 91.2
    lyman_lines = [(121.6, 0.0036), (102.6, 0.0017), (97.3, 0.0012), (95.0, 0.00093)]
    tau = sum(
        strength * (w / line) ** 3.46
        for line, strength in lyman_lines
        if w + 1e-6 < line * s
    )
    if x < s:
        tau += 0.25 * x**3 * (s**0.46 - x**0.46) + 9.4 * x**1.5 * (s**0.18 - x**0.18)
        tau -= 0.7 * x**3 * (x**-1.32 - s**-1.32) + 0.023 * (s**1.68 - x**1.68)
    return math.exp(-tau)


def fit_zero_points(rows, model_fluxes):
    """Return the zero-point offsets after ten iterations. ``model_fluxes`` is indexed by model, grid point and band."""
    offsets = np.zeros(6)
    for _ in range(10):
        residuals = []
        for row in rows:
            models = model_fluxes[:, math.floor(100 * row["redshift"] + 0.5)]
            chi2, amplitude = fit(row, models, offsets)
            fitted_mags = 31.4 - 2.5 * np.log10(
                amplitude[chi2.argmin()] * models[chi2.argmin()]
            )
            residuals.append([row[f"mag_{b}"] for b in BANDS] - offsets - fitted_mags)
        offsets = offsets + np.mean(residuals, axis=0)
        offsets = offsets - offsets[3]
    return offsets


class Spectra:
    """Load spectral curves from a directory and compute template-fit densities on a redshift grid."""

    def __init__(self, folder, grid=GRID, transmission=lambda w, z: 1.0):
        self.transmission = transmission
        self.curves = sorted(
            read_rows(folder, "spectral_curves"), key=lambda curve: curve["curve_id"]
        )
        self.grid = grid
        self.galaxies = np.array(
            [self.observed(curve) for curve in self.of_kind("galaxy")]
        )
        self.types = [curve["sed_type"] for curve in self.of_kind("galaxy")]

    def of_kind(self, *kinds):
        return [curve for curve in self.curves if curve["kind"] in kinds]

    def named(self, kind, name):
        return next(
            (curve for curve in self.of_kind(kind) if curve["curve_name"] == name), None
        )

    def observed(self, curve, dust_law=None, ebv=0.0, line_scale=0.0):
        """Return a template's observed fluxes, indexed by redshift and band."""

        def interpolate(sampled_curve, wavelengths):
            return (
                np.interp(
                    wavelengths, sampled_curve["wavelength"], sampled_curve["amount"]
                )
                if sampled_curve
                else 0.0
            )

        band_fluxes = []
        redshifts = np.zeros(1) if curve["kind"] == "star" else self.grid
        for band in BANDS:
            w, throughput = (
                np.array(self.named("filter", band)[name])
                for name in ("wavelength", "amount")
            )
            rest_w = w / (1 + redshifts[:, None])
            sed = interpolate(curve, rest_w) + line_scale * interpolate(
                self.named("emission", curve["curve_name"]), rest_w
            )
            sed = (
                sed
                * 10 ** (-0.4 * ebv * interpolate(dust_law, rest_w))
                * self.transmission(w, redshifts[:, None])
            )
            band_fluxes.append(
                np.trapezoid(sed * throughput / w, w) / np.trapezoid(throughput / w, w)
            )
        return np.transpose(band_fluxes)

    def variants(self, *kinds):
        """Yield the template, dust law, reddening and line scale of every model in the given libraries."""
        for curve in self.of_kind(*kinds):
            has_lines = curve["kind"] == "galaxy" and self.named(
                "emission", curve["curve_name"]
            )
            for dust_law in self.of_kind("extinction"):
                for ebv in (0.0, 0.1, 0.2, 0.3):
                    for line_scale in (
                        (0.5, 0.75, 1.0, 1.5, 2.0) if has_lines else (0.0,)
                    ):
                        yield curve, dust_law, ebv, line_scale

    def density(self, row, p_min=0.005, with_prior=False):
        if measured_bands(row) < 2:
            return None
        log_probs = -fit(row, self.galaxies)[0] / 2
        if with_prior:
            delta_mag = max(
                (row["mag_i"] if is_detected(row["mag_i"]) else 28.62) - 20, 0
            )
            type_priors = [math.exp(-0.3 * delta_mag) / 3] * 2 + [
                1 - 2 * math.exp(-0.3 * delta_mag) / 3
            ]
            template_priors = np.array(
                [
                    type_priors[sed_type] / self.types.count(sed_type)
                    for sed_type in self.types
                ]
            )
            with np.errstate(divide="ignore"):
                log_probs += (
                    np.log(template_priors[:, None] * self.grid**1.8)
                    - (self.grid / (0.4 + 0.1 * delta_mag)) ** 1.8
                )
        pdf = np.exp(log_probs - log_probs.max()).sum(axis=0)
        pdf[pdf < p_min * pdf.max()] = 0
        return pdf / np.trapezoid(pdf, self.grid)

    def estimates(self, rows, passthrough_columns, **options):
        """Return each row's passthrough columns along with its ``yvals`` and ``zmode``."""
        results = []
        for row in rows:
            density = self.density(row, **options)
            values = (
                (None, None)
                if density is None
                else (density.tolist(), self.grid[density.argmax()])
            )
            results.append(
                {name: row[name] for name in passthrough_columns}
                | dict(zip(("yvals", "zmode"), values))
            )
        return results
