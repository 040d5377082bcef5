"""Tests for the library model index and UV-scaled emission lines, checked against brute-force fits."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redloom.bands import BANDS
from redloom.catalog import Catalog
from redloom.estimators import model_index
from redloom.estimators.libraries import LibraryEstimator
from redloom.estimators.model_index import ModelIndex
from redloom.jobs.estimate import estimate_catalog
from redloom.operators.templates import FLUX_COLUMNS, LibrarySpec, reddened_fluxes
from redloom.plans import estimation
from redloom.plans.tables import table
from tests import brute_force as slow
from tests.brute_force import GRID, Spectra, read_rows

REFERENCE_EMISSION_LINES = [
    (121.6, 2),
    (372.7, 1),
    (486.1, 0.61),
    (500.7, 0.36),
    (656.3, 1.77),
]


def compute_fluxes_with_lines(spectra, curve, law, ebv, scale):
    """Return a galaxy's fluxes by redshift and band, adding each emission line individually."""
    fluxes = spectra.observed(curve, law, ebv)
    for band_index, band in enumerate(BANDS):
        w, throughput = (
            np.array(spectra.named("filter", band)[name])
            for name in ("wavelength", "amount")
        )
        for line_wavelength, ratio in REFERENCE_EMISSION_LINES:
            luminosity = (
                scale * ratio * np.interp(230, curve["wavelength"], curve["amount"])
            )
            luminosity *= 10 ** (
                -0.4
                * ebv
                * np.interp(line_wavelength, law["wavelength"], law["amount"])
            )
            line_throughput = np.interp(
                line_wavelength * (1 + GRID), w, throughput, left=0, right=0
            )
            fluxes[:, band_index] += (
                luminosity
                * line_wavelength
                * line_throughput
                / (29979 * np.trapezoid(throughput / w, w))
            )
    return fluxes


def build_galaxy_library_with_lines(spectra):
    return {
        (curve["curve_id"], ebv, law["curve_name"], scale): compute_fluxes_with_lines(
            spectra, curve, law, ebv, scale
        )
        for curve in spectra.of_kind("galaxy")
        for ebv in (0, 0.1, 0.2, 0.3)
        for law in spectra.of_kind("extinction")
        for scale in (0.5, 0.75, 1, 1.5, 2)
    }


def test_galaxy_emission_lines_scale_with_uv_luminosity(spark, small_tables):
    curves_df = table(spark, small_tables, "spectral_curves")
    fluxes_df = reddened_fluxes(curves_df, galaxies=LibrarySpec(ultraviolet_lines=True))
    by_variant = (
        fluxes_df.where("kind = 'galaxy'")
        .toPandas()
        .groupby(["curve_id", "ebv", "law", "line_scale"])
    )
    expected = build_galaxy_library_with_lines(Spectra(small_tables))
    assert set(by_variant.groups) == set(expected) and len(expected) == 6 * 4 * 2 * 5
    for variant, rows in by_variant:
        assert np.allclose(
            rows.sort_values("bin")[FLUX_COLUMNS], expected[variant], rtol=1e-12, atol=0
        )
    assert (
        fluxes_df.where("kind = 'quasar'")
        .exceptAll(reddened_fluxes(curves_df))
        .isEmpty()
    )


def test_emission_line_flux_matches_narrow_gaussian_of_equal_luminosity(small_tables):
    spectra = Spectra(small_tables)
    curve = spectra.of_kind("galaxy")[0]
    law = spectra.of_kind("extinction")[0]
    bandpass = spectra.named("filter", "i")
    rest_w = np.linspace(372.69, 372.71, 2001)
    peak = np.exp(-0.5 * ((rest_w - 372.7) / 0.001) ** 2)
    peak *= (
        1e13
        * np.interp(230, curve["wavelength"], curve["amount"])
        / -np.trapezoid(peak, 2.9979e17 / rest_w)
    )
    w = np.array(bandpass["wavelength"])
    throughput = np.array(bandpass["amount"])
    line_flux = np.trapezoid(
        peak * np.interp(2 * rest_w, w, throughput) / rest_w, rest_w
    ) / np.trapezoid(throughput / w, w)
    assert (
        compute_fluxes_with_lines(spectra, curve, law, 0, 1) - spectra.observed(curve)
    )[100, 3] == pytest.approx(line_flux, rel=1e-5)


def test_best_fits_match_brute_force_over_all_models(spark, any_tables):
    result_df = estimation.estimate_with_ultraviolet_lines(spark, any_tables)
    spectra = Spectra(any_tables)
    assert result_df.columns[2:] == [
        "z_best",
        "chi_best",
        "mod_best",
        "ebv_best",
        "chi_qso",
        "chi_star",
        "z_mean",
    ]
    by_key = {(row.source_file, row.row_no): row for row in result_df.collect()}
    variants = build_galaxy_library_with_lines(spectra)
    galaxies = np.array(list(variants.values()))
    labels = np.array([variant[:2] for variant in variants])
    quasars = np.array(
        [spectra.observed(*variant) for variant in spectra.variants("quasar")]
    )
    stars = np.array([spectra.observed(curve) for curve in spectra.of_kind("star")])
    for row in read_rows(any_tables, "mag_objects"):
        actual = by_key.pop((row["source_file"], row["row_no"]))
        if slow.measured_bands(row) < 2:
            assert set(actual[2:]) == {None}
            continue
        galaxy_chi2, quasar_chi2, star_chi2 = (
            slow.fit(row, models)[0] for models in (galaxies, quasars, stars)
        )
        selected_chi2 = galaxy_chi2[
            (labels == (actual.mod_best, actual.ebv_best)).all(axis=1),
            round(100 * actual.z_best),
        ]
        z_mean = slow.mean_redshift(
            np.exp((galaxy_chi2.min() - galaxy_chi2) / 2).sum(axis=0)
        )
        expected = [
            galaxy_chi2.min(),
            galaxy_chi2.min(),
            quasar_chi2.min(),
            star_chi2.min(),
            z_mean,
        ]
        assert np.allclose(
            [selected_chi2.min(), actual.chi_best, *actual[-3:]],
            expected,
            rtol=1e-9,
            atol=1e-7,
        )
    assert not by_key


def test_ensembles_contain_only_selected_columns_and_unknown_options_are_rejected(
    spark, small_tables, tmp_path
):
    curves_df = table(spark, small_tables, "spectral_curves")
    objects_df = table(spark, small_tables, "mag_objects")
    model = LibraryEstimator(
        curves_df, nzbins=4, output_keys=["mod_qso", "CHI_BEST"]
    ).untrained()
    single_file_df = objects_df.selectExpr(
        "'a' AS source_file", "* EXCEPT (source_file)"
    )
    estimate_catalog(Catalog.from_table(single_file_df), model, tmp_path)
    assert pq.read_schema(tmp_path / "a").names[3:] == [
        "yvals",
        "zmode",
        "z_mean",
        "peak",
        "mod_qso",
        "chi_best",
    ]
    for invalid_settings in (
        {"output_keys": ["Z_WORST"]},
        {"gal_config": {"EM_LINES": "PHYS"}},
    ):
        with pytest.raises(ValueError, match="Unknown"):
            model.configured(invalid_settings)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32), st.sampled_from([0.05, 1, 8]), st.sampled_from([2, 5, 128])
)
def test_index_matches_brute_force_for_any_colours_and_weights(
    seed, spread, leaf_models
):
    rng = np.random.default_rng(seed)
    models = np.exp(rng.normal(0, spread / 5, (30, 6, 6)).cumsum(axis=0))
    models[:, 1], models[:, 2] = 4 * models[:, 0], models[7, 2]
    fluxes = models.reshape(-1, 6)[rng.integers(180, size=40)] * rng.lognormal(
        0, 0.05, (40, 6)
    )
    weights = (rng.choice([0.01, 0.1, 3], (40, 6)) * fluxes) ** -2.0
    weights[:, :3] *= rng.random((40, 3)) < 0.7
    fluxes[:, :3] *= rng.random((40, 3)) < 0.9
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_index, "LEAF_MODELS", leaf_models)
        fits = ModelIndex(models).fit(np.hstack([fluxes, weights]), with_density=True)
    for f, w, point, variant, best_chi2, density in zip(
        fluxes, weights, fits.point, fits.variant, fits.chi2, fits.density
    ):
        amplitudes = (models @ (w * f)) / (models**2 @ w)
        chi2 = (f - amplitudes[:, :, None] * models) ** 2 @ w
        assert (
            best_chi2 == pytest.approx(chi2.min(), abs=1e-7)
            and chi2[point, variant] <= chi2.min() + 1e-7
        )
        assert variant != 1 and (variant != 2 or point == 0)
        assert np.allclose(
            density, np.exp((chi2.min() - chi2) / 2).sum(axis=1), rtol=1e-7, atol=1e-15
        )


def test_leaf_accumulates_duplicate_models_by_grid_point_for_selected_rows_only():
    # With three variants, model 0 occurs twice at grid point 0 and once at 4, model 1 at 2, and model 2 at 2 and 4.
    leaf = model_index._Leaf(
        np.eye(3, 6) + 1, [np.array([0, 1, 12]), np.array([6]), np.array([7, 14])], 3
    )
    density = np.ones((3, 5))
    leaf.add_by_point(
        np.array([[1.0, 10, 100], [2, 20, 200]]), density, np.array([0, 2])
    )
    assert (density - 1).tolist() == [[2, 0, 110, 0, 101], [0] * 5, [4, 0, 220, 0, 202]]


def test_index_handles_duplicate_objects_zero_weights_and_empty_input():
    models = np.exp(np.random.default_rng(1).normal(0, 0.1, (60, 8, 6)).cumsum(axis=0))
    models[:, 5] = models[:, 2]
    features = np.r_[models[40, 5], (0.02 * models[40, 5]) ** -2]
    index = ModelIndex(models)
    fits = index.fit(np.array([features, np.zeros(12), features]), with_density=True)
    assert fits.point.tolist() == [40, 0, 40] and fits.variant.tolist() == [2, 0, 2]
    assert np.allclose(fits.chi2, 0) and np.allclose(fits.density[[0, 2], 40], 2)
    assert fits.density[1].tolist() == [8] * 60
    assert index.fit(np.empty((0, 12)), with_density=True).density.shape == (0, 60)


def test_density_only_leaves_skip_best_fit_lookup():
    class SpyList(list):
        def __getitem__(self, indices):
            lookups.append(indices)
            return np.array([*self])[indices]

    models = 1 + np.linspace(0, 0.1, 600)[:, None, None] * np.arange(6)
    index, lookups = ModelIndex(models), []
    for leaf in index._root._children:
        leaf.numbers = SpyList(leaf.numbers)
    fits = index.fit(np.r_[models[340, 0], np.ones(6)][None], with_density=True)
    assert (
        fits.point.tolist() == [340]
        and fits.n_fitted == 600
        and fits.density.min() > 0.9
    )
    assert len(lookups) == 1


def test_fit_count_scales_sublinearly_with_library_size(small_tables):
    spectra = Spectra(small_tables)
    rows = [
        row
        for row in read_rows(small_tables, "mag_objects")
        if slow.measured_bands(row) >= 2
    ]
    features = np.array([slow.fluxes_and_weights(row).ravel() for row in rows])
    unreddened = [
        (curve, law, scale)
        for curve, law, ebv, scale in spectra.variants("galaxy")
        if ebv == 0
    ]
    fits_per_object = []
    for n_ebvs in (4, 40):
        ebvs = np.linspace(0, 0.3, n_ebvs)
        models = np.stack(
            [
                spectra.observed(curve, law, ebv, scale)
                for curve, law, scale in unreddened
                for ebv in ebvs
            ],
            1,
        )
        fits_per_object.append(ModelIndex(models).fit(features).n_fitted / len(rows))
    assert (
        fits_per_object[0] < 0.1 * 301 * 4 * len(unreddened)
        and fits_per_object[1] < 2.5 * fits_per_object[0]
    )
