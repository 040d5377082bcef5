"""Tests for the template estimators against brute-force reference implementations."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from redloom.estimators import model_fluxes
from redloom.estimators.libraries import LibraryEstimator
from redloom.estimators.template_fit import TemplateEstimator
from redloom.jobs.distributions import (
    approximate_distribution,
    compute_distribution_from_raw,
)
from redloom.operators.dust import PolarMap
from redloom.plans import catalogs_sql, estimation
from redloom.plans.tables import table
from redloom.sources.ensembles import read_ensembles
from tests import brute_force as slow
from tests.brute_force import BANDS, GRID, Spectra, read_rows
from tests.comparing import assert_same_rows, run_duckdb_query

KEY_COLUMNS = ["source_file", "row_no"]


def assert_rows(actual, expected, rel=1e-7):
    assert_same_rows(actual, pa.Table.from_pylist(expected), rel=rel, absolute=1e-9)


def assert_estimates(actual, expected, grid=GRID):
    """Assert that densities match. Edge cases can tie within rounding, so check each mode against its own density."""
    result = actual.toArrow()
    assert_same_rows(
        result.drop("zmode"),
        pa.Table.from_pylist(expected).drop("zmode"),
        rel=1e-7,
        absolute=1e-9,
    )
    modes = [
        values and grid[np.argmax(values)] for values in result["yvals"].to_pylist()
    ]
    assert result["zmode"].to_pylist() == pytest.approx(modes, abs=1e-12)


def flux_rows(labels, kind, fluxes):
    return [
        labels
        | {"bin": k, "kind": kind, "z": GRID[k]}
        | {f"flux_{b}": flux for b, flux in zip(BANDS, band_fluxes)}
        for k, band_fluxes in enumerate(fluxes)
    ]


def test_template_fluxes(spark, small_tables):
    spectra, expected = Spectra(small_tables), []
    for curve in spectra.of_kind("galaxy", "quasar", "star"):
        expected += flux_rows(
            {"curve_id": curve["curve_id"]}, curve["kind"], spectra.observed(curve)
        )
    assert_rows(estimation.template_flux_grid(spark, small_tables), expected, rel=1e-12)


def test_reddened_library(spark, small_tables):
    spectra, expected = Spectra(small_tables), []
    for curve, law, ebv, scale in spectra.variants("galaxy", "quasar"):
        labels = {
            "curve_id": curve["curve_id"],
            "law": law["curve_name"],
            "ebv": ebv,
            "line_scale": scale,
        }
        expected += flux_rows(
            labels, curve["kind"], spectra.observed(curve, law, ebv, scale)
        )
    assert_rows(
        estimation.reddened_template_library(spark, small_tables), expected, rel=1e-12
    )


def test_flux_cache_is_reused_only_for_same_curves_and_grid(
    spark, small_tables, tmp_path
):
    curves_df = table(spark, small_tables, "spectral_curves")
    model = TemplateEstimator(curves_df, str(tmp_path)).untrained()
    cache_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert (
        TemplateEstimator(curves_df.repartition(3), str(tmp_path))
        .untrained()
        .fingerprint()
        == model.fingerprint()
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    } == cache_mtimes

    TemplateEstimator(curves_df, str(tmp_path), nzbins=31).untrained()
    subset_model = TemplateEstimator(
        curves_df.filter("curve_name != 'galaxy_6'"), str(tmp_path)
    ).untrained()
    assert len(list(tmp_path.iterdir())) == 3
    assert len(subset_model.state["fluxes"]) == len(model.state["fluxes"]) - 1


def test_rejects_missing_filters_and_too_many_models(spark, small_tables, monkeypatch):
    curves_df = table(spark, small_tables, "spectral_curves")
    with pytest.raises(ValueError, match="no filter for the bands y"):
        TemplateEstimator(curves_df.filter("curve_name != 'y'")).untrained()
    monkeypatch.setattr(model_fluxes, "MAX_MODELS", 100)
    with pytest.raises(ValueError, match="at most 100 model fluxes"):
        TemplateEstimator(curves_df).untrained()


def test_fit_without_prior(spark, any_tables):
    scored_df = estimation.build_flat_prior_model(spark, any_tables).transform(
        table(spark, any_tables, "mag_objects")
    )
    expected = Spectra(any_tables).estimates(
        read_rows(any_tables, "mag_objects"), KEY_COLUMNS
    )
    assert_estimates(scored_df.select(*KEY_COLUMNS, "yvals", "zmode"), expected)


def test_fit_with_untrained_prior(spark, any_tables):
    expected = Spectra(any_tables).estimates(
        read_rows(any_tables, "mag_objects"), KEY_COLUMNS, with_prior=True
    )
    assert_estimates(
        estimation.estimate_template_with_prior(spark, any_tables), expected
    )


def test_rerun_overwrites_output_with_new_grid(spark, odd_tables):
    grid = np.arange(31) * 0.1
    expected = Spectra(odd_tables, grid).estimates(
        read_rows(odd_tables, "mag_objects"), KEY_COLUMNS
    )
    assert_estimates(
        estimation.estimate_rerun_changed_arguments(spark, odd_tables), expected, grid
    )


def test_fit_respects_config_file_precedence(spark, any_tables):
    grid = np.arange(101) * 0.02
    expected = Spectra(any_tables, grid).estimates(
        read_rows(any_tables, "nested_objects"), ["id"], p_min=0.01
    )
    assert_estimates(estimation.estimate_from_config(spark, any_tables), expected, grid)


def test_smoothing_widens_density_and_preserves_normalization(spark, small_tables):
    model = estimation.build_flat_prior_model(spark, small_tables)
    objects_df = model.scorable(table(spark, small_tables, "mag_objects")).orderBy(
        *KEY_COLUMNS
    )
    unsmoothed, smoothed = (
        np.array(
            model.configured({"gauss_kernel": width})
            .transform(objects_df)
            .toArrow()["yvals"]
            .to_pylist()
        )
        for width in (0, 0.05)
    )
    assert np.allclose(np.trapezoid(smoothed, GRID), 1)
    assert np.median(smoothed.max(axis=1) / unsmoothed.max(axis=1)) < 0.6


def test_custom_templates_with_intergalactic_absorption(spark, any_tables):
    spectra = Spectra(any_tables, transmission=slow.through_hydrogen)
    spectra.galaxies = spectra.galaxies[
        [spectra.types.index(sed_type) for sed_type in set(spectra.types)]
    ]
    expected = spectra.estimates(
        read_rows(any_tables, "mag_objects"), [*KEY_COLUMNS, "objectid"]
    )
    assert_estimates(
        estimation.estimate_with_intergalactic_absorption(spark, any_tables), expected
    )


def test_flux_cache_key_includes_template_list_and_absorption_flag(
    spark, small_tables, tmp_path
):
    def get_fluxes(**settings):
        curves_df = table(spark, small_tables, "spectral_curves")
        return (
            TemplateEstimator(curves_df, str(tmp_path), **settings)
            .untrained()
            .state["fluxes"]
        )

    base = get_fluxes(madau_flag="no")
    absorbed = get_fluxes(madau_flag="yes")
    assert np.array_equal(base, get_fluxes()) and np.array_equal(
        base[[4, 1]], get_fluxes(templates=["galaxy_5", "galaxy_2"])
    )
    assert (
        np.array_equal(absorbed[:, 0], base[:, 0])
        and (absorbed[:, -1, 0] < 0.8 * base[:, -1, 0]).all()
    )
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="no galaxy template nebula"):
        get_fluxes(templates=["galaxy_1", "nebula"])


def test_galaxy_quasar_and_star_libraries(spark, any_tables):
    spectra = Spectra(any_tables)
    galaxies, quasars = (
        build_flux_library(spectra, spectra.variants(kind))
        for kind in ("galaxy", "quasar")
    )
    assert_best_fits(
        estimation.estimate_three_libraries(spark, any_tables),
        any_tables,
        galaxies,
        quasars,
    )


def test_libraries_with_custom_dust_laws_and_calibrated_zero_points(spark, any_tables):
    spectra, variants = Spectra(any_tables), []
    first_law, second_law = spectra.of_kind("extinction")
    for template_number, curve in enumerate(spectra.of_kind("galaxy"), 1):
        laws = [first_law] * (2 <= template_number <= 4) + [second_law] * (
            4 <= template_number <= 6
        )
        scales = (
            (0.5, 0.75, 1.0, 1.5, 2.0)
            if spectra.named("emission", curve["curve_name"])
            else (0.0,)
        )
        dust_params = [(None, 0.0), *product(laws, (0.05, 0.15, 0.25, 0.5))]
        variants += [
            (curve, *dust, scale) for dust, scale in product(dust_params, scales)
        ]
    galaxies = build_flux_library(spectra, variants)
    quasars = build_flux_library(
        spectra, product(spectra.of_kind("quasar"), [second_law], (0.0, 0.1, 0.2, 0.3))
    )
    rows = [
        row
        for row in slow.read_labelled_rows(any_tables)
        if slow.measured_bands(row) == 6
    ]
    offsets = slow.fit_zero_points(rows, galaxies.swapaxes(0, 1))
    assert_best_fits(
        estimation.train_and_estimate_libraries(spark, any_tables),
        any_tables,
        galaxies,
        quasars,
        offsets,
    )


def test_library_config_accepts_comma_separated_strings(spark, small_tables):
    curves_df = table(spark, small_tables, "spectral_curves")
    law = Spectra(small_tables).of_kind("extinction")[0]
    config = {
        "EXTINC_LAW": f"{law['curve_name']},9",
        "MOD_EXTINC": "2,3,1,6",
        "EB_V": "0.,0.1,0.2",
        "EM_LINES": "NO",
    }
    assert LibraryEstimator(curves_df, nzbins=3, gal_config=config).untrained().state[
        "galaxies"
    ].shape == (3, 6 + 4, 6)
    for invalid, message in [
        ({"EXTINC_LAW": "soot,1"}, "no dust law soot"),
        ({"MOD_EXTINC": "1,2"}, "for each law"),
    ]:
        with pytest.raises(ValueError, match=message):
            LibraryEstimator(
                curves_df, nzbins=3, gal_config=config | invalid
            ).untrained()


def build_flux_library(spectra, variants):
    return np.stack([spectra.observed(*variant) for variant in variants], axis=1)


def assert_best_fits(fits_df, folder, galaxies, quasars, offsets=(0,) * 6):
    spectra = Spectra(folder)
    rows = read_rows(folder, "mag_objects")
    stars = np.stack([spectra.observed(curve) for curve in spectra.of_kind("star")])
    star_ids = [curve["curve_id"] for curve in spectra.of_kind("star")]
    results_by_key = {result[:2]: result for result in fits_df.collect()}
    assert len(results_by_key) == len(rows)
    for row in rows:
        result = results_by_key[row["source_file"], row["row_no"]]
        if slow.measured_bands(row) < 2:
            assert result[2:] == (None,) * 7
            continue
        galaxy_chi2, quasar_chi2, star_chi2 = (
            slow.fit(row, models, offsets)[0] for models in (galaxies, quasars, stars)
        )
        for chi2, best_index, reported_chi2 in [
            (galaxy_chi2, GRID.tolist().index(result.z_best), result.chi_best),
            (quasar_chi2, GRID.tolist().index(result.zq_best), result.chi_qso),
            (star_chi2, star_ids.index(result.mod_star), result.chi_star),
        ]:
            assert (reported_chi2, chi2[best_index].min()) == pytest.approx(
                (chi2.min(), chi2.min()), abs=1e-9
            )
        density = np.exp((galaxy_chi2.min() - galaxy_chi2) / 2).sum(axis=1)
        assert result.z_mean == pytest.approx(slow.mean_redshift(density), abs=1e-9)


def test_offsets_correct_miscalibration(spark, small_tables):
    model = LibraryEstimator(
        table(spark, small_tables, "spectral_curves"), nzbins=31
    ).untrained()
    objects_df = table(spark, small_tables, "mag_objects").filter("abs(mag_g) < 90")
    miscalibrated_df = objects_df.withColumn("mag_g", objects_df.mag_g + 0.25)
    corrected_df = model.configured({"offsets": [0, 0.25, 0, 0, 0, 0]}).transform(
        miscalibrated_df
    )
    columns = [*KEY_COLUMNS, "z_best", "chi_best", "yvals"]
    assert_same_rows(
        corrected_df.select(*columns),
        model.transform(objects_df).select(*columns).toArrow(),
        rel=1e-6,
    )


def test_zero_points(spark, any_tables):
    rows = [
        row
        for row in slow.read_labelled_rows(any_tables)
        if slow.measured_bands(row) == 6
    ]
    offsets = slow.fit_zero_points(rows, Spectra(any_tables).galaxies)
    expected = [
        {"band": band, "zero_point": offset, "objects": len(rows)}
        for band, offset in zip(BANDS, offsets)
    ]
    assert_rows(estimation.train_zero_points(spark, any_tables), expected)


@pytest.mark.parametrize(
    "condition", ["true", "sed_type < 2 OR mag_i > 22"], ids=["inside", "on a bound"]
)
def test_fitted_prior_maximizes_likelihood(spark, medium_tables, tmp_path, condition):
    table(spark, medium_tables, "spec_objects").filter(condition).write.parquet(
        f"{tmp_path}/spec_objects.parquet"
    )
    table(spark, medium_tables, "spectral_curves").write.parquet(
        f"{tmp_path}/spectral_curves.parquet"
    )
    rows = [row for row in slow.read_labelled_rows(tmp_path) if row["redshift"] > 0]
    rows = [
        row
        for row in rows
        if row["sed_type"] in (0, 1, 2) and 18 <= (row["mag_i"] or 0) <= 29
    ]
    sed_type, z, mag = (
        np.array([row[name] for row in rows])
        for name in ("sed_type", "redshift", "mag_i")
    )
    delta_mag = np.maximum(mag - 20, 0)

    def log_likelihood(params):
        fo, kt, zo, km, alpha = params
        p_type0, p_type1 = (fo[k] * np.exp(-kt[k] * delta_mag) for k in (0, 1))
        if np.any(p_type0 + p_type1 >= 1):
            return -np.inf
        scale = zo[sed_type] + km[sed_type] * delta_mag
        power = alpha[sed_type]
        norm = (
            scale ** (power + 1)
            * np.vectorize(math.gamma)(1 + 1 / alpha)[sed_type]
            / power
        )
        p_type = np.choose(sed_type, [p_type0, p_type1, 1 - p_type0 - p_type1])
        return np.log(p_type * z**power * np.exp(-((z / scale) ** power)) / norm).mean()

    fitted = (
        estimation.train_template_prior(spark, str(tmp_path))
        .toArrow()
        .sort_by("sed_type")
    )
    assert fitted["objects"].to_pylist() == np.bincount(sed_type).tolist()
    assert (
        fitted["fo"].is_null().to_pylist()
        == fitted["kt"].is_null().to_pylist()
        == [False, False, True]
    )
    fitted_params = np.array(
        [fitted[name].to_numpy() for name in ("fo", "kt", "zo", "km", "alpha")]
    )
    best_params = fitted_params
    rng = np.random.default_rng(0)
    for _ in range(2_000):
        candidate = best_params * (
            1
            + rng.normal(0, 0.005, fitted_params.shape)
            * (rng.random(fitted_params.shape) < 0.3)
        )
        best_params = (
            candidate
            if log_likelihood(candidate) > log_likelihood(best_params)
            else best_params
        )
    assert log_likelihood(best_params) - log_likelihood(fitted_params) < 1e-5


def test_prior_infers_types_from_templates_when_type_column_is_missing(
    spark, medium_tables
):
    sample_df = table(spark, medium_tables, "spec_objects").filter(
        "sed_type IS NOT NULL"
    )
    estimator = TemplateEstimator(table(spark, medium_tables, "spectral_curves"))
    true_counts, inferred_counts = (
        estimator.fit(df).state["objects"]
        for df in (sample_df, sample_df.drop("sed_type"))
    )
    assert inferred_counts.sum() == true_counts.sum()
    assert np.abs(inferred_counts - true_counts).sum() < 0.1 * true_counts.sum()


def test_quality_by_magnitude(spark, any_tables):
    spectra, bins = Spectra(any_tables), {}
    for row in slow.read_labelled_rows(any_tables):
        if (
            slow.is_detected(row["mag_i"])
            and (density := spectra.density(row)) is not None
        ):
            error = (GRID[density.argmax()] - row["redshift"]) / (1 + row["redshift"])
            bins.setdefault(math.floor(row["mag_i"]), []).append(
                (error, slow.loss(density, row["redshift"]))
            )
    expected = []
    for mag_bin, pairs in bins.items():
        errors, losses = np.transpose(pairs)
        metrics = {
            "bias": np.median(errors),
            "scatter": 1.4826 * np.median(np.abs(errors - np.median(errors))),
        }
        metrics |= {
            "outlier_rate": np.mean(np.abs(errors) > 0.15),
            "loss": losses.mean(),
        }
        expected.append({"mag_bin": mag_bin, "objects": len(pairs)} | metrics)
    assert_rows(estimation.template_fit_quality(spark, any_tables), expected)


def test_distribution_from_raw_fluxes(spark, any_tables):
    spectra = Spectra(any_tables)
    sample = run_duckdb_query(any_tables, catalogs_sql.SCIENCE_SAMPLE).to_pylist()
    total = sum(map(spectra.density, sample))
    expected = [
        {"bin": k, "z": GRID[k], "density": total[k], "objects": len(sample)}
        for k in range(301)
    ]
    assert_rows(estimation.raw_to_redshift_distribution(spark, any_tables), expected)


def test_empty_sample_writes_zero_distribution(spark, small_tables, tmp_path):
    raw_df = table(spark, small_tables, "raw_objects")
    dust_map = PolarMap(table(spark, small_tables, "dust_polar"))
    model = estimation.build_flat_prior_model(spark, small_tables)
    rows = compute_distribution_from_raw(
        raw_df.filter("NOT detect_isprimary"), dust_map, model, str(tmp_path)
    ).collect()
    assert [(row.bin, row.density, row.objects) for row in rows] == [
        (k, 0.0, 0) for k in range(301)
    ]
    (written,) = read_ensembles(spark, str(tmp_path)).collect()
    assert (written.source_file, written.yvals, written.xvals) == (
        "total.parquet",
        [0.0] * 301,
        GRID.tolist(),
    )


@pytest.mark.parametrize("tolerance", [0.02, 0.15])
def test_approximate_distribution_is_within_tolerance_regardless_of_partitioning(
    spark, medium_tables, tolerance
):
    spectra = Spectra(medium_tables)
    objects_df = table(spark, medium_tables, "mag_objects")
    densities = [
        spectra.density(row)
        for row in read_rows(medium_tables, "mag_objects")
        if slow.measured_bands(row) > 1
    ]
    model = estimation.build_flat_prior_model(spark, medium_tables)
    approx = (
        approximate_distribution(objects_df, model, tolerance).toArrow().sort_by("bin")
    )
    residual = approx["density"].to_numpy() - np.mean(densities, axis=0)
    assert set(approx["objects"].to_pylist()) == {len(densities)}
    assert np.trapezoid(approx["density"], GRID) == pytest.approx(1)
    assert (
        np.abs(np.cumsum((residual[1:] + residual[:-1]) / 2 * np.diff(GRID))).max()
        <= tolerance
    )
    assert_same_rows(
        approximate_distribution(
            objects_df.orderBy("mag_i").repartition(5), model, tolerance
        ),
        approx,
    )


def test_custom_estimator_works_with_standard_entry_points(spark, any_tables):
    def get_mag_bin(row):
        return math.floor(2 * row["mag_i"]) if slow.is_detected(row["mag_i"]) else None

    labelled = slow.read_labelled_rows(any_tables)
    expected = []
    for row in read_rows(any_tables, "mag_objects"):
        matches = [
            ref
            for ref in labelled
            if get_mag_bin(row) is not None and get_mag_bin(ref) == get_mag_bin(row)
        ] or labelled
        histogram = Counter(math.floor(100 * ref["redshift"] + 0.5) for ref in matches)
        counts = np.array([histogram[k] for k in range(301)])
        estimate = {
            "yvals": (counts / np.trapezoid(counts, GRID)).tolist(),
            "zmode": GRID[counts.argmax()],
        }
        expected.append({name: row[name] for name in KEY_COLUMNS} | estimate)
    assert_rows(estimation.estimate_with_custom_estimator(spark, any_tables), expected)
